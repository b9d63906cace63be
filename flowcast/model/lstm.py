"""One-layer LSTM regressor: forward pass, backpropagation through time and Adam.

Gate order is input, forget, cell, output (blocks of ``hidden`` rows), as in
the usual deep-learning convention. Tensors are named as in a saved state:

    lstm.weight_ih_l0 [4H, 1]   lstm.weight_hh_l0 [4H, H]
    lstm.bias_ih_l0   [4H]      lstm.bias_hh_l0   [4H]
    fc.weight         [1, H]    fc.bias           [1]
"""

from __future__ import annotations

from dataclasses import dataclass, field
from math import prod

import numpy as np

NAMES = (
    "lstm.weight_ih_l0",
    "lstm.weight_hh_l0",
    "lstm.bias_ih_l0",
    "lstm.bias_hh_l0",
    "fc.weight",
    "fc.bias",
)
HIDDEN = 50
DROPOUT = 0.2
# Samples that are forecast at once.
PREDICT_BLOCK = 128


def shapes(hidden: int = HIDDEN) -> dict[str, tuple[int, ...]]:
    return {
        "lstm.weight_ih_l0": (4 * hidden, 1),
        "lstm.weight_hh_l0": (4 * hidden, hidden),
        "lstm.bias_ih_l0": (4 * hidden,),
        "lstm.bias_hh_l0": (4 * hidden,),
        "fc.weight": (1, hidden),
        "fc.bias": (1,),
    }


@dataclass
class Params:
    """Named float64 tensors of the forecaster."""

    tensors: dict[str, np.ndarray]
    hidden: int = field(default=HIDDEN)

    @classmethod
    def init(cls, seed: int = 0, hidden: int = HIDDEN) -> "Params":
        """Every tensor uniform in ``±1/sqrt(hidden)``."""
        rng = np.random.default_rng(seed)
        bound = 1.0 / np.sqrt(hidden)
        return cls({n: rng.uniform(-bound, bound, s) for n, s in shapes(hidden).items()}, hidden)

    @classmethod
    def from_rows(cls, rows) -> "Params":
        """From ``(name, shape, values)`` rows with row-major values."""
        tensors = {r["name"]: np.asarray(r["values"], dtype=np.float64).reshape(tuple(int(s) for s in r["shape"])) for r in rows}
        missing = [n for n in NAMES if n not in tensors]
        if missing:
            raise ValueError(f"forecaster tensors missing: {missing}")
        hidden = tensors["lstm.weight_hh_l0"].shape[1]
        for n, s in shapes(hidden).items():
            if tensors[n].shape != s:
                raise ValueError(f"{n} has shape {tensors[n].shape}, expected {s}")
        return cls({n: tensors[n] for n in NAMES}, hidden)

    def to_rows(self) -> list[tuple[str, list[int], list[float]]]:
        return [(n, [int(s) for s in self.tensors[n].shape], self.tensors[n].ravel().tolist()) for n in NAMES]

    def flat(self) -> np.ndarray:
        return np.concatenate([self.tensors[n].ravel() for n in NAMES])

    @classmethod
    def from_flat(cls, vector: np.ndarray, hidden: int = HIDDEN) -> "Params":
        out, pos = {}, 0
        for n, s in shapes(hidden).items():
            size = prod(s)
            out[n] = np.asarray(vector[pos : pos + size], dtype=np.float64).reshape(s)
            pos += size
        return cls(out, hidden)


def size(hidden: int = HIDDEN) -> int:
    return sum(prod(s) for s in shapes(hidden).values())


class Workspace:
    """Arrays for every step of a batch, ``[step, unit, sample]``.

    Batches of one shape share them; making them anew for each batch takes longer than the arithmetic.
    Here the gates stand in the order output, input, forget, cell, with the cell state before the step
    behind them. So the sigmoids lie side by side, as do the factors of a new cell state and what acts
    through it. Mini-batches are small, so the views that each step needs are made once as well.
    """

    def __init__(self, steps: int, hidden: int, samples: int, dtype: type = np.float64):
        self.shape, self.dtype = (steps, hidden, samples), dtype
        # What a step reads: the last hidden state, its input and a one for the bias. The first state stays zero.
        self.reads = np.zeros((steps + 1, hidden + 2, samples), dtype)
        self.reads[:, hidden + 1] = 1.0
        self.states = np.zeros((steps + 1, 5, hidden, samples), dtype)
        self.tanh_cells = np.empty((steps, hidden, samples), dtype)
        self.through = np.empty((steps, hidden, samples), dtype)
        self.dz = np.empty((steps, 4, hidden, samples), dtype)
        self.by_gate = np.empty((4 * hidden, steps, samples), dtype)
        self.products = np.empty((2, hidden, samples), dtype)
        self.half = np.array(0.5, dtype)
        self.forward, self.backward = [], []
        for t, (gates, dz) in enumerate(zip(self.states, self.dz)):
            z, hidden_state = gates[:4].reshape(4 * hidden, samples), self.reads[t + 1, :hidden]
            cell = self.states[t + 1, 4]
            self.forward.append((self.reads[t], z, gates[:3], gates[1:3], gates[3:], cell, self.tanh_cells[t], gates[0], hidden_state))
            self.backward.append((self.through[t], dz[1:], dz[0], dz.reshape(4 * hidden, samples), gates[2]))
        self.backward.reverse()

    @classmethod
    def fitting(cls, p: Params, x: np.ndarray, last: "Workspace | None" = None, dtype: type = np.float64) -> "Workspace":
        """``last`` if it has the shape for ``x[N, T]``, else a new one."""
        shape = (x.shape[1], p.hidden, x.shape[0])
        return last if last is not None and last.shape == shape else cls(*shape, dtype)


def _output_first(w: np.ndarray) -> np.ndarray:
    """Rows of the last gate before those of the others."""
    h = len(w) // 4
    return np.concatenate([w[3 * h :], w[: 3 * h]])


def _output_last(w: np.ndarray) -> np.ndarray:
    """Rows of the first gate behind those of the others."""
    h = len(w) // 4
    return np.concatenate([w[h:], w[:h]])


def _forward(p: Params, x: np.ndarray, ws: Workspace) -> np.ndarray:
    """Fills the states of ``ws``; returns the last hidden state ``[unit, sample]``.

    One tanh serves all gates, as ``sigmoid(z) = (1 + tanh(z / 2)) / 2``.
    """
    hdim, t_ = p.hidden, p.tensors
    bias = t_["lstm.bias_ih_l0"] + t_["lstm.bias_hh_l0"]
    weights = _output_first(np.column_stack([t_["lstm.weight_hh_l0"], t_["lstm.weight_ih_l0"], bias]))
    weights[: 3 * hdim] *= 0.5
    # Products with few samples are faster with weights in column order.
    weights = np.asfortranarray(weights, dtype=ws.dtype)
    ws.reads[:-1, hdim] = x.T
    half, products = ws.half, ws.products
    for reads, z, sigmoids, keep, kept, cell, tanh_cell, output, hidden_state in ws.forward:
        np.dot(weights, reads, out=z)
        np.tanh(z, out=z)
        np.multiply(sigmoids, half, out=sigmoids)
        np.add(sigmoids, half, out=sigmoids)
        np.multiply(keep, kept, out=products)
        np.add(products[0], products[1], out=cell)
        np.tanh(cell, out=tanh_cell)
        np.multiply(output, tanh_cell, out=hidden_state)
    return ws.reads[-1, :hdim]


def predict(p: Params, x: np.ndarray) -> np.ndarray:
    """``x[N, T]`` oldest first, from a zero state, to ``y_hat[N]``; no dropout.

    Samples pass in blocks, so memory for their states doesn't grow with their number.
    """
    x = np.asarray(x, dtype=np.float64)
    out, ws = np.empty(len(x)), None
    for start in range(0, len(x), PREDICT_BLOCK):
        block = x[start : start + PREDICT_BLOCK]
        ws = Workspace.fitting(p, block, ws)
        out[start : start + PREDICT_BLOCK] = p.tensors["fc.weight"][0] @ _forward(p, block, ws) + p.tensors["fc.bias"][0]
    return out


def loss_and_grads(
    p: Params, x: np.ndarray, y: np.ndarray, dropout_mask: np.ndarray | None = None, workspace: Workspace | None = None
) -> tuple[float, dict[str, np.ndarray]]:
    """Mean squared error of one batch and its gradient for every tensor.

    ``dropout_mask`` (``[N, H]``, already scaled by ``1 / keep``) multiplies the
    last hidden state, as dropout does in training.
    """
    x = np.asarray(x, dtype=np.float64)
    y = np.asarray(y, dtype=np.float64)
    (n, steps), hdim = x.shape, p.hidden
    ws = Workspace.fitting(p, x, workspace)
    w_out = p.tensors["fc.weight"][0]
    h_last = _forward(p, x, ws)
    if dropout_mask is not None:
        h_last = h_last * dropout_mask.T
    err = w_out @ h_last + p.tensors["fc.bias"][0] - y
    loss = float(np.mean(err * err))
    dy = 2.0 * err / n
    dh = np.outer(w_out, dy)
    if dropout_mask is not None:
        dh *= dropout_mask.T
    dh = np.ascontiguousarray(dh, dtype=ws.dtype)
    # What doesn't depend on later steps is computed for all steps at once: how the cell state acts
    # on the hidden state, and how each gate's input acts on the cell state (output gate: hidden state).
    states, dz, through = ws.states[:-1], ws.dz, ws.through
    np.subtract(1.0, states[:, :3], out=dz[:, :3])
    dz[:, :3] *= states[:, :3]
    dz[:, 0] *= ws.tanh_cells
    dz[:, 1:3] *= states[:, 3:]
    for out, value, factor in ((dz[:, 3], states[:, 3], states[:, 1]), (through, ws.tanh_cells, states[:, 0])):
        np.multiply(value, value, out=out)
        np.subtract(1.0, out, out=out)
        out *= factor
    w_hh_t = _output_first(p.tensors["lstm.weight_hh_l0"]).astype(ws.dtype).T
    dc, passed = np.zeros((hdim, n), ws.dtype), ws.products[0]
    for acts, by_cell, by_hidden, step, forget in ws.backward:
        np.multiply(dh, acts, out=passed)
        np.add(dc, passed, out=dc)
        np.multiply(by_cell, dc, out=by_cell)
        np.multiply(by_hidden, dh, out=by_hidden)
        np.dot(w_hh_t, step, out=dh)
        np.multiply(dc, forget, out=dc)
    ws.by_gate[:] = dz.reshape(steps, 4 * hdim, n).transpose(1, 0, 2)
    reads = ws.reads[:-1].transpose(0, 2, 1).reshape(steps * n, hdim + 2)
    found = _output_last(ws.by_gate.reshape(4 * hdim, steps * n) @ reads).astype(np.float64)
    return loss, {
        "lstm.weight_ih_l0": found[:, hdim : hdim + 1],
        "lstm.weight_hh_l0": found[:, :hdim],
        "lstm.bias_ih_l0": found[:, hdim + 1],
        "lstm.bias_hh_l0": found[:, hdim + 1],
        "fc.weight": (h_last @ dy)[None, :],
        "fc.bias": np.array([dy.sum()]),
    }


@dataclass
class Adam:
    """Adam with betas (0.9, 0.999), epsilon 1e-8 and no weight decay, over a flat vector."""

    m: np.ndarray
    v: np.ndarray
    step: int = 0
    beta1: float = 0.9
    beta2: float = 0.999
    eps: float = 1e-8

    @classmethod
    def zeros(cls, n: int) -> "Adam":
        return cls(np.zeros(n), np.zeros(n), 0)

    def update(self, params: np.ndarray, grad: np.ndarray, lr: float) -> np.ndarray:
        self.step += 1
        self.m = self.beta1 * self.m + (1.0 - self.beta1) * grad
        self.v = self.beta2 * self.v + (1.0 - self.beta2) * grad * grad
        m_hat = self.m / (1.0 - self.beta1**self.step)
        v_hat = self.v / (1.0 - self.beta2**self.step)
        return params - lr * m_hat / (np.sqrt(v_hat) + self.eps)


def flat_grads(grads: dict[str, np.ndarray]) -> np.ndarray:
    return np.concatenate([grads[n].ravel() for n in NAMES])


def train_epoch(
    p: Params,
    opt: Adam,
    x: np.ndarray,
    y: np.ndarray,
    lr: float,
    batch_size: int,
    rng: np.random.Generator,
    dropout: float = DROPOUT,
) -> tuple[Params, float]:
    """One pass over shuffled mini-batches; returns new parameters and the summed batch loss times batch size.

    Gradients are computed in single precision, as is usual in training; parameters and moments stay double.
    """
    n = len(y)
    order = rng.permutation(n)
    flat = p.flat()
    keep = 1.0 - dropout
    total, workspace = 0.0, None
    for start in range(0, n, batch_size):
        idx = order[start : start + batch_size]
        mask = None
        if dropout > 0:
            mask = (rng.random((len(idx), p.hidden)) < keep) / keep
        workspace = Workspace.fitting(p, x[idx], workspace, np.float32)
        loss, grads = loss_and_grads(Params.from_flat(flat, p.hidden), x[idx], y[idx], mask, workspace)
        flat = opt.update(flat, flat_grads(grads), lr)
        total += loss * len(idx)
    return Params.from_flat(flat, p.hidden), total
