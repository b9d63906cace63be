"""The forecaster: gradients, training by parameter averaging, the rate schedule and saving."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pytest

from flowcast.model import lstm, scoring
from flowcast.schemas import PACKET_LOG


def _sine_windows(spark, n=160, w=8):
    values = 0.5 + 0.4 * np.sin(np.arange(n + w) / 3.0)
    rows = [("r", i, values[i : i + w].tolist(), float(values[i + w])) for i in range(n)]
    return spark.createDataFrame(rows, "run_id string, bin_index long, x array<double>, y double")


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    p = lstm.Params.init(seed=2, hidden=3)
    x, y = rng.normal(size=(4, 5)), rng.normal(size=4)
    _, grads = lstm.loss_and_grads(p, x, y)
    flat, analytic = p.flat(), lstm.flat_grads(grads)
    eps = 1e-6
    for i in range(0, flat.size, 7):
        up, down = flat.copy(), flat.copy()
        up[i] += eps
        down[i] -= eps
        numeric = (lstm.loss_and_grads(lstm.Params.from_flat(up, 3), x, y)[0]
                   - lstm.loss_and_grads(lstm.Params.from_flat(down, 3), x, y)[0]) / (2 * eps)
        assert analytic[i] == pytest.approx(numeric, rel=1e-4, abs=1e-7)


def test_predict_udf_equals_numpy(spark):
    windows = _sine_windows(spark, n=20)
    p = lstm.Params.init(seed=5)
    got = [r["y_hat"] for r in scoring.predict(windows, p).orderBy("bin_index").collect()]
    x = np.stack([r["x"] for r in windows.orderBy("bin_index").collect()])
    assert got == pytest.approx(lstm.predict(p, x).tolist(), rel=1e-12)


def test_forecast_memory_does_not_grow_with_the_samples():
    p, peaks = lstm.Params.init(seed=5), []
    for n in (1_000, 20_000):
        x = np.zeros((n, 30))
        tracemalloc.start()
        lstm.predict(p, x)
        peaks.append(tracemalloc.get_traced_memory()[1] - 8 * n)
        tracemalloc.stop()
    assert peaks[1] < 1.1 * peaks[0]


def test_single_precision_gradients_are_close():
    rng = np.random.default_rng(4)
    p, x, y = lstm.Params.init(seed=3), rng.random((16, 30)), rng.random(16)
    space = lstm.Workspace.fitting(p, x, dtype=np.float32)
    exact = lstm.flat_grads(lstm.loss_and_grads(p, x, y)[1])
    for _ in range(2):  # the second time in arrays that have been used
        assert lstm.flat_grads(lstm.loss_and_grads(p, x, y, workspace=space)[1]) == pytest.approx(exact, rel=1e-3, abs=1e-5)


def _captured(spark, scratch):
    """A made-up run whose load swings every minute."""
    rows = [("r", str(t), 0.0, None, "ip", "a", "b", 1, 2, int(600 + 400 * np.sin(t / 9.55))) for t in range(1, 1700)]
    spark.createDataFrame(rows, PACKET_LOG).write.parquet(f"{scratch}/packet_log.parquet")
