"""The shape of a run's load: stretches of steady load, and the period that it repeats with.

Both work on the dense bins of one run at a time, whose number is set by the run's length, not by
its traffic.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

BIN_SECONDS = 5.0
SHORTEST_LEVEL = 12

#: Costs and powers that differ by less than this share are the same.
SAME = 1e-9

#: What rounding may add to a cost, as a share of the squared distance of all values from their mean.
ROUNDING = 1e-13

LEVELS_SCHEMA = "run_id string, level int, first_bin long, last_bin long, mean_bytes double"
PERIODS_SCHEMA = "run_id string, bins long, cycles long, period double, share double"


def level_starts(values: np.ndarray, shortest: int = SHORTEST_LEVEL) -> list[int]:
    """Where each stretch of the cheapest division begins.

    A division costs the squared distance of all values from the mean of their stretch, and twice the
    variance times ln(n) for each cut. The least cost up to every value comes from the least costs before it.
    """
    n = len(values)
    centred = values - values.mean()
    if n < 2 * shortest or not centred.any():
        return [0]
    scaled = centred / np.abs(centred).max()
    sums, squares = (np.concatenate(([0.0], np.cumsum(x))) for x in (scaled, scaled * scaled))
    cut = 2 * squares[-1] / n * math.log(n)
    best, cuts, came = np.full(n + 1, np.inf), np.zeros(n + 1, dtype=np.int64), np.zeros(n + 1, dtype=np.int64)
    best[0], cuts[0] = -cut, -1
    for end in range(shortest, n + 1):
        starts = np.arange(0, end - shortest + 1)
        part = sums[end] - sums[starts]
        cost = best[starts] + cut + squares[end] - squares[starts] - part * part / (end - starts)
        least = cost.min()
        ties = np.flatnonzero(cost <= least + SAME * abs(least) + ROUNDING * squares[-1])
        start = ties[np.argmin(cuts[ties])]
        best[end], cuts[end], came[end] = cost[start], cuts[start] + 1, start
    found = [n]
    while found[-1] > 0:
        found.append(int(came[found[-1]]))
    return found[:0:-1]


def _levels(run: pd.DataFrame) -> pd.DataFrame:
    run = run.sort_values("bin_index")
    values, places = run["bytes"].to_numpy(dtype=np.float64), run["bin_index"].to_numpy()
    starts = level_starts(values)
    ends = [*starts[1:], len(values)]
    return pd.DataFrame(
        {
            "run_id": run["run_id"].iloc[0],
            "level": range(1, len(starts) + 1),
            "first_bin": places[starts],
            "last_bin": places[np.array(ends) - 1],
            "mean_bytes": [values[a:b].mean() for a, b in zip(starts, ends)],
        }
    )


def load_levels(bins: DataFrame) -> DataFrame:
    """Each run cut into stretches of steady load of at least a minute, at the least total cost.

    ``bins`` has ``run_id, bin_index, bytes``. Runs of fewer than 24 bins or of equal bins are one stretch.
    """
    return bins.select("run_id", "bin_index", "bytes").groupBy("run_id").applyInPandas(_levels, LEVELS_SCHEMA)


def strongest_cycles(values: np.ndarray) -> tuple[int, float] | None:
    """How often the strongest wave repeats within ``values``, and its share of the power of all waves."""
    if len(values) < 2 or (values == values[0]).all():
        return None
    power = np.abs(np.fft.rfft(values - values.mean())[1:]) ** 2
    best = int(np.flatnonzero(power >= power.max() * (1 - SAME))[0])
    return best + 1, float(power[best] / power.sum())


def _period(run: pd.DataFrame) -> pd.DataFrame:
    found = strongest_cycles(run.sort_values("bin_index")["bytes"].to_numpy(dtype=np.float64))
    n, (cycles, share) = len(run), found or (None, None)
    out = {"run_id": [run["run_id"].iloc[0]], "bins": [n], "cycles": pd.array([cycles], dtype="Int64")}
    return pd.DataFrame({**out, "period": [BIN_SECONDS * n / cycles if cycles else None], "share": [share]}).astype({"period": "float64", "share": "float64"})


def load_periods(bins: DataFrame) -> DataFrame:
    """The period with which each run's load repeats most strongly; null where all bins are equal."""
    return bins.select("run_id", "bin_index", "bytes").groupBy("run_id").applyInPandas(_period, PERIODS_SCHEMA)
