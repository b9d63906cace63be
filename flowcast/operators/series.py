"""Byte series per run: dense bins, chronological split, scaling and supervised windows.

The raw rows are touched once: per-run extents come from a partial
aggregation, are broadcast back when their counted size allows, and each row
is mapped to its bin and summed. Everything after that works on bins, whose
number per run is bounded by the run's length over the bin width.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowcast.operators.cleaning import time_extents
from flowcast.operators.joins import stored_side
from flowcast.session import work_dir

MICROS = 1_000_000
TRAIN, TEST = "train", "test"
# Bins per window partition in sliding_windows; longer segments are cut into
# blocks that overlap by the window length.
DEFAULT_BLOCK_BINS = 8192


def _micros(col) -> F.Column:
    return F.round(col * F.lit(float(MICROS))).cast("long")


def dense_bins(
    rows: DataFrame,
    bin_size: float = 5.0,
    keys: list[str] | None = None,
    time_col: str = "t",
    value_col: str = "length",
    trim_last: bool = False,
    keep_right_edge: bool = False,
    with_count: bool = False,
) -> DataFrame:
    """Sum ``value_col`` in half-open bins anchored at each key's first time; empty bins are 0.

    With ``trim_last`` every row at the key's largest time is dropped first (the
    same extents serve both steps). A key whose remaining span is ``S`` gets
    ``ceil(S / bin_size)`` bins, so rows exactly on the last edge fall in no bin
    unless ``keep_right_edge``. Times are compared in whole microseconds.
    Returns ``keys, bin_index, bin_start, bytes`` (plus ``n_bins`` when ``with_count``).

    The raw rows are read twice: once for the per-key extents (a partial
    aggregation, broadcast back when small) and once to sum them into non-empty
    bins. Silent bins are then filled without a join: each non-empty bin emits
    itself and the empty bins up to the next non-empty one, found with ``lead``
    over the key's bins.
    """
    keys = keys or ["run_id"]
    width = int(round(bin_size * MICROS))
    if width <= 0:
        raise ValueError("bin_size must be positive")
    extents = stored_side(time_extents(rows, keys, time_col))
    joined = rows.join(extents, keys)
    if trim_last:
        joined = joined.filter(F.col(time_col) < F.col("t_last"))
    t_us = _micros(F.col(time_col))
    t0_us = _micros(F.col("t_first"))
    sums = joined.groupBy(*keys, F.floor((t_us - t0_us) / F.lit(width)).cast("long").alias("bin_index")).agg(
        F.coalesce(F.sum(F.col(value_col).cast("long")), F.lit(0)).cast("long").alias("bytes"),
        F.max(t_us).alias("t_max_us"),
        F.first("t_first").alias("t_first"),
    )
    per_key = Window.partitionBy(*keys)
    span_us = F.max("t_max_us").over(per_key) - _micros(F.col("t_first"))
    if keep_right_edge:
        n_bins = F.floor(span_us / F.lit(width)) + 1
    else:
        n_bins = F.floor((span_us + F.lit(width - 1)) / F.lit(width))
    nxt = F.lead("bin_index").over(per_key.orderBy("bin_index"))
    spans = sums.select(
        *keys, "bin_index", "bytes", "t_first", n_bins.cast("long").alias("n_bins"), span_us.alias("span_us"), nxt.alias("_next")
    ).filter((F.col("span_us") > 0) & (F.col("bin_index") < F.col("n_bins")))
    last = F.least(F.coalesce(F.col("_next"), F.col("n_bins")), F.col("n_bins")) - 1
    filled = spans.select(
        *keys, "bytes", "t_first", "n_bins", "bin_index", F.explode(F.sequence(F.col("bin_index"), last)).alias("_i")
    )
    cols = [
        *keys,
        F.col("_i").alias("bin_index"),
        (F.col("t_first") + F.col("_i") * F.lit(float(bin_size))).alias("bin_start"),
        F.when(F.col("_i") == F.col("bin_index"), F.col("bytes")).otherwise(F.lit(0)).cast("long").alias("bytes"),
    ]
    if with_count:
        cols.append("n_bins")
    return filled.select(*cols)


def bin_dense(
    rows: DataFrame,
    bin_size: float = 5.0,
    keys: list[str] | None = None,
    time_col: str = "t",
    value_col: str = "length",
    keep_right_edge: bool = False,
) -> DataFrame:
    """Dense bins of already-trimmed rows; see ``dense_bins``."""
    return dense_bins(rows, bin_size, keys, time_col, value_col, keep_right_edge=keep_right_edge)


def traffic_over_time(
    rows: DataFrame,
    bin_size: float = 1.0,
    keys: list[str] | None = None,
    time_col: str = "t",
    value_col: str = "length",
) -> DataFrame:
    """Sums in zero-aligned bins ``floor(t / B) * B``; empty bins absent; each key's last bin dropped.

    The window that finds the last bin runs over bins, never over raw rows.
    """
    keys = keys or ["run_id"]
    bin_start = F.floor(F.col(time_col) / F.lit(float(bin_size))) * F.lit(float(bin_size))
    sums = (
        rows.filter(F.col(time_col).isNotNull())
        .groupBy(*keys, bin_start.cast("double").alias("bin_start"))
        .agg(F.coalesce(F.sum(value_col), F.lit(0)).cast("long").alias("bytes"))
    )
    last = F.max("bin_start").over(Window.partitionBy(*keys))
    return sums.withColumn("_last", last).filter(F.col("bin_start") < F.col("_last")).drop("_last")


def _with_bin_count(bins: DataFrame, keys: list[str]) -> DataFrame:
    if "n_bins" in bins.columns:
        return bins
    return bins.withColumn("n_bins", F.count("*").over(Window.partitionBy(*keys)))


def split_chronological(bins: DataFrame, train_fraction: float = 0.8, keys: list[str] | None = None) -> DataFrame:
    """Per key, bins with ``bin_index < floor(n * train_fraction)`` are train, the rest test.

    Keeps ``n_bins`` so later steps know segment sizes without another pass.
    """
    keys = keys or ["run_id"]
    counted = _with_bin_count(bins, keys)
    n_train = F.floor(F.col("n_bins") * F.lit(float(train_fraction)))
    return counted.withColumn("n_train", n_train.cast("long")).withColumn(
        "split", F.when(F.col("bin_index") < F.col("n_train"), F.lit(TRAIN)).otherwise(F.lit(TEST))
    )


def drop_short_segments(split_bins: DataFrame, window_size: int, keys: list[str] | None = None) -> DataFrame:
    """Keep a (key, split) segment only when it has more than ``window_size`` bins."""
    keys = keys or ["run_id"]
    if "n_train" in split_bins.columns:
        seg = F.when(F.col("split") == TRAIN, F.col("n_train")).otherwise(F.col("n_bins") - F.col("n_train"))
        return split_bins.filter(seg > window_size)
    counted = split_bins.withColumn("_seg", F.count("*").over(Window.partitionBy(*keys, "split")))
    return counted.filter(F.col("_seg") > window_size).drop("_seg")


NO_TRAIN_SEGMENT = "no training segment is long enough to yield a window; the scaler cannot be fitted"


def fit_scaler(segments: DataFrame, value_col: str = "bytes") -> DataFrame:
    """One row ``(data_min, data_max)`` over all train bins; fails when there are none."""
    agg = segments.filter(F.col("split") == TRAIN).agg(
        F.min(value_col).cast("double").alias("data_min"),
        F.max(value_col).cast("double").alias("data_max"),
        F.count("*").alias("_n"),
    )
    fail = F.raise_error(F.lit(NO_TRAIN_SEGMENT))
    return agg.select(
        F.when(F.col("_n") == 0, fail).otherwise(F.col("data_min")).cast("double").alias("data_min"),
        F.when(F.col("_n") == 0, fail).otherwise(F.col("data_max")).cast("double").alias("data_max"),
    )


def scaler_range() -> F.Column:
    span = F.col("data_max") - F.col("data_min")
    return F.when(span == 0, F.lit(1.0)).otherwise(span)


def minmax_scale(
    df: DataFrame, scaler: DataFrame, col: str, out: str | None = None, inverse: bool = False
) -> DataFrame:
    """Forward ``(v - min) / range`` or inverse ``v * range + min``; a zero range counts as 1. No clipping.

    The scaler is a single row, so broadcasting it is always safe.
    """
    out = out or col
    joined = df.crossJoin(F.broadcast(scaler.select("data_min", "data_max")))
    v = F.col(col).cast("double")
    value = v * scaler_range() + F.col("data_min") if inverse else (v - F.col("data_min")) / scaler_range()
    return joined.withColumn(out, value).drop("data_min", "data_max")


def fit_and_scale(segments: DataFrame, value_col: str = "bytes", out: str = "scaled") -> tuple[DataFrame, DataFrame]:
    """Fit the scaler on ``segments`` and scale them, computing the segments once.

    The segments (bins, far fewer than raw rows) are written once as a table
    under the shared checkpoint folder, so the scaler fit and every later use
    read the same stored bins instead of binning the raw rows again, and a lost
    executor costs a re-read, not a re-bin. The scaler is one row, fetched to
    the driver and applied as two literals. Returns ``(scaled, scaler)``.
    """
    spark = segments.sparkSession
    folder = work_dir(spark, "segments")
    segments.write.parquet(folder)
    stored = spark.read.schema(segments.schema).parquet(folder)
    row = fit_scaler(stored, value_col).first()
    lo, hi = float(row["data_min"]), float(row["data_max"])
    scaler = spark.createDataFrame([(lo, hi)], "data_min double, data_max double")
    span = F.lit(hi - lo if hi != lo else 1.0)
    scaled = stored.withColumn(out, (F.col(value_col).cast("double") - F.lit(lo)) / span)
    return scaled, scaler


def sliding_windows(
    scaled: DataFrame,
    window_size: int,
    keys: list[str] | None = None,
    value_col: str = "scaled",
    order_col: str = "bin_index",
    block_bins: int = DEFAULT_BLOCK_BINS,
) -> DataFrame:
    """One sample per bin with ``window_size`` earlier bins in its segment: ``x`` oldest first, ``y`` now.

    Segments are cut into blocks of ``block_bins`` consecutive bins; the last
    ``window_size`` bins of a block are copied into the next block as lookback
    only, so no window partition exceeds ``block_bins + window_size`` rows.
    """
    keys = keys or ["run_id"]
    w = int(window_size)
    if w <= 0:
        raise ValueError("window_size must be positive")
    block_bins = max(int(block_bins), w)
    order = F.col(order_col)
    home = F.floor(order / F.lit(block_bins)).cast("long")
    blocks = F.when(
        F.pmod(order, F.lit(block_bins)) >= F.lit(block_bins - w), F.array(home, home + 1)
    ).otherwise(F.array(home))
    seg_keys = [*keys, "split"]
    exploded = scaled.select(
        *seg_keys, order_col, F.col(value_col).cast("double").alias("_v"), home.alias("_home"), F.explode(blocks).alias("_block")
    )
    frame = Window.partitionBy(*seg_keys, "_block").orderBy(order_col).rowsBetween(-w, -1)
    windows = exploded.withColumn("x", F.collect_list("_v").over(frame))
    return windows.filter((F.col("_block") == F.col("_home")) & (F.size("x") == w)).select(
        *seg_keys, order_col, "x", F.col("_v").alias("y")
    )


def prepare_dataset(
    cleaned: DataFrame,
    bin_size: float = 5.0,
    window_size: int = 30,
    train_fraction: float = 0.8,
    keys: list[str] | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Cleaned rows to ``(windows, scaler)``: trim, dense bins, split, drop short segments, scale, window."""
    keys = keys or ["run_id"]
    bins = dense_bins(cleaned, bin_size, keys, trim_last=True, with_count=True)
    segments = drop_short_segments(split_chronological(bins, train_fraction, keys), window_size, keys)
    scaled, scaler = fit_and_scale(segments)
    windows = sliding_windows(scaled, window_size, keys)
    return windows, scaler
