"""Capture rows to the byte series and supervised windows the forecaster trains on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowcast.operators import cleaning, series
from flowcast.sources.tables import read_table

BIN_SIZE = 5.0
WINDOW_SIZE = 30
TRAIN_FRACTION = 0.8
OVERVIEW_BIN_SIZE = 1.0


def _cleaned(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.clean_timestamps(read_table(spark, root, "packet_log"))


def traffic_overview(spark: SparkSession, root: str) -> DataFrame:
    """Bytes per run per whole second of capture time, zero and negative times included."""
    rows = cleaning.clean_timestamps(read_table(spark, root, "packet_log"), positive_only=False)
    return series.traffic_over_time(rows, OVERVIEW_BIN_SIZE)


def clean_packet_times(spark: SparkSession, root: str) -> DataFrame:
    """Rows fit for training: readable, finite, positive time."""
    return _cleaned(spark, root)


def trim_last_timestamp(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned rows without the end-of-run pile-up at each run's latest time."""
    return cleaning.trim_last_timestamp(_cleaned(spark, root))


def _bins(spark: SparkSession, root: str, with_count: bool = False) -> DataFrame:
    return series.dense_bins(_cleaned(spark, root), BIN_SIZE, trim_last=True, with_count=with_count)


def dense_bytes_per_bin(spark: SparkSession, root: str) -> DataFrame:
    """Bytes per run per 5-second bin from the first cleaned packet, silent bins as zero."""
    return _bins(spark, root)


def _split(spark: SparkSession, root: str) -> DataFrame:
    return series.split_chronological(_bins(spark, root, with_count=True), TRAIN_FRACTION)


def chronological_split(spark: SparkSession, root: str) -> DataFrame:
    """Dense bins labelled train (first 80 percent of each run) or test."""
    return _split(spark, root).select("run_id", "bin_index", "bytes", "split")


def _segments(spark: SparkSession, root: str, window_size: int = WINDOW_SIZE) -> DataFrame:
    return series.drop_short_segments(_split(spark, root), window_size)


def usable_segments(spark: SparkSession, root: str) -> DataFrame:
    """Bins of run segments long enough for at least one window."""
    return _segments(spark, root).select("run_id", "bin_index", "bytes", "split")


def scaler_fit(spark: SparkSession, root: str) -> DataFrame:
    """Global min and max of bin bytes over surviving train segments."""
    return series.fit_scaler(_segments(spark, root))


def _scaled(spark: SparkSession, root: str) -> DataFrame:
    scaled, _ = series.fit_and_scale(_segments(spark, root))
    return scaled


def scaled_bins(spark: SparkSession, root: str) -> DataFrame:
    """Every surviving bin min-max scaled with the train scaler."""
    return _scaled(spark, root).select("run_id", "bin_index", "split", "bytes", "scaled")


def sliding_windows(spark: SparkSession, root: str) -> DataFrame:
    """Supervised samples: the previous 30 scaled values and the value that follows."""
    return series.sliding_windows(_scaled(spark, root), WINDOW_SIZE)


def window_counts(spark: SparkSession, root: str) -> DataFrame:
    """Samples per run and split."""
    return sliding_windows(spark, root).groupBy("run_id", "split").agg(F.count("*").alias("samples"))


# Reference SQL (DuckDB, over the input tables as views) for the queries above.
# A readable time is a plain, finite decimal after trimming spaces.
CLEAN_PACKET_TIMES_SQL = r"""
WITH parsed AS (
  SELECT run_id,
         CASE WHEN regexp_full_match(trim(virtual_timestamp), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
              THEN TRY_CAST(trim(virtual_timestamp) AS DOUBLE) END AS t,
         length
  FROM packet_log
)
SELECT run_id, t, length FROM parsed WHERE isfinite(t) AND t > 0
"""

TRIM_LAST_TIMESTAMP_SQL = f"""
WITH cleaned AS ({CLEAN_PACKET_TIMES_SQL}),
ext AS (SELECT run_id, max(t) AS t_last FROM cleaned GROUP BY run_id)
SELECT c.run_id, c.t, c.length FROM cleaned c JOIN ext USING (run_id) WHERE c.t < ext.t_last
"""

DENSE_BYTES_PER_BIN_SQL = f"""
WITH trimmed AS ({TRIM_LAST_TIMESTAMP_SQL}),
us AS (SELECT run_id, CAST(round(t * 1000000) AS BIGINT) AS t_us, t, length FROM trimmed),
ext AS (SELECT run_id, min(t_us) AS t0_us, max(t_us) AS t1_us, min(t) AS t0 FROM us GROUP BY run_id),
grid AS (
  SELECT run_id, t0, unnest(range(0, (t1_us - t0_us + 4999999) // 5000000)) AS bin_index
  FROM ext WHERE t1_us > t0_us
),
sums AS (
  SELECT us.run_id, (us.t_us - ext.t0_us) // 5000000 AS bin_index, CAST(sum(length) AS BIGINT) AS bytes
  FROM us JOIN ext USING (run_id) GROUP BY ALL
)
SELECT g.run_id, CAST(g.bin_index AS BIGINT) AS bin_index, g.t0 + g.bin_index * 5.0 AS bin_start,
       CAST(coalesce(s.bytes, 0) AS BIGINT) AS bytes
FROM grid g LEFT JOIN sums s ON g.run_id = s.run_id AND g.bin_index = s.bin_index
"""

CHRONOLOGICAL_SPLIT_SQL = f"""
WITH bins AS ({DENSE_BYTES_PER_BIN_SQL})
SELECT run_id, bin_index, bytes,
       CASE WHEN bin_index < floor(count(*) OVER (PARTITION BY run_id) * 0.8) THEN 'train' ELSE 'test' END AS split
FROM bins
"""

USABLE_SEGMENTS_SQL = f"""
WITH s AS ({CHRONOLOGICAL_SPLIT_SQL})
SELECT run_id, bin_index, bytes, split FROM (
  SELECT *, count(*) OVER (PARTITION BY run_id, split) AS n FROM s
) WHERE n > 30
"""

SCALER_FIT_SQL = f"""
WITH u AS ({USABLE_SEGMENTS_SQL})
SELECT CAST(min(bytes) AS DOUBLE) AS data_min, CAST(max(bytes) AS DOUBLE) AS data_max
FROM u WHERE split = 'train'
"""

SCALED_BINS_SQL = f"""
WITH u AS ({USABLE_SEGMENTS_SQL}), sc AS ({SCALER_FIT_SQL})
SELECT run_id, bin_index, split, bytes,
       (bytes - data_min) / CASE WHEN data_max = data_min THEN 1.0 ELSE data_max - data_min END AS scaled
FROM u, sc
"""

SLIDING_WINDOWS_SQL = f"""
WITH s AS ({SCALED_BINS_SQL}),
w AS (
  SELECT run_id, split, bin_index, scaled AS y,
         list(scaled) OVER (PARTITION BY run_id, split ORDER BY bin_index
                            ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) AS x
  FROM s
)
SELECT run_id, split, bin_index, x, y FROM w WHERE len(x) = 30
"""

WINDOW_COUNTS_SQL = f"""
WITH w AS ({SLIDING_WINDOWS_SQL})
SELECT run_id, split, count(*) AS samples FROM w GROUP BY run_id, split
"""

TRAFFIC_OVERVIEW_SQL = r"""
WITH parsed AS (
  SELECT run_id,
         CASE WHEN regexp_full_match(trim(virtual_timestamp), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
              THEN TRY_CAST(trim(virtual_timestamp) AS DOUBLE) END AS t,
         length
  FROM packet_log
),
sums AS (
  SELECT run_id, floor(t / 1.0) * 1.0 AS bin_start, CAST(coalesce(sum(length), 0) AS BIGINT) AS bytes
  FROM parsed WHERE isfinite(t) GROUP BY ALL
)
SELECT run_id, bin_start, bytes FROM (
  SELECT *, max(bin_start) OVER (PARTITION BY run_id) AS last_bin FROM sums
) WHERE bin_start < last_bin
"""

# Live bins with the whole table in one batch.
STREAM_BINS_SQL = r"""
WITH p AS (
  SELECT run_id,
         CASE WHEN regexp_full_match(trim(virtual_timestamp), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
               AND isfinite(TRY_CAST(trim(virtual_timestamp) AS DOUBLE))
              THEN TRY_CAST(trim(virtual_timestamp) AS DOUBLE) END AS t,
         length
  FROM packet_log
),
sums AS (
  SELECT run_id, floor(t / 5.0) * 5.0 AS bin_start, CAST(coalesce(sum(length), 0) AS BIGINT) AS bytes
  FROM p WHERE t IS NOT NULL GROUP BY ALL
)
SELECT * FROM (
  SELECT run_id, bin_start, bytes, lead(bin_start) OVER (PARTITION BY run_id ORDER BY bin_start) AS target_bin FROM sums
) WHERE target_bin IS NOT NULL
"""
