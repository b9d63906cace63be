"""Typing and cleaning capture rows before they are binned."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowcast.functions import parse_decimal
from flowcast.operators.joins import stored_side
from flowcast.schemas import PACKETS


def ingest_captures(packet_log: DataFrame, time_col: str = "virtual_timestamp") -> tuple[DataFrame, DataFrame]:
    """Split raw capture rows into typed rows and a quarantine.

    Typed rows carry the ten packet columns with the time as a double; zero and
    negative times are kept. The quarantine holds every row whose time text is
    null or not a plain finite decimal, unchanged.
    """
    parsed = packet_log.withColumn("_t", parse_decimal(time_col))
    good = parsed.filter(F.col("_t").isNotNull()).withColumn(time_col, F.col("_t")).drop("_t")
    good = good.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in PACKETS.fields])
    bad = parsed.filter(F.col("_t").isNull()).drop("_t")
    return good, bad


def clean_timestamps(
    packets: DataFrame,
    time_col: str = "virtual_timestamp",
    keys: list[str] | None = None,
    positive_only: bool = True,
) -> DataFrame:
    """Rows with a readable, finite time (and ``> 0`` when ``positive_only``), as ``keys, t, length``."""
    keys = keys or ["run_id"]
    tcol = F.col(time_col)
    if dict(packets.dtypes)[time_col] == "string":
        t = parse_decimal(tcol)
    else:
        t = F.when(~F.isnan(tcol) & (F.abs(tcol) < F.lit(float("inf"))), tcol.cast("double"))
    out = packets.select(*keys, t.alias("t"), F.col("length").cast("long").alias("length"))
    cond = F.col("t").isNotNull()
    if positive_only:
        cond = cond & (F.col("t") > 0)
    return out.filter(cond)


def time_extents(rows: DataFrame, keys: list[str], time_col: str = "t") -> DataFrame:
    """Per key, the smallest and largest time. Partial aggregation keeps the shuffle to one row per key per task."""
    return rows.groupBy(*keys).agg(F.min(time_col).alias("t_first"), F.max(time_col).alias("t_last"))


def trim_last_timestamp(cleaned: DataFrame, keys: list[str] | None = None, time_col: str = "t") -> DataFrame:
    """Drop every row at its key's largest time, repeats included."""
    keys = keys or ["run_id"]
    extents = stored_side(time_extents(cleaned, keys, time_col).select(*keys, "t_last"))
    return cleaned.join(extents, keys).filter(F.col(time_col) < F.col("t_last")).drop("t_last")


def capture_validation_report(packet_log: DataFrame, time_col: str = "virtual_timestamp") -> DataFrame:
    """Per run, how training cleaning treats its rows: bad time, non-positive, at the last time, kept.

    Each run's largest positive time comes from a partial aggregation (one row
    per run per task in the shuffle) and is joined back, broadcast when
    small; every count is then one more partial aggregation. The
    raw rows are read twice but never shuffled, so a hot run costs no more
    than any other.
    """
    t = parse_decimal(time_col)
    rows = packet_log.select("run_id", t.alias("t"), F.col("length").isNull().alias("null_length"))
    positive = F.col("t") > 0
    last = stored_side(rows.filter(positive).groupBy("run_id").agg(F.max("t").alias("t_last")))
    at_last = F.coalesce(F.col("t") == F.col("t_last"), F.lit(False))
    per_run = rows.join(last, "run_id", "left").groupBy("run_id").agg(
        F.count("*").alias("total_rows"),
        F.count_if(F.col("t").isNull()).alias("bad_time_rows"),
        F.count_if(F.col("t") <= 0).alias("non_positive_rows"),
        F.count_if(at_last).alias("last_time_rows"),
        F.count_if(positive & ~at_last & F.col("null_length")).alias("null_length_rows"),
    )
    return per_run.select(
        "run_id",
        F.col("total_rows").cast("long"),
        F.col("bad_time_rows").cast("long"),
        F.col("non_positive_rows").cast("long"),
        F.col("last_time_rows").cast("long"),
        (F.col("total_rows") - F.col("bad_time_rows") - F.col("non_positive_rows") - F.col("last_time_rows"))
        .cast("long")
        .alias("kept_rows"),
        F.col("null_length_rows").cast("long"),
    )
