"""Profile CSV files: header ``UnixTimestamp,NormalizedPacketCount``, one folder per profile.

Times are written truncated toward zero to whole seconds and weights in full
precision. Reading skips the header and binds columns by position; a row that
does not parse fails the read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

HEADER = ("UnixTimestamp", "NormalizedPacketCount")


def write_profiles(profiles: DataFrame, path: str) -> None:
    """Write ``profile_id, t, weight`` rows as one folder of CSV files per profile."""
    rows = profiles.select(
        "profile_id",
        F.col("t").cast("long").alias(HEADER[0]),
        F.col("weight").cast("double").alias(HEADER[1]),
    )
    rows.write.partitionBy("profile_id").option("header", True).csv(path)


def read_profiles(spark: SparkSession, path: str) -> DataFrame:
    """``profile_id, t, weight`` from profile CSV folders; unreadable rows fail loudly."""
    df = (
        spark.read.schema("t double, weight double, profile_id string")
        .option("header", True)
        .option("enforceSchema", True)
        .option("mode", "FAILFAST")
        .csv(path)
    )
    return df.select("profile_id", "t", "weight")
