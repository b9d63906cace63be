"""Request logs: one CSV file per scenario, sorted by start time.

Layout ``scheduled`` has ``start_time,time_of_day,name``; layout ``due``
prepends ``simulation_time``, which equals ``start_time``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LAYOUTS = {
    "scheduled": ["start_time", "time_of_day", "name"],
    "due": ["simulation_time", "start_time", "time_of_day", "name"],
}
SCHEMAS = {
    "scheduled": "start_time double, time_of_day double, name string, scenario_id string",
    "due": "simulation_time double, start_time double, time_of_day double, name string, scenario_id string",
}


def write_request_log(requests: DataFrame, path: str, layout: str = "scheduled") -> None:
    """One ordered file per scenario: every scenario goes to one task, sorted within it."""
    if layout not in LAYOUTS:
        raise ValueError(f"layout must be one of {sorted(LAYOUTS)}")
    rows = requests.withColumn("simulation_time", F.col("start_time"))
    ordered = rows.repartition("scenario_id").sortWithinPartitions("scenario_id", "start_time", "step", "slot")
    ordered.select("scenario_id", *LAYOUTS[layout]).write.partitionBy("scenario_id").option("header", True).csv(path)


def read_request_log(spark: SparkSession, path: str, layout: str = "due") -> DataFrame:
    df = spark.read.schema(SCHEMAS[layout]).option("header", True).option("mode", "FAILFAST").csv(path)
    return df.select("scenario_id", *LAYOUTS[layout])
