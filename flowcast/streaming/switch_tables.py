"""Switch address tables and flow rules kept up to date from a packet-in stream.

Address table: a streaming aggregation keeps ``max_by(in_port, seq)`` per
``(dpid, mac)`` in the state store, so arrival order does not matter; each
micro-batch appends the keys it changed to an update log, written under the
batch id so a replayed batch overwrites itself instead of repeating.

Flow rules: a rule depends on the last message of its match and on the ports learned before
it. Each micro-batch appends just these, so it never reads older messages; the rules are looked
up when they are read. Messages out of order are handled exactly, as ``seq`` decides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowcast.operators import switches

LEARNED_SCHEMA = "dpid long, mac string, seq long, port long"
LAST_SCHEMA = "dpid long, in_port long, dst string, src string, seq long"


def _batch_path(folder: str, batch_id: int) -> str:
    return f"{folder}/batch_id={int(batch_id)}"


def address_updates(events: DataFrame) -> DataFrame:
    """The streaming aggregation behind the address table: latest port and its seq per ``(dpid, mac)``."""
    return events.groupBy("dpid", F.col("src").alias("mac")).agg(
        F.max_by("in_port", "seq").alias("port"), F.max("seq").alias("seq")
    )


def write_address_updates(folder: str):
    """A ``foreachBatch`` writer appending each batch's changed keys under its batch id."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(_batch_path(folder, batch_id))

    return write


def read_address_table(spark: SparkSession, folder: str) -> DataFrame:
    """The current address table from the update log: the latest port per key."""
    log = spark.read.schema("dpid long, mac string, port long, seq long, batch_id long").parquet(folder)
    return log.groupBy("dpid", "mac").agg(F.max_by("port", "seq").alias("port"))


def write_messages(learned_folder: str, last_folder: str):
    """A ``foreachBatch`` writer: appends the ports a batch teaches and its last message of each match."""

    def write(batch: DataFrame, batch_id: int) -> None:
        learned = batch.select("dpid", F.col("src").alias("mac"), "seq", F.col("in_port").alias("port"))
        learned.write.mode("overwrite").parquet(_batch_path(learned_folder, batch_id))
        switches.last_messages(batch).write.mode("overwrite").parquet(_batch_path(last_folder, batch_id))

    return write


def read_flow_rules(spark: SparkSession, learned_folder: str, last_folder: str) -> DataFrame:
    """The current rules, looked up once from all that the stream has written."""
    learned = spark.read.schema(LEARNED_SCHEMA).parquet(learned_folder)
    last = spark.read.schema(LAST_SCHEMA).parquet(last_folder)
    return switches.installed_rules(learned, switches.last_messages(last))
