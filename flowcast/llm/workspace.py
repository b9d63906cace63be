"""Intermediate tables of one job, written under the shared checkpoint folder and read back.

Writing cuts the lineage: a lost executor costs the tasks it ran, never the stages
before the last written table. While a table is written, Spark is asked to remove the
shuffle files of that query at its end, since nothing reads them again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowcast.session import work_dir

_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

#: Bytes of text for each group that one task holds at once, on average.
GROUP_BYTES = 2**24


def text_groups(docs: DataFrame, text_col: str) -> int:
    """How many groups to deal texts to, so that no group grows with the input."""
    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    return max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-size // GROUP_BYTES))


class Workspace:
    """A fresh folder for one run of a job; it deletes only tables that it has written itself."""

    def __init__(self, spark: SparkSession, purpose: str) -> None:
        self.spark = spark
        self.root = work_dir(spark, purpose)
        self.written: set[str] = set()

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        """``df`` written as a Parquet table and read back."""
        path = f"{self.root}/{name}"
        before = self.spark.conf.get(_CLEANUP, "false")
        self.spark.conf.set(_CLEANUP, "true")
        try:
            df.write.parquet(path)
        finally:
            self.spark.conf.set(_CLEANUP, before)
        self.written.add(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, name: str) -> None:
        """Delete a table of this run that no later step reads."""
        path = f"{self.root}/{name}"
        if path in self.written:
            target = self.spark._jvm.org.apache.hadoop.fs.Path(path)
            target.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(target, True)
            self.written.remove(path)
