"""Small computed join sides, stored so that Spark knows their size."""

from __future__ import annotations

from pyspark.sql import DataFrame

from flowcast.session import work_dir


def stored_side(df: DataFrame) -> DataFrame:
    """``df`` written under the checkpoint folder and read back.

    Spark can't tell how small an aggregate will be, and would shuffle the large side of the
    join. From stored files it knows, and broadcasts them if they are small enough. Each call
    writes to a new folder, so a result never comes from an earlier state of the tables.
    """
    path = work_dir(df.sparkSession, "join-side")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
