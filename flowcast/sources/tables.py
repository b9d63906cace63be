"""Parquet tables under one folder, read with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowcast import schemas


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet``; a missing path or one without files fails at once."""
    reader = spark.read
    schema = schemas.TABLES.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    table = reader.parquet(table_path(root, name))
    if not table.inputFiles():
        raise FileNotFoundError(f"{table_path(root, name)} has no files")
    return table


def stream_table(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """``<root>/<name>.parquet`` as a file stream with its declared schema.

    A file stream watches a folder or a glob. A table stored as one file is
    watched through a glob that names exactly that file, so files that arrive
    later in a folder-shaped table are picked up by pointing ``root`` at it.
    """
    reader = spark.readStream.schema(schemas.TABLES[name])
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(f"{root.rstrip('/')}/{{{name}.parquet}}")
