"""Places and digests of rows within ordered groups, for groups of any size."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowcast.llm.workspace import Workspace


def numbered(rows: DataFrame, group: str, order: list[str], space: Workspace, name: str) -> DataFrame:
    """``rows`` with ``place``, which counts from 0 within each group in the given order, nulls first.

    Rows are dealt out by ranges of group and order together, so one very long group spreads
    over many tasks. Only the number of its rows in each task is added up. Rows that are equal in
    ``order`` get neighbouring places. ``rows`` must not have columns ``at`` and ``task``.
    """
    dealt = rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    dealt = space.keep(dealt.withColumn("at", F.monotonically_increasing_id()), name)
    dealt = dealt.withColumn("task", F.shiftright("at", 33))
    pieces = dealt.groupBy(group, "task").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy(group).orderBy("task")) - F.col("n")
    pieces = pieces.select(group, "task", (F.col("first") - before).alias("zero"))
    return dealt.join(pieces, [group, "task"]).withColumn("place", F.col("at") - F.col("zero")).drop("at", "task", "zero")


def joined_digests(parts: DataFrame, group: str, order: str, separator: str) -> DataFrame:
    """``(group, sha256)``: the digest of each group's texts in order, joined by a separator.

    ``parts`` has the columns ``group``, ``order`` and ``text``. A digest needs its text in order, so
    each group passes through one task, but as a stream of which no more than a batch is held.
    """
    parts = parts.select(group, order, "text")
    parts = parts.repartition(group).sortWithinPartitions(group, order).select(group, "text")

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state, schema = None, None, None
        for batch in batches:
            schema, keys, found = batch.schema.field(0), [], []
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if state is None or key != current:
                    if state is not None:
                        keys.append(current)
                        found.append(state.hexdigest())
                    current, state = key, hashlib.sha256(text.encode())
                else:
                    state.update((separator + text).encode())
            yield pa.record_batch([pa.array(keys, schema.type), pa.array(found, pa.string())], names=[group, "sha256"])
        if state is not None:
            yield pa.record_batch([pa.array([current], schema.type), pa.array([state.hexdigest()])], names=[group, "sha256"])

    kind = parts.schema[group].dataType.simpleString()
    return parts.mapInArrow(digests, f"{group} {kind}, sha256 string")
