"""Exact duplicates by digest groups that are combined in stages, so that no group has to fit into one task.

Copies are first combined within each task, then within salted parts of a digest's group, and
the winners of the parts are combined last. The text itself is part of every grouping key, so
rows are only put together when their whole content is equal, never because of their digest.

Only digests that hold at least one row in ``HOT_SHARE`` are salted, so that there are never more
than ``HOT_SHARE`` of them. The groups of all others are whole after the second stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowcast.llm.workspace import Workspace
from flowcast.sources.tables import read_table

#: Digests with at least this share of all rows (one in so many) are dealt over ``SALTS`` tasks.
HOT_SHARE = 10_000
SALTS = 64

_SPACES = r"[\x20\x09-\x0D]+"


def normalised(text: Column) -> Column:
    """The text with one space for each run of white space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), _SPACES, " ")


def _winners(texts: DataFrame, *keys: str) -> DataFrame:
    """The least id and the number of rows of each group of equal keys."""
    return texts.groupBy(*keys).agg(F.min("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, keep_id, group_size, kept, text_sha256)`` for each row of ``docs``.

    Texts are equal if they are identical once each run of white space is one space. Of equal
    texts the row with the least id stays; of rows that repeat this id, one stays.
    ``text_sha256`` is the digest of the normalised text.

    Null texts count as empty, and all empty texts are one group. Null ids come after all others.
    An empty table gives an empty result, and other columns are not read. Should two different
    texts ever share a SHA-256 digest, the job fails instead of joining them.
    """
    space = Workspace(docs.sparkSession, "exact-duplicates")
    text = normalised(F.col(text_col))
    rows = docs.select(F.col(id_col).alias("doc_id"), F.sha2(text, 256).alias("digest"))
    rows = space.keep(rows.groupBy("digest", "doc_id").agg(F.count("*").alias("copies")), "digests")

    total = rows.agg(F.sum("copies")).first()[0] or 0
    hot = rows.groupBy("digest").agg(F.sum("copies").alias("n")).where((F.col("n") > 1) & (F.col("n") * HOT_SHARE >= total))
    hot = space.keep(hot.select("digest", F.lit(True).alias("hot")), "hot")
    texts = docs.select(F.col(id_col).alias("keep_id"), text.alias("text"), F.lit(1).cast("bigint").alias("group_size"))
    texts = texts.withColumn("digest", F.sha2("text", 256)).join(F.broadcast(hot), "digest", "left")
    salt = F.when(F.col("hot"), 1 + F.pmod(F.spark_partition_id(), F.lit(SALTS))).otherwise(0)
    parts = _winners(texts.withColumn("salt", salt), "salt", "digest", "text")
    parts = space.keep(parts.withColumn("text", F.when(F.col("salt") > 0, F.col("text"))), "parts")
    whole = parts.where("salt = 0").select("digest", "keep_id", "group_size")
    groups = whole.unionByName(_winners(parts.where("salt > 0"), "digest", "text").select(*whole.columns))
    same = groups.groupBy("digest").agg(F.count("*").alias("texts"), F.min("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
    clash = F.raise_error(F.concat(F.lit("different texts share the digest "), F.col("digest")))
    same = same.select("digest", "keep_id", F.when(F.col("texts") == 1, F.col("group_size")).otherwise(clash.cast("bigint")).alias("group_size"))

    found = rows.join(same.hint("merge"), "digest").withColumn("copy", F.explode(F.expr("sequence(1L, copies)")))
    return found.select(
        "doc_id",
        "keep_id",
        "group_size",
        (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("copy") == 1)).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Which documents repeat an earlier one word for word, and which one stays."""
    return exact_duplicates(read_table(spark, root, "documents"))


DUPLICATE_DOCUMENTS_SQL = r"""
WITH texts AS (
  SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text FROM documents
)
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = min(doc_id) OVER same AS kept, sha256(text) AS text_sha256
FROM texts WINDOW same AS (PARTITION BY text)
"""
