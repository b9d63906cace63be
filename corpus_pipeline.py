"""From raw documents to packed training sequences, in five stages.

Each stage works on all that its predecessor kept, as stored in Parquet, and passes on the
columns of ``documents``, except for the last one, which returns where every piece went.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowcast.llm.contamination import passage_matches
from flowcast.llm.near_duplicates import near_duplicates
from flowcast.llm.packing import pack_documents
from flowcast.llm.quality import quality_rules
from flowcast.llm.repeated_lines import remove_repeated_lines
from flowcast.llm.workspace import Workspace
from flowcast.sources.tables import read_table


def _rows(verdicts: DataFrame, keeps: Column, columns: list[str]) -> DataFrame:
    """The documents that a verdict keeps, with ``clean_text`` as their text where there is one.

    They come out of an array of one or none. A plain filter would be moved below the columns
    that it reads, which would then be worked out again for it, word by word.
    """
    new = {"text": F.col("clean_text"), "n_chars": F.length("clean_text").cast("bigint")} if "clean_text" in verdicts.columns else {}
    row = F.struct(*(new.get(c, F.col("row")[c]).alias(c) for c in columns))
    kept = verdicts.select(F.explode_outer(F.when(keeps, F.array(row))).alias("row"))
    return kept.where("row is not null").select("row.*")


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules, without the lines that their host repeats."""
    return _rows(quality_rules(docs), F.col("kept"), docs.columns)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without later copies of line runs; those of which nothing is left go."""
    return _rows(remove_repeated_lines(docs), F.expr("n_lines = 0 or n_removed < n_lines"), docs.columns)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates.

    Rows without an id, or with one that other rows have too, are told apart by id and text together.
    """
    shared = docs.groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1 or doc_id is null").select("doc_id", F.lit(True).alias("shared"))
    shared = Workspace(spark, "shared-ids").keep(shared, "ids").withColumnRenamed("doc_id", "id")
    rows = docs.select(F.struct(*(F.col(c) for c in docs.columns)).alias("row"), F.col("doc_id").alias("own"), "text")
    rows = rows.join(shared, F.col("own").eqNullSafe(F.col("id")), "left")
    # Behind all usual ids, so that of two copies the one with an id of its own stays.
    apart = F.shiftrightunsigned(F.xxhash64("own", "text"), 2) + F.lit(1 << 62)
    rows = rows.select("row", "text", "shared", F.when(F.col("shared"), apart).otherwise(F.col("own")).alias("key"))
    copies = near_duplicates(rows, id_col="key").where("not kept").select(F.col("doc_id").alias("key"))
    rows = rows.drop("text")
    single = rows.where("shared is null").join(copies, "key", "left_anti").select("row.*")
    return single.unionByName(rows.where("shared").join(copies, "key", "left_anti").dropDuplicates(["key"]).select("row.*"))


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any passage of the benchmark."""
    found = passage_matches(docs, read_table(spark, sf_dir, "benchmark"))
    return _rows(found, F.size("matches") == 0, docs.columns)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of each document's pieces in sequences of 1024 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality rules", quality),
    ("line dedup", line_dedup),
    ("near dedup", near_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``, each stored before the next one starts."""
    space, docs = Workspace(spark, "corpus-pipeline"), read_table(spark, sf_dir, "documents")
    for k, (_, stage) in enumerate(STAGES):
        docs = space.keep(stage(spark, docs, sf_dir), f"stage-{k}")
        if k:
            space.drop(f"stage-{k - 1}")
    return docs
