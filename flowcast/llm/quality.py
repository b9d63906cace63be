"""Quality rules: counts within each text, and lines that a host repeats over its documents.

All of it is column expressions and aggregations. Counting lines needs one shuffle of each
text's line hashes, to find copies, and one of ``(host, line)`` counts, summed up in each task
first. What comes of it, the lines above the limit, is small: a host has at most
``mean lines per document / share`` of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowcast.llm.workspace import Workspace
from flowcast.sources.tables import read_table

BLANKS = " \t\n\x0b\f\r"
BLANK_RUN = r"[\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"


def blank_words(text: Column) -> Column:
    """The runs of characters other than white space, in order; null for a null text."""
    return F.array_remove(F.split(text, BLANK_RUN), "")


def line_hash(line: Column) -> Column:
    """Hash of a line in lower case, without the blanks around it."""
    return F.xxhash64(F.trim(F.lower(line), F.lit(BLANKS)))


def _has_word(line: Column) -> Column:
    return F.ltrim(line, F.lit(BLANKS)) != ""


def frequent_lines(docs: DataFrame, space: Workspace, max_share: float, min_documents: int) -> DataFrame:
    """``(host, lines)``: hashes of the lines that stand in too many of a host's documents.

    ``docs`` has ``host`` and ``text``. Rows of a host with the same text are one document, so
    that copies, however many, don't turn its lines into boilerplate.
    """
    lines = F.array_distinct(F.transform(F.filter(F.split("text", "\n"), _has_word), line_hash))
    texts = docs.select("host", F.xxhash64("text").alias("copy"), lines.alias("lines")).groupBy("host", "copy").agg(F.first("lines").alias("lines"))
    # A null stands for the document itself, so that one pass counts lines and documents.
    counts = texts.select("host", F.explode(F.concat(F.array(F.lit(None).cast("bigint")), "lines")).alias("line")).groupBy("host", "line").agg(F.count("*").alias("n"))
    counts = space.keep(counts.where((F.col("n") >= min_documents) | F.col("line").isNull()), "line-counts")
    sizes = counts.where("line is null").select("host", F.col("n").alias("documents"))
    often = counts.where("line is not null").join(sizes, "host").where(F.col("n") > max_share * F.col("documents"))
    return often.groupBy("host").agg(F.collect_list("line").alias("lines"))


def _repeated_words(docs: DataFrame, words: str) -> DataFrame:
    """Adds ``n_repeat_words``: words inside three-word windows that stand twice or more in the text.

    Each window's hash and position are packed into one number, so that sorting brings
    equal windows together and still tells where they are. In a very long text, positions leave
    few bits for the hash, so windows that look equal are compared by their whole hashes.
    """
    limit = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.length(F.bin(F.size(words))))
    packed = F.transform(
        words,
        lambda word, i: F.xxhash64(word, F.get(words, i + 1), F.get(words, i + 2)).bitwiseAND(-F.col("limit")).bitwiseOR(i),
    )
    docs = docs.withColumn("limit", limit).withColumn("windows", packed)
    docs = docs.withColumn("windows", F.sort_array(F.slice("windows", 1, F.greatest(F.size(words) - 2, F.lit(0)))))
    place = lambda x: x.bitwiseAND(F.col("limit") - 1)
    whole = lambda x: F.xxhash64(*(F.get(words, (place(x) + k).cast("int")) for k in range(3)))
    equal = lambda a, b: F.when(a.bitwiseXOR(b).between(0, F.col("limit") - 1) & (whole(a) == whole(b)), F.array(a, b))
    pairs = F.array_compact(F.zip_with("windows", F.slice("windows", 2, F.size(words)), equal))
    docs = docs.withColumn("twice", F.array_distinct(F.flatten(pairs)))
    covered = F.array_distinct(F.flatten(F.transform("twice", lambda x: F.array(place(x), place(x) + 1, place(x) + 2))))
    return docs.withColumn("n_repeat_words", F.size(covered).cast("bigint")).drop("limit", "windows", "twice")


def quality_rules(
    docs: DataFrame,
    host_col: str = "source",
    max_share: float = 0.02,
    min_documents: int = 10,
    min_left: float = 0.3,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """The verdict on every row of ``docs``, the counts behind it, the text without frequent lines, and the ``row`` itself.

    ``base_failed`` marks texts with fewer than 50 words, or with more than half of the words
    in repeated three-word windows. Lines that stand in more than ``max_share`` of a host's
    different documents, and in ``min_documents`` at least, are removed from ``clean_text``. A document
    that keeps less than ``min_left`` of its words is depleted. ``kept`` is false for both.

    A null or empty text has no words and fails. Null hosts are one host. A repeated row is
    judged like any other and gets its own row. Other columns of ``docs`` only pass through in
    ``row``; an empty table gives an empty result.
    """
    space = Workspace(docs.sparkSession, "quality-rules")
    host = F.coalesce(F.col(host_col).cast("string"), F.lit("\0"))
    row = F.struct(*(F.col(c) for c in docs.columns)).alias("row")
    docs = docs.select(row, F.col(id_col).alias("doc_id"), host.alias("host"), F.coalesce(text_col, F.lit("")).alias("text"))
    often = space.keep(frequent_lines(docs, space, max_share, min_documents), "frequent-lines")

    docs = docs.join(often.withColumnRenamed("lines", "often"), "host", "left").withColumn("words", blank_words(F.col("text")))
    docs = _repeated_words(docs, "words").withColumn("full", F.filter(F.split("text", "\n"), _has_word))
    docs = docs.withColumn("removed", F.filter("full", lambda x: F.array_contains("often", line_hash(x))))
    n_words = F.size("words").cast("bigint")
    n_removed = F.coalesce(F.size(blank_words(F.array_join("removed", "\n"))), F.lit(0))
    failed = (n_words < 50) | (100 * F.col("n_repeat_words") > 50 * n_words)
    others = F.filter(F.split("text", "\n"), lambda x: ~F.array_contains("removed", x))
    return docs.select(
        "doc_id",
        n_words.alias("n_words"),
        F.length(F.array_join("words", "")).cast("bigint").alias("word_chars"),
        (F.size(F.split("text", SYMBOL)) - 1).cast("bigint").alias("n_symbols"),
        (F.size("full") - F.size(F.array_distinct("full"))).cast("bigint").alias("n_dup_lines"),
        "n_repeat_words",
        failed.alias("base_failed"),
        (~failed & (n_words - n_removed >= min_left * n_words)).alias("kept"),
        F.when(F.size("removed") > 0, F.array_join(others, "\n")).otherwise(F.col("text")).alias("clean_text"),
        "row",
    )


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """The quality verdict on every document."""
    return quality_rules(read_table(spark, root, "documents")).drop("clean_text", "row")
