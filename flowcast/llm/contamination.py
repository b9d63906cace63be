"""Benchmark passages in training documents, found through a positional index of rare words.

1. Benchmark items are cut into windows of consecutive words, and each window is known by
   the two of its words that are rarest in the training documents.
2. The index stores where those words stand, as postings of document and position.
3. Subtracting a word's place in the window from its positions turns postings into starts.
   Starts on which both words agree are candidates, and the text itself confirms them.

Words are unnested by ``explode_outer``: the inner form would first split every text once
more to leave out those without words, which the joins do anyway.

Only the benchmark's windows are joined by word, and Spark broadcasts them if their stored size
allows. Where it can't, it splits the postings of words that are common. All later steps are
keyed by document and position, which spreads common passages over all tasks.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowcast.llm.workspace import Workspace
from flowcast.sources.tables import read_table

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def letter_words(text: Column) -> Column:
    """Runs of ASCII letters in lower case, digits and non-ASCII characters, in order; null for a null text."""
    lowered = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(lowered, SEPARATORS), "")


def _windows(items: DataFrame, size: int) -> DataFrame:
    """``(phrase, items)``: each different window of the benchmark, and the items that have it."""
    items = items.where(F.size("words") > 0)
    at = F.explode(F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("words") - (size - 1))))
    phrases = items.select("item", "words", at.alias("at")).select("item", F.slice("words", F.col("at"), size).alias("phrase"))
    return phrases.groupBy("phrase").agg(F.collect_set("item").alias("items"))


def _anchored(phrases: DataFrame, docs: DataFrame) -> DataFrame:
    """Phrases with their two rarest words and where these stand; phrases with a word that no document has are gone."""
    terms = phrases.select("phrase", "items", F.posexplode("phrase").alias("place", "word"))
    tokens = docs.select(F.explode_outer("words").alias("word")).join(terms.select("word").distinct(), "word", "left_semi")
    terms = terms.join(tokens.groupBy("word").agg(F.count("*").alias("n")), "word")
    rare = F.array_sort(F.collect_list(F.struct("n", "place", "word")))
    phrases = terms.groupBy("phrase").agg(F.first("items").alias("items"), rare.alias("rare")).where(F.size("rare") == F.size("phrase"))
    other = F.get("rare", F.when(F.size("rare") > 1, 1).otherwise(0))
    rare = F.get("rare", F.lit(0))
    return phrases.select(
        "phrase", "items", rare["word"].alias("word"), rare["place"].alias("place"), other["word"].alias("word2"), other["place"].alias("place2")
    )


def passage_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    size: int = 10,
    slack: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """``(doc_id, n_words, matches, row)`` for every ``row`` of ``docs``.

    ``matches`` has a ``(start, length, exact, items)`` for each place where a window of
    ``size`` consecutive words of a benchmark item stands; an item of fewer words is one
    window. ``start`` counts words from 0 and ``items`` are item ids as text.

    With ``slack`` above 0, places where all words of a window stand near each other also
    match, with ``exact`` false: in any order, among the window's length and ``slack`` more
    words on either side of it.

    Null and empty texts have no words and no matches, and null item ids are left out of
    ``items``. Repeated rows each get their row. Other columns only pass through in ``row``. An empty
    benchmark matches nothing; an empty table gives an empty result.
    """
    space = Workspace(docs.sparkSession, "passage-matches")
    key = F.xxhash64(id_col, text_col).alias("row")
    worded = docs.select(key, letter_words(F.col(text_col)).alias("words"))
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), letter_words(F.col(item_text_col)).alias("words"))
    phrases = space.keep(_windows(items, size), "windows")
    phrases = space.keep(_anchored(phrases, worded), "phrases")
    rare = space.keep(phrases.select(F.explode(F.array("word", "word2")).alias("word")).distinct(), "rare-words")

    tokens = worded.select("row", F.posexplode_outer("words").alias("position", "word"))
    index = space.keep(tokens.join(rare, "word", "left_semi"), "index")
    starts = index.join(phrases, "word").select("row", (F.col("position") - F.col("place")).alias("start"), "phrase", "items", "word2", "place2")
    starts = starts.where(F.col("start") >= -slack).withColumn("shift", F.explode(F.sequence(F.lit(-2 * slack), F.lit(2 * slack))))
    starts = starts.withColumn("position", F.col("start") + F.col("place2") + F.col("shift"))
    both = starts.join(index.withColumnRenamed("word", "word2"), ["row", "word2", "position"], "left_semi")
    found = space.keep(both.groupBy("row").agg(F.collect_set(F.struct("start", "phrase", "items")).alias("found")), "found")

    docs = docs.select(F.struct(*(F.col(c) for c in docs.columns)).alias("given"), key).join(found, "row", "left")
    text = F.col("given")[text_col]
    docs = docs.withColumn("words", letter_words(text))
    length = lambda x: F.size(x["phrase"])
    stands = lambda x: (x["start"] >= 0) & (F.slice("words", F.greatest(x["start"], F.lit(0)) + 1, length(x)) == x["phrase"])
    stretch = lambda x: F.slice("words", F.greatest(x["start"] - slack, F.lit(0)) + 1, length(x) + 2 * slack)
    near = (lambda x: F.size(F.array_except(x["phrase"], stretch(x))) == 0) if slack else (lambda x: F.lit(False))
    matches = F.transform(
        F.filter("found", lambda x: stands(x) | near(x)),
        lambda x: F.struct(x["start"].alias("start"), length(x).alias("length"), stands(x).alias("exact"), x["items"].alias("items")),
    )
    empty = F.array().cast("array<struct<start:int,length:int,exact:boolean,items:array<string>>>")
    n_words = F.when(F.col("words").isNull(), 0).otherwise(F.size("words"))
    return docs.select(
        F.col("given")[id_col].alias("doc_id"),
        n_words.cast("bigint").alias("n_words"),
        F.coalesce(matches, empty).alias("matches"),
        F.col("given").alias("row"),
    )


def covered_words(matches: Column) -> Column:
    """Number of words that lie in some match."""
    step = lambda seen, x: F.struct(
        (seen["n"] + F.greatest(F.lit(0), x["start"] + x["length"] - F.greatest(seen["end"], x["start"]))).alias("n"),
        F.greatest(seen["end"], x["start"] + x["length"]).alias("end"),
    )
    return F.aggregate(F.sort_array(matches), F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")), step, lambda seen: seen["n"]).cast("bigint")


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document stands in benchmark items, and in which ones."""
    found = passage_matches(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    items = F.array_sort(F.array_distinct(F.flatten(F.transform("matches", lambda x: x["items"]))))
    found = found.select("doc_id", "n_words", covered_words(F.col("matches")).alias("n_hit"), items.alias("items"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
