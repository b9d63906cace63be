"""Runs of lines that repeat an earlier run, found by widening windows over the corpus's line sequences.

Every line starts as a hash. One step pairs the ranks at a line and at the next one, so ranks
for windows of one line become ranks for two, three and so on. No length is left out, as a
short run counts too if it has many words. Windows that stand only once are dropped at each
step, as they can't begin a longer repeat. Equal ranks mark an interval of the suffix order
whose members share that many lines. A repeated run of at least ``min_lines`` is the union of
its windows of that length, so widening stops there.

Ranks are hashes rather than places in a sorted order: all that the intervals need is that
equal windows have equal ranks, and no step has to number the whole corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowcast.llm.quality import BLANKS, blank_words
from flowcast.llm.workspace import Workspace
from flowcast.sources.tables import read_table


def _repeated(windows: DataFrame) -> DataFrame:
    """The windows whose rank stands more than once."""
    ranks = windows.groupBy("rank").agg(F.count("*").alias("n")).where("n > 1").select("rank")
    return windows.join(ranks, "rank", "left_semi")


def _widened(windows: DataFrame) -> DataFrame:
    """Windows that reach one line further, made of two that begin on neighbouring lines."""
    later = windows.select("row", (F.col("line") - 1).alias("line"), F.col("rank").alias("next"), F.col("words").alias("rest"))
    words = (F.col("own") + F.col("rest")).alias("words")
    return windows.join(later, ["row", "line"]).select("id", "row", "line", F.xxhash64("rank", "next").alias("rank"), "own", words)


def _copied(windows: DataFrame, length: int) -> DataFrame:
    """``(row, line)`` of all lines in windows of ``length`` lines that stand earlier, without overlap."""
    place = F.struct("id", "row", "line")
    first = windows.groupBy("rank").agg(F.min(place).alias("first"))
    apart = (F.col("first.row") != F.col("row")) | (F.col("first.line") + length <= F.col("line"))
    copies = windows.join(first, "rank").where((F.col("first") < place) & apart)
    return copies.select("row", F.explode(F.sequence("line", F.col("line") + (length - 1))).alias("line"))


def _without(text: Column, gone: Column) -> Column:
    """``text`` without the lines whose numbers are in ``gone``, and without the blank lines that follow them.

    Numbers count lines with words. Lines and numbers are sorted together, so that each number stands
    right before its line, and no line is looked up among all numbers.
    """
    # With a line break in front, the first part never has words.
    parts = F.split(F.concat(F.lit("\n"), text), r"\n(?=[\x20\x09\x0B-\x0D]*[^\x20\x09-\x0D])")
    entry = lambda at, kind, part: F.struct(at.alias("at"), F.lit(kind).alias("kind"), part.alias("part"))
    entries = F.concat(F.transform(gone, lambda at: entry(at, 0, F.lit(""))), F.transform(parts, lambda part, i: entry(i - 1, 1, part)))
    entries = F.sort_array(entries)
    before = F.concat(F.array(entry(F.lit(-2), 1, F.lit(""))), entries)
    kept = F.zip_with(entries, before, lambda own, last: F.when((own["kind"] == 1) & (last["kind"] == 1), own["part"]))
    return F.substr(F.array_join(F.array_compact(kept), "\n"), F.lit(2))


def remove_repeated_lines(docs: DataFrame, min_lines: int = 3, id_col: str = "doc_id", text_col: str = "text", max_words: int = 50) -> DataFrame:
    """``(doc_id, n_lines, n_removed, clean_text, row)`` for every ``row`` of ``docs``.

    A line is removed if it belongs to a run of at least ``min_lines`` lines, or of more than
    ``max_words`` words, that stands earlier in the corpus, in a smaller id or further up in
    the same text without overlap.
    Lines without words don't count and don't interrupt a run; those after a removed line leave with it.
    ``clean_text`` is the text as given where nothing was removed.

    Null and empty texts have no lines. Repeated rows with one id and text are one document,
    and each gets its row. A null id comes before all others. Other columns of ``docs`` are
    not read; an empty table gives an empty result.
    """
    if min_lines < 1:
        raise ValueError("min_lines must be at least 1")
    space = Workspace(docs.sparkSession, "repeated-lines")
    lines = lambda text: F.filter(F.split(text, "\n"), lambda x: F.ltrim(x, F.lit(BLANKS)) != "")
    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(id_col, text_col).alias("row"), lines(F.col(text_col)).alias("lines"))
    hashed = texts.select("id", "row", F.posexplode_outer("lines").alias("line", "text")).where("line is not null")
    words = F.size(blank_words(F.col("text")))
    windows = hashed.select("id", "row", "line", F.xxhash64("text").alias("rank"), words.alias("own"), words.alias("words"))
    windows = space.keep(_repeated(windows).distinct(), "windows-1")
    gone = _copied(windows if min_lines == 1 else windows.where(F.col("words") > max_words), 1)
    for length in range(2, min_lines + 1):
        windows = space.keep(_repeated(_widened(windows)), f"windows-{length}")
        gone = gone.unionByName(_copied(windows if length == min_lines else windows.where(F.col("words") > max_words), length))
    gone = space.keep(gone.groupBy("row").agg(F.collect_set("line").alias("gone")), "removed")

    # The removed lines are small at first, but grow with the corpus; one way to join them serves every size.
    given = docs.select(F.struct(*(F.col(c) for c in docs.columns)).alias("given"), F.xxhash64(id_col, text_col).alias("row"))
    given = given.join(gone.hint("merge"), "row", "left").withColumn("lines", lines(F.col("given")[text_col]))
    rest = _without(F.col("given")[text_col], F.col("gone"))
    return given.select(
        F.col("given")[id_col].alias("doc_id"),
        F.coalesce(F.size("lines"), F.lit(0)).cast("bigint").alias("n_lines"),
        F.coalesce(F.size("gone"), F.lit(0)).cast("bigint").alias("n_removed"),
        F.when(F.col("gone").isNull(), F.col("given")[text_col]).otherwise(rest).alias("clean_text"),
        F.col("given").alias("row"),
    )


def repeated_line_digests(spark: SparkSession, root: str) -> DataFrame:
    """How many lines of each document repeat an earlier run of lines, and a digest of what is left."""
    found = remove_repeated_lines(read_table(spark, root, "documents"))
    return found.select("doc_id", "n_lines", "n_removed", F.sha2("clean_text", 256).alias("kept_sha256"))
