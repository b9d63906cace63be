"""Web archive records that say "not modified", completed from the last full response before them.

A crawler that gets a 304 stores a revisit record without a body. Its content is that of the
latest earlier full response of the same canonical URL, if the validators agree.

Finding that response is an as-of join. Records are put into ranges of URL and time, so a URL
with very many records spreads over many ranges. Each range fills forward what it holds, and
takes over the last response of earlier ranges where it starts in the middle of a URL. Only
keys take part; headers and bodies are joined at the end, by the key of the response.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowcast.llm.workspace import Workspace

#: Headers that a 304 may bring up to date.
PERMITTED = ("cache-control", "content-location", "date", "etag", "expires", "vary")

#: Query parameters that name a campaign, not a page.
TRACKING = r"(?:utm_[a-z]+|gclid|fbclid|mc_[a-z]+|sessionid|sid)=[^&#]*"


def canonical_url(url: Column) -> Column:
    """One form for URLs of one page: no scheme, ``www``, default port, fragment, tracking parameter or last slash."""
    url = F.regexp_replace(F.trim(url), r"#.*$", "")
    host = F.lower(F.regexp_extract(url, r"^(?:[A-Za-z][A-Za-z0-9+.\-]*://)?([^/?]*)", 1))
    rest = F.regexp_replace(url, r"^(?:[A-Za-z][A-Za-z0-9+.\-]*://)?[^/?]*", "")
    rest = F.regexp_replace(F.regexp_replace(rest, rf"(?<=[?&]){TRACKING}(?:&|$)", ""), r"[?&]$", "")
    return F.concat(F.regexp_replace(F.regexp_replace(host, r"^www\.", ""), r":(?:80|443)$", ""), F.regexp_replace(rest, r"/$", ""))


def _header(name: str, headers: str = "headers") -> Column:
    return F.get(F.map_values(F.map_filter(headers, lambda key, _: F.lower(key) == name)), F.lit(0))


def _lowered(headers: Column) -> Column:
    """The map with names in lower case; of names that differ only in case, the first stays."""
    names = F.array_distinct(F.transform(F.map_keys(headers), F.lower))
    return F.map_from_arrays(names, F.transform(names, lambda n: F.get(F.map_values(F.map_filter(headers, lambda k, _: F.lower(k) == n)), F.lit(0))))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Every record with its content: its own, or for a revisit that of the response it refers to.

    ``records`` has ``record_id``, ``url``, ``captured_at`` (a timestamp), ``kind`` (``response``
    or ``revisit``), ``status``, ``headers`` (a map) and ``body``. The result has ``record_id``, ``url``,
    ``captured_at``, ``kind``, ``source_id``, ``outcome``, ``headers`` and ``body``. ``outcome`` is

    - ``full`` for responses with status 200, whose source is the record itself;
    - ``resolved`` for revisits whose ETag, or without one whose Last-Modified, equals that of
      the response. They get its body and its headers, brought up to date by those headers of
      the revisit that a 304 may change;
    - ``changed`` if the validators differ or one side has none, ``missing`` if there is no
      earlier response, and ``other`` for all remaining records. These have no source or body.

    Weak ETags equal strong ones. Of responses at one time, the one with the greatest id counts,
    and a revisit may refer to a response at its own time. Records without a URL or time find
    nothing. Repeated records each get their row. Other columns are not read.
    """
    space = Workspace(records.sparkSession, "revisits")
    records = records.select("record_id", "url", "captured_at", "kind", "status", "headers", "body")
    full = F.coalesce((F.col("kind") == "response") & (F.col("status") == 200), F.lit(False))
    keys = records.select("record_id", canonical_url(F.col("url")).alias("page"), "captured_at", full.alias("full"), (F.col("kind") == "revisit").alias("revisit"))
    keys = keys.where("(full or revisit) and page is not null and captured_at is not null")
    order = [F.col("captured_at"), F.col("full").desc(), F.col("record_id")]
    ranged = keys.repartitionByRange("page", *order).withColumn("range", F.spark_partition_id())
    ranged = space.keep(ranged.withColumn("source_id", F.when(F.col("full"), F.col("record_id"))), "ranges")

    within = Window.partitionBy("range", "page").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    filled = ranged.withColumn("source_id", F.last("source_id", ignorenulls=True).over(within))
    lasts = ranged.where("full").groupBy("page", "range").agg(F.max(F.struct("captured_at", "record_id")).alias("last"))
    spans = ranged.select("page", "range").distinct().join(lasts, ["page", "range"], "left")
    earlier = Window.partitionBy("page").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    carried = spans.select("page", "range", F.last("last.record_id", ignorenulls=True).over(earlier).alias("carried")).where("carried is not null")
    found = filled.where("revisit").join(carried, ["page", "range"], "left")
    found = found.select("record_id", F.coalesce("source_id", "carried").alias("source_id")).dropDuplicates(["record_id"])

    sources = records.where(full).dropDuplicates(["record_id"])
    sources = sources.select(F.col("record_id").alias("source_id"), F.col("headers").alias("old"), F.col("body").alias("old_body"))
    # Only revisits take part in the joins; all other records, and their bodies, stay where they are.
    revisit = F.coalesce(F.col("kind") == "revisit", F.lit(False))
    joined = records.where(revisit).join(found, "record_id", "left").join(sources, "source_id", "left")
    kinds = dict(sources.dtypes)
    others = records.where(~revisit).withColumns({c: F.lit(None).cast(kinds[c]) for c in ("source_id", "old", "old_body")})
    joined = joined.unionByName(others)
    tag = lambda headers: F.regexp_replace(_header("etag", headers), r"^W/", "")
    same = F.when(tag("headers").isNotNull() & tag("old").isNotNull(), tag("headers") == tag("old")).otherwise(
        _header("last-modified") == _header("last-modified", "old")
    )
    outcome = (
        F.when(full, "full")
        .when(~revisit, "other")
        .when(F.col("source_id").isNull(), "missing")
        .when(F.coalesce(same, F.lit(False)), "resolved")
        .otherwise("changed")
    )
    joined = joined.withColumn("outcome", outcome)
    resolved, new = F.col("outcome") == "resolved", _lowered(F.col("headers"))
    new = F.map_filter(new, lambda k, _: k.isin(*PERMITTED))
    kept = F.map_filter(_lowered(F.col("old")), lambda k, _: ~F.array_contains(F.map_keys(new), k))
    return joined.select(
        "record_id",
        "url",
        "captured_at",
        "kind",
        F.when(full, F.col("record_id")).when(resolved, F.col("source_id")).alias("source_id"),
        "outcome",
        F.when(resolved, F.map_concat(kept, new)).otherwise(_lowered(F.col("headers"))).alias("headers"),
        F.when(full, F.col("body")).when(resolved, F.col("old_body")).alias("body"),
    )
