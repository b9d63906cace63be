"""Request workloads: a periodic load profile turned into a time-ordered request table.

Resample the profile at the scenario's steps, add bounded noise, turn the
load into per-step weights, apportion the scenario's total into whole
requests, expand to one slot per request and assign each slot a client and a
target. Scenarios are rows, so one plan generates all of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowcast.functions import hashed_uniform, with_scheme
from flowcast.operators.joins import stored_side

# Request mix: 70% local (half HTTP, half FTP), 30% remote (80% HTTP, 20% FTP).
LOCAL_HTTP, LOCAL_FTP, REMOTE_HTTP, REMOTE_FTP = "local_http", "local_ftp", "remote_http", "remote_ftp"
LOCAL_SHARE = 0.7
REMOTE_HTTP_SHARE = 0.8
JITTER_FRACTION = 0.04


def profile_samples(profiles: DataFrame) -> DataFrame:
    """Deduplicated samples with their period ``P = max(t)`` and phase ``t mod P``.

    A sample at ``t = P`` shares phase 0 with ``t = 0``; the ``t = 0`` sample wins.
    """
    rows = profiles.select("profile_id", F.col("t").cast("double"), F.col("weight").cast("double")).dropDuplicates(["profile_id", "t"])
    period = rows.groupBy("profile_id").agg(F.max("t").alias("period"), F.count("*").alias("n_samples"))
    with_p = rows.join(period, "profile_id").filter(F.col("period") > 0)
    with_p = with_p.withColumn("phase", F.pmod(F.col("t"), F.col("period")))
    first = Window.partitionBy("profile_id", "phase").orderBy("t")
    return with_p.withColumn("_r", F.row_number().over(first)).filter(F.col("_r") == 1).drop("_r")


def profile_intervals(samples: DataFrame) -> DataFrame:
    """Consecutive sample pairs by phase, the last wrapping to the first plus ``P``, spread over phase buckets.

    A bucket is the profile's mean sample spacing wide, so each step meets only
    the one or two intervals that overlap its bucket.
    """
    w = Window.partitionBy("profile_id").orderBy("phase")
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    pairs = samples.select(
        "profile_id",
        "period",
        "n_samples",
        F.col("phase").alias("a"),
        F.col("weight").alias("va"),
        F.coalesce(F.lead("phase").over(w), F.first("phase").over(whole) + F.col("period")).alias("c"),
        F.coalesce(F.lead("weight").over(w), F.first("weight").over(whole)).alias("vc"),
    )
    # The wrapping pair also covers phases before the first sample, shifted back by one period.
    wrapped = pairs.filter(F.col("c") >= F.col("period")).select(
        "profile_id",
        "period",
        "n_samples",
        (F.col("a") - F.col("period")).alias("a"),
        "va",
        (F.col("c") - F.col("period")).alias("c"),
        "vc",
    )
    pairs = pairs.unionByName(wrapped.filter(F.col("c") > 0))
    width = F.col("period") / F.col("n_samples")
    first_bucket = F.greatest(F.floor(F.col("a") / width), F.lit(0))
    last_bucket = F.least(F.floor(F.col("c") / width), F.ceil(F.col("period") / width))
    return pairs.select(
        "*",
        width.alias("bucket_width"),
        F.explode(F.sequence(first_bucket.cast("long"), last_bucket.cast("long"))).alias("bucket"),
    )


def scenario_steps(scenarios: DataFrame) -> DataFrame:
    """One row per scenario step ``i = 0 .. floor(duration / time_step) - 1``."""
    n = F.floor(F.try_divide("duration", "time_step"))
    valid = (F.col("time_step") > 0) & (n >= 1)
    return scenarios.filter(valid).select(
        "scenario_id",
        "profile_id",
        "start_time_of_day",
        "time_step",
        F.explode(F.sequence(F.lit(0).cast("long"), (n - 1).cast("long"))).alias("step"),
    )


def resample_periodic(profiles: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Each scenario's profile read as a repeating pattern at its steps: ``scenario_id, step, phase, value``.

    A range lookup done as an equi-join on a phase bucket plus a filter, so a
    profile shared by many scenarios spreads over many keys.
    """
    intervals = profile_intervals(profile_samples(profiles))
    periods = intervals.select("profile_id", "period", "bucket_width").dropDuplicates(["profile_id"])
    steps = scenario_steps(scenarios).join(periods, "profile_id")
    steps = steps.withColumn("phase", F.pmod(F.col("start_time_of_day") + F.col("step") * F.col("time_step"), F.col("period")))
    steps = steps.withColumn("bucket", F.floor(F.col("phase") / F.col("bucket_width")).cast("long"))
    cand = steps.join(
        intervals.select("profile_id", "bucket", "a", "va", "c", "vc"), ["profile_id", "bucket"]
    ).filter((F.col("a") <= F.col("phase")) & (F.col("phase") < F.col("c")))
    u = (F.col("phase") - F.col("a")) / (F.col("c") - F.col("a"))
    return cand.select(
        "scenario_id", "step", "phase", (F.col("va") + (F.col("vc") - F.col("va")) * u).alias("value")
    )


def rejected_scenarios(scenarios: DataFrame, profiles: DataFrame, hosts: DataFrame | None = None) -> DataFrame:
    """Scenarios that yield no requests, with the reason."""
    period = profiles.groupBy("profile_id").agg(F.max("t").alias("period"))
    s = scenarios.join(period, "profile_id", "left")
    reasons = [
        (F.col("total_requests") <= 0, "total_requests <= 0"),
        (F.col("duration") <= 0, "duration <= 0"),
        (F.coalesce(F.floor(F.try_divide("duration", "time_step")), F.lit(0)) < 1, "no steps"),
        (F.col("period").isNull(), "profile missing"),
        (F.col("period") <= 0, "profile period <= 0"),
    ]
    if hosts is not None:
        counts = hosts.groupBy("topology_id").agg(
            F.count("*").alias("n_hosts"), F.count_if("is_server").alias("n_servers")
        )
        s = s.join(counts, "topology_id", "left")
        reasons.append((F.coalesce(F.col("n_hosts"), F.lit(0)) == 0, "topology has no hosts"))
        reasons.append((F.coalesce(F.col("n_servers"), F.lit(0)) == 0, "topology has no servers"))
    reason = F.lit(None).cast("string")
    for cond, text in reversed(reasons):
        reason = F.when(cond, F.lit(text)).otherwise(reason)
    return s.select("scenario_id", "profile_id", "topology_id", reason.alias("reason")).filter(F.col("reason").isNotNull())


def jitter(series: DataFrame, fraction: float = JITTER_FRACTION, seed: int = 0, col: str = "value") -> DataFrame:
    """``max(0, v + U(-a, a))`` with ``a = fraction * (max - min)`` of the scenario's values."""
    w = Window.partitionBy("scenario_id")
    a = F.lit(float(fraction)) * (F.max(col).over(w) - F.min(col).over(w))
    u = hashed_uniform(seed, "jitter", F.col("scenario_id"), F.col("step")) * 2.0 - 1.0
    return series.withColumn("jittered", F.greatest(F.lit(0.0), F.col(col) + u * a))


def to_weights(series: DataFrame, col: str = "value") -> DataFrame:
    """``(v - min) / sum(v - min)`` per scenario; a flat series gets ``1 / n`` everywhere.

    Values are added up in step order, so that equal inputs always give equal weights.
    """
    w = Window.partitionBy("scenario_id")
    shifted = F.col(col) - F.min(col).over(w)
    with_shift = series.withColumn("_d", shifted)
    total = F.sum("_d").over(w.orderBy("step").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    n = F.count("*").over(w)
    return with_shift.withColumn(
        "weight", F.when(total == 0, F.lit(1.0) / n).otherwise(F.col("_d") / total)
    ).drop("_d")


def apportion(weights: DataFrame, totals: DataFrame) -> DataFrame:
    """Whole counts per step summing to the total: round half to even, then ±1 on the heaviest steps.

    Ties in weight go to the larger step first. Scenarios with a total or
    duration ``<= 0`` are left out.
    """
    t = totals.filter((F.col("total_requests") > 0) & (F.col("duration") > 0)).select("scenario_id", "total_requests")
    joined = weights.join(t, "scenario_id")
    w = Window.partitionBy("scenario_id")
    base = F.bround(F.col("total_requests") * F.col("weight"), 0).cast("long")
    with_base = joined.withColumn("_c", base)
    diff = F.col("total_requests") - F.sum("_c").over(w)
    rank = F.row_number().over(Window.partitionBy("scenario_id").orderBy(F.col("weight").desc(), F.col("step").desc()))
    adjusted = with_base.withColumn("_diff", diff).withColumn("_rank", rank)
    fix = F.when(F.col("_rank") <= F.abs(F.col("_diff")), F.signum(F.col("_diff")).cast("long")).otherwise(F.lit(0))
    return adjusted.withColumn("count", (F.col("_c") + fix).cast("long")).drop("_c", "_diff", "_rank", "total_requests")


# Slots expanded from one row by one task; a step's count is cut into chunks of this size.
SLOTS_PER_CHUNK = 1 << 20


def expand_counts(counts: DataFrame, scenarios: DataFrame, chunk: int = SLOTS_PER_CHUNK) -> DataFrame:
    """One slot per counted request: ``start_time = step * time_step``, ``time_of_day`` = the step's phase.

    A step's count is cut into chunks of at most ``chunk`` slots and the chunk
    rows are hashed over the shuffle partitions before they are expanded, so a
    scenario or step holding most of the requests is expanded by many tasks
    rather than by the one that holds its steps.
    """
    s = scenarios.select("scenario_id", "time_step")
    rows = counts.filter(F.col("count") > 0).join(s, "scenario_id")
    size = F.lit(int(chunk)).cast("long")
    last_chunk = F.floor((F.col("count") - 1) / size).cast("long")
    pieces = rows.select(
        "scenario_id",
        "step",
        "count",
        "time_step",
        "phase",
        F.explode(F.sequence(F.lit(0).cast("long"), last_chunk)).alias("_chunk"),
    )
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = pieces.repartition(parts, "scenario_id", "step", "_chunk")
    first = F.col("_chunk") * size + 1
    last = F.least(F.col("count"), (F.col("_chunk") + 1) * size)
    return spread.select(
        "scenario_id",
        "step",
        F.explode(F.sequence(first, last)).alias("slot"),
        (F.col("step") * F.col("time_step")).alias("start_time"),
        F.col("phase").alias("time_of_day"),
    )


def target_catalog(target_lists: DataFrame) -> DataFrame:
    """One row per listed site (``http``) or file (``ftp``) with the URL a request would fetch."""
    sites = target_lists.select("catalog_id", F.posexplode("http_sites").alias("target_index", "site")).select(
        "catalog_id",
        F.lit("http").alias("kind"),
        F.col("target_index").cast("int"),
        "site",
        F.lit(None).cast("string").alias("base_url"),
        F.lit(None).cast("string").alias("file_path"),
        F.lit(None).cast("string").alias("format"),
        with_scheme("site").alias("url"),
    )
    files = target_lists.select("catalog_id", F.posexplode("ftp_files").alias("target_index", "f")).select(
        "catalog_id",
        F.lit("ftp").alias("kind"),
        F.col("target_index").cast("int"),
        F.lit(None).cast("string").alias("site"),
        F.col("f.base_url").alias("base_url"),
        F.col("f.file_path").alias("file_path"),
        F.col("f.format").alias("format"),
        F.concat(F.lit("ftp://"), F.col("f.base_url"), F.col("f.file_path")).alias("url"),
    )
    return sites.unionByName(files)


def _numbered(df: DataFrame, part: list[str], order: list[str], name: str) -> DataFrame:
    return df.withColumn(name, F.row_number().over(Window.partitionBy(*part).orderBy(*order)) - 1)


def _numbered_targets(catalog: DataFrame, kind: str, name: str) -> tuple[DataFrame, int]:
    """Targets of one kind numbered ``0..n-1`` in ``(catalog_id, target_index)`` order, and ``n``.

    A target's number is its rank inside its catalog plus the sizes of the
    catalogs before it. The running sum runs over one row per catalog, so the
    targets themselves are never gathered into a single partition.
    """
    rows = catalog.filter(F.col("kind") == kind)
    ranked = _numbered(rows, ["catalog_id"], ["target_index"], "_rank")
    sizes = rows.groupBy("catalog_id").agg(F.count("*").alias("_n"))
    before = Window.orderBy("catalog_id").rowsBetween(Window.unboundedPreceding, -1)
    offsets = stored_side(sizes.select("catalog_id", "_n", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off")))
    total = offsets.agg(F.sum("_n")).first()[0] or 0
    numbered = ranked.join(offsets, "catalog_id").withColumn(name, F.col("_off") + F.col("_rank"))
    return numbered.drop("_rank", "_n", "_off"), int(total)


def _pick(u: Column, n: Column) -> Column:
    return F.least(F.floor(u * n), n - 1).cast("long")


def assign_requests(slots: DataFrame, scenarios: DataFrame, hosts: DataFrame, catalog: DataFrame, seed: int = 0) -> DataFrame:
    """Give each slot a kind, a client host and a target, with its request name and URL.

    Every draw is a hashed uniform of the slot's key. Hosts, servers and
    targets are numbered dimensions joined on ``(topology, index)``; Spark
    broadcasts those that are small.
    """
    key = [F.col("scenario_id"), F.col("step"), F.col("slot")]
    u_kind = hashed_uniform(seed, "kind", *key)
    kind = (
        F.when(u_kind < LOCAL_SHARE / 2, F.lit(LOCAL_HTTP))
        .when(u_kind < LOCAL_SHARE, F.lit(LOCAL_FTP))
        .when(u_kind < LOCAL_SHARE + (1 - LOCAL_SHARE) * REMOTE_HTTP_SHARE, F.lit(REMOTE_HTTP))
        .otherwise(F.lit(REMOTE_FTP))
    )
    host_rows = hosts.select("topology_id", "node", "ip", "is_server")
    by_node = Window.partitionBy("topology_id").orderBy("node")
    servers_by_node = Window.partitionBy("topology_id", "is_server").orderBy("node")
    # One host table, numbered once; every dimension below is a slice of it.
    numbered = stored_side(
        host_rows.select(
            "*",
            (F.row_number().over(by_node) - 1).alias("host_index"),
            F.when(F.col("is_server"), F.row_number().over(servers_by_node) - 1).alias("server_index"),
        )
    )
    counts = numbered.groupBy("topology_id").agg(F.count("*").alias("n_hosts"), F.count_if("is_server").alias("n_servers"))
    counts = counts.filter((F.col("n_hosts") > 0) & (F.col("n_servers") > 0))
    sites, n_sites = _numbered_targets(catalog, "http", "site_index")
    files, n_files = _numbered_targets(catalog, "ftp", "file_index")

    topo = scenarios.select("scenario_id", "topology_id").join(counts, "topology_id")
    s = slots.join(stored_side(topo), "scenario_id")
    s = s.select(
        "*",
        kind.alias("kind"),
        _pick(hashed_uniform(seed, "host", *key), F.col("n_hosts")).alias("host_index"),
        _pick(hashed_uniform(seed, "server", *key), F.col("n_servers")).alias("server_index"),
        _pick(hashed_uniform(seed, "site", *key), F.lit(max(n_sites, 1))).alias("site_index"),
        _pick(hashed_uniform(seed, "file", *key), F.lit(max(n_files, 1))).alias("file_index"),
    )
    hosts_dim = numbered.select("topology_id", "host_index", F.col("node").alias("host"))
    servers_dim = numbered.filter(F.col("is_server")).select(
        "topology_id", "server_index", F.col("node").alias("server"), F.col("ip").alias("server_ip")
    )
    s = s.join(hosts_dim, ["topology_id", "host_index"]).join(servers_dim, ["topology_id", "server_index"])
    s = s.join(stored_side(sites.select("site_index", "site", F.col("url").alias("site_url"))), "site_index", "left")
    s = s.join(
        stored_side(files.select("file_index", "base_url", "file_path", F.col("url").alias("file_url"))), "file_index", "left"
    )
    k = F.col("kind")
    name = (
        F.when(k == LOCAL_HTTP, F.concat_ws("-", F.lit("local_http_request"), "host", "server"))
        .when(k == LOCAL_FTP, F.concat_ws("-", F.lit("local_ftp_request"), "host", "server"))
        .when(k == REMOTE_HTTP, F.concat_ws("-", F.lit("remote_http_request"), "host", "site"))
        .otherwise(F.concat(F.lit("remote_ftp_request-"), F.col("host"), F.lit("-"), F.col("base_url"), F.lit("/"), F.col("file_path")))
    )
    url = (
        F.when(k == LOCAL_HTTP, F.concat(F.lit("https://"), F.col("server_ip")))
        .when(k == LOCAL_FTP, F.concat(F.lit("ftp://"), F.col("server_ip"), F.lit("/file_from_"), F.col("server"), F.lit(".txt")))
        .when(k == REMOTE_HTTP, F.col("site_url"))
        .otherwise(F.col("file_url"))
    )
    cols = ["scenario_id", "step", "slot"]
    extra = [c for c in ("start_time", "time_of_day") if c in slots.columns]
    return s.select(*cols, *extra, "kind", "host", name.alias("name"), url.alias("url"))
