"""Load-profile and request-generation jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowcast.operators import profiles as prof
from flowcast.operators import topology, workload
from flowcast.operators.joins import stored_side
from flowcast.operators.link_load import link_shares
from flowcast.plans import series
from flowcast.session import work_dir
from flowcast.sources import profiles_csv, request_log
from flowcast.sources.tables import read_table

SEED = 0
SPLINE_INTERVAL = 1.0

# The launcher's default load profile: 30 minutes, 61 knots, 0..100, 1-second samples.
DEFAULT_PROFILE_ID = "default"
DEFAULT_SPEC = (DEFAULT_PROFILE_ID, 30.0, "m", 0.0, 100.0, 1.0, "s", 61)


def random_walk_knots(spark: SparkSession, root: str) -> DataFrame:
    """Knots of a bounded random walk per profile spec."""
    return prof.random_walk_knots(read_table(spark, root, "profile_specs"), SEED)


def spline_resample(spark: SparkSession, root: str) -> DataFrame:
    """Each hand-drawn curve sampled every second through its Catmull-Rom spline."""
    return prof.resample_spline(read_table(spark, root, "profile_knots"), SPLINE_INTERVAL)


def profile_normalize(spark: SparkSession, root: str) -> DataFrame:
    """Sampled curves turned into shares summing to one per profile."""
    return prof.normalize_profile(spline_resample(spark, root))


def load_profile_generation(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Specs to normalised load profiles, written as profile CSV; returns the profiles."""
    generated = prof.generate_profiles(read_table(spark, root, "profile_specs"), SEED)
    out = out or work_dir(spark, "profiles")
    generated.write.parquet(f"{out}/table")
    table = spark.read.schema("profile_id string, t double, weight double").parquet(f"{out}/table")
    profiles_csv.write_profiles(table, f"{out}/csv")
    return table


def profile_csv_roundtrip(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Load profiles written as profile CSV and read back by position."""
    out = out or work_dir(spark, "profile-csv")
    profiles_csv.write_profiles(read_table(spark, root, "load_profiles"), out)
    return profiles_csv.read_profiles(spark, out)


def load_profile_from_captures(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The load of each captured run as a profile for request generation, also written as profile CSV."""
    out = out or work_dir(spark, "captured-profiles")
    prof.captured_profiles(series.trim_last_timestamp(spark, root)).write.parquet(f"{out}/table")
    table = spark.read.schema("profile_id string, t double, weight double").parquet(f"{out}/table")
    profiles_csv.write_profiles(table, f"{out}/csv")
    return table


def _resampled(spark: SparkSession, root: str) -> DataFrame:
    return workload.resample_periodic(read_table(spark, root, "load_profiles"), read_table(spark, root, "scenarios"))


def periodic_resample(spark: SparkSession, root: str, report: str | None = None) -> DataFrame:
    """Each scenario's profile read as a repeating pattern at its steps; rejected scenarios are reported."""
    scenarios = read_table(spark, root, "scenarios")
    profiles = read_table(spark, root, "load_profiles")
    rejected = workload.rejected_scenarios(scenarios, profiles).filter(
        F.col("reason").isin("profile missing", "profile period <= 0", "no steps")
    )
    rejected.write.parquet(report or work_dir(spark, "rejected"))
    return workload.resample_periodic(profiles, scenarios)


def profile_jitter(spark: SparkSession, root: str) -> DataFrame:
    """Resampled load with bounded uniform noise, clipped at zero."""
    return workload.jitter(_resampled(spark, root), seed=SEED).select("scenario_id", "step", "value", "jittered")


def step_weights(spark: SparkSession, root: str) -> DataFrame:
    """Per-step shares of each scenario's requests (no jitter)."""
    return workload.to_weights(_resampled(spark, root)).select("scenario_id", "step", "weight")


def request_apportion(spark: SparkSession, root: str) -> DataFrame:
    """Whole request counts per step summing to each scenario's total (no jitter)."""
    weights = workload.to_weights(_resampled(spark, root))
    counts = workload.apportion(weights, read_table(spark, root, "scenarios"))
    return counts.select("scenario_id", "step", "count")


def _stages(profiles: DataFrame, scenarios: DataFrame, seed: int = SEED) -> DataFrame:
    resampled = workload.resample_periodic(profiles, scenarios)
    jittered = workload.jitter(resampled, seed=seed)
    weights = workload.to_weights(jittered, col="jittered")
    return workload.apportion(weights, scenarios)


def request_schedule_stages(spark: SparkSession, root: str) -> DataFrame:
    """The four workload stages per scenario step: value, jittered, weight, count."""
    stages = _stages(read_table(spark, root, "load_profiles"), read_table(spark, root, "scenarios"))
    return stages.select("scenario_id", "step", "phase", "value", "jittered", "weight", "count")


def request_slots(spark: SparkSession, root: str) -> DataFrame:
    """One slot per counted request (no jitter), with start time and time of day."""
    scenarios = read_table(spark, root, "scenarios")
    resampled = _resampled(spark, root)
    counts = workload.apportion(workload.to_weights(resampled), scenarios)
    return workload.expand_counts(counts, scenarios)


def _hosts(spark: SparkSession, root: str) -> DataFrame:
    from flowcast.plans.network import declared_nodes

    return topology.topology_hosts(declared_nodes(spark, root), "decl_order")


def _catalog(spark: SparkSession, root: str) -> DataFrame:
    return workload.target_catalog(read_table(spark, root, "target_lists"))


def request_assignment(spark: SparkSession, root: str) -> DataFrame:
    """Each slot with its kind, client host, request name and URL."""
    scenarios = read_table(spark, root, "scenarios")
    slots = request_slots(spark, root)
    out = workload.assign_requests(slots, scenarios, _hosts(spark, root), _catalog(spark, root), SEED)
    return out.select("scenario_id", "step", "slot", "kind", "host", "name", "url")


def generate_requests(profiles: DataFrame, scenarios: DataFrame, hosts: DataFrame, catalog: DataFrame, seed: int = SEED) -> DataFrame:
    """Resample, jitter, weight, apportion, expand and assign: the request table of every scenario."""
    counts = _stages(profiles, scenarios, seed)
    slots = workload.expand_counts(counts, scenarios)
    return workload.assign_requests(slots, scenarios, hosts, catalog, seed)


def request_generation(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The request table per scenario; rejected scenarios and per-scenario logs are written under ``out``."""
    out = out or work_dir(spark, "requests")
    scenarios = read_table(spark, root, "scenarios")
    profiles = read_table(spark, root, "load_profiles")
    hosts = _hosts(spark, root)
    workload.rejected_scenarios(scenarios, profiles, hosts).write.parquet(f"{out}/rejected")
    requests = generate_requests(profiles, scenarios, hosts, _catalog(spark, root))
    requests.write.parquet(f"{out}/table")
    table = spark.read.parquet(f"{out}/table")
    request_log.write_request_log(table, f"{out}/log", "scheduled")
    return table


def request_log_export(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Request logs in the ``due`` layout, one ordered file per scenario, read back."""
    out = out or work_dir(spark, "request-log")
    scenarios = read_table(spark, root, "scenarios")
    profiles = read_table(spark, root, "load_profiles")
    requests = generate_requests(profiles, scenarios, _hosts(spark, root), _catalog(spark, root))
    request_log.write_request_log(requests, out, "due")
    return request_log.read_request_log(spark, out, "due")


def target_catalog(spark: SparkSession, root: str) -> DataFrame:
    """One row per listed site or file with its URL."""
    return _catalog(spark, root)


def requests_with_default_profile(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Scenarios naming no known profile get the generated default profile; then the request table."""
    out = out or work_dir(spark, "default-requests")
    spec = spark.createDataFrame(
        [DEFAULT_SPEC],
        "profile_id string, duration double, unit string, y_min double, y_max double, "
        "sample_interval double, interval_unit string, points int",
    )
    profiles_csv.write_profiles(prof.generate_profiles(spec, SEED), f"{out}/default_profile")
    # A user's own profile may be called "default" too, so the generated one goes by a name of its own.
    own_id = f"{DEFAULT_PROFILE_ID}-{uuid.uuid4().hex}"
    default = profiles_csv.read_profiles(spark, f"{out}/default_profile").withColumn("profile_id", F.lit(own_id))
    profiles = read_table(spark, root, "load_profiles")
    scenarios = read_table(spark, root, "scenarios")
    known = profiles.select("profile_id").distinct()
    flagged = scenarios.join(known.withColumn("_known", F.lit(True)), "profile_id", "left")
    resolved = flagged.withColumn(
        "profile_id", F.when(F.col("_known"), F.col("profile_id")).otherwise(F.lit(own_id))
    ).drop("_known")
    all_profiles = profiles.unionByName(default)
    requests = generate_requests(all_profiles, resolved, _hosts(spark, root), _catalog(spark, root))
    requests.write.parquet(f"{out}/table")
    table = spark.read.parquet(f"{out}/table")
    request_log.write_request_log(table, f"{out}/log", "scheduled")
    return table


def scenario_link_load(spark: SparkSession, root: str) -> DataFrame:
    """Local requests that each link of a scenario's topology can be expected to carry."""
    scenarios, hosts = read_table(spark, root, "scenarios"), _hosts(spark, root)
    rejected = workload.rejected_scenarios(scenarios, read_table(spark, root, "load_profiles"), hosts).select("scenario_id")
    local = (F.col("total_requests") * workload.LOCAL_SHARE).alias("local")
    asked = scenarios.join(rejected, "scenario_id", "left_anti").select("scenario_id", "topology_id", local)
    shares = stored_side(link_shares(hosts, read_table(spark, root, "topo_links")))
    return asked.join(shares, "topology_id").select("scenario_id", "node_a", "node_b", (F.col("local") * F.col("share")).alias("requests"))


# Reference SQL (DuckDB, over the input tables as views) for the queries above.
# A hashed uniform draw: the first 32 bits of md5("seed|tag|key...") over 2**32.
def _uniform_sql(tag: str, *parts: str) -> str:
    key = ", ".join(f"CAST({p} AS VARCHAR)" for p in parts)
    return f"(CAST(('0x' || substr(md5(concat_ws('|', '{SEED}', '{tag}', {key})), 1, 8)) AS BIGINT) / 4294967296.0)"


def _seconds_sql(value: str, unit: str) -> str:
    return f"CASE WHEN {unit} = 'H' THEN {value} * 3600.0 WHEN {unit} = 'm' THEN {value} * 60.0 ELSE {value} END"


RANDOM_WALK_KNOTS_SQL = f"""
WITH RECURSIVE base AS (
  SELECT profile_id, {_seconds_sql('duration', 'unit')} AS d, greatest(points, 2) AS n, y_min, y_max,
         y_min + 0.3 * (y_max - y_min) AS y_end, 6.0 * (y_max - y_min) / (greatest(points, 2) - 1) AS step
  FROM profile_specs
),
walk(profile_id, i, y) AS (
  SELECT profile_id, 0, y_end FROM base
  UNION ALL
  SELECT w.profile_id, w.i + 1,
         least(greatest(w.y + ({_uniform_sql('walk', 'w.profile_id', 'w.i + 1')} * 2.0 - 1.0) * b.step, b.y_min), b.y_max)
  FROM walk w JOIN base b ON w.profile_id = b.profile_id
  WHERE w.i + 1 <= b.n - 2
),
knots AS (
  SELECT profile_id, i, y FROM walk
  UNION ALL
  SELECT profile_id, n - 1, y_end FROM base
)
SELECT k.profile_id, CAST(k.i AS INTEGER) AS knot_index, k.i * b.d / (b.n - 1) AS x, k.y
FROM knots k JOIN base b ON k.profile_id = b.profile_id
"""

SPLINE_RESAMPLE_SQL = """
WITH k AS (SELECT DISTINCT profile_id, knot_index, x, y FROM profile_knots),
seg AS (
  SELECT profile_id, knot_index, x AS x1, y AS y1,
         coalesce(lag(y) OVER w, y) AS y0,
         lead(x) OVER w AS x2, lead(y) OVER w AS y2,
         coalesce(lead(y, 2) OVER w, lead(y) OVER w) AS y3
  FROM k WINDOW w AS (PARTITION BY profile_id ORDER BY knot_index)
),
curve AS (
  SELECT profile_id, count(*) AS n, arg_min(x, knot_index) AS x_first, arg_min(y, knot_index) AS y_first,
         arg_max(x, knot_index) AS d, arg_max(y, knot_index) AS y_last
  FROM k GROUP BY profile_id
),
grid AS (
  SELECT profile_id, n, x_first, y_first, d, y_last,
         unnest(range(0, CASE WHEN n >= 2 AND d >= 0 THEN CAST(floor(d / 1.0) AS BIGINT) + 1 ELSE 1 END)) * 1.0 AS t
  FROM curve
),
hit AS (
  SELECT g.profile_id, g.t, min(s.knot_index) AS k1
  FROM grid g JOIN seg s ON g.profile_id = s.profile_id AND s.x1 < g.t AND g.t <= s.x2
  GROUP BY g.profile_id, g.t
)
SELECT g.profile_id, g.t,
  CASE WHEN g.n < 2 THEN 0.0
       WHEN g.t <= g.x_first THEN g.y_first
       WHEN h.k1 IS NULL THEN g.y_last
       WHEN s.x2 = s.x1 THEN s.y1
       ELSE (2 * u * u * u - 3 * u * u + 1) * s.y1 + (u * u * u - 2 * u * u + u) * ((s.y2 - s.y0) / 2.0)
            + (3 * u * u - 2 * u * u * u) * s.y2 + (u * u * u - u * u) * ((s.y3 - s.y1) / 2.0)
  END AS value
FROM grid g
LEFT JOIN hit h ON g.profile_id = h.profile_id AND g.t = h.t
LEFT JOIN seg s ON h.profile_id = s.profile_id AND h.k1 = s.knot_index,
LATERAL (SELECT (g.t - s.x1) / (s.x2 - s.x1) AS u)
"""

PROFILE_NORMALIZE_SQL = f"""
WITH s AS (SELECT profile_id, t, greatest(least(greatest(value, 0.0), 100.0), 0.0) AS v FROM ({SPLINE_RESAMPLE_SQL}))
SELECT profile_id, t, CASE WHEN sum(v) OVER (PARTITION BY profile_id) = 0 THEN 0.0
                           ELSE v / sum(v) OVER (PARTITION BY profile_id) END AS weight
FROM s
"""

PERIODIC_RESAMPLE_SQL = """
WITH lp AS (SELECT DISTINCT profile_id, t, weight FROM load_profiles),
per AS (SELECT profile_id, max(t) AS p FROM lp GROUP BY profile_id HAVING max(t) > 0),
ph AS (
  SELECT lp.profile_id, lp.t, lp.weight, per.p,
         CASE WHEN lp.t % per.p < 0 THEN (lp.t % per.p + per.p) % per.p ELSE lp.t % per.p END AS phase
  FROM lp JOIN per ON lp.profile_id = per.profile_id
),
samples AS (
  SELECT profile_id, phase, weight, p FROM (
    SELECT *, row_number() OVER (PARTITION BY profile_id, phase ORDER BY t) AS r FROM ph
  ) WHERE r = 1
),
ends AS (
  SELECT profile_id, p, arg_min(phase, phase) AS first_phase, arg_min(weight, phase) AS first_weight,
         arg_max(phase, phase) AS last_phase, arg_max(weight, phase) AS last_weight
  FROM samples GROUP BY profile_id, p
),
steps AS (
  SELECT s.scenario_id, s.profile_id, s.start_time_of_day, s.time_step,
         unnest(range(0, CAST(floor(s.duration / s.time_step) AS BIGINT))) AS step
  FROM scenarios s WHERE s.time_step > 0 AND floor(s.duration / s.time_step) >= 1
),
located AS (
  SELECT st.scenario_id, st.profile_id, st.step, e.p,
         CASE WHEN (st.start_time_of_day + st.step * st.time_step) % e.p < 0
              THEN ((st.start_time_of_day + st.step * st.time_step) % e.p + e.p) % e.p
              ELSE (st.start_time_of_day + st.step * st.time_step) % e.p END AS phase,
         e.first_phase, e.first_weight, e.last_phase, e.last_weight
  FROM steps st JOIN ends e ON st.profile_id = e.profile_id
),
prev AS (
  SELECT l.*, s.phase AS a, s.weight AS va FROM located l
  ASOF LEFT JOIN samples s ON l.profile_id = s.profile_id AND l.phase >= s.phase
),
nxt AS (
  SELECT pr.*, s.phase AS c, s.weight AS vc FROM prev pr
  ASOF LEFT JOIN samples s ON pr.profile_id = s.profile_id AND pr.phase < s.phase
),
bounds AS (
  SELECT scenario_id, step, phase,
         coalesce(a, last_phase - p) AS a, coalesce(va, last_weight) AS va,
         coalesce(c, first_phase + p) AS c, coalesce(vc, first_weight) AS vc
  FROM nxt
)
SELECT scenario_id, CAST(step AS BIGINT) AS step, phase, va + (vc - va) * ((phase - a) / (c - a)) AS value FROM bounds
"""

PROFILE_JITTER_SQL = f"""
WITH r AS ({PERIODIC_RESAMPLE_SQL}),
a AS (SELECT *, 0.04 * (max(value) OVER (PARTITION BY scenario_id) - min(value) OVER (PARTITION BY scenario_id)) AS amp FROM r)
SELECT scenario_id, step, value,
       greatest(0.0, value + ({_uniform_sql('jitter', 'scenario_id', 'step')} * 2.0 - 1.0) * amp) AS jittered
FROM a
"""


def _weights_sql(source: str, col: str) -> str:
    return f"""
SELECT *, CASE WHEN sum({col} - mn) OVER (PARTITION BY scenario_id) = 0
               THEN 1.0 / count(*) OVER (PARTITION BY scenario_id)
               ELSE ({col} - mn) / sum({col} - mn) OVER (PARTITION BY scenario_id) END AS weight
FROM (SELECT *, min({col}) OVER (PARTITION BY scenario_id) AS mn FROM ({source}))
"""


def _apportion_sql(weights: str) -> str:
    return f"""
SELECT * EXCLUDE (base, diff, rk), CAST(base + CASE WHEN rk <= abs(diff) THEN sign(diff) ELSE 0 END AS BIGINT) AS count
FROM (
  SELECT *, total_requests - sum(base) OVER (PARTITION BY scenario_id) AS diff,
         row_number() OVER (PARTITION BY scenario_id ORDER BY weight DESC, step DESC) AS rk
  FROM (
    SELECT w.*, s.total_requests, s.time_step, CAST(round_even(s.total_requests * w.weight, 0) AS BIGINT) AS base
    FROM ({weights}) w JOIN scenarios s ON w.scenario_id = s.scenario_id
    WHERE s.total_requests > 0 AND s.duration > 0
  )
)
"""


STEP_WEIGHTS_SQL = f"SELECT scenario_id, step, weight FROM ({_weights_sql(PERIODIC_RESAMPLE_SQL, 'value')})"

REQUEST_APPORTION_SQL = (
    f"SELECT scenario_id, step, count FROM ({_apportion_sql(_weights_sql(PERIODIC_RESAMPLE_SQL, 'value'))})"
)

REQUEST_SCHEDULE_STAGES_SQL = f"""
WITH j AS (
  SELECT r.scenario_id, r.step, r.phase, r.value, jt.jittered
  FROM ({PERIODIC_RESAMPLE_SQL}) r JOIN ({PROFILE_JITTER_SQL}) jt ON r.scenario_id = jt.scenario_id AND r.step = jt.step
)
SELECT scenario_id, step, phase, value, jittered, weight, count
FROM ({_apportion_sql(_weights_sql('SELECT * FROM j', 'jittered'))})
"""

REQUEST_SLOTS_SQL = f"""
SELECT scenario_id, step, unnest(range(1, count + 1)) AS slot, step * time_step AS start_time, phase AS time_of_day
FROM ({_apportion_sql(_weights_sql(PERIODIC_RESAMPLE_SQL, 'value'))})
WHERE count > 0
"""

TARGET_CATALOG_SQL = """
SELECT catalog_id, 'http' AS kind, CAST(i AS INTEGER) AS target_index, http_sites[i + 1] AS site,
       CAST(NULL AS VARCHAR) AS base_url, CAST(NULL AS VARCHAR) AS file_path, CAST(NULL AS VARCHAR) AS format,
       CASE WHEN regexp_matches(http_sites[i + 1], '^[A-Za-z]+://') THEN http_sites[i + 1]
            ELSE 'https://' || http_sites[i + 1] END AS url
FROM (SELECT catalog_id, http_sites, unnest(range(len(http_sites))) AS i FROM target_lists)
UNION ALL
SELECT catalog_id, 'ftp', CAST(i AS INTEGER), NULL, ftp_files[i + 1].base_url, ftp_files[i + 1].file_path,
       ftp_files[i + 1].format, 'ftp://' || ftp_files[i + 1].base_url || ftp_files[i + 1].file_path
FROM (SELECT catalog_id, ftp_files, unnest(range(len(ftp_files))) AS i FROM target_lists)
"""

LOAD_PROFILE_FROM_CAPTURES_SQL = f"""
WITH trimmed AS ({series.TRIM_LAST_TIMESTAMP_SQL}),
runs AS (SELECT run_id, CAST(floor(max(t)) AS BIGINT) AS last, count(*) AS total FROM trimmed GROUP BY run_id),
grid AS (SELECT run_id, total, unnest(range(0, last + 2)) AS s FROM runs),
counts AS (SELECT run_id, CAST(floor(t) AS BIGINT) AS s, count(*) AS n FROM trimmed GROUP BY ALL)
SELECT g.run_id AS profile_id, CAST(g.s AS DOUBLE) AS t, coalesce(c.n, 0) / g.total AS weight
FROM grid g LEFT JOIN counts c ON g.run_id = c.run_id AND g.s = c.s
"""
