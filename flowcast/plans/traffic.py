"""Traffic analysis jobs over the packet log: sessions, reports, heavy senders, quantiles and the shape of the load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowcast.operators import cleaning, load_shape, sessions, traffic
from flowcast.plans import series
from flowcast.plans.capture import _READABLE_TIME_SQL
from flowcast.session import work_dir
from flowcast.sources.tables import read_table


def _timed(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned packets with their addresses, without the pile-up at each run's end."""
    rows = cleaning.clean_timestamps(read_table(spark, root, "packet_log"), keys=["run_id", "src_ip", "dst_ip"])
    return cleaning.trim_last_timestamp(rows)


def conversation_sessions(spark: SparkSession, root: str) -> DataFrame:
    """The traffic between every two addresses of a run, split wherever it pauses for 30 seconds."""
    return sessions.conversation_sessions(_timed(spark, root))


def peak_conversations(spark: SparkSession, root: str) -> DataFrame:
    """The most conversations that went on at the same time in each run, and when."""
    return sessions.peak_conversations(conversation_sessions(spark, root))


def traffic_report(spark: SparkSession, root: str) -> DataFrame:
    """Packets and bytes by run, protocol stack and service port, with all subtotals."""
    return traffic.traffic_report(read_table(spark, root, "packet_log"))


def store_peer_summaries(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Summaries of each address's peers by minute, stored under ``out``; they answer any period of whole minutes."""
    traffic.peer_summaries(_timed(spark, root)).write.parquet(out)
    return spark.read.schema("run_id string, ip string, minute long, peers binary").parquet(out)


def host_peers_over_time(spark: SparkSession, root: str, out: str | None = None, minutes: int = 10) -> DataFrame:
    """How many different addresses each host talked to in every ten minutes of a run, from stored summaries."""
    return traffic.peers_in_periods(store_peer_summaries(spark, root, out or work_dir(spark, "peers")), minutes)


def heaviest_talkers(spark: SparkSession, root: str) -> DataFrame:
    """The addresses that sent at least one percent of their run's bytes."""
    return traffic.heaviest_talkers(read_table(spark, root, "packet_log"))


def packet_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Typical and extreme packet sizes, and gaps between packets, of each run."""
    return traffic.packet_quantiles(read_table(spark, root, "packet_log"), series.trim_last_timestamp(spark, root))


def load_levels(spark: SparkSession, root: str) -> DataFrame:
    """Stretches of steady load of each run; the load changes suddenly between them."""
    return load_shape.load_levels(series.dense_bytes_per_bin(spark, root))


def load_periods(spark: SparkSession, root: str) -> DataFrame:
    """The period with which the load of each run repeats most strongly."""
    return load_shape.load_periods(series.dense_bytes_per_bin(spark, root))


# Reference SQL (DuckDB, over the input tables as views) for the queries above.
TIMED_SQL = f"""
SELECT * FROM (
  SELECT run_id, src_ip, dst_ip, t, CAST(round(t * 1000000) AS BIGINT) AS us, coalesce(length, 0) AS bytes, max(t) OVER (PARTITION BY run_id) AS t_last
  FROM (SELECT run_id, src_ip, dst_ip, length, {_READABLE_TIME_SQL} AS t FROM packet_log) WHERE t > 0
) WHERE t < t_last
"""

CONVERSATION_SESSIONS_SQL = f"""
WITH p AS (
  SELECT run_id, least(src_ip, dst_ip) AS ip_a, greatest(src_ip, dst_ip) AS ip_b, us, bytes
  FROM ({TIMED_SQL}) WHERE src_ip IS NOT NULL AND dst_ip IS NOT NULL
),
opened AS (
  SELECT *, CASE WHEN us - lag(us) OVER pair < 30000000 THEN 0 ELSE 1 END AS opens
  FROM p WINDOW pair AS (PARTITION BY run_id, ip_a, ip_b ORDER BY us)
),
numbered AS (
  SELECT *, sum(opens) OVER (PARTITION BY run_id, ip_a, ip_b ORDER BY us ROWS UNBOUNDED PRECEDING) AS session FROM opened
)
SELECT run_id, ip_a, ip_b, CAST(session AS BIGINT) AS session, min(us) / 1000000 AS start_time, max(us) / 1000000 AS end_time,
       count(*) AS packets, CAST(sum(bytes) AS BIGINT) AS bytes
FROM numbered GROUP BY run_id, ip_a, ip_b, session
"""

PEAK_CONVERSATIONS_SQL = f"""
WITH s AS MATERIALIZED ({CONVERSATION_SESSIONS_SQL}),
moments AS (
  SELECT run_id, moment, sum(opened) AS opened, sum(closed) AS closed
  FROM (SELECT run_id, start_time AS moment, 1 AS opened, 0 AS closed FROM s UNION ALL SELECT run_id, end_time, 0, 1 FROM s) GROUP BY run_id, moment
),
swept AS (SELECT *, sum(opened - closed) OVER (PARTITION BY run_id ORDER BY moment) + closed AS now FROM moments),
best AS (SELECT run_id, max(now) AS peak FROM swept GROUP BY run_id)
SELECT run_id, CAST(sum(opened) AS BIGINT) AS sessions, CAST(any_value(peak) AS BIGINT) AS peak, min(moment) FILTER (WHERE now = peak) AS peak_time
FROM swept JOIN best USING (run_id) GROUP BY run_id
"""

TRAFFIC_REPORT_SQL = """
WITH p AS (SELECT run_id, protocols, least(src_port, dst_port) AS port, coalesce(length, 0) AS bytes FROM packet_log)
SELECT run_id, protocols, port, grouping(run_id) = 1 AS all_runs, grouping(protocols) = 1 AS all_protocols, grouping(port) = 1 AS all_ports,
       count(*) AS packets, CAST(sum(bytes) AS BIGINT) AS bytes
FROM p GROUP BY CUBE (run_id, protocols, port)
"""

HEAVIEST_TALKERS_SQL = """
WITH sent AS (SELECT run_id, src_ip, sum(coalesce(length, 0)) AS bytes FROM packet_log WHERE src_ip IS NOT NULL GROUP BY ALL),
shares AS (SELECT *, sum(bytes) OVER (PARTITION BY run_id) AS run_bytes FROM sent)
SELECT run_id, src_ip, CAST(bytes AS BIGINT) AS bytes, CAST(run_bytes AS BIGINT) AS run_bytes
FROM shares WHERE run_bytes > 0 AND bytes * 100 >= run_bytes
"""
