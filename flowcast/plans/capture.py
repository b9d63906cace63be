"""Capture jobs: frames to the packet table, ingest and validation of capture logs, CSV archives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowcast.operators import cleaning, packets
from flowcast.schemas import PACKETS
from flowcast.session import work_dir
from flowcast.sources import captures
from flowcast.sources.tables import read_table


def subnet_frame_filter(spark: SparkSession, root: str) -> DataFrame:
    """Frames a capture on 10.0.0.0/24 would see."""
    return packets.filter_frames(read_table(spark, root, "frames"))


def frame_projection(spark: SparkSession, root: str) -> DataFrame:
    """Every frame flattened to time, stack, addresses, ports and length."""
    return packets.project_packets(read_table(spark, root, "frames"))


def run_time_stamping(spark: SparkSession, root: str) -> DataFrame:
    """Every frame of a known run with its clamped run time and time of day."""
    stamped = packets.stamp_run_time(read_table(spark, root, "frames"), read_table(spark, root, "runs"))
    return stamped.select("run_id", "sniff_timestamp", "virtual_timestamp", "time_of_day", "length")


def capture_packets(spark: SparkSession, root: str) -> DataFrame:
    return packets.capture_packets(read_table(spark, root, "frames"), read_table(spark, root, "runs"))


def capture_etl(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Frames to the packet table, written per run as Parquet and archived as capture CSV.

    Returns the written packet table read back.
    """
    out = out or work_dir(spark, "capture")
    rows = capture_packets(spark, root)
    packets.per_run_layout(rows).write.partitionBy("run_id").parquet(f"{out}/packets")
    table = spark.read.schema(PACKETS).parquet(f"{out}/packets")
    captures.write_captures(table, f"{out}/archive")
    return table.select(*PACKETS.fieldNames())


def capture_ingest(spark: SparkSession, root: str, quarantine: str | None = None) -> DataFrame:
    """Typed capture rows with a readable time; unreadable rows are written to a quarantine table."""
    good, bad = cleaning.ingest_captures(read_table(spark, root, "packet_log"))
    bad.write.parquet(quarantine or work_dir(spark, "quarantine"))
    return good


def capture_validation_report(spark: SparkSession, root: str) -> DataFrame:
    """Per run, row counts by what training cleaning does to them."""
    return cleaning.capture_validation_report(read_table(spark, root, "packet_log"))


def host_conversations(spark: SparkSession, root: str) -> DataFrame:
    """Who talked to whom in each run, in packets and bytes each way."""
    return packets.host_conversations(read_table(spark, root, "packet_log"))


def capture_csv_archive(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The packet table written as capture CSV per run and read back as text.

    Fails when the read-back row count of any run differs from what was written.
    """
    out = out or work_dir(spark, "archive")
    rows = captures.capture_text(capture_packets(spark, root))
    written = f"{out}/text"
    rows.write.parquet(written)
    text = spark.read.parquet(written)
    captures.write_captures(text, f"{out}/csv", text=True)
    back = captures.read_captures(spark, f"{out}/csv")
    expected = text.groupBy("run_id").count().withColumnRenamed("count", "expected")
    got = back.groupBy("run_id").count().withColumnRenamed("count", "got")
    mismatch = expected.join(got, "run_id", "full").filter(
        F.coalesce(F.col("expected"), F.lit(-1)) != F.coalesce(F.col("got"), F.lit(-1))
    )
    bad = mismatch.limit(5).collect()
    if bad:
        raise RuntimeError(f"capture archive row counts differ for runs: {[r['run_id'] for r in bad]}")
    return back


# Reference SQL (DuckDB, over the input tables as views) for the queries above.
# An address is inside 10.0.0.0/24 when it is a dotted quad of octets <= 255 starting 10.0.0.
def _in_subnet_sql(addr: str) -> str:
    return (
        f"coalesce(regexp_full_match({addr}, '[0-9]{{1,3}}\\.[0-9]{{1,3}}\\.[0-9]{{1,3}}\\.[0-9]{{1,3}}')"
        f" AND CAST(split_part({addr}, '.', 1) AS INTEGER) = 10"
        f" AND CAST(split_part({addr}, '.', 2) AS INTEGER) = 0"
        f" AND CAST(split_part({addr}, '.', 3) AS INTEGER) = 0"
        f" AND CAST(split_part({addr}, '.', 4) AS INTEGER) <= 255, false)"
    )


SUBNET_FRAME_FILTER_SQL = f"""
SELECT run_id, sniff_timestamp, protocols, length, ip.src AS src, ip.dst AS dst
FROM frames
WHERE ip IS NOT NULL AND ip.proto IS DISTINCT FROM 1
  AND ({_in_subnet_sql('ip.src')} OR {_in_subnet_sql('ip.dst')})
"""

FRAME_PROJECTION_SQL = """
SELECT run_id, sniff_timestamp, protocols, ip.src AS src_ip, ip.dst AS dst_ip,
       CASE WHEN tcp IS NOT NULL THEN tcp.srcport WHEN udp IS NOT NULL THEN udp.srcport END AS src_port,
       CASE WHEN tcp IS NOT NULL THEN tcp.dstport WHEN udp IS NOT NULL THEN udp.dstport END AS dst_port,
       length
FROM frames
"""

RUN_TIME_STAMPING_SQL = """
SELECT f.run_id, f.sniff_timestamp,
       least(greatest(CAST(f.sniff_timestamp - r.started_at AS DOUBLE), 0.0), r.duration) AS virtual_timestamp,
       least(greatest(CAST(f.sniff_timestamp - r.started_at AS DOUBLE), 0.0), r.duration) + r.start_time_of_day AS time_of_day,
       f.length
FROM frames f JOIN runs r ON f.run_id = r.run_id
"""

CAPTURE_ETL_SQL = f"""
WITH kept AS ({SUBNET_FRAME_FILTER_SQL.replace("ip.src AS src, ip.dst AS dst", "ip, tcp, udp")}),
stamped AS (
  SELECT k.*, least(greatest(CAST(k.sniff_timestamp - r.started_at AS DOUBLE), 0.0), r.duration) AS vt,
         r.start_time_of_day
  FROM kept k JOIN runs r ON k.run_id = r.run_id
)
SELECT run_id, vt AS virtual_timestamp, vt + start_time_of_day AS time_of_day, sniff_timestamp AS real_timestamp,
       protocols, ip.src AS src_ip, ip.dst AS dst_ip,
       CASE WHEN tcp IS NOT NULL THEN tcp.srcport WHEN udp IS NOT NULL THEN udp.srcport END AS src_port,
       CASE WHEN tcp IS NOT NULL THEN tcp.dstport WHEN udp IS NOT NULL THEN udp.dstport END AS dst_port,
       length
FROM stamped
"""

_READABLE_TIME_SQL = r"""
CASE WHEN regexp_full_match(trim(virtual_timestamp), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
      AND isfinite(TRY_CAST(trim(virtual_timestamp) AS DOUBLE))
     THEN TRY_CAST(trim(virtual_timestamp) AS DOUBLE) END
"""

CAPTURE_INGEST_SQL = f"""
SELECT * FROM (
  SELECT run_id, {_READABLE_TIME_SQL} AS virtual_timestamp, time_of_day, real_timestamp, protocols,
         src_ip, dst_ip, src_port, dst_port, length
  FROM packet_log
) WHERE virtual_timestamp IS NOT NULL
"""

CAPTURE_VALIDATION_REPORT_SQL = f"""
WITH p AS (SELECT run_id, {_READABLE_TIME_SQL} AS t, length FROM packet_log),
last AS (SELECT run_id, max(t) FILTER (WHERE t > 0) AS t_last FROM p GROUP BY run_id),
counts AS (
  SELECT p.run_id,
         count(*) AS total_rows,
         count(*) FILTER (WHERE t IS NULL) AS bad_time_rows,
         count(*) FILTER (WHERE t <= 0) AS non_positive_rows,
         count(*) FILTER (WHERE t > 0 AND t = last.t_last) AS last_time_rows,
         count(*) FILTER (WHERE t > 0 AND t < last.t_last AND length IS NULL) AS null_length_rows
  FROM p JOIN last ON p.run_id = last.run_id
  GROUP BY p.run_id
)
SELECT run_id, total_rows, bad_time_rows, non_positive_rows, last_time_rows,
       total_rows - bad_time_rows - non_positive_rows - last_time_rows AS kept_rows, null_length_rows
FROM counts
"""

HOST_CONVERSATIONS_SQL = f"""
WITH p AS (
  SELECT run_id, src_ip, dst_ip, coalesce(length, 0) AS bytes, {_READABLE_TIME_SQL} AS t
  FROM packet_log WHERE src_ip IS NOT NULL AND dst_ip IS NOT NULL
)
SELECT run_id, least(src_ip, dst_ip) AS ip_a, greatest(src_ip, dst_ip) AS ip_b,
       count(*) FILTER (WHERE src_ip <= dst_ip) AS packets_ab,
       CAST(coalesce(sum(bytes) FILTER (WHERE src_ip <= dst_ip), 0) AS BIGINT) AS bytes_ab,
       count(*) FILTER (WHERE src_ip > dst_ip) AS packets_ba,
       CAST(coalesce(sum(bytes) FILTER (WHERE src_ip > dst_ip), 0) AS BIGINT) AS bytes_ba,
       min(t) AS first_time, max(t) AS last_time
FROM p GROUP BY ALL
"""
