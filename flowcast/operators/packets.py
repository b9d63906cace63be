"""From dissected frames to the nine-column packet table.

A capture on the subnet keeps IPv4 frames that are not ICMP and have either
endpoint inside the subnet, flattens them, and stamps each with the seconds
since its run began.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowcast.functions import in_subnet, parse_decimal

DEFAULT_SUBNET = "10.0.0.0/24"
ICMP = 1


def subnet_frame_predicate(cidr: str = DEFAULT_SUBNET):
    """The capture filter: IPv4 present, not ICMP, either address inside ``cidr``."""
    ip = F.col("ip")
    not_icmp = F.coalesce(ip["proto"] != F.lit(ICMP), F.lit(True))
    either_end = in_subnet(ip["src"], cidr) | in_subnet(ip["dst"], cidr)
    return ip.isNotNull() & not_icmp & either_end


def filter_frames(frames: DataFrame, cidr: str = DEFAULT_SUBNET) -> DataFrame:
    """Frames a capture on ``cidr`` would see, with the frame's own columns and the two addresses."""
    return frames.filter(subnet_frame_predicate(cidr)).select(
        "run_id",
        "sniff_timestamp",
        "protocols",
        "length",
        F.col("ip.src").alias("src"),
        F.col("ip.dst").alias("dst"),
    )


def port_columns() -> list:
    """Ports from TCP when that layer is present, else from UDP, else null."""
    tcp, udp = F.col("tcp"), F.col("udp")
    src = F.when(tcp.isNotNull(), tcp["srcport"]).when(udp.isNotNull(), udp["srcport"])
    dst = F.when(tcp.isNotNull(), tcp["dstport"]).when(udp.isNotNull(), udp["dstport"])
    return [src.cast("int").alias("src_port"), dst.cast("int").alias("dst_port")]


def project_packets(frames: DataFrame) -> DataFrame:
    """Every frame flattened to time, protocol stack, addresses, ports and length."""
    return frames.select(
        "run_id",
        "sniff_timestamp",
        "protocols",
        F.col("ip.src").alias("src_ip"),
        F.col("ip.dst").alias("dst_ip"),
        *port_columns(),
        "length",
    )


def _run_clock(runs: DataFrame) -> DataFrame:
    return runs.select("run_id", "started_at", "duration", "start_time_of_day")


def elapsed_columns() -> list:
    """Seconds since the run began, clamped to [0, duration], and the unwrapped time of day."""
    elapsed = (F.col("sniff_timestamp") - F.col("started_at")).cast("double")
    clamped = F.least(F.greatest(elapsed, F.lit(0.0)), F.col("duration"))
    return [
        clamped.alias("virtual_timestamp"),
        (clamped + F.col("start_time_of_day")).alias("time_of_day"),
    ]


def stamp_run_time(frames: DataFrame, runs: DataFrame) -> DataFrame:
    """Frames of known runs with ``virtual_timestamp`` and ``time_of_day`` added.

    ``runs`` has one row per run; Spark broadcasts it if its files are small enough.
    Frames of unknown runs are dropped (inner join).
    """
    joined = frames.join(_run_clock(runs), "run_id")
    return joined.select(
        "run_id", "sniff_timestamp", *elapsed_columns(), *[c for c in frames.columns if c not in ("run_id", "sniff_timestamp")]
    )


def capture_packets(frames: DataFrame, runs: DataFrame, cidr: str = DEFAULT_SUBNET) -> DataFrame:
    """The packet table of a subnet capture: filter, join the run clock, flatten to ten columns."""
    kept = frames.filter(subnet_frame_predicate(cidr))
    joined = kept.join(_run_clock(runs), "run_id")
    return joined.select(
        "run_id",
        *elapsed_columns(),
        F.col("sniff_timestamp").alias("real_timestamp"),
        "protocols",
        F.col("ip.src").alias("src_ip"),
        F.col("ip.dst").alias("dst_ip"),
        *port_columns(),
        "length",
    )


def per_run_layout(rows: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Rows grouped by run before a ``partitionBy(run)`` write, so each run gets a few large files.

    A rebalance shuffle on the run: adaptive execution merges small runs and
    splits a run too large for one task, so a hot run never lands on one writer.
    """
    return rows.hint("rebalance", *(keys or ["run_id"]))


def host_conversations(packet_log: DataFrame) -> DataFrame:
    """Packets and bytes each way between every two addresses of a run, with their first and last time.

    ``ip_a`` is the smaller address as text. Rows without one of the addresses are left out; rows
    with an unreadable time count, but have no part in the times.
    """
    ordered = F.col("src_ip") <= F.col("dst_ip")
    rows = packet_log.where("src_ip is not null and dst_ip is not null").select(
        "run_id",
        F.least("src_ip", "dst_ip").alias("ip_a"),
        F.greatest("src_ip", "dst_ip").alias("ip_b"),
        ordered.alias("forth"),
        F.coalesce(F.col("length").cast("long"), F.lit(0)).alias("bytes"),
        parse_decimal("virtual_timestamp").alias("t"),
    )
    return rows.groupBy("run_id", "ip_a", "ip_b").agg(
        F.count_if("forth").alias("packets_ab"),
        F.sum(F.when(F.col("forth"), F.col("bytes")).otherwise(0)).alias("bytes_ab"),
        F.count_if(~F.col("forth")).alias("packets_ba"),
        F.sum(F.when(F.col("forth"), 0).otherwise(F.col("bytes"))).alias("bytes_ba"),
        F.min("t").alias("first_time"),
        F.max("t").alias("last_time"),
    )
