"""Learning-switch log analysis: address tables, port resolution and installed flow rules.

Each packet-in message first teaches its switch that ``src`` is on
``in_port``, then looks up ``dst``. Resolution is an inclusive backward as-of
lookup per ``(switch, MAC)``: learn rows and probe rows are unioned and the
last learned port is carried forward in sequence order, learning first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


# Sequence numbers per block in port resolution. A window partition holds one
# (switch, MAC, block), so a hot MAC is cut into bounded pieces.
BLOCK_SEQ = 1 << 20


def resolve_ports(packet_in: DataFrame, block_seq: int = BLOCK_SEQ) -> DataFrame:
    """Each message with the port its destination resolves to, or ``flooded`` when unknown.

    A segmented scan: within each ``(dpid, mac, seq block)`` a running
    ``last(port, ignorenulls)`` finds the latest learn at or before each probe;
    a probe with no learn earlier in its block takes the last port learned in
    an earlier block, from a per-block summary one row per block. No window
    partition exceeds ``2 * block_seq`` rows, however skewed the MACs are, and
    probe rows carry the message columns so nothing is joined back.
    """
    learned = packet_in.select("dpid", F.col("src").alias("mac"), "seq", F.col("in_port").alias("port"))
    return resolve_messages(learned, packet_in, block_seq)


def resolve_messages(learned: DataFrame, messages: DataFrame, block_seq: int = BLOCK_SEQ) -> DataFrame:
    """``resolve_ports`` for some messages only, given all ports learned as ``dpid, mac, seq, port``."""
    block = F.floor(F.col("seq") / F.lit(int(block_seq))).cast("long")
    no_long, no_text = F.lit(None).cast("long"), F.lit(None).cast("string")
    learn = learned.select(
        "dpid", "mac", "seq", F.lit(0).alias("kind"), F.col("port").cast("long").alias("port"),
        no_text.alias("m_src"), no_text.alias("m_dst"), no_long.alias("m_in_port"),
    )
    probe = messages.select(
        "dpid", F.col("dst").alias("mac"), "seq", F.lit(1).alias("kind"), no_long.alias("port"),
        F.col("src").alias("m_src"), F.col("dst").alias("m_dst"), F.col("in_port").alias("m_in_port"),
    )
    marks = learn.unionByName(probe).withColumn("block", block)
    running = Window.partitionBy("dpid", "mac", "block").orderBy("seq", "kind").rowsBetween(Window.unboundedPreceding, 0)
    marks = marks.withColumn("in_block", F.last("port", ignorenulls=True).over(running))
    summary = marks.groupBy("dpid", "mac", "block").agg(
        F.max_by("port", F.when(F.col("kind") == 0, F.col("seq"))).alias("block_port")
    )
    earlier = Window.partitionBy("dpid", "mac").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = summary.select("dpid", "mac", "block", F.last("block_port", ignorenulls=True).over(earlier).alias("carried"))
    probes = marks.filter(F.col("kind") == 1).join(carried, ["dpid", "mac", "block"], "left")
    out_port = F.coalesce(F.col("in_block"), F.col("carried"))
    return probes.select(
        "seq", "dpid", F.col("m_src").alias("src"), F.col("m_dst").alias("dst"), F.col("m_in_port").alias("in_port"),
        out_port.alias("out_port"), out_port.isNull().alias("flooded"),
    )


def address_table(packet_in: DataFrame) -> DataFrame:
    """Latest ingress port per ``(switch, source MAC)``; entries never expire."""
    return packet_in.groupBy("dpid", F.col("src").alias("mac")).agg(F.max_by("in_port", "seq").alias("port"))


def flow_rules(resolved: DataFrame) -> DataFrame:
    """From resolved, non-flooded messages: the latest output port per ``(switch, in_port, dst)``."""
    return (
        resolved.filter(~F.col("flooded"))
        .groupBy("dpid", "in_port", "dst")
        .agg(F.max_by("out_port", "seq").alias("out_port"))
    )


def last_messages(packet_in: DataFrame) -> DataFrame:
    """The last message of each match ``(switch, in_port, dst)``."""
    return packet_in.groupBy("dpid", "in_port", "dst").agg(F.max_by("src", "seq").alias("src"), F.max("seq").alias("seq"))


def installed_rules(learned: DataFrame, last: DataFrame) -> DataFrame:
    """The rules at the end of the log, from all learned ports and the last message of each match.

    A learned address is never forgotten, so when a match's last message was flooded, all were:
    the other messages need no lookup.
    """
    return resolve_messages(learned, last).filter(~F.col("flooded")).select("dpid", "in_port", "dst", "out_port")


def stale_rules(rules: DataFrame, addresses: DataFrame) -> DataFrame:
    """Rules whose output port is not the one that the switch last learned for their destination."""
    current = addresses.select("dpid", F.col("mac").alias("dst"), F.col("port").alias("current_port"))
    return rules.join(current, ["dpid", "dst"]).where("out_port != current_port").select(
        "dpid", "in_port", "dst", "out_port", "current_port"
    )
