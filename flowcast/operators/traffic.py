"""Who sends how much to whom: subtotals, peers, heavy senders, and packet sizes and gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowcast.operators.joins import stored_side
from flowcast.operators.series import MICROS
from flowcast.operators.sessions import micros

#: Lanes and buckets that hold the bytes of a run's senders; an address that isn't heavy passes
#: all lanes with a chance of at most (100 / 4096) ** 4.
LANES, BUCKETS = 4, 4096

#: 2 ** 12 registers keep the standard error of a count at 1.6 percent; small counts are exact.
SKETCH_SIZE = 12

QUANTILES = (0.5, 0.9, 0.99)

#: The rank of a quantile is off by at most one part in this many.
RANK_ACCURACY = 1000

#: Seconds of a run within which gaps between packets are taken in one piece.
GAP_SECONDS = 10


def traffic_report(packets: DataFrame) -> DataFrame:
    """Packets and bytes by run, protocol stack and service port, with every subtotal and the grand total.

    The service port is the smaller one. A column that is summed over is null and has its flag
    set, which tells a subtotal from packets without a port. Packets are counted once at the
    finest level, and only these counts are added up for the eight grouping sets.
    """
    finest = packets.groupBy("run_id", "protocols", F.least("src_port", "dst_port").alias("port")).agg(
        F.count("*").alias("packets"), F.sum(F.coalesce(F.col("length").cast("bigint"), F.lit(0))).alias("bytes")
    )
    summed = lambda c: (F.grouping(c) == 1)
    return finest.cube("run_id", "protocols", "port").agg(
        summed("run_id").alias("all_runs"),
        summed("protocols").alias("all_protocols"),
        summed("port").alias("all_ports"),
        F.sum("packets").alias("packets"),
        F.sum("bytes").alias("bytes"),
    )


def peer_summaries(rows: DataFrame) -> DataFrame:
    """A mergeable summary of the different peers of each address in each minute of its run.

    ``rows`` has ``run_id, src_ip, dst_ip, t``. Peers are addresses that were sent to or heard from;
    an address is no peer of its own. Summaries have a bounded size, whatever the traffic.
    """
    ends = rows.where("src_ip <> dst_ip").select(
        "run_id",
        F.floor(F.col("t") / 60).cast("bigint").alias("minute"),
        F.explode(F.array(F.struct(F.col("src_ip").alias("ip"), F.col("dst_ip").alias("peer")), F.struct(F.col("dst_ip").alias("ip"), F.col("src_ip").alias("peer")))).alias("end"),
    )
    return ends.groupBy("run_id", "end.ip", "minute").agg(F.hll_sketch_agg("end.peer", F.lit(SKETCH_SIZE)).alias("peers"))


def peers_in_periods(summaries: DataFrame, minutes: int = 10) -> DataFrame:
    """The number of different peers of each address in periods of whole minutes, from stored summaries alone."""
    if minutes < 1:
        raise ValueError("a period has at least one minute")
    start = (F.floor(F.col("minute") / minutes) * (60.0 * minutes)).cast("double").alias("period_start")
    merged = summaries.groupBy("run_id", "ip", start).agg(F.hll_union_agg("peers").alias("peers"))
    return merged.select("run_id", "ip", "period_start", F.hll_sketch_estimate("peers").alias("peers"))


def heaviest_talkers(packets: DataFrame, percent: int = 1) -> DataFrame:
    """The addresses that sent at least ``percent`` of their run's bytes, with their exact bytes.

    The first pass adds up bytes in a fixed number of buckets for each run. Every heavy address makes
    its bucket heavy in each of the lanes, where addresses are hashed anew. The second pass adds up
    only addresses whose buckets are all heavy, so memory doesn't grow with the number of addresses.
    Runs without bytes give no rows.
    """
    sent = packets.where("src_ip is not null").select("run_id", "src_ip", F.coalesce(F.col("length").cast("bigint"), F.lit(0)).alias("bytes"))
    bucket = lambda lane: F.pmod(F.xxhash64("src_ip", lane), F.lit(BUCKETS)).cast("int")
    lanes = sent.withColumn("lane", F.explode(F.array(*map(F.lit, range(LANES)))))
    sums = lanes.groupBy("run_id", "lane", bucket(F.col("lane")).alias("bucket")).agg(F.sum("bytes").alias("bytes"))
    total = F.sum("bytes").over(Window.partitionBy("run_id", "lane"))
    heavy = sums.withColumn("run_bytes", total).where((F.col("run_bytes") > 0) & (F.col("bytes") * 100 >= F.col("run_bytes") * percent))
    places = F.collect_set(F.col("lane") * BUCKETS + F.col("bucket")).alias("places")
    heavy = stored_side(heavy.groupBy("run_id").agg(places, F.max("run_bytes").alias("run_bytes")))

    held = [F.array_contains("places", F.lit(lane * BUCKETS) + bucket(F.lit(lane))) for lane in range(LANES)]
    maybe = sent.join(heavy, "run_id").where(held[0] & held[1] & held[2] & held[3])
    found = maybe.groupBy("run_id", "src_ip").agg(F.sum("bytes").alias("bytes"), F.max("run_bytes").alias("run_bytes"))
    return found.where(F.col("bytes") * 100 >= F.col("run_bytes") * percent)


def packet_gaps(rows: DataFrame) -> DataFrame:
    """``(run_id, value)``: microseconds from each packet of a run to the next, for rows with ``run_id`` and ``t``.

    Gaps are taken within short pieces of the run, and between the last packet of one piece and the
    first of the next, so that a busy run spreads over many tasks.
    """
    at = micros("t")
    times = rows.select("run_id", at.alias("at"), F.floor(at / (GAP_SECONDS * MICROS)).alias("piece"))
    before = F.lag("at").over(Window.partitionBy("run_id", "piece").orderBy("at"))
    within = times.select("run_id", (F.col("at") - before).alias("value"))
    pieces = times.groupBy("run_id", "piece").agg(F.min("at").alias("first"), F.max("at").alias("last"))
    between = pieces.select("run_id", (F.col("first") - F.lag("last").over(Window.partitionBy("run_id").orderBy("piece"))).alias("value"))
    return within.unionByName(between).where("value is not null")


def packet_quantiles(packets: DataFrame, timed: DataFrame) -> DataFrame:
    """Quantiles of packet lengths and of gaps between packets, for each run, with the number of values.

    ``packets`` has ``length``, ``timed`` has the times ``t`` of the packets whose gaps count. Quantiles come
    from mergeable summaries: each is a measured value whose rank is off by at most one in ``RANK_ACCURACY``.
    """
    lengths = packets.where("length is not null").select("run_id", F.lit("length").alias("measure"), F.col("length").cast("bigint").alias("value"))
    gaps = packet_gaps(timed).select("run_id", F.lit("gap").alias("measure"), "value")
    values = F.percentile_approx("value", list(QUANTILES), RANK_ACCURACY).alias("values")
    found = lengths.unionByName(gaps).groupBy("run_id", "measure").agg(F.count("*").alias("n"), values)
    found = found.select("run_id", "measure", "n", F.posexplode("values").alias("place", "value"))
    q = F.element_at(F.array(*map(F.lit, QUANTILES)), F.col("place") + 1)
    unit = F.when(F.col("measure") == "gap", float(MICROS)).otherwise(1.0)
    return found.select("run_id", "measure", q.alias("q"), "n", (F.col("value") / unit).alias("value"))
