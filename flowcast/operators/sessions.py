"""Sessions of traffic between two addresses, and how many of them go on at once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowcast.operators.series import MICROS

SESSION_GAP = 30.0

#: Seconds of a run whose session starts and ends are swept in one piece.
SWEEP_SECONDS = 10


def micros(seconds: Column | str) -> Column:
    """Seconds as whole microseconds, in which times are compared."""
    return F.round(F.col(seconds) * MICROS if isinstance(seconds, str) else seconds * MICROS).cast("bigint")


def conversation_sessions(rows: DataFrame, gap: float = SESSION_GAP) -> DataFrame:
    """The traffic between every two addresses of a run, split where it pauses for ``gap`` seconds or more.

    ``rows`` has ``run_id, src_ip, dst_ip, t, length``; both directions count together, and rows
    without one of the addresses are left out. Packets within one ``gap``-wide slot of time can't be
    in different sessions, so they are summed up first, before anything is shuffled. What a
    busy conversation leaves is one row for each slot of its run, however many packets it has.
    """
    width = int(round(gap * MICROS))
    slots = (
        rows.where("src_ip is not null and dst_ip is not null")
        .select(
            "run_id",
            F.least("src_ip", "dst_ip").alias("ip_a"),
            F.greatest("src_ip", "dst_ip").alias("ip_b"),
            micros("t").alias("at"),
            F.coalesce(F.col("length").cast("bigint"), F.lit(0)).alias("bytes"),
        )
        .groupBy("run_id", "ip_a", "ip_b", F.floor(F.col("at") / width).alias("slot"))
        .agg(F.min("at").alias("first"), F.max("at").alias("last"), F.count("*").alias("packets"), F.sum("bytes").alias("bytes"))
    )
    pair = Window.partitionBy("run_id", "ip_a", "ip_b").orderBy("slot")
    opens = F.coalesce((F.col("first") - F.lag("last").over(pair) >= width).cast("bigint"), F.lit(1))
    slots = slots.withColumn("opens", opens).withColumn("session", F.sum("opens").over(pair))
    return slots.groupBy("run_id", "ip_a", "ip_b", "session").agg(
        (F.min("first") / MICROS).alias("start_time"),
        (F.max("last") / MICROS).alias("end_time"),
        F.sum("packets").alias("packets"),
        F.sum("bytes").alias("bytes"),
    )


def peak_conversations(sessions: DataFrame) -> DataFrame:
    """Each run's number of sessions, the most that were open at one moment, and the first such moment.

    A session is open from its first to its last packet, both included. Starts and ends are summed up
    by moment and swept in time order. Long runs are swept in pieces that know how many sessions
    were open before them, so no two sessions are ever compared.
    """
    start = sessions.select("run_id", micros("start_time").alias("at"), F.lit(1).alias("opened"), F.lit(0).alias("closed"))
    end = sessions.select("run_id", micros("end_time").alias("at"), F.lit(0).alias("opened"), F.lit(1).alias("closed"))
    piece = F.floor(F.col("at") / (SWEEP_SECONDS * MICROS)).alias("piece")
    moments = start.unionByName(end).groupBy("run_id", piece, "at").agg(F.sum("opened").alias("opened"), F.sum("closed").alias("closed"))

    earlier = Window.partitionBy("run_id").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    pieces = moments.groupBy("run_id", "piece").agg(F.sum(F.col("opened") - F.col("closed")).alias("change"))
    pieces = pieces.select("run_id", "piece", F.coalesce(F.sum("change").over(earlier), F.lit(0)).alias("before"))
    upto = Window.partitionBy("run_id", "piece").orderBy("at")
    # What closes at this very moment is still open.
    now = F.sum(F.col("opened") - F.col("closed")).over(upto) + F.col("closed")
    swept = moments.withColumn("now", now).join(pieces, ["run_id", "piece"])
    best = F.max(F.struct((F.col("before") + F.col("now")).alias("peak"), (-F.col("at")).alias("sooner")))
    found = swept.groupBy("run_id").agg(F.sum("opened").alias("sessions"), best.alias("best"))
    return found.select("run_id", "sessions", F.col("best.peak").alias("peak"), (-F.col("best.sooner") / MICROS).alias("peak_time"))
