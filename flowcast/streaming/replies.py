"""Requests to servers matched with their replies while packets arrive.

Both directions of a flow meet in one of a fixed number of buckets, where requests are joined with
the first packet the other way. A request is returned as soon as its reply is there, or once
no reply can come any more. State holds the requests that still wait, and the latest packets, which a
repeated or late row could match; everything older is forgotten.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

REPLY_SECONDS = 30
SERVICE_PORTS = 1024

#: How far packets may be out of order between micro-batches; within one they are put in order.
LATE_SECONDS = 5

#: Groups that all flows are dealt over. Each holds many flows, so that they are matched together.
BUCKETS = 256

SECOND = 1_000_000_000

ENDS = ["run_id", "src_ip", "src_port", "dst_ip", "dst_port"]
SWAPPED = ["run_id", "dst_ip", "dst_port", "src_ip", "src_port"]
MATCHES_SCHEMA = "run_id string, src_ip string, src_port int, dst_ip string, dst_port int, request long, reply long"
STATE_SCHEMA = (
    "run_id array<string>, src_ip array<string>, src_port array<int>, dst_ip array<string>, dst_port array<int>,"
    " at array<long>, waits array<boolean>"
)
REPLIES_SCHEMA = "run_id string, src_ip string, src_port int, dst_ip string, dst_port int, request_time decimal(19,9), reply_time decimal(19,9)"


def first_replies(requests: pd.DataFrame, packets: pd.DataFrame) -> pd.DataFrame:
    """``requests`` in time order with ``reply``: when the first later packet went the other way, within ``REPLY_SECONDS``."""
    back = packets[[*SWAPPED, "at"]].set_axis([*ENDS, "at"], axis=1).assign(reply=packets["at"].astype("Int64"))
    return pd.merge_asof(
        requests.sort_values("at"),
        back.sort_values("at"),
        on="at",
        by=ENDS,
        direction="forward",
        allow_exact_matches=False,
        tolerance=REPLY_SECONDS * SECOND,
    )


def _bucket_matches(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    columns = [*ENDS, "at", "waits"]
    parts = [pd.DataFrame(dict(zip(columns, map(list, state.get))))] if state.exists else []
    if not state.hasTimedOut:
        parts += [f[[*ENDS, "at"]].drop_duplicates().assign(waits=lambda rows: rows["dst_port"] < SERVICE_PORTS) for f in frames if len(f)]
    # What is known already comes first, so a repeated row never waits again.
    packets = pd.concat(parts, ignore_index=True).drop_duplicates([*ENDS, "at"])
    packets = packets.astype({"src_port": "int64", "dst_port": "int64", "at": "int64", "waits": bool})
    watermark = state.getCurrentWatermarkMs() * 1_000_000
    now = max(watermark, int(packets["at"].max()))

    found = first_replies(packets[packets["waits"]], packets)
    over = found["reply"].notna() | (found["at"] + (REPLY_SECONDS + LATE_SECONDS) * SECOND < now)
    waiting = found.loc[~over, columns]
    recent = packets[packets["at"] >= now - LATE_SECONDS * SECOND].assign(waits=False)
    kept = pd.concat([waiting, recent], ignore_index=True).drop_duplicates([*ENDS, "at"])
    if len(kept):
        state.update(tuple(kept[c].tolist() for c in columns))
        due = int(waiting["at"].min()) + (REPLY_SECONDS + LATE_SECONDS) * SECOND if len(waiting) else now
        state.setTimeoutTimestamp(max(due, watermark) // 1_000_000 + 1)
    elif state.exists:
        state.remove()
    if over.any():
        yield found.loc[over, [*ENDS, "at", "reply"]].rename(columns={"at": "request"})


def request_replies(packets: DataFrame) -> DataFrame:
    """Each request of a packet stream with the time of its reply, or null if none came within 30 seconds.

    A request is a packet to a port below 1024, its reply the first later packet the other way.
    Repeated rows are one request. Rows without an address, port or capture time take no part. The
    stream has to be in order of ``real_timestamp``, up to a few seconds between micro-batches.
    """
    ends = [F.struct(F.col(f"{end}_ip").alias("ip"), F.col(f"{end}_port").alias("port")) for end in ("src", "dst")]
    bucket = F.pmod(F.xxhash64("run_id", F.least(*ends), F.greatest(*ends)), F.lit(BUCKETS))
    rows = packets.dropna(subset=[*ENDS, "real_timestamp"]).select(
        *ENDS, bucket.alias("bucket"), (F.col("real_timestamp") * SECOND).cast("bigint").alias("at"), F.col("real_timestamp").cast("timestamp").alias("seen_at")
    )
    rows = rows.withWatermark("seen_at", f"{LATE_SECONDS} seconds")
    found = rows.groupBy("bucket").applyInPandasWithState(_bucket_matches, MATCHES_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.EventTimeTimeout)
    exact = lambda c: (F.col(c).cast("decimal(19,0)") / F.lit(SECOND).cast("decimal(10,0)")).cast("decimal(19,9)")
    return found.select(*ENDS, exact("request").alias("request_time"), exact("reply").alias("reply_time"))
