"""Passages that already stand in an earlier document, found by prefix-free parsing of the whole corpus.

A rolling hash picks triggers: of the 25-byte strings in each 50-byte window, the one with
the least hash. Equal windows have the same trigger at the same place, wherever they stand.
Consecutive windows with one trigger form a phrase, so every text is parsed into short
phrases that depend only on their own bytes, and copied text is parsed into the same phrases.

1. Parse: each phrase is looked up by its trigger. A phrase that an earlier document has is
   a copy as a whole. A phrase whose trigger no other document has can't hold a copy.
2. Dictionary: of phrases that share a trigger but differ, only the first of each kind
   remains. Their suffixes, cut to the window, are put in an order in which equal ones are
   neighbours, and each takes the first document of its neighbourhood.
3. Both answers return to the texts, where the covered bytes are cut out.

Lookups travel as packed arrays, one message for each task and bucket. A task answers what
it can from its own texts, so a passage in very many documents asks once for each task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowcast.llm.hashing import RUN_BYTES, range_hash, running_hash, text_runs
from flowcast.llm.workspace import Workspace, text_groups
from flowcast.sources.tables import read_table

TRIGGER = 25

_ASK = "bucket int, known boolean, trigger binary, phrase binary, start binary, windows binary, rows binary, ids binary, per binary"
_ANSWER = "part int, copied boolean, start binary, windows binary, rows binary"
_LAST = np.iinfo(np.int64).max


def _pack(array: np.ndarray) -> bytes:
    return np.ascontiguousarray(array).tobytes()


def _unpack(table: pa.Table, column: str, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(table.column(column).to_pylist()), dtype=kind)


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """Least of each ``width`` neighbours."""
    reach = 1
    while reach * 2 <= width:
        values, reach = np.minimum(values[:-reach], values[reach:]), reach * 2
    return np.minimum(values[: len(values) - (width - reach)], values[width - reach :]) if reach < width else values


def parse(data: np.ndarray, offsets: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """Phrases of a run of texts: text, first window, number of windows, trigger hash and phrase hash."""
    if len(data) < window:
        return tuple(np.zeros(0, dtype=t) for t in (np.int64, np.int64, np.int64, np.uint64, np.uint64))
    sums = running_hash(data)
    at = np.arange(len(data) - TRIGGER + 1)
    order = (range_hash(sums, at, at + TRIGGER) & np.uint64(0xFFFFFFFF00000000)) | at.astype(np.uint64)
    chosen = _least(order, window - TRIGGER + 1)
    whole = np.zeros(len(chosen), dtype=bool)
    for a, b in zip(offsets[:-1].tolist(), (offsets[1:] - window + 1).tolist()):
        whole[a : max(a, b)] = True
    new = whole.copy()
    new[1:] &= (chosen[1:] != chosen[:-1]) | ~whole[:-1]
    starts = np.flatnonzero(new)
    breaks = np.append(np.flatnonzero(new | ~whole), len(new))
    ends = breaks[np.searchsorted(breaks, starts, side="right")]
    place = (chosen[starts] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    text = np.searchsorted(offsets, starts, side="right") - 1
    trigger = range_hash(sums, place, place + TRIGGER)
    return text, starts - offsets[text], ends - starts, trigger, range_hash(sums, starts, ends + window - 1)


def _segments(texts: pa.Array, window: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """``text_runs`` with the position of the run's first byte in its text; very long texts come in overlapping pieces."""
    for first, data, offsets in text_runs(texts):
        if len(offsets) > 2 or len(data) <= 4 * RUN_BYTES:
            yield first, 0, data, offsets
            continue
        for a in range(0, len(data) - window + 1, 4 * RUN_BYTES):
            piece = data[a : a + 4 * RUN_BYTES + window - 1]
            yield first, a, piece, np.array([0, len(piece)])


def _in_order(ids: pa.Array, keys: pa.Array, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Rows by rising id, so that the first of equal phrases is that of the least id; null ids come last."""
    ids = ids.fill_null(_LAST).to_numpy(zero_copy_only=False)
    order = np.argsort(ids, kind="stable")
    return ids[order], keys.to_numpy(zero_copy_only=False)[order], texts.take(pa.array(order))


def _messages(ids, keys, row, trigger, phrase, start, windows, buckets: int) -> Iterator[pa.RecordBatch]:
    """Questions for each bucket, and as known answers what the rows at hand already tell."""
    if not len(row):
        return
    by = np.argsort(phrase, kind="stable")
    new = np.concatenate(([True], phrase[by][1:] != phrase[by][:-1]))
    first = by[np.flatnonzero(new)][np.cumsum(new) - 1]
    known = np.zeros(len(row), dtype=bool)
    known[by] = ids[row[by]] > ids[row[first]]
    bucket = np.where(known, row % buckets, (trigger >> np.uint64(32)).astype(np.int64) % buckets)
    order = np.argsort((bucket * 2 + known).astype(np.int32), kind="stable")
    group = (bucket * 2 + known)[order]
    out = []
    for own in np.split(order, np.flatnonzero(np.diff(group)) + 1):
        rows, per = np.unique(row[own], return_counts=True)
        asks = not known[own[0]]
        out.append(
            {
                "bucket": int(bucket[own[0]]),
                "known": not asks,
                "trigger": _pack(trigger[own].astype(np.uint32)) if asks else b"",
                "phrase": _pack(phrase[own]) if asks else b"",
                "start": _pack(start[own].astype(np.uint32)),
                "windows": _pack(windows[own].astype(np.uint8)),
                "rows": _pack(keys[rows]),
                "ids": _pack(ids[rows]),
                "per": _pack(per.astype(np.uint32)),
            }
        )
    schema = pa.schema([("bucket", pa.int32()), ("known", pa.bool_()), *((c, pa.binary()) for c in ("trigger", "phrase", "start", "windows", "rows", "ids", "per"))])
    yield pa.RecordBatch.from_pylist(out, schema=schema)


def _ask_phrases(window: int, buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, keys, texts = _in_order(*batch.columns)
            found = []
            for first, at, data, offsets in _segments(texts, window):
                text, start, *rest = parse(data, offsets, window)
                found.append((text + first, start + at, *rest))
            if found:
                row, start, windows, trigger, phrase = (np.concatenate(x) for x in zip(*found))
                yield from _messages(ids, keys, row, trigger, phrase, start, windows, buckets)

    return run


def _ask_suffixes(window: int, buckets: int):
    """Questions about each single window of the dictionary's phrases."""

    def run(texts: pa.Table, spans: pa.Table) -> pa.Table:
        keys, starts, counts = (_unpack(spans, c, t) for c, t in (("rows", np.int64), ("start", np.uint32), ("windows", np.uint8)))
        texts = texts.combine_chunks()
        ids, own, column = _in_order(*(texts.column(c).combine_chunks() for c in ("id", "row", "text")))
        by = np.argsort(keys, kind="stable")
        keys, starts, counts = keys[by], starts[by].astype(np.int64), counts[by].astype(np.int64)
        found = []
        for first, data, offsets in text_runs(column):
            n = len(offsets) - 1
            low, high = np.searchsorted(keys, own[first : first + n]), np.searchsorted(keys, own[first : first + n], side="right")
            if not (high > low).any():
                continue
            sums = running_hash(data)
            span = np.concatenate([np.arange(a, b) for a, b in zip(low, high)])
            row = np.repeat(np.arange(n), high - low)
            row, each = np.repeat(row, counts[span]), np.repeat(span, counts[span])
            step = np.arange(len(each)) - np.repeat(np.cumsum(counts[span]) - counts[span], counts[span])
            start = starts[each] + step
            found.append((row + first, start, range_hash(sums, offsets[row] + start, offsets[row] + start + window)))
        if not found:
            return pa.Table.from_batches([], pa.schema([("bucket", pa.int32()), ("known", pa.bool_()), *((c, pa.binary()) for c in ("trigger", "phrase", "start", "windows", "rows", "ids", "per"))]))
        row, start, suffix = (np.concatenate(x) for x in zip(*found))
        return pa.Table.from_batches(_messages(ids, own, row, suffix, suffix, start, np.ones(len(row)), buckets))

    return run


def _answer(buckets: int):
    """Which phrases an earlier document has, and which first phrases share their trigger with other ones."""

    def run(table: pa.Table) -> pa.Table:
        known = table.filter(table.column("known"))
        asked = table.filter(pa.compute.invert(table.column("known")))
        per = _unpack(known, "per", np.uint32)
        copied = [tuple(x) for x in [(np.repeat(_unpack(known, "rows", np.int64), per), _unpack(known, "start", np.uint32), _unpack(known, "windows", np.uint8))]]
        open_ = []
        per = _unpack(asked, "per", np.uint32)
        trigger = _unpack(asked, "trigger", np.uint32)
        if len(trigger):
            order = np.argsort(trigger, kind="stable")
            new = np.concatenate(([True], trigger[order][1:] != trigger[order][:-1]))
            shared = np.zeros(len(trigger), dtype=bool)
            shared[order] = np.bincount(np.cumsum(new) - 1)[np.cumsum(new) - 1] > 1
            pick = np.flatnonzero(shared)
            trigger, phrase = trigger[pick], _unpack(asked, "phrase", np.uint64)[pick]
            ids, keys = (np.repeat(_unpack(asked, c, np.int64), per)[pick] for c in ("ids", "rows"))
            start, windows = _unpack(asked, "start", np.uint32)[pick], _unpack(asked, "windows", np.uint8)[pick]
            if len(pick):
                order = np.lexsort((ids, phrase, trigger))
                trigger, phrase, ids, keys, start, windows = (x[order] for x in (trigger, phrase, ids, keys, start, windows))
                other = np.concatenate(([True], trigger[1:] != trigger[:-1]))
                kind = other | np.concatenate(([True], phrase[1:] != phrase[:-1]))
                kinds = np.cumsum(kind) - 1
                later = ids > ids[np.flatnonzero(kind)][kinds]
                group = np.cumsum(other) - 1
                varied = np.bincount(group[kind])[group] > 1
                copied.append((keys[later], start[later], windows[later]))
                left = ~later & varied
                open_ = [(keys[left], start[left], windows[left])]
        out = []
        for said, parts in ((True, copied), (False, open_)):
            if not parts:
                continue
            keys, start, windows = (np.concatenate(x) for x in zip(*parts))
            part = keys % buckets
            order = np.argsort(part.astype(np.int32), kind="stable")
            for own in np.split(order, np.flatnonzero(np.diff(part[order])) + 1):
                if len(own):
                    out.append({"part": int(part[own[0]]), "copied": said, "start": _pack(start[own]), "windows": _pack(windows[own]), "rows": _pack(keys[own])})
        schema = pa.schema([("part", pa.int32()), ("copied", pa.bool_()), *((c, pa.binary()) for c in ("start", "windows", "rows"))])
        return pa.Table.from_pylist(out, schema=schema)

    return run


def _cut(window: int):
    """Texts without their covered bytes, and where those bytes were."""

    def run(texts: pa.Table, spans: pa.Table) -> pa.Table:
        keys, starts, counts = (_unpack(spans, c, t) for c, t in (("rows", np.int64), ("start", np.uint32), ("windows", np.uint8)))
        by = np.argsort(keys, kind="stable")
        keys, starts, counts = keys[by], starts[by].astype(np.int64), counts[by].astype(np.int64)
        texts = texts.combine_chunks()
        own, out = texts.column("row").to_numpy(), []
        for first, data, offsets in text_runs(texts.column("text")):
            n = len(offsets) - 1
            low, high = np.searchsorted(keys, own[first : first + n]), np.searchsorted(keys, own[first : first + n], side="right")
            span = np.concatenate([np.arange(a, b) for a, b in zip(low, high)]) if (high > low).any() else np.zeros(0, dtype=np.int64)
            begin = np.repeat(offsets[:-1], high - low) + starts[span]
            change = np.bincount(begin, minlength=len(data) + 1) - np.bincount(begin + counts[span] + window - 1, minlength=len(data) + 1)
            gone = np.cumsum(change[:-1]) > 0
            edge = np.zeros(len(data) + 1, dtype=bool)
            edge[offsets] = True
            opens = np.flatnonzero(gone & np.concatenate(([True], ~gone[:-1]))[: len(gone)] | gone & edge[:-1])
            closes = np.flatnonzero(gone & (np.concatenate((~gone[1:], [True]))[: len(gone)] | edge[1:])) + 1
            text = np.searchsorted(offsets, opens, side="right") - 1
            per = np.concatenate(([0], np.cumsum(np.bincount(text, minlength=n)))).astype(np.int32)
            kept = np.concatenate(([0], np.cumsum(~gone)))[offsets]
            pairs = pa.StructArray.from_arrays([pa.array(opens - offsets[text]), pa.array(closes - offsets[text])], ["start", "end"])
            rest = pa.Array.from_buffers(pa.binary(), n, [None, pa.py_buffer(kept.astype(np.int32)), pa.py_buffer(data[~gone])])
            out.append(
                pa.RecordBatch.from_arrays(
                    [texts.column("id").combine_chunks().slice(first, n), pa.array(np.diff(offsets)), rest, pa.ListArray.from_arrays(pa.array(per), pairs)],
                    ["doc_id", "n_bytes", "kept", "removed"],
                )
            )
        return pa.Table.from_batches(out)

    return run


def remove_repeated_passages(docs: DataFrame, window: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, n_bytes, kept, removed)`` for every row of ``docs``.

    A byte is removed if it lies in a string of ``window`` bytes that also starts in a
    document with a smaller id. ``removed`` lists the maximal runs of such bytes, as offsets
    into the UTF-8 text, and ``kept`` holds the other bytes joined up.

    Matches never cross documents and are judged on the texts as given. A null text counts
    as empty; texts shorter than ``window`` keep everything. Rows that repeat an id never
    remove each other's text. A null id counts as the greatest. Other columns of ``docs``
    are not read; an empty table gives an empty result.
    """
    if not TRIGGER < window <= TRIGGER + 200:
        raise ValueError(f"window must be from {TRIGGER + 1} to {TRIGGER + 200} bytes")
    spark = docs.sparkSession
    space = Workspace(spark, "repeated-passages")
    buckets = text_groups(docs, text_col)
    ident, text = F.col(id_col).cast("bigint"), F.col(text_col)
    row = F.xxhash64(ident, text).bitwiseAND(F.lit(_LAST))
    texts = docs.select(ident.alias("id"), row.alias("row"), text.alias("text"))
    dealt = texts.withColumn("part", (F.col("row") % buckets).cast("int")).groupBy("part")

    asked = texts.mapInArrow(_ask_phrases(window, buckets), _ASK)
    phrases = space.keep(asked.groupBy("bucket").applyInArrow(_answer(buckets), _ANSWER), "phrases")
    suffixes = dealt.cogroup(phrases.where("not copied").groupBy("part")).applyInArrow(_ask_suffixes(window, buckets), _ASK)
    windows = space.keep(suffixes.groupBy("bucket").applyInArrow(_answer(buckets), _ANSWER), "windows")
    copied = phrases.unionByName(windows).where("copied")
    result = "doc_id bigint, n_bytes bigint, kept binary, removed array<struct<start: bigint, end: bigint>>"
    return dealt.cogroup(copied.groupBy("part")).applyInArrow(_cut(window), result)


def repeated_passage_digests(spark: SparkSession, root: str) -> DataFrame:
    """What stays of every document once passages of 50 bytes from earlier documents are cut, as counts and a digest."""
    cut = remove_repeated_passages(read_table(spark, root, "documents"))
    return cut.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).cast("bigint").alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
