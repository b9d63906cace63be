"""Documents packed into training sequences of fixed length, with as little padding as possible.

Only lengths matter to a packing, and there are at most as many lengths as a sequence has
tokens. So one plan is made for the histogram of lengths, whatever the number of documents:

1. Pieces above a third of the capacity are matched, at most two to a sequence: the longest
   one left with the longest that still fits beside it.
2. Shorter pieces go, longest first, where they leave the least room.

The plan says which ranks of each length go to which sequences. A piece finds its place from
its rank among pieces of equal length, which is counted in parts and never in one task.
"""

from __future__ import annotations

import base64
import os
import zlib
from array import array
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowcast.llm.hashing import IS_SPACE, range_hash, running_hash, text_runs
from flowcast.llm.workspace import Workspace
from flowcast.sources.tables import read_table

#: Ranks are counted in groups of about this many pieces.
RANK_GROUP = 50_000

#: Chunks of text whose ids a worker remembers; the first ones that it meets, which are mostly common.
REMEMBERED = 1_000_000

#: How the byte-level vocabulary splits a text before it merges bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"

_PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"


def _chunk_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Places where a text may be cut without any effect on its tokens, the starts of texts included.

    A token never joins a single blank or line feed to what stands before it. Cuts next to a
    character that may be white space of several bytes are left out.
    """
    padded = np.concatenate(([32, 32, 32], data, [32]))
    before3, before2, before, here, after = padded[:-4], padded[1:-3], padded[2:-2], padded[3:-1], padded[4:]
    wide = np.isin(after, (0xC2, 0xE1, 0xE2, 0xE3)) | (before2 == 0xC2) | (np.isin(before3, (0xE1, 0xE2, 0xE3)) & (before >= 0x80))
    cut = ((here == 0x20) | (here == 0x0A)) & ~IS_SPACE[before] & ~IS_SPACE[after] & ~wide
    cut = np.append(cut, False)
    cut[offsets] = True
    return np.flatnonzero(cut[:-1])


class Encoder:
    """Token ids of whole texts by a byte-level vocabulary; each different chunk of a run is encoded once."""

    def __init__(self, ranks: str) -> None:
        with open(ranks, "rb") as lines:
            merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("byte-level", pat_str=PATTERN, mergeable_ranks=merges, special_tokens={END_OF_TEXT: len(merges)})
        self.known: dict[int, bytes] = {}

    def _ids(self, chunk: str) -> bytes:
        ids = self.encoding.encode(chunk, allowed_special="all") if END_OF_TEXT in chunk else self.encoding.encode_ordinary(chunk)
        return array("I", ids).tobytes()

    def __call__(self, texts: pa.Array) -> Iterator[np.ndarray]:
        for _, data, offsets in text_runs(texts):
            starts = _chunk_starts(data, offsets)
            if not len(starts):
                yield from (np.zeros(0, dtype="<u4") for _ in offsets[1:])
                continue
            ends = np.append(starts[1:], len(data))
            hashes, first, chunk = np.unique(range_hash(running_hash(data), starts, ends), return_index=True, return_inverse=True)
            raw, found = data.tobytes(), []
            for key, a, b in zip(hashes.tolist(), starts[first].tolist(), ends[first].tolist()):
                ids = self.known.get(key)
                if ids is None:
                    ids = self._ids(raw[a:b].decode())
                    if len(self.known) < REMEMBERED:
                        self.known[key] = ids
                found.append(ids)
            ids = np.frombuffer(b"".join(found), dtype="<u4")
            sizes = np.fromiter(map(len, found), dtype=np.int64, count=len(found)) // 4
            before = np.cumsum(sizes) - sizes
            ends = np.cumsum(sizes[chunk])
            place = np.arange(ends[-1]) + np.repeat(before[chunk] - (ends - sizes[chunk]), sizes[chunk])
            bounds = np.concatenate(([0], ends))[np.searchsorted(starts, offsets)]
            ids = ids[place]
            yield from (ids[a:b] for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()))


_ENCODERS: dict[str, Encoder] = {}


def _pieces(ranks: str, capacity: int, end_id: int, with_ids: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if ranks not in _ENCODERS:
            _ENCODERS[ranks] = Encoder(ranks)
        encode = _ENCODERS[ranks]
        for batch in batches:
            out = defaultdict(list)
            for doc_id, ids in zip(batch.column(0).to_pylist(), encode(batch.column(1))):
                ids = np.append(ids, np.uint32(end_id)).astype("<u4")
                first = len(ids) % capacity or capacity
                for piece, start in enumerate([0, *range(first, len(ids), capacity)]):
                    own = ids[start : first + piece * capacity]
                    row = (doc_id, piece, start, len(own), zlib.crc32(own.tobytes()), *([own] if with_ids else []))
                    for k, value in enumerate(row):
                        out[k].append(value)
            if out:
                kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32()))
                names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"]
                yield pa.RecordBatch.from_arrays([pa.array(out[k], kinds[k]) for k in sorted(out)], names[: len(out)])

    return run


def plan_packing(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """``(length, first rank, count, first sequence, offset)``: where pieces of each length go.

    ``counts`` has the number of pieces of each length up to ``capacity``. Ranks count from
    0 for each length, and consecutive ranks of a row go to consecutive sequences.
    """
    left = {length: n for length, n in counts.items() if n > 0 and length > 0}
    used, plan, sequences = defaultdict(int), [], 0
    rooms: dict[int, list[tuple[int, int]]] = defaultdict(list)  # sequences by the room left in them
    gaps: list[int] = []

    def place(length: int, n: int, first: int, offset: int) -> None:
        plan.append((length, used[length], n, first, offset))
        used[length] += n
        left[length] -= n

    def leave(room: int, first: int, n: int) -> None:
        if room and n:
            if not rooms[room]:
                insort(gaps, room)
            rooms[room].append((first, n))

    large = sorted(length for length in left if 3 * length > capacity)
    while large:
        length = large[-1]
        partners = [x for x in large[: bisect_left(large, capacity - length + 1)] if left[x] > (x == length)]
        if partners:
            other = partners[-1]
            n = left[length] // 2 if other == length else min(left[length], left[other])
            place(length, n, sequences, 0)
            place(other, n, sequences, length)
            leave(capacity - length - other, sequences, n)
        else:
            n = left[length]
            place(length, n, sequences, 0)
            leave(capacity - length, sequences, n)
        sequences += n
        large = [x for x in large if left[x]]

    for length in sorted((x for x in left if left[x]), reverse=True):
        while left[length]:
            at = bisect_left(gaps, length)
            if at == len(gaps):
                n = -(-left[length] // (capacity // length))
                leave(capacity, sequences, n)
                sequences += n
                continue
            room = gaps[at]
            first, n = rooms[room].pop()
            if not rooms[room]:
                gaps.pop(at)
            each = min(room // length, left[length])
            filled = min(n, left[length] // each)
            for k in range(each):
                place(length, filled, first, capacity - room + k * length)
            leave(room - each * length, first, filled)
            leave(room, first + filled, n - filled)
    return plan


def _placed(plan: list[tuple[int, int, int, int, int]]):
    """Looks up the sequence and offset of each piece by its length and rank."""
    table = np.array(sorted(plan), dtype=np.int64).reshape(-1, 5)
    lengths, starts = np.unique(table[:, 0], return_index=True)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "rank"))
            at = np.zeros(len(length), dtype=np.int64)
            for own in np.unique(length):
                k = np.searchsorted(lengths, own)
                ranks = table[starts[k] : starts[k + 1] if k + 1 < len(starts) else len(table), 1]
                mine = length == own
                at[mine] = starts[k] + np.searchsorted(ranks, rank[mine], side="right") - 1
            found = (table[at, 3] + rank - table[at, 1], table[at, 4])
            columns = [batch.column(c) for c in ("doc_id", "piece", "start", "length", "ids_crc32")]
            names = ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
            yield pa.RecordBatch.from_arrays([*columns, *map(pa.array, found)], names)

    return run


def pack_documents(
    docs: DataFrame, ranks: str, capacity: int = 1024, end_id: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``(doc_id, piece, start, length, ids_crc32, sequence_id, offset)``: where each piece of a document goes.

    A document is its text's token ids and ``end_id``. One longer than ``capacity`` is cut
    into full pieces, of which only the first may be shorter. ``ranks`` is the path of the
    vocabulary, tokens in base 64 with their ranks, in a file that every executor can read.

    A null or empty text is its end id alone. Repeated rows and null ids are packed like all
    others. Other columns of ``docs`` are not read; an empty table gives an empty result.
    """
    space = Workspace(docs.sparkSession, "packing")
    texts = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    pieces = space.keep(texts.mapInArrow(_pieces(ranks, capacity, end_id, False), _PIECES), "pieces")
    total = pieces.count()
    part = F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(max(1, total // RANK_GROUP)))
    pieces = pieces.withColumn("part", part)
    counts = space.keep(pieces.groupBy("length", "part").agg(F.count("*").alias("n")), "lengths")
    before = F.sum("n").over(Window.partitionBy("length").orderBy("part")) - F.col("n")
    own = F.row_number().over(Window.partitionBy("length", "part").orderBy("doc_id", "piece", "ids_crc32"))
    ranked = pieces.withColumn("own", own).join(counts.withColumn("before", before).drop("n"), ["length", "part"])
    plan = plan_packing({r[0]: r[1] for r in counts.groupBy("length").agg(F.sum("n")).collect()}, capacity)
    ranked = ranked.withColumn("rank", F.col("before") + F.col("own") - 1).drop("own", "before", "part")
    return ranked.mapInArrow(_placed(plan), f"{_PIECES}, sequence_id bigint, offset bigint")


def packed_sequences(docs: DataFrame, places: DataFrame, ranks: str, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """``(sequence_id, ids)``: the token ids of each sequence, for ``places`` that ``pack_documents`` gave for ``docs``."""
    pieces = docs.select("doc_id", "text").mapInArrow(_pieces(ranks, capacity, end_id, True), f"{_PIECES}, ids array<int>")
    keys = ["doc_id", "piece", "ids_crc32"]
    pieces = pieces.join(places.select(*keys, "sequence_id", "offset"), keys)
    ordered = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return pieces.groupBy("sequence_id").agg(F.flatten(F.transform(ordered, lambda x: x["ids"])).alias("ids"))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents in sequences of 1024 tokens, by the byte-level vocabulary in the folder ``TOKENIZER_DIR``."""
    return pack_documents(read_table(spark, root, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
