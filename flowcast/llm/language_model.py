"""Log probabilities of texts under a two-word model that fits into a log-frequency Bloom filter.

1. All training words are counted exactly. Words with at least one in 2**20 tokens are
   frequent; there can be no more than 2**20 of them, so they are sent to every worker.
2. All pairs go into the filter, which has one segment for each bucket of pairs. A pair of
   count c is entered once for each power of two up to c. To read a count, one power after
   another is probed until one is missing.
3. Pairs that begin with a frequent word and make up at least one in 2**24 tokens, of which
   there can be no more than 2**24, have segments of their own that are sent to every worker.
   Tokens whose pair isn't among them are sent to the bucket of their pair instead, or to
   that of the first word if it is rare, where its count is known as well. Two frequent words
   are sent as their places among the frequent words, which takes a third of the space of their hashes.
4. A pair's probability is its discounted share of the first word's count, plus what that
   word's pairs leave over times the second word's own probability. This is mixed with the
   second word's own probability.
5. Rare words look up their exact counts where those are kept, and bring the share of their
   pair along, so that a word scores alike whether it counts as rare or not. Each has less than
   one in 2**20 tokens, so no lookup group is large.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowcast.llm.hashing import mix, text_runs, word_hashes
from flowcast.llm.workspace import Workspace, text_groups
from flowcast.sources.tables import read_table

FREQUENT, COMMON = 2**-20, 2**-24
BITS_PER_ENTRY, PROBES = 12, 6

#: Questions that a worker gathers before it passes them on.
QUESTIONS = 2**19

DISCOUNT, PAIR_WEIGHT = 0.75, 0.5

#: The token after a text's last word, and what stands before its first.
END = np.uint64(0x243F6A8885A308D3)

_COUNTS = "bucket int, keys binary, counts binary"
_PARTS = "kind int, bucket int, keys binary, extra binary, rows binary, per binary, sums binary"
_DOC = np.dtype([("row", "<i8"), ("id", "<i8"), ("null", "?"), ("held_out", "?"), ("tokens", "<i8"), ("known", "<i8"), ("base", "<f8"), ("score", "<f8")])


def _array(table: pa.Table, column: str, kind) -> np.ndarray:
    return np.frombuffer(b"".join(table.column(column).to_pylist()), dtype=kind)


def _tokens(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For runs of texts, the first row, all tokens with each text's end, and where each text starts."""
    for first, data, offsets in text_runs(texts):
        words, before = word_hashes(data, offsets)
        starts = before + np.arange(len(before))
        tokens = np.full(starts[-1], END)
        tokens[np.arange(len(words)) + np.searchsorted(before[1:], np.arange(len(words)), side="right")] = words
        yield first, tokens, starts


def _pair(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return mix(first * np.uint64(0x9E3779B97F4A7C15) + second)


def _placed(pairs: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Pairs after frequent words, marked with the place of that word."""
    return (pairs & ~np.uint64((1 << 20) - 1)) | at.astype(np.uint64)


def _packed(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Pairs of frequent words as the places of both, which take 20 bits each: five bytes a pair."""
    places = first.astype("<u8") | second.astype("<u8") << np.uint64(20)
    return places.view(np.uint8).reshape(-1, 8)[:, :5]


def _unpacked(packed: np.ndarray, words: np.ndarray) -> np.ndarray:
    """The words of packed pairs."""
    places = np.zeros((len(packed) // 5, 8), dtype=np.uint8)
    places[:, :5] = packed.reshape(-1, 5)
    places = places.view("<u8")[:, 0]
    first, second = places & np.uint64((1 << 20) - 1), places >> np.uint64(20)
    return np.stack([words[first.astype(np.int64)], words[second.astype(np.int64)]], axis=1)


def _dealt(keys: np.ndarray, buckets: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each bucket of ``keys`` that isn't empty, and where its keys stand."""
    bucket = ((keys >> np.uint64(32)) % np.uint64(buckets)).astype(np.int32)
    order = np.argsort(bucket, kind="stable")
    for p in np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1) if len(keys) else ():
        yield int(bucket[p[0]]), p


def _places(sorted_keys: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each key stands in ``sorted_keys``, and whether it does."""
    if not len(sorted_keys):
        return np.zeros(len(keys), dtype=np.int64), np.zeros(len(keys), dtype=bool)
    at = np.minimum(np.searchsorted(sorted_keys, keys), len(sorted_keys) - 1)
    return at, sorted_keys[at] == keys


def _count(buckets: int, frequent: Broadcast | None = None):
    """Counts of all words, or of all pairs, summed up for each batch.

    Pairs after a rare word are dealt by that word, to buckets from ``buckets`` on. Their keys
    are the word and the pair, one after the other, once for each time they occur.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, after_rare = [], []
            for _, tokens, starts in _tokens(batch.column(0)):
                if frequent is None:
                    found.append(tokens)
                    continue
                follows = np.ones(len(tokens), dtype=bool)
                follows[starts[:-1]] = False
                second = np.flatnonzero(follows)
                at, known = _places(frequent.value[0], tokens[second - 1])
                # The history's place fills the low 20 bits, so that its share can be summed up later.
                pairs = _pair(tokens[second - 1], tokens[second])
                found.append(_placed(pairs[known], at[known]))
                after_rare.append(np.stack([tokens[second - 1][~known], pairs[~known]], axis=1))
            keys, counts = np.unique(np.concatenate(found), return_counts=True) if found else ((), ())
            if len(keys):
                bucket = ((keys >> np.uint64(32)) % np.uint64(buckets)).astype(np.int32)
                order = np.argsort(bucket, kind="stable")
                parts = np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1)
                columns = (
                    pa.array([int(bucket[p[0]]) for p in parts], pa.int32()),
                    pa.array([keys[p].tobytes() for p in parts], pa.binary()),
                    pa.array([counts[p].astype(np.uint32).tobytes() for p in parts], pa.binary()),
                )
                yield pa.RecordBatch.from_arrays(list(columns), ["bucket", "keys", "counts"])
            pairs = np.concatenate(after_rare) if after_rare else np.zeros((0, 2), dtype=np.uint64)
            if len(pairs):
                parts = [(k + buckets, pairs[p].tobytes(), b"") for k, p in _dealt(pairs[:, 0], buckets)]
                columns = (pa.array(x, t) for x, t in zip(zip(*parts), (pa.int32(), pa.binary(), pa.binary())))
                yield pa.RecordBatch.from_arrays(list(columns), ["bucket", "keys", "counts"])

    return run


def _total(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = _array(table, "keys", np.uint64), _array(table, "counts", np.uint32)
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order].astype(np.int64)
    starts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    return keys[starts], np.add.reduceat(counts, starts)


def _sum_words(table: pa.Table) -> pa.Table:
    keys, counts = _total(table)
    columns = {"bucket": table.column("bucket")[:1], "keys": [keys.tobytes()], "counts": [counts.tobytes()]}
    return pa.table(columns | {"distinct": [len(keys)], "tokens": [int(counts.sum())]})


def _select(least: float):
    """The words of each bucket with ``least`` tokens or more."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = pa.Table.from_batches([batch])
            keys, counts = _array(table, "keys", np.uint64), _array(table, "counts", np.int64)
            often = counts >= least
            columns = [pa.array([0], pa.int32()), pa.array([keys[often].tobytes()]), pa.array([counts[often].tobytes()])]
            yield pa.RecordBatch.from_arrays(list(columns), ["bucket", "keys", "counts"])

    return run


def _bits(keys: np.ndarray, level: np.ndarray | int, size: np.ndarray | int) -> Iterator[np.ndarray]:
    """The bits of an entry in a segment of ``size`` bits."""
    a = mix(keys + np.uint64(0x9E3779B97F4A7C15) * np.asarray(level, dtype=np.uint64))
    b = mix(a) | np.uint64(1)
    for k in range(PROBES):
        yield ((a + np.uint64(k) * b) >> np.uint64(8)) % np.asarray(size, dtype=np.uint64)


def _segment(keys: np.ndarray, levels: np.ndarray, lowest: int = 0) -> bytes:
    """A segment of the filter that holds each key at all levels from ``lowest`` up to its own."""
    each = levels - lowest + 1
    entries = np.repeat(np.arange(len(keys)), each)
    level = np.arange(len(entries)) - np.repeat(np.cumsum(each) - each, each) + lowest
    segment = np.zeros(8 * (1 + len(entries) * BITS_PER_ENTRY // 8), dtype=bool)
    for bit in _bits(keys[entries], level, len(segment)):
        segment[bit.astype(np.int64)] = True
    return np.packbits(segment).tobytes()


def _lowest(least: float) -> int:
    """The level of the lowest count among pairs of ``least`` tokens or more."""
    return int(np.log2(least))


def _enter(buckets: int, least: float):
    """The segments of each bucket, and how much of each first word's count its pairs hold.

    ``bits`` has the pairs of ``least`` tokens or more after frequent words, ``tail`` all others.
    """

    def run(table: pa.Table) -> pa.Table:
        bucket = table.column("bucket")[:1]
        if bucket[0].as_py() >= buckets:
            pairs = _array(table, "keys", np.uint64).reshape(-1, 2)
            keys, at, counts = np.unique(pairs[:, 1], return_index=True, return_counts=True)
            levels = np.floor(np.log2(counts)).astype(np.int64)
            first, each = np.unique(pairs[at, 0], return_inverse=True)
            held, total = np.bincount(each, 2.0**levels - DISCOUNT), np.bincount(each, counts)
            bits, tail = b"", _segment(keys, levels)
        else:
            keys, counts = _total(table)
            levels, common = np.floor(np.log2(counts)).astype(np.int64), counts >= least
            held = np.bincount((keys & np.uint64((1 << 20) - 1)).astype(np.int64), 2.0**levels - DISCOUNT)
            first, total = np.flatnonzero(held).astype(np.int32), np.zeros(0)
            held = held[first]
            bits, tail = _segment(keys[common], levels[common], _lowest(least)), _segment(keys[~common], levels[~common])
        columns = {"bucket": bucket, "bits": [bits], "tail": [tail], "first": [first.tobytes()]}
        return pa.table(columns | {"held": [held.tobytes()], "total": [total.astype(np.float64).tobytes()]})

    return run


class PairFilter:
    """All segments end to end; a pair's bucket says which one to probe, from level ``lowest`` on."""

    def __init__(self, segments: dict[int, bytes], buckets: int, lowest: int = 0) -> None:
        self.lowest = lowest
        sizes = np.array([len(segments.get(k, b"\0")) for k in range(buckets)], dtype=np.int64)
        self.bytes = np.frombuffer(b"".join(segments.get(k, b"\0") for k in range(buckets)), dtype=np.uint8)
        self.sizes, self.starts = sizes * 8, (np.cumsum(sizes) - sizes) * 8

    def counts(self, keys: np.ndarray) -> np.ndarray:
        """The greatest power of two that was entered for each key, or 0."""
        out, live, level = np.zeros(len(keys)), np.arange(len(keys)), self.lowest
        bucket = ((keys >> np.uint64(32)) % np.uint64(len(self.sizes))).astype(np.int64)
        while len(live):
            at = bucket[live]
            found = np.ones(len(live), dtype=bool)
            for bit in _bits(keys[live], level, self.sizes[at]):
                bit = bit.astype(np.int64) + self.starts[at]
                found &= (self.bytes[bit >> 3] >> (7 - (bit & 7)).astype(np.uint8)) & 1 == 1
            live, level = live[found], level + 1
            out[live] = 2.0 ** (level - 1)
        return out


def _mixed(seen: np.ndarray, count: np.ndarray, left: np.ndarray, single: np.ndarray, often: np.ndarray, mass: float) -> tuple[np.ndarray, np.ndarray]:
    """Log probabilities of words after a word of ``count``, and what their pair adds to their own probability.

    For rare words the logarithm of that sum is left out, since their own count is kept elsewhere.
    """
    rest = 1 - PAIR_WEIGHT + PAIR_WEIGHT * left
    added = np.where(seen > 0, PAIR_WEIGHT * (seen - DISCOUNT) / count, 0) / rest
    return np.log10(rest) + np.where(often, np.log10(added + single / mass), 0), added


def _sums(docs: np.ndarray, buckets: int) -> Iterator[dict]:
    part = docs["row"] % buckets
    order = np.argsort(part, kind="stable")
    for p in np.split(order, np.flatnonzero(np.diff(part[order])) + 1) if len(docs) else ():
        yield {"kind": 0, "bucket": int(part[p[0]]), "sums": docs[p].tobytes()}


def _questions(kind: int, shift: int, by: np.ndarray, keys: np.ndarray, extra: np.ndarray | None, row: np.ndarray, buckets: int) -> Iterator[dict]:
    """Questions dealt by ``by``, each bucket's in the order of their rows."""
    for bucket, p in _dealt(by, buckets):
        p = p[np.argsort(row[p], kind="stable")]
        asking, per = np.unique(row[p], return_counts=True)
        question = {"keys": keys[p].tobytes(), "extra": b"" if extra is None else extra[p].tobytes(), "rows": asking.tobytes(), "per": per.astype(np.uint32).tobytes()}
        yield {"kind": kind, "bucket": bucket + shift} | question


_PART_SCHEMA = pa.schema([("kind", pa.int32()), ("bucket", pa.int32()), *((c, pa.binary()) for c in ("keys", "extra", "rows", "per", "sums"))])


def _asked(words: list[tuple], pairs: list[tuple], buckets: int) -> pa.RecordBatch:
    """Questions about rare words, and about pairs that aren't broadcast."""
    keys, added, row = (np.concatenate(x) for x in zip(*words))
    out = list(_questions(1, 0, keys, keys, added, row, buckets))
    by, pair, packed, after, both, row = (np.concatenate(x) for x in zip(*pairs))
    for own, shift in ((after & ~both, 0), (~after, buckets)):
        out += _questions(2, shift, by[own], pair[own], None, row[own], buckets)
    out += _questions(3, 0, by[both], packed[both], None, row[both], buckets)
    return pa.RecordBatch.from_pylist(out, schema=_PART_SCHEMA)


def _score(model: Broadcast, buckets: int, least: float):
    """Sums over the tokens that a worker can score alone, and questions about the rare words of the rest."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, counts, left, pairs, mass = model.value
        for batch in batches:
            ids, rows, learn = (batch.column(k).to_numpy(zero_copy_only=False) for k in (0, 1, 2))
            docs, asks, pair_asks = np.zeros(batch.num_rows, dtype=_DOC), [], []
            docs["row"], docs["held_out"], docs["null"] = rows, ~learn.astype(bool), batch.column(0).is_null().to_numpy(zero_copy_only=False)
            docs["id"] = np.where(docs["null"], 0, ids).astype(np.int64)
            for first, tokens, starts in _tokens(batch.column(3)):
                own = slice(first, first + len(starts) - 1)
                at, often = _places(words, tokens)
                single = np.where(often, counts[at] if len(counts) else 0, 0) + 0.5
                before, after = np.concatenate(([0], at[:-1])), np.concatenate(([False], often[:-1]))
                follows = np.ones(len(tokens), dtype=bool)
                follows[starts[:-1]] = False
                after &= follows
                seen, key = np.zeros(len(tokens)), np.flatnonzero(after)
                seen[key] = pairs.counts(_placed(_pair(tokens[key - 1], tokens[key]), before[key]))
                elsewhere = follows & ~after if least == 1 else follows & (seen == 0)
                count, over = (np.where(after, x[before] if len(x) else 1, 1) for x in (counts, left))
                score, added = _mixed(seen, count, over, single, often, mass)
                score[elsewhere] = 0
                base = np.where(often, np.log10(single / mass), 0)
                docs["tokens"][own] = np.diff(starts)
                docs["known"][own] = np.add.reduceat(often.astype(np.int64), starts[:-1])
                docs["base"][own] = np.add.reduceat(base, starts[:-1])
                docs["score"][own] = np.add.reduceat(score, starts[:-1])
                row = np.repeat(rows[own], np.diff(starts))
                rare, far = np.flatnonzero(~often & ~elsewhere), np.flatnonzero(elsewhere)
                asks.append((tokens[rare], added[rare], row[rare]))
                pair = np.stack([tokens[far - 1], tokens[far]], axis=1)
                by = np.where(after[far], _placed(_pair(pair[:, 0], pair[:, 1]), before[far]), pair[:, 0])
                pair_asks.append((by, pair, _packed(before[far], at[far]), after[far], after[far] & often[far], row[far]))
                if sum(len(x[0]) for x in (*asks, *pair_asks)) >= QUESTIONS:
                    yield _asked(asks, pair_asks, buckets)
                    asks, pair_asks = [], []
            if asks:
                yield _asked(asks, pair_asks, buckets)
            yield pa.RecordBatch.from_pylist(list(_sums(docs, buckets)), schema=_PART_SCHEMA)

    return run


def _look_up_pairs(model: Broadcast, buckets: int):
    """Sums for each document over the pairs of a bucket, and questions about their rare second words.

    Sums and questions about words that are there already are passed on.
    """

    def run(asked: pa.Table, held: pa.Table) -> pa.Table:
        words, counts, left, _, mass = model.value
        passed, whole, packed = (asked.filter(kind(asked.column("kind"), k)) for kind, k in ((pc.less, 2), (pc.equal, 2), (pc.equal, 3)))
        passed, asked = passed.cast(_PART_SCHEMA), pa.concat_tables([whole, packed])
        pair = np.concatenate([_array(whole, "keys", np.uint64).reshape(-1, 2), _unpacked(_array(packed, "keys", np.uint8), words)])
        if not len(pair):
            return passed
        rows = np.repeat(_array(asked, "rows", np.int64), _array(asked, "per", np.uint32))
        keys = _pair(pair[:, 0], pair[:, 1])
        if asked.column("bucket")[0].as_py() < buckets:
            total, (before, known) = counts, _places(words, pair[:, 0])
            keys = _placed(keys, before)
        else:
            total, (before, known) = _array(held, "total", np.float64), _places(_array(held, "first", np.uint64), pair[:, 0])
            left = np.clip(1 - _array(held, "held", np.float64) / total, 0, 1)
        count, over = (np.where(known, x[before] if len(x) else 1, 1) for x in (total, left))
        seen = np.where(known, PairFilter({0: b"".join(held.column("tail").to_pylist()) or b"\0"}, 1).counts(keys), 0)
        at, often = _places(words, pair[:, 1])
        single = np.where(often, counts[at] if len(counts) else 0, 0) + 0.5
        own, each = np.unique(rows, return_inverse=True)
        docs = np.zeros(len(own), dtype=_DOC)
        score, added = _mixed(seen, count, over, single, often, mass)
        docs["row"], docs["score"] = own, np.bincount(each, score, len(own))
        rare = ~often
        out = [*_sums(docs, buckets), *_questions(1, 0, pair[rare, 1], pair[rare, 1], added[rare], rows[rare], buckets)]
        return pa.concat_tables([passed, pa.Table.from_pylist(out, schema=_PART_SCHEMA)])

    return run


def _look_up(buckets: int, mass: float):
    """Sums for each document over the rare words of a bucket."""

    def run(asked: pa.Table, words: pa.Table) -> pa.Table:
        keys, counts = _array(words, "keys", np.uint64), _array(words, "counts", np.int64)
        wanted, added = _array(asked, "keys", np.uint64), _array(asked, "extra", np.float64)
        rows = np.repeat(_array(asked, "rows", np.int64), _array(asked, "per", np.uint32))
        at, known = _places(keys, wanted)
        single = (np.where(known, counts[at] if len(counts) else 0, 0) + 0.5) / mass
        own, each = np.unique(rows, return_inverse=True)
        docs = np.zeros(len(own), dtype=_DOC)
        docs["row"], docs["known"] = own, np.bincount(each, known, len(own))
        docs["base"], docs["score"] = np.bincount(each, np.log10(single), len(own)), np.bincount(each, np.log10(added + single), len(own))
        part = own % buckets
        order = np.argsort(part, kind="stable")
        parts = np.split(order, np.flatnonzero(np.diff(part[order])) + 1) if len(own) else []
        return pa.table({"bucket": pa.array([int(part[p[0]]) for p in parts], pa.int32()), "sums": pa.array([docs[p].tobytes() for p in parts], pa.binary())})

    return run


def _finish(table: pa.Table) -> pa.Table:
    sums = _array(table, "sums", _DOC)
    own = sums["tokens"] > 0
    docs, rare = sums[own].copy(), sums[~own]
    keys, each = np.unique(rare["row"], return_inverse=True)
    at, asked = _places(keys, docs["row"])
    # Repeated rows ask the same questions, so each gets its share of the answers.
    _, copy, copies = np.unique(docs["row"], return_inverse=True, return_counts=True)
    for column in ("known", "base", "score") if len(keys) else ():
        docs[column] += np.where(asked, np.bincount(each, rare[column], len(keys))[at] / copies[copy], 0).astype(docs[column].dtype)
    columns = {"doc_id": pa.array(docs["id"], mask=docs["null"]), "held_out": docs["held_out"]}
    return pa.table(columns | {"n_tokens": docs["tokens"], "n_known": docs["known"], "base_score": docs["base"], "score": docs["score"]})


def score_texts(docs: DataFrame, learn: F.Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Scores every row of ``docs`` by a model of the rows for which ``learn`` is true.

    Returns ``(doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score)``. Tokens are words,
    with A-Z in lower case, and one end for each text. ``base_score`` is the sum of the tokens'
    log10 probabilities by their own exact counts, with half a count added to each and one
    more for all unseen words; ``score`` is that by the two-word model.

    A null or empty text is its end alone. Repeated rows each count and get their row. A null
    in ``learn`` counts as false. Other columns are not read. Without any training row all
    words are unseen; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    space, buckets = Workspace(spark, "language-model"), text_groups(docs, text_col)
    row = F.xxhash64(id_col, text_col).bitwiseAND(F.lit(np.iinfo(np.int64).max))
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), row.alias("row"), F.coalesce(learn, F.lit(False)).alias("learn"), F.col(text_col).alias("text"))
    training = texts.where("learn").select("text")

    counted = training.mapInArrow(_count(buckets), _COUNTS).groupBy("bucket").applyInArrow(_sum_words, f"{_COUNTS}, distinct bigint, tokens bigint")
    words = space.keep(counted, "words")
    distinct, tokens = (n or 0 for n in words.agg(F.sum("distinct"), F.sum("tokens")).first())
    chosen = words.select("bucket", "keys", "counts").mapInArrow(_select(max(1, tokens * FREQUENT)), _COUNTS).toArrow()
    often, counts = _array(chosen, "keys", np.uint64), _array(chosen, "counts", np.int64)
    order = np.argsort(often)
    often, counts = often[order], counts[order]

    frequent = spark.sparkContext.broadcast((often,))
    pairs, least = training.mapInArrow(_count(buckets, frequent), _COUNTS).groupBy("bucket"), max(1, tokens * COMMON)
    pairs = space.keep(pairs.applyInArrow(_enter(buckets, least), "bucket int, bits binary, tail binary, first binary, held binary, total binary"), "pairs")
    segments, held = {}, np.zeros(len(often))
    for bucket, bits, first, share in pairs.where(F.col("bucket") < buckets).select("bucket", "bits", "first", "held").toLocalIterator():
        segments[bucket] = bytes(bits)
        held[np.frombuffer(first, np.int32)] += np.frombuffer(share)
    left, mass = np.clip(1 - held / np.maximum(counts, 1), 0, 1), tokens + 0.5 * (distinct + 1)
    model = spark.sparkContext.broadcast((often, counts, left, PairFilter(segments, buckets, _lowest(least)), mass))

    # Questions about pairs are the bulk of it all, so they are answered before anything is stored.
    tails = pairs.select("bucket", "tail", "first", "held", "total").groupBy("bucket")
    parts = texts.mapInArrow(_score(model, buckets, least), _PARTS).groupBy("bucket").cogroup(tails)
    parts = space.keep(parts.applyInArrow(_look_up_pairs(model, buckets), _PARTS), "parts")
    asked = parts.where("kind = 1").select("bucket", "keys", "extra", "rows", "per").groupBy("bucket")
    rare = asked.cogroup(words.select("bucket", "keys", "counts").groupBy("bucket")).applyInArrow(_look_up(buckets, mass), "bucket int, sums binary")
    sums = parts.where("kind = 0").select("bucket", "sums").unionByName(rare)
    result = "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, base_score double, score double"
    scored = sums.groupBy("bucket").applyInArrow(_finish, result)
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(tokens).cast("bigint").alias("train_tokens"), "base_score", "score")


def scored_documents(spark: SparkSession, root: str) -> DataFrame:
    """Log probabilities of all documents by a model that leaves out a fifth of them."""
    learn = F.crc32(F.col("doc_id").cast("string")) % 5 != 1
    return score_texts(read_table(spark, root, "documents"), learn)
