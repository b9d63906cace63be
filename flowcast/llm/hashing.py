"""Words and shingles of whole Arrow string columns as 64-bit hashes, without a Python loop over words.

Texts are handled as one run of bytes. A running sum of ``table[byte] * BASE**i``
gives the hash of any byte range by one subtraction and one product (all modulo
2**64), so hashing costs a few array passes over the bytes, whatever the words are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Texts are hashed in runs of about this many bytes, so that work arrays stay small.
RUN_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20_240_229).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_WEIGHTS = np.random.default_rng(7).integers(1, 1 << 63, 16, dtype=np.uint64) | np.uint64(1)

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: Everything in ASCII but letters, digits and the underscore.
IS_PUNCTUATION = np.array([b < 128 and not (chr(b).isalnum() or b == 95) for b in range(256)])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values so that any of them can serve as a hash."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class _Powers:
    """``BASE**i`` and its inverse for the positions of a run, grown on demand."""

    def __init__(self) -> None:
        self.up = np.ones(1, dtype=np.uint64)
        self.down = np.ones(1, dtype=np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, RUN_BYTES + 1)
            self.up = np.full(size, _BASE, dtype=np.uint64)
            self.down = np.full(size, _BASE_INVERSE, dtype=np.uint64)
            self.up[0] = self.down[0] = 1
            np.multiply.accumulate(self.up, out=self.up)
            np.multiply.accumulate(self.down, out=self.down)
        return self.up[:n], self.down[:n]


_POWERS = _Powers()


def running_hash(data: np.ndarray) -> np.ndarray:
    """``len(data) + 1`` partial sums; ``range_hash`` turns two of them into the hash of the bytes between."""
    up, _ = _POWERS.upto(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[data] * up[: len(data)], out=sums[1:])
    return sums


def range_hash(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of the bytes ``start`` to ``end``; equal byte strings get equal hashes wherever they stand."""
    _, down = _POWERS.upto(len(sums))
    return mix((sums[end] - sums[start]) * down[start] + (end - start).astype(np.uint64))


def text_runs(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(first row, bytes, offsets)`` for runs of whole texts; a null text has no bytes."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()) if not pa.types.is_large_string(texts.type) else texts
    if texts.null_count:
        texts = texts.fill_null("")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + RUN_BYTES, side="right")) - 1)
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def word_spans(
    data: np.ndarray, offsets: np.ndarray, separates: np.ndarray = IS_SPACE
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each word, and for each text the number of words before it (one more entry at the end)."""
    inside = np.zeros(len(data) + 2, dtype=bool)
    np.logical_not(separates[data], out=inside[1:-1])
    cut = np.zeros(len(data) + 1, dtype=bool)
    cut[offsets] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | cut))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | cut))
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each lower-cased word (ASCII letters only) in order, and the number of words before each text."""
    starts, ends, before = word_spans(data, offsets)
    return range_hash(running_hash(LOWER[data]), starts, ends), before


def shingle_sets(texts: pa.Array, width: int) -> Iterator[tuple[int, list[np.ndarray]]]:
    """For runs of texts, the first row and each text's sorted distinct hashes of ``width`` consecutive words.

    A text with fewer words has its whole word sequence as its one shingle; a text
    without words has none.
    """
    for first, data, offsets in text_runs(texts):
        words, before = word_hashes(data, offsets)
        n = max(0, len(words) - width + 1)
        grams = np.zeros(n, dtype=np.uint64)
        for k in range(width):
            grams += words[k : k + n] * _WEIGHTS[k]
        grams = mix(grams)
        sets = []
        for a, b in zip(before[:-1].tolist(), before[1:].tolist()):
            if b - a >= width:
                own = np.sort(grams[a : b - width + 1])
                sets.append(own[np.concatenate(([True], own[1:] != own[:-1]))])
            else:
                few = (words[a:b] * _WEIGHTS[: b - a]).sum(dtype=np.uint64) + np.uint64(b - a)
                sets.append(mix(np.array([few], dtype=np.uint64)) if b > a else np.zeros(0, dtype=np.uint64))
        yield first, sets
