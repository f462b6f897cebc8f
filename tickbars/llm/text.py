"""Numpy views of text columns: bytes, words and hashes of any span.

A batch of texts is one byte array plus the bounds of each text, so every
function works on all texts at once. ``slices`` keeps the batches small:
the arrays below need some tens of bytes for each byte of text.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

#: A-Z to a-z; other bytes stay.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Bytes of words: ASCII letters and digits, and every byte of other characters.
IN_WORD = np.zeros(256, dtype=bool)
IN_WORD[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True

_CODES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


_trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # of the GNU C library


def give_back() -> None:
    """Return freed memory to the system. Workers outlive their tasks, and would hold on to the most that any of them took."""
    pa.default_memory_pool().release_unused()
    if _trim:
        _trim(0)


def slices(batches: Iterable[pa.RecordBatch], column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``limit`` bytes of text (one row at least)."""
    for batch in batches:
        sizes = np.asarray(pc.fill_null(pc.binary_length(batch[column]), 0), dtype=np.int64)
        total, start = np.cumsum(sizes), 0
        while start < len(sizes):
            before = total[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(total, before + limit, side="right")))
            yield batch.slice(start, end - start)
            start = end
        del batch
        give_back()


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one uint8 array, and the n + 1 bounds of the n texts in it. Null is empty."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    texts = pa.concat_arrays([texts]) if texts.offset else texts
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return whole[bounds[0] : bounds[-1]], bounds - bounds[0]


def _power(kind: str, n: int) -> np.ndarray:
    """Powers 0..n of the hash base ("up") or of its inverse modulo 2^64 ("down")."""
    if len(_powers[kind]) <= n:
        factor = _BASE if kind == "up" else pow(_BASE, -1, 1 << 64)
        steps = np.full(max(n, SLICE_BYTES) + 1, factor, np.uint64)
        steps[0] = 1
        np.multiply.accumulate(steps, out=steps)
        if n > SLICE_BYTES:  # for one long text; a worker would hold on to it for good
            return steps
        _powers[kind] = steps
    return _powers[kind]


class SpanHashes:
    """64-bit hashes of any spans of a byte array; equal bytes have equal hashes wherever they stand."""

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        codes = _CODES[data]
        codes *= _power("up", len(data))[: len(data)]
        np.cumsum(codes, out=self.sums[1:])
        self.down = _power("down", len(data))

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.down[starts])

    def every(self, width: int) -> np.ndarray:
        """The hash of the ``width`` bytes from each place on."""
        n = len(self.sums) - width
        return mix((self.sums[width:] - self.sums[:n]) * self.down[:n])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread entropy over all 64 bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


def word_spans(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each word, and the n + 1 bounds of each text's words in them."""
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = IN_WORD[data]
    edge = np.diff(inside)
    starts, ends = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    cuts = bounds[1:-1]  # a word that runs over a bound between two texts is two words
    cuts = np.unique(cuts[(cuts > 0) & (cuts < len(data))])
    cuts = cuts[(inside[cuts] & inside[cuts + 1]).astype(bool)]
    if len(cuts):
        starts, ends = np.sort(np.concatenate([starts, cuts])), np.sort(np.concatenate([ends, cuts]))
    return starts, ends, np.searchsorted(starts, bounds)


def shingles(data: np.ndarray, bounds: np.ndarray, n: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``n`` lower-cased words, and the bounds of each text's runs.

    A text of fewer words has one run of all its words; one without words has none.
    """
    starts, ends, words = word_spans(data, bounds)
    hashes = SpanHashes(LOWER[data])(starts, ends)
    counts = np.diff(words)
    runs = np.where(counts >= n, counts - n + 1, np.minimum(counts, 1))
    out = np.concatenate([[0], np.cumsum(runs)])
    first = np.repeat(words[:-1] - out[:-1], runs) + np.arange(out[-1])
    length = np.repeat(np.minimum(counts, n), runs)
    total = np.zeros(len(first), np.uint64)
    for k in range(n):
        use = length > k
        word = hashes[np.where(use, first + k, 0)] if len(hashes) else total
        total = np.where(use, mix(total * np.uint64(_BASE) + word + np.uint64(1)), total)
    return total, out
