"""A minimal perfect hash of 64-bit keys: each key has a place of its own in an array without gaps.

The keys fall into slices by their hash, and each slice is indexed alone.
There, every key picks a place; keys that are alone at theirs keep it, the
others pick again among fewer places. The number of kept places before a key's
own is its index. The keys themselves lie in the order of their indexes, so a
look-up also tells keys that are not there.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np

from tickbars.llm.text import mix

#: Keys of a slice on average.
SLICE = 1 << 16
#: Places that keys choose from, for each key still without one.
ROOM = 1.5
_LEVEL = 0x9E3779B97F4A7C15


def slice_of(keys: np.ndarray, slices: int) -> np.ndarray:
    """The slice of each key."""
    return ((mix(keys.astype(np.uint64) + np.uint64(1)) >> np.uint64(32)) * np.uint64(slices) >> np.uint64(32)).astype(np.int64)


def _places(keys: np.ndarray, level: int, sizes: np.ndarray | int) -> np.ndarray:
    return (mix(keys.astype(np.uint64) ^ np.uint64((level + 1) * _LEVEL % 2**64)) % np.asarray(sizes, np.uint64)).astype(np.int64)


def build(keys: np.ndarray) -> tuple[list[int], np.ndarray, np.ndarray]:
    """Index different keys: the places of each level, which of all places are kept, and the keys by index."""
    left, sizes, kept, ordered = keys.astype(np.int64), [], [], []
    while len(left):
        size = int(len(left) * ROOM) + 1
        at = _places(left, len(sizes), size)
        alone = np.bincount(at, minlength=size) == 1
        found = alone[at]
        ordered.append(left[found][np.argsort(at[found])])
        sizes.append(size)
        kept.append(alone)
        left = left[~found]
    none = np.zeros(0, np.int64)
    return sizes, np.concatenate([none.astype(bool), *kept]), np.concatenate([none, *ordered])


class PairIndex:
    """Look-ups in some slices, of ``slices`` in all. ``parts`` holds ``(slice, sizes, kept, keys)`` of each."""

    def __init__(self, slices: int, parts: Iterable[tuple[int, list[int], np.ndarray, np.ndarray]]):
        parts = sorted(parts, key=lambda p: p[0])
        levels = max((len(p[1]) for p in parts), default=0)
        self.slices = slices
        self.ids = [p[0] for p in parts]
        self.bounds = np.concatenate([[0], np.cumsum([len(p[3]) for p in parts])]).astype(np.int64)
        self.row = np.full(slices, -1, np.int64)
        self.row[self.ids] = np.arange(len(parts))
        self.sizes = np.zeros((len(parts), levels), np.int64)
        for row, part in enumerate(parts):
            self.sizes[row, : len(part[1])] = part[1]
        flat = np.cumsum(self.sizes.ravel())
        self.starts = (flat - self.sizes.ravel()).reshape(self.sizes.shape)
        kept = np.concatenate([np.zeros(0, bool), *[p[2] for p in parts]])
        self.index = np.where(kept, np.cumsum(kept) - 1, -1).astype(np.int32)
        self.keys = np.concatenate([np.zeros(0, np.int64), *[p[3] for p in parts]])

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The index of each key, -1 for keys that are not in these slices."""
        out = np.full(len(keys), -1, np.int64)
        rows = self.row[slice_of(keys, self.slices)]
        left = np.flatnonzero(rows >= 0)
        for level in range(self.sizes.shape[1]):
            left = left[self.sizes[rows[left], level] > 0]
            if not len(left):
                break
            r = rows[left]
            at = self.index[self.starts[r, level] + _places(keys[left], level, self.sizes[r, level])]
            out[left[at >= 0]] = at[at >= 0]
            left = left[at < 0]
        found = np.flatnonzero(out >= 0)
        out[found[self.keys[out[found]] != keys[found]]] = -1
        return out
