"""Hashing and ragged-array helpers for the work inside a task."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# 2**64 divided by the golden ratio, and the two multipliers of the SplitMix64 finaliser.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values, one to one."""
    values = values ^ (values >> 30)
    values *= _MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MULTIPLIERS[1]
    values ^= values >> 31
    return values


def salt_hashes(hashes: np.ndarray, salt: np.ndarray | int) -> np.ndarray:
    """An independent hash for every pair of a hash and a whole number."""
    return mix64(hashes + np.atleast_1d(salt).astype(np.uint64) * GOLDEN_RATIO_64)


def scale_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Map hashes evenly to ``0 .. size - 1``, keeping their order."""
    return ((hashes >> 32) * np.uint64(size) >> 32).view(np.int64)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Where each of some consecutive segments starts, and where the last one ends."""
    return np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))


def expand_segments(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each element of segments with these sizes: its segment, and its place in it."""
    owner = np.repeat(np.arange(len(counts)), counts)
    return owner, np.arange(len(owner)) - counts_to_offsets(counts)[owner]


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of each segment along the first axis; zero for an empty one."""
    kind = np.float64 if values.dtype.kind == "f" else np.int64
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), kind)
    filled = np.diff(offsets) > 0
    sums[filled] = np.add.reduceat(values, offsets[:-1][filled], dtype=kind)
    return sums


def run_offsets(values: np.ndarray) -> np.ndarray:
    """The offsets of the runs of equal values."""
    changes = np.ones(len(values) + 1, bool)
    changes[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(changes)


def find_true_runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and the exclusive ends of the runs of true flags."""
    edges = np.flatnonzero(np.diff(flags, prepend=False, append=False))
    return edges[0::2], edges[1::2]


def coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` places lie in at least one of the ranges."""
    depth = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(depth[:size]) > 0


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def pack_segments(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """The bytes of each segment. They shuffle and compress better than an array column."""
    parts = (offsets * values.itemsize).astype(np.int32), np.ascontiguousarray(values)
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, *map(pa.py_buffer, parts)]
    )


def unpack_segments(
    column: pa.Array | pa.ChunkedArray, kind: type
) -> tuple[np.ndarray, np.ndarray]:
    """The values that :func:`packed` was given, and the size of each segment."""
    parts = column.to_pylist()
    values = np.frombuffer(bytearray().join(parts), kind)
    return values, np.fromiter(map(len, parts), np.int64, len(parts)) // values.itemsize


class KeyIndex:
    """A hash table from distinct 64-bit keys to their positions, probed a whole array at a time."""

    def __init__(self, keys: np.ndarray):
        self.keys = np.append(keys, np.uint64(0))
        self.slots = np.full(4 * len(keys) + 1, -1, np.int32)
        waiting = np.arange(len(keys))
        slot = self._home(keys)
        while len(waiting):
            free = self.slots[slot] < 0
            self.slots[slot[free]] = waiting[free]
            lost = self.slots[slot] != waiting
            waiting = waiting[lost]
            slot = (slot[lost] + 1) % len(self.slots)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The position of each key, or -1."""
        slot = self._home(keys)
        found = self.slots[slot].astype(np.int64)
        waiting = np.flatnonzero((found >= 0) & (self.keys[found] != keys))
        while len(waiting):
            slot[waiting] = (slot[waiting] + 1) % len(self.slots)
            found[waiting] = here = self.slots[slot[waiting]]
            waiting = waiting[(here >= 0) & (self.keys[here] != keys[waiting])]
        return found

    def _home(self, keys: np.ndarray) -> np.ndarray:
        return scale_hashes(keys * GOLDEN_RATIO_64, len(self.slots))
