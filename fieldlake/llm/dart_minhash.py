"""Weighted word shingles and their DartMinHash signatures (Christiani, 2020).

Each shingle's hash seeds a Poisson process that generates points ("darts" in the paper) in the
(weight, rank) plane. A text accepts the darts that fall below its weight for that shingle. Each
dart is hashed to one signature coordinate, which keeps the dart with the minimum rank. Two texts
then match in a coordinate with a probability equal to their weighted Jaccard similarity.

Only low-rank darts are generated, so ``k`` coordinates require about ``shingles + k log k`` darts,
compared with ``shingles * k`` hashes for classic MinHash.
"""

from __future__ import annotations

import math

import numpy as np

from fieldlake.llm.arrays import (
    expand_segments,
    mix64,
    counts_to_offsets,
    run_offsets,
    salt_hashes,
    scale_hashes,
    segment_sums,
)
from fieldlake.llm.texts import Texts, hash_windows

# Poisson(1) CDF of the number of darts in a unit cell, scaled by 2**64.
_POISSON_CDF = np.array(
    [
        int(2**64 * sum(1 / math.factorial(i) for i in range(n + 1)) / math.e)
        for n in range(15)
    ],
    np.uint64,
)
_FRACTION_BITS = 44
_NO_DART = np.iinfo(np.uint64).max


class Shingles:
    """The distinct shingles of each text, sorted by hash and weighted by ``1 + ln(occurrences)``.

    ASCII letters are lowercased. A text with fewer than ``size`` words, including an empty text,
    produces a single shingle.
    """

    def __init__(self, texts: Texts, size: int):
        words = texts.words(lower=True)
        padded_counts = np.maximum(words.counts, size)
        padded_offsets = counts_to_offsets(padded_counts)
        padded_hashes = np.zeros(padded_offsets[-1], np.uint64)
        padded_hashes[
            np.arange(len(words)) + (padded_offsets - words.offsets)[words.row]
        ] = words.hashes
        row_idx, positions = expand_segments(padded_counts - size + 1)
        hashes = hash_windows(padded_hashes, size)[padded_offsets[row_idx] + positions]
        row_offsets = run_offsets(row_idx)
        for start, end in zip(row_offsets, row_offsets[1:]):
            hashes[start:end].sort()
        shingle_offsets = run_offsets(salt_hashes(hashes, row_idx))
        self.row = row_idx[shingle_offsets[:-1]]
        self.hashes = hashes[shingle_offsets[:-1]]
        self.weights = 1 + np.log(np.diff(shingle_offsets))
        self.offsets = run_offsets(self.row)
        self.totals = segment_sums(self.weights, self.offsets)

    def of(self, row_idx: int) -> tuple[np.ndarray, np.ndarray]:
        row_slice = slice(self.offsets[row_idx], self.offsets[row_idx + 1])
        return self.hashes[row_slice], self.weights[row_slice]

    def similarity(self, left: int, right: int) -> float:
        """Return the exact weighted Jaccard similarity of two texts."""
        (left_hashes, left_weights), (right_hashes, right_weights) = self.of(
            left
        ), self.of(right)
        left_idx = left_hashes[:-1].searchsorted(right_hashes)
        intersection = np.minimum(left_weights[left_idx], right_weights) @ (
            left_hashes[left_idx] == right_hashes
        )
        return intersection / (self.totals[left] + self.totals[right] - intersection)


def compute_signatures(shingles: Shingles, size: int) -> np.ndarray:
    """Return one signature per text, with the minimum dart rank in each of ``size`` coordinates."""
    n_texts = len(shingles.totals)
    signatures = np.full((n_texts, size), _NO_DART)

    # Split each shingle's weight into unit-width bins; the last bin may be partially covered.
    shingle_idx, weight_bin = expand_segments(
        np.ceil(shingles.weights).astype(np.int64)
    )
    bin_hashes = salt_hashes(shingles.hashes[shingle_idx], weight_bin)
    remaining_weight = shingles.weights[shingle_idx] - weight_bin
    row_idx = shingles.row[shingle_idx]

    start_rank = np.zeros(n_texts, np.int64)
    n_ranks = np.ceil(size * (math.log(size) + 1) / shingles.totals).astype(np.int64)
    while n_ranks.any():
        bin_idx, rank_offset = expand_segments(n_ranks[row_idx])
        cell_ranks = start_rank[row_idx[bin_idx]] + rank_offset
        cell_hashes = salt_hashes(bin_hashes[bin_idx], cell_ranks)
        cell_idx, dart_idx = expand_segments(np.searchsorted(_POISSON_CDF, cell_hashes))
        dart_hashes = salt_hashes(cell_hashes[cell_idx], dart_idx + 1)
        bin_idx = bin_idx[cell_idx]
        is_accepted = dart_hashes.astype(np.uint32) < remaining_weight[bin_idx] * 2**32
        dart_ranks = (
            cell_ranks[cell_idx].view(np.uint64) << _FRACTION_BITS
            | mix64(dart_hashes) >> 64 - _FRACTION_BITS
        )
        flat_idx = row_idx[bin_idx] * size + scale_hashes(dart_hashes, size)
        np.minimum.at(
            signatures.reshape(-1), flat_idx[is_accepted], dart_ranks[is_accepted]
        )
        start_rank += n_ranks
        n_ranks = np.where(
            (signatures == _NO_DART).any(axis=1), (start_rank + 1) // 2, 0
        )
    return signatures
