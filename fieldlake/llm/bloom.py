"""A log-frequency Bloom filter (Talbot and Osborne, 2007).

A count ``n`` is quantised to a level, ``1 + floor(log2(n))``, and stored in unary: the key is
inserted once for each level up to its own. A lookup probes successive levels until the first miss.
The level is never underestimated, and is overestimated in about 1% of lookups.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldlake.llm.arrays import expand_segments, salt_hashes, scale_hashes
from fieldlake.llm.frames import Workspace

BITS_PER_ENTRY = 12
# Each entry sets this many bits in a single 64-bit cell, so a probe needs only one memory read.
_BITS_SET_PER_KEY = 5
# All levels of a key are stored in the same page, so pages can be built independently.
_CELLS_PER_PAGE = 2048
PAGE_BYTES = 8 * _CELLS_PER_PAGE
_MAX_LEVEL = 63


def count_to_level(count: Column) -> Column:
    return F.length(F.bin(count))


def levels_to_counts(levels: np.ndarray) -> np.ndarray:
    """Return the midpoint of each level's count range, or zero for level zero."""
    return np.where(levels > 0, np.ldexp(0.75, levels) - 0.5, 0.0)


def filter_capacity(max_bytes: int) -> int:
    """Return the number of entries that fit in a filter of at most ``max_bytes``."""
    return max_bytes // PAGE_BYTES * PAGE_BYTES * 8 // BITS_PER_ENTRY


def build_filter(levels_df: DataFrame, n_entries: int) -> np.ndarray:
    """Build the filter pages from ``key`` and ``level`` rows whose levels sum to ``n_entries``.

    Keys should arrive in sorted runs so that each batch touches few pages.
    """
    n_pages = max(1, math.ceil(n_entries * BITS_PER_ENTRY / 8 / PAGE_BYTES))
    schema = "page long, cells binary"

    def build_partial_pages(batches):
        for batch in batches:
            key_idx, level = expand_segments(batch["level"].to_numpy())
            keys = batch["key"].to_numpy().view(np.uint64)
            page_ids, page_idx = np.unique(
                scale_hashes(keys, n_pages), return_inverse=True
            )
            cell_idx, bitmasks = _locate_bits(keys[key_idx], level)
            cells = np.zeros(len(page_ids) * _CELLS_PER_PAGE, np.uint64)
            np.bitwise_or.at(
                cells, page_idx[key_idx] * _CELLS_PER_PAGE + cell_idx, bitmasks
            )
            buffers = [page.tobytes() for page in cells.reshape(-1, _CELLS_PER_PAGE)]
            yield pa.record_batch(
                {"page": page_ids, "cells": pa.array(buffers, pa.binary())}
            )

    def merge_partial_pages(table: pa.Table) -> pa.Table:
        partial_pages = [
            np.frombuffer(buffer, np.uint64) for buffer in table["cells"].to_pylist()
        ]
        cells = np.bitwise_or.reduce(partial_pages).tobytes()
        return pa.table({"page": table["page"][:1], "cells": [cells]})

    pages = np.zeros((n_pages, _CELLS_PER_PAGE), np.uint64)
    with Workspace(levels_df.sparkSession) as workspace:
        partial_df = levels_df.select("key", "level").mapInArrow(
            build_partial_pages, schema
        )
        pages_df = workspace.save(
            partial_df.groupBy("page").applyInArrow(merge_partial_pages, schema)
        )
        for page_id, cells in pages_df.toLocalIterator():
            pages[page_id] = np.frombuffer(cells, np.uint64)
    return pages


def probe_levels(pages: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return the level of each key, or zero if the key is not in the filter."""
    keys, inverse_idx = np.unique(keys, return_inverse=True)
    cells = pages.reshape(-1)
    page_offsets = scale_hashes(keys, len(pages)) * _CELLS_PER_PAGE
    levels = np.zeros(len(keys), np.int32)
    active_idx = np.arange(len(keys))
    for level in range(_MAX_LEVEL):
        cell_idx, bitmasks = _locate_bits(keys[active_idx], level)
        active_idx = active_idx[
            cells[page_offsets[active_idx] + cell_idx] & bitmasks == bitmasks
        ]
        if not len(active_idx):
            break
        levels[active_idx] = level + 1
    return levels[inverse_idx]


def _locate_bits(
    keys: np.ndarray, level: np.ndarray | int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the cell index within the page and the bitmask for each key at ``level``."""
    hashes = salt_hashes(keys, level)
    bitmasks = np.zeros(len(keys), np.uint64)
    for index in range(_BITS_SET_PER_KEY):
        bitmasks |= np.uint64(1) << (hashes >> 6 * index & 63)
    return scale_hashes(hashes, _CELLS_PER_PAGE), bitmasks
