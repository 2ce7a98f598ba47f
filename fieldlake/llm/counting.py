"""Exact corpus-wide counts of 64-bit keys, such as hashed n-grams."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldlake.llm.arrays import run_offsets, scale_hashes, segment_sums
from fieldlake.llm.frames import (
    ddl_to_arrow_schema,
    to_record_batch,
    iter_text_blocks,
    with_valid_utf8,
)
from fieldlake.llm.texts import Texts

# Number of keys a task pre-aggregates per flush. Each key uses about 100 bytes of memory, which a
# reused Python worker retains through all later stages.
_KEYS_PER_FLUSH = 500_000
# The key space is partitioned into one hash range per this many bytes of text.
_TEXT_BYTES_PER_RANGE = 4_000_000

_PACKED_COUNTS_SCHEMA = "key_range long, keys binary, counts binary"


def count_hashes(
    df: DataFrame, hash_fn: Callable[[Texts, pa.RecordBatch], np.ndarray]
) -> DataFrame:
    """Return each ``key`` produced by ``hash_fn(texts, block)`` with its occurrence count ``n``.

    Most n-grams are rare, so map-side aggregation still leaves nearly one key per word. Keys are
    therefore shuffled as packed arrays, one per hash range, which take half the space of rows. A
    frequent key is emitted once per flush, and the number of ranges scales with the corpus size.
    """
    (text_bytes,) = df.agg(F.sum(F.octet_length("text") + 1)).first()
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_ranges = max((text_bytes or 0) // _TEXT_BYTES_PER_RANGE, 8 * n_partitions)
    arrow_schema = ddl_to_arrow_schema(_PACKED_COUNTS_SCHEMA)

    def compute_partial_counts(batches):
        for hashes in coalesce_arrays(
            hash_fn(*block) for block in iter_text_blocks(batches)
        ):
            keys, counts = np.unique(hashes, return_counts=True)
            range_ids = scale_hashes(keys, n_ranges)
            offsets = run_offsets(range_ids)
            packed = {
                name: [values[start:end].tobytes() for start, end in pairwise(offsets)]
                for name, values in (
                    ("keys", keys),
                    ("counts", counts.astype(np.uint32)),
                )
            }
            yield to_record_batch(
                {"key_range": range_ids[offsets[:-1]], **packed}, arrow_schema
            )

    def merge_counts(table: pa.Table) -> pa.Table:
        keys = np.frombuffer(b"".join(table["keys"].to_pylist()), np.int64)
        counts = np.frombuffer(b"".join(table["counts"].to_pylist()), np.uint32)
        order = np.argsort(keys, kind="stable")
        offsets = run_offsets(keys[order])
        return pa.table(
            {
                "key": keys[order[offsets[:-1]]],
                "n": segment_sums(counts[order], offsets),
            }
        )

    partial_df = with_valid_utf8(df).mapInArrow(
        compute_partial_counts, _PACKED_COUNTS_SCHEMA
    )
    return partial_df.groupBy("key_range").applyInArrow(
        merge_counts, "key long, n long"
    )


def coalesce_arrays(arrays: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Concatenate small arrays into batches that are efficient to count and fit in task memory."""
    buffer, n_buffered = [], 0
    for array in arrays:
        buffer.append(array)
        n_buffered += len(array)
        if n_buffered >= _KEYS_PER_FLUSH:
            batch = np.concatenate(buffer)
            buffer = []
            n_buffered = 0
            yield batch
    if n_buffered:
        yield np.concatenate(buffer)
