"""Look up the levels of text n-grams in a table that is too large to broadcast.

A join would shuffle a row for nearly every token, in both directions. This module shuffles packed
arrays instead:

1. Each task splits its texts into chunks (the ``portion`` column). It deduplicates the missing keys
   per chunk, which avoids hot keys, and packs the lookup requests by key range.
2. Requests are streamed against their key range of the table, which returns one byte per key.
3. The responses are cogrouped with their chunk, which recorded the position of each request. The
   text itself is never shuffled.

Within its range, a key is identified by a 32-bit fingerprint (the ``marks`` column). As with the
filter, a level is therefore never underestimated. It is overestimated in at most about 1 in 4,000
lookups.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from fieldlake.llm.arrays import (
    counts_to_offsets,
    pack_segments,
    run_offsets,
    scale_hashes,
    segment_sums,
    unpack_segments,
)
from fieldlake.llm.findings import ROW_KEY, ROW_KEY_SCHEMA, select_keyed_texts
from fieldlake.llm.frames import (
    Columns,
    Workspace,
    ddl_to_arrow_schema,
    to_record_batch,
    iter_text_blocks,
    with_valid_utf8,
)
from fieldlake.llm.texts import Texts

# Returns a block's keys, their levels (0 if unknown), and the key count per text.
ProbeFn = Callable[[Texts], tuple[np.ndarray, np.ndarray, np.ndarray]]
# Computes the result columns for a batch of texts from all their levels and the key count per text.
FinaliseFn = Callable[[np.ndarray, np.ndarray], Columns]

_TEXT_SCHEMA = f"{ROW_KEY_SCHEMA}, levels binary, slots binary"
_PACK_SCHEMA = "key_range long, marks binary"


def look_up_levels(
    docs: DataFrame,
    lookup_table: DataFrame,
    probe: ProbeFn,
    finalise: FinaliseFn,
    schema: str,
    portion_keys: int = 500_000,
    keys_per_range: int = 1_000_000,
) -> DataFrame:
    """Look up n-gram levels and return findings with ``schema`` for each distinct row.

    The result is intended for :func:`~fieldlake.llm.findings.attach_findings`.

    ``lookup_table`` provides the ``level`` of each ``key`` that ``probe`` cannot resolve; keys
    missing from both keep level 0. A task holds about ``portion_keys`` text keys, or
    ``keys_per_range`` table keys, in memory at a time. A longer text forms its own chunk.
    """
    spark = docs.sparkSession
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    n_ranges = max(math.ceil(lookup_table.count() / keys_per_range), 8 * n_partitions)
    with Workspace(spark) as workspace:
        # Chunks depend on the input partitioning, so materialise them before either branch runs.
        chunked = workspace.save(
            _build_lookup_requests(
                select_keyed_texts(docs), probe, n_ranges, portion_keys
            )
        )
        texts = chunked.filter("key_range IS NULL").drop("key_range", "marks")
        requests = chunked.filter("key_range IS NOT NULL").select(
            "portion", "key_range", "marks"
        )
        responses = workspace.save(
            _resolve_lookups(requests, _pack_lookup_table(lookup_table, n_ranges))
        )
        return Workspace(spark).save(
            _finalise_lookups(texts, responses, finalise, schema).dropDuplicates(
                ROW_KEY
            )
        )


def _build_lookup_requests(
    texts: DataFrame, probe: ProbeFn, n_ranges: int, portion_keys: int
) -> DataFrame:
    """For each chunk, emit one row per text and one row of packed requests per key range.

    A text's ``slots`` map its unresolved ``levels`` to indices into the chunk's requests.
    """
    schema = f"portion long, {_TEXT_SCHEMA}, {_PACK_SCHEMA}"
    arrow_schema = ddl_to_arrow_schema(schema)

    def build_requests(batches):
        blocks = (
            (*probe(texts), *(block[name].to_numpy() for name in ROW_KEY))
            for texts, block in iter_text_blocks(batches)
        )
        chunks = enumerate(
            _concat_blocks(blocks, portion_keys), TaskContext.get().partitionId() << 32
        )
        for chunk_id, (keys, levels, key_counts, *row_keys) in chunks:
            missing_keys, slots = np.unique(keys[levels == 0], return_inverse=True)
            n_slots = segment_sums(levels == 0, counts_to_offsets(key_counts))
            text_columns = dict(zip(ROW_KEY, row_keys)) | {
                "levels": pack_segments(
                    levels.astype(np.uint8), counts_to_offsets(key_counts)
                ),
                "slots": pack_segments(
                    slots.astype(np.uint32), counts_to_offsets(n_slots)
                ),
            }
            for columns in (text_columns, _pack_by_key_range(missing_keys, n_ranges)):
                n_rows = len(next(iter(columns.values())))
                null_columns = {
                    field.name: pa.nulls(n_rows, field.type) for field in arrow_schema
                }
                yield to_record_batch(
                    null_columns | columns | {"portion": np.full(n_rows, chunk_id)},
                    arrow_schema,
                )

    return with_valid_utf8(texts).mapInArrow(build_requests, schema)


def _concat_blocks(
    blocks: Iterable[tuple], target_size: int
) -> Iterator[list[np.ndarray]]:
    """Concatenate array tuples column-wise, flushing when the first reaches ``target_size``."""
    buffer, n_buffered = [], 0
    for block in blocks:
        buffer.append(block)
        n_buffered += len(block[0])
        if n_buffered >= target_size:
            chunk = list(map(np.concatenate, zip(*buffer)))
            buffer = []
            n_buffered = 0
            yield chunk
    if buffer:
        yield list(map(np.concatenate, zip(*buffer)))


def _pack_by_key_range(keys: np.ndarray, n_ranges: int, **values: np.ndarray) -> dict:
    """Pack the fingerprints and ``values`` of sorted keys into one row per non-empty key range."""
    range_ids = scale_hashes(keys, n_ranges)
    offsets = run_offsets(range_ids)
    arrays = {"marks": keys.astype(np.uint32), **values}
    return {"key_range": range_ids[offsets[:-1]]} | {
        name: pack_segments(arr, offsets) for name, arr in arrays.items()
    }


def _pack_lookup_table(lookup_table: DataFrame, n_ranges: int) -> DataFrame:
    def pack_partition(batches):
        for batch in batches:
            keys = batch["key"].to_numpy().view(np.uint64)
            levels = batch["level"].to_numpy()
            order = np.argsort(keys, kind="stable")
            packed = _pack_by_key_range(
                keys[order], n_ranges, levels=levels[order].astype(np.uint8)
            )
            yield pa.record_batch(packed)

    return lookup_table.select("key", "level").mapInArrow(
        pack_partition, f"{_PACK_SCHEMA}, levels binary"
    )


def _resolve_lookups(requests: DataFrame, packed_table: DataFrame) -> DataFrame:
    """Return the ``levels`` for each row of packed requests.

    Within a key range, the lookup table's rows have a null ``portion`` and sort before requests.
    """

    def resolve_partition(batches):
        current_range = None
        for batch in batches:
            range_ids = batch["key_range"].to_numpy()
            for start, end in pairwise(run_offsets(range_ids)):
                if range_ids[start] != current_range:
                    current_range = range_ids[start]
                    entries = np.zeros(1, np.int64)
                rows = batch[start:end]
                n_table_rows = rows["portion"].null_count
                if n_table_rows:
                    fingerprints, _ = unpack_segments(
                        rows["marks"][:n_table_rows], np.uint32
                    )
                    levels, _ = unpack_segments(rows["levels"][:n_table_rows], np.uint8)
                    entries = np.sort(
                        np.append(entries, fingerprints.astype(np.int64) << 8 | levels)
                    )
                fingerprints, key_counts = unpack_segments(
                    rows["marks"][n_table_rows:], np.uint32
                )
                max_entries = entries[
                    entries.searchsorted(fingerprints.astype(np.int64) << 8 | 255) - 1
                ]
                levels = np.where(
                    max_entries >> 8 == fingerprints, max_entries, 0
                ).astype(np.uint8)
                request_rows = rows[n_table_rows:].select(["portion", "key_range"])
                yield request_rows.append_column(
                    "levels", pack_segments(levels, counts_to_offsets(key_counts))
                )

    return (
        requests.unionByName(packed_table, allowMissingColumns=True)
        .repartition("key_range")
        .sortWithinPartitions("key_range", "portion")
        .mapInArrow(resolve_partition, "portion long, key_range long, levels binary")
    )


def _finalise_lookups(
    texts: DataFrame, responses: DataFrame, finalise: FinaliseFn, schema: str
) -> DataFrame:
    schema = f"{ROW_KEY_SCHEMA}, {schema}"
    arrow_schema = ddl_to_arrow_schema(schema)

    def finalise_chunk(text_rows: pa.Table, response_rows: pa.Table) -> pa.Table:
        levels, key_counts = unpack_segments(text_rows["levels"], np.uint8)
        slots, _ = unpack_segments(text_rows["slots"], np.uint32)
        resolved_levels, _ = unpack_segments(
            response_rows.sort_by("key_range")["levels"], np.uint8
        )
        levels[levels == 0] = resolved_levels[slots]
        row_keys = {name: text_rows[name].to_numpy() for name in ROW_KEY}
        return pa.table(
            to_record_batch({**row_keys, **finalise(levels, key_counts)}, arrow_schema)
        )

    cogrouped = texts.groupBy("portion").cogroup(responses.groupBy("portion"))
    return cogrouped.applyInArrow(finalise_chunk, schema)
