"""Helpers for keying per-row results (findings) and joining them back to the corpus."""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldlake.llm.frames import columns_except, temp_column_name

# Join key between findings and corpus rows. The text hash distinguishes rows that share an id.
ROW_KEY = ["row_id", "row_hash"]
ROW_KEY_SCHEMA = "row_id long, row_hash int"

# Each id sets four bits in one 64-bit cell of the Bloom filter, which is capped at 32 MB.
_BITS_SET_PER_ID = 4
_IDS_PER_CELL = 4
_MAX_CELLS = 1 << 22


def select_keyed_texts(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the ``ROW_KEY`` columns, ``text`` and ``extra_cols`` for every row."""
    return docs.select(*_row_key_columns(), "text", *extra_cols).toDF(
        *ROW_KEY, "text", *extra_cols
    )


def attach_findings(
    docs: DataFrame, findings: DataFrame, once: bool = False
) -> DataFrame:
    """Left join ``findings`` to ``docs``; the added columns are null for unmatched rows.

    If ``once`` is true, ``docs`` is first deduplicated by id and text.
    """
    join_keys = [temp_column_name() for _ in ROW_KEY]
    passthrough_cols = columns_except(docs, set(findings.columns) - set(ROW_KEY))
    keyed = docs.select(
        *passthrough_cols,
        *(col.alias(name) for col, name in zip(_row_key_columns(), join_keys)),
    )
    keyed = keyed.dropDuplicates(join_keys) if once else keyed
    return join_texts(
        keyed, findings.withColumnsRenamed(dict(zip(ROW_KEY, join_keys))), join_keys
    ).drop(*join_keys)


def attach_sparse_findings(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Like :func:`attach_findings`, for sparse, saved findings. Most unmatched rows skip the shuffle."""
    might_match = bloom_might_contain(_row_key_columns()[0], findings.select("row_id"))
    unmatched = docs.filter(~might_match).select(
        columns_except(docs, set(findings.columns) - set(ROW_KEY))
    )
    return attach_findings(docs.filter(might_match), findings).unionByName(
        unmatched, allowMissingColumns=True
    )


def join_texts(
    texts: DataFrame, findings: DataFrame, on: list[str], how="left"
) -> DataFrame:
    """Use a sort-merge join, which can spill. Findings grow with the corpus, so are never broadcast."""
    return texts.join(findings.hint("merge"), on, how)


def bloom_might_contain(row_id: Column, ids: DataFrame) -> Column:
    """Test ``row_id`` against a Bloom filter built from the single column of ``ids``.

    Use this to avoid shuffling texts that a join would not match. There are no false negatives.
    Beyond tens of millions of ids the false positive rate rises, which slows the join but does not
    change its result.
    """
    n_cells = min(ids.count() // _IDS_PER_CELL + 1, _MAX_CELLS)

    def hash_to_cell_and_mask(value: Column) -> tuple[Column, Column]:
        one, value = F.lit(1).cast("long"), value.cast("long")
        bit_positions = (
            F.hash(value, F.lit(index)) for index in range(_BITS_SET_PER_ID)
        )
        bits = (
            F.call_function("shiftleft", one, position) for position in bit_positions
        )
        return F.pmod(F.xxhash64(value), n_cells), reduce(
            lambda a, b: a.bitwiseOR(b), bits
        )

    cell, mask = hash_to_cell_and_mask(ids[0])
    nonzero_cells = (
        ids.groupBy(cell.alias("cell")).agg(F.bit_or(mask).alias("bits")).toArrow()
    )
    cells = np.zeros(n_cells, np.int64)
    cells[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
    broadcast_cells = ids.sparkSession.sparkContext.broadcast(cells)

    def has_all_bits_set(cell: pa.Array, mask: pa.Array) -> pa.Array:
        return pa.array(
            broadcast_cells.value[cell.to_numpy()] & mask.to_numpy() == mask.to_numpy()
        )

    return F.arrow_udf(has_all_bits_set, "boolean")(*hash_to_cell_and_mask(row_id))


def _row_key_columns() -> list[Column]:
    """Build the ``ROW_KEY`` expressions. Null ids fall back to a second text hash to avoid collisions."""
    return [
        F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text")),
        F.hash("text"),
    ]
