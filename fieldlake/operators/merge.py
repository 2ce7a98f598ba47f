"""Keyed upsert of one DataFrame into another."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldlake.schemas import TableSpec


def join_old_and_new(
    target: DataFrame,
    updates: DataFrame,
    key_cols: tuple[str, ...],
    how: str = "full_outer",
) -> DataFrame:
    """Return the join key with ``old`` and ``new`` structs, each null if its side has no match."""

    def pack_non_key_cols(df: DataFrame, name: str) -> DataFrame:
        return df.select(
            *key_cols,
            F.struct(*(c for c in df.columns if c not in key_cols)).alias(name),
        )

    return pack_non_key_cols(target, "old").join(
        pack_non_key_cols(updates, "new"), list(key_cols), how
    )


def merge(target: DataFrame, updates: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the result of upserting ``updates`` into ``target``. Rows are never deleted.

    Matched rows take the update's values, including nulls, except in the ``spec.kept_on_update``
    columns. Keys are unique on both sides, so the join cannot be skewed.
    """
    old, new = F.col("old"), F.col("new")

    def merge_column(name: str) -> Column:
        if name in spec.key:
            return F.col(name)
        use_new = old.isNull() if name in spec.kept_on_update else new.isNotNull()
        return F.when(use_new, new[name]).otherwise(old[name]).alias(name)

    joined = join_old_and_new(
        target.select(spec.names), updates.select(spec.names), spec.key
    )
    return joined.select(*map(merge_column, spec.names))
