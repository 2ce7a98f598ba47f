"""Join helpers that handle skewed keys."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldlake.operators.series import with_slice
from fieldlake.session import set_defaults

_BLOOM_FILTER_WORDS = 1 << 20


def join_summary(
    df: DataFrame, summary: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a summary that has one row per join key.

    Adaptive query execution (AQE) splits a skewed key across tasks only if both join inputs come
    directly from a shuffle, which an aggregate on the join key does not, and by default only if no
    downstream operator requires partitioning by that key. A rebalance hint on the summary (the small
    side) and a session setting remove both restrictions. The summary is still broadcast if its
    runtime size allows.
    """
    set_defaults(df.sparkSession)
    return df.join(summary.hint("rebalance"), on, how)


def split_by_bloom_filter(
    df: DataFrame,
    lookup_df: DataFrame,
    key_cols: Sequence[str],
    n_words: int = _BLOOM_FILTER_WORDS,
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible key matches in ``lookup_df`` and non-matches, without shuffling it.

    The lookup keys are broadcast as a Bloom filter of at most ``n_words`` integers, regardless of
    their cardinality. The first result contains every match plus false positives, which increase as
    the filter saturates, so follow it with an exact join. Use an inner or outer join: Spark pushes
    a semi-join below the filter.
    """
    key_hash = F.col("key_hash")
    one = F.lit(1).cast("long")
    hash_expr = F.xxhash64(
        *(F.col(name).cast(df.schema[name].dataType) for name in key_cols)
    )
    word_index = F.pmod(key_hash, F.lit(n_words))
    bit_positions = (
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in (40, 48, 56)
    )
    bitmask = reduce(
        Column.bitwiseOR,
        (F.call_function("shiftleft", one, pos) for pos in bit_positions),
    )
    bloom_filter = (
        lookup_df.select(hash_expr.alias("key_hash"))
        .groupBy(word_index.alias("filter_word"))
        .agg(F.bit_or(bitmask).alias("filter_bits"))
    )
    probed = df.withColumn("key_hash", hash_expr).join(
        F.broadcast(bloom_filter), word_index == F.col("filter_word"), "left"
    )
    might_match = F.col("filter_bits").bitwiseAND(bitmask).eqNullSafe(bitmask)
    return probed.filter(might_match).select(df.columns), probed.filter(
        ~might_match
    ).select(df.columns)


def forward_fill(
    df: DataFrame, facts: DataFrame, key_cols: Sequence[str], time_col: str
) -> DataFrame:
    """Add the latest ``fact`` for each row's key at or before its ``time_col``, or null if none.

    ``facts`` has ``key_cols``, ``time_col`` and a ``fact`` struct; timestamp ties resolve to the
    largest struct. Both sides are unioned and sorted, which avoids joining each row to all earlier
    facts. A single task processes each key, so each key must span only a short period; otherwise
    use :func:`as_of_join`.
    """
    fact = F.col("fact")
    running_window = (
        Window.partitionBy(*key_cols)
        .orderBy(time_col, fact.asc_nulls_last())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        df.unionByName(facts, allowMissingColumns=True)
        .withColumn("latest", F.last(fact, ignorenulls=True).over(running_window))
        .filter(fact.isNull())
        .select(*df.columns, F.col("latest").alias("fact"))
    )


def as_of_join(
    df: DataFrame, facts: DataFrame, key_cols: Sequence[str], time_col: str
) -> DataFrame:
    """Apply :func:`forward_fill` to keys with any number of rows.

    Each key is partitioned into time slices, and each slice is seeded with the last preceding fact.
    Seeds are computed from one row per slice.
    """
    partition_cols = ["slice", *key_cols]
    df = with_slice(df, time_col)
    facts = with_slice(facts, time_col)
    slice_facts = facts.select(
        *partition_cols, F.struct(time_col, "fact").alias("closing")
    )
    preceding_window = (
        Window.partitionBy(*key_cols)
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seeds = (
        slice_facts.unionByName(
            df.select(partition_cols).distinct(), allowMissingColumns=True
        )
        .groupBy(partition_cols)
        .agg(F.max("closing").alias("closing"))
        .select(
            *partition_cols,
            F.last("closing", ignorenulls=True).over(preceding_window).alias("seed"),
        )
        .filter(F.col("seed").isNotNull())
        .select(*partition_cols, "seed.*")
    )
    return forward_fill(df, facts.unionByName(seeds), partition_cols, time_col).drop(
        "slice"
    )
