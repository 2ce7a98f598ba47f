"""Mix sources to target weights using a low-discrepancy schedule.

Each source's documents are shuffled, concatenated once per epoch, and split into blocks with equal
word counts. Slot ``i`` of the mixture is assigned to the source whose share of the unit interval
contains the golden-ratio point ``i * phi mod 1``, and a source's n-th slot gets its n-th block. The
points are spread evenly enough that any contiguous range of slots is within a few blocks of the
target weights.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldlake.llm.arrays import GOLDEN_RATIO_64, to_list_array, counts_to_offsets
from fieldlake.llm.findings import ROW_KEY, attach_findings, select_keyed_texts
from fieldlake.llm.frames import Workspace, annotate, temp_column_name

Source = str | None
# Weights by source, or a function that computes them from the sorted sources (nulls last).
Weights = Mapping[Source, float] | Callable[[Sequence[Source]], Mapping[Source, float]]

# Sources are treated as configuration: each one is a row in a broadcast table.
MAX_SOURCES = 200_000

# Unique key of a document. ``copy`` numbers rows that are duplicates on the other columns.
_DOCUMENT_KEY = [*ROW_KEY, "source_number", "copy"]
_COPIES_PER_ARRAY = 1 << 16

_PIECE_COLUMNS = ("slot", "place", "epoch", "first_word", "n_words")


@dataclass(frozen=True)
class Mixture:
    # One row per document: doc_id, source, size, source_size, its source's target, and words taken.
    documents: DataFrame
    # One row per document slice in a block: slot, place (offset in the block), epoch, first_word
    # and n_words.
    pieces: DataFrame


def compute_source_targets(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    budget: float,
    max_repeats: float,
) -> dict[Source, float]:
    """Allocate ``budget`` across sources by weight.

    Each source is capped at ``max_repeats`` times its size, and any excess is redistributed.
    """
    targets = dict.fromkeys(sizes, 0.0)
    active_sources = [source for source in sizes if weights.get(source, 0) > 0]
    remaining_weight = math.fsum(weights[source] for source in active_sources)
    for source in sorted(
        active_sources, key=lambda source: sizes[source] / weights[source]
    ):
        allocation = budget * weights[source] / max(remaining_weight, weights[source])
        targets[source] = float(min(allocation, max_repeats * sizes[source]))
        budget = budget - targets[source]
        remaining_weight = remaining_weight - weights[source]
    return targets


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    scale: float = 1.0,
    max_repeats: float = 2.0,
    block_words: int = 2048,
    seed: int = 0,
) -> Mixture:
    """Plan a mixture by ``source`` of ``scale`` times the corpus's whitespace-delimited words.

    Each source contributes exactly its target, rounded to whole words, so its last block may be
    short and may end mid-document. No document repeats until all others in its source are sampled.

    Null is treated as a regular source, and a source without a weight contributes nothing. A null
    or empty text has size 0 and no pieces. Every row counts as a document and is shuffled
    independently, including duplicate rows and rows with a null id. The result is deterministic
    for a given input and ``seed``.
    """
    spark = docs.sparkSession
    workspace = Workspace(spark)
    doc_sizes = workspace.save(_compute_document_sizes(docs))
    plan = _plan_quotas(doc_sizes, weights, scale, max_repeats)
    sources = F.broadcast(spark.createDataFrame(plan))
    docs_with_quotas = doc_sizes.join(
        sources, F.col("source").eqNullSafe(F.col("name"))
    ).drop("name")

    n_blocks = -(-plan["quota"].to_numpy() // block_words)
    scheduled = _split_into_pieces(docs_with_quotas, block_words, seed).join(
        _schedule_blocks(spark, n_blocks), ["source_number", "block"]
    )
    pieces = workspace.save(
        scheduled.select(*_DOCUMENT_KEY, "doc_id", "source", *_PIECE_COLUMNS)
    )
    sampled_counts = pieces.groupBy(_DOCUMENT_KEY).agg(F.sum("n_words").alias("taken"))
    documents = docs_with_quotas.join(sampled_counts, _DOCUMENT_KEY, "left").select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        F.zeroifnull("taken").alias("taken"),
    )
    return Mixture(documents, pieces)


def materialise_mixture(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Return one row per piece, with its document's columns and its slice of the text.

    Ordering the rows by ``slot`` and ``place`` gives the training stream. Documents with the same
    id and text all take their remaining columns from one of those duplicates.
    """
    pieces_col = temp_column_name()
    passages_col = temp_column_name()
    pieces_by_doc = (
        mixture.pieces.groupBy(*_DOCUMENT_KEY, "source")
        .agg(F.collect_list(F.struct(*_PIECE_COLUMNS)).alias(pieces_col))
        .select(*ROW_KEY, "source", pieces_col)
    )

    def extract_passages(texts, doc_pieces):
        words = texts.words()
        pieces = doc_pieces.flatten()
        starts = pieces.field("first_word").to_numpy()
        lengths = pieces.field("n_words").to_numpy()
        piece_counts = doc_pieces.value_lengths().to_numpy()
        row_indices = np.repeat(np.arange(len(texts)), piece_counts)
        passages = pa.array(
            map(words.passage, row_indices, starts, starts + lengths), pa.string()
        )
        return {passages_col: to_list_array(passages, counts_to_offsets(piece_counts))}

    sampled_docs = attach_findings(docs, pieces_by_doc, once=True).filter(
        F.col(pieces_col).isNotNull()
    )
    annotated = annotate(
        sampled_docs, extract_passages, f"{passages_col} array<string>", pieces_col
    ).drop("text", *_PIECE_COLUMNS)
    pieces_with_text = F.zip_with(
        pieces_col, passages_col, lambda piece, text: piece.withField("text", text)
    )
    return annotated.select("*", F.inline(pieces_with_text)).drop(
        pieces_col, passages_col
    )


def _compute_document_sizes(docs: DataFrame) -> DataFrame:
    """Compute each row's word count (``size``) and ``copy`` number, dropping its text."""
    texts = select_keyed_texts(docs, "doc_id", "source")
    word_counts = annotate(
        texts, lambda block: {"size": block.words().counts}, "size long"
    )
    first_copy = F.col("copy")
    last_copy = F.col("count") - 1
    return (
        word_counts.groupBy(
            *ROW_KEY, "doc_id", F.col("source").cast("string").alias("source"), "size"
        )
        .count()
        .withColumn(
            "copy", F.explode(F.sequence(F.lit(0), last_copy, F.lit(_COPIES_PER_ARRAY)))
        )
        .withColumn(
            "copy",
            F.sequence(
                first_copy, F.least(first_copy + _COPIES_PER_ARRAY - 1, last_copy)
            ),
        )
        .withColumn("copy", F.explode("copy"))
        .drop("count")
    )


def _plan_quotas(
    doc_sizes: DataFrame, weights: Weights, scale: float, max_repeats: float
) -> pa.Table:
    """Return one row per source, with its ``target`` and its ``quota`` in whole words."""
    totals = doc_sizes.groupBy("source").agg(F.sum("size"), F.count("*"))
    rows = totals.orderBy(F.asc_nulls_last("source")).limit(MAX_SOURCES + 1).collect()
    if len(rows) > MAX_SOURCES:
        raise ValueError(f"more than {MAX_SOURCES} sources; put them into groups first")
    sizes = {source: size for source, size, _ in rows}
    weights = weights(list(sizes)) if callable(weights) else weights
    targets = compute_source_targets(
        sizes, weights, scale * sum(sizes.values()), max_repeats
    )
    return pa.table(
        {
            "name": pa.array(sizes.keys(), pa.string()),
            "source_number": np.arange(len(rows)),
            "source_size": pa.array(sizes.values(), pa.int64()),
            "target": pa.array(targets.values(), pa.float64()),
            "quota": pa.array(map(round, targets.values()), pa.int64()),
            "n_parts": pa.array(
                (math.isqrt(n_docs) for _, _, n_docs in rows), pa.int64()
            ),
        }
    )


def _schedule_blocks(spark: SparkSession, n_blocks: np.ndarray) -> DataFrame:
    """Assign a ``slot`` to each ``block`` of each ``source_number``, including some spare blocks.

    Every gap between n golden-ratio points is narrower than 2 / n, so generating twice as many
    points as blocks guarantees enough slots for every source.
    """
    n_points = 2 * int(n_blocks.sum())
    bounds = np.cumsum(n_blocks)[:-1] / max(n_blocks.sum(), 1)

    def assign_source(slots: pa.Array) -> pa.Array:
        points = (slots.to_numpy().astype(np.uint64) * GOLDEN_RATIO_64 >> 11) / 2**53
        return pa.array(np.searchsorted(bounds, points, side="right"))

    slots = spark.range(n_points).select(
        F.col("id").alias("slot"),
        F.arrow_udf(assign_source, "long")("id").alias("source_number"),
        F.floor(F.col("id") / (math.isqrt(n_points) + 1)).alias("part"),
        F.lit(1).alias("size"),
    )
    ranked = _with_start_offset(slots, order=["slot"])
    return ranked.select("source_number", F.col("start").alias("block"), "slot")


def _split_into_pieces(
    docs_with_quotas: DataFrame, block_words: int, seed: int
) -> DataFrame:
    """Split each copy of a document at block boundaries, truncating at its source's quota."""
    last_epoch = F.expr("(quota - 1) div source_size")
    copies = (
        docs_with_quotas.filter("size > 0 AND quota > 0")
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), last_epoch)))
        .withColumn("draw", F.xxhash64(F.lit(seed), "epoch", *ROW_KEY, "copy"))
        .withColumn(
            "part", F.col("epoch") * F.col("n_parts") + F.pmod("draw", "n_parts")
        )
    )
    doc_start = F.col("start")
    doc_end = F.least(F.col("start") + F.col("size"), F.col("quota"))
    block_ids = F.sequence(
        F.floor(doc_start / block_words), F.floor((doc_end - 1) / block_words)
    )
    block_start = F.col("block") * block_words
    piece_start = F.greatest(doc_start, block_start)
    return (
        _with_start_offset(copies, order=["draw", *ROW_KEY, "copy"])
        .filter("start < quota")
        .withColumn("block", F.explode(block_ids))
        .withColumns(
            {
                "place": piece_start - block_start,
                "first_word": piece_start - doc_start,
                "n_words": F.least(doc_end, block_start + block_words) - piece_start,
            }
        )
    )


def _with_start_offset(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add ``start``, the exclusive prefix sum of ``size`` per source, by ``part`` then ``order``.

    One window sums within each part and another sums the part totals. Each covers about the square
    root of the row count, so window partitions stay small even if one source dominates the corpus.
    """
    keys = ["source_number", "part"]

    def sum_preceding(partition_cols: Sequence[str], order: Sequence[str]):
        window = Window.partitionBy(*partition_cols).orderBy(*order)
        return F.sum("size").over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - F.col("size")

    part_totals = df.groupBy(*keys).agg(F.sum("size").alias("size"))
    part_offsets = part_totals.select(
        *keys, sum_preceding(keys[:1], keys[1:]).alias("part_start")
    )
    with_offsets = df.withColumn("start", sum_preceding(keys, order)).join(
        part_offsets, keys
    )
    return with_offsets.withColumn("start", F.col("start") + F.col("part_start"))
