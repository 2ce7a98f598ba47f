"""Exact substring deduplication using a compacted De Bruijn graph of word k-mers.

Each k-word window is an edge, and a text is a walk through the graph. Walks that share an edge can
diverge only at a junction: an edge whose occurrences differ in the previous or next word. Splitting
a walk at junctions yields non-branching paths, each of which occurs elsewhere either in full or not
at all. A single digest of the source words is therefore enough to match a path of any length.

1. Use minimizers to filter out windows that cannot repeat, leaving candidate *segments*.
2. Aggregate the edges of the distinct segments to find the junctions.
3. Join the junctions back to their positions and split the segments into paths there.
4. Read each path back from the source and verify it by its SHA-256 digest.

An edge hash collision only adds a split; it never removes a word.
"""

from __future__ import annotations

from hashlib import sha256
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldlake.llm.arrays import run_offsets
from fieldlake.llm.findings import (
    ROW_KEY,
    ROW_KEY_SCHEMA,
    attach_sparse_findings,
    join_texts,
    select_keyed_texts,
    bloom_might_contain,
)
from fieldlake.llm.frames import WORD_SPANS_TYPE, Workspace, annotate, flat_map_blocks
from fieldlake.llm.texts import merge_spans_per_row, span_sizes, hash_windows
from fieldlake.operators.joins import join_summary

# Sentinel for the positions before a segment's first word and after its last.
_BOUNDARY_TOKEN = 0


def remove_repeats(docs: DataFrame, window: int = 35) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that occurs more than once.

    Words are split on ASCII whitespace and compared exactly. All occurrences are removed, including
    the first and repeats within one text. Repeats are detected on the input, before any removal.

    Replaces ``text`` and adds ``n_words``, ``n_removed`` and the ``removed`` word spans. Texts
    without repeats, including null, empty and short ones, are returned unchanged.
    Duplicate rows count as repeats of each other. Null or duplicate ids do not affect the result.
    """
    spark = docs.sparkSession
    texts = select_keyed_texts(docs)
    with Workspace(spark) as workspace:
        with Workspace(spark) as seed_workspace:
            candidates = workspace.save(
                _find_candidate_windows(
                    seed_workspace.save(_compute_seeds(texts, window))
                )
            )
        candidate_texts = texts.filter(
            bloom_might_contain(F.col("row_id"), candidates.select("row_id"))
        )
        segments = workspace.save(
            _extract_candidate_segments(
                join_texts(candidate_texts, candidates, ROW_KEY, "inner"), window
            )
        )
        walks = workspace.save(
            segments.groupBy("stretch")
            .agg(F.count("*").alias("copies"), F.first("text").alias("text"))
            .withColumn("walk", F.monotonically_increasing_id())
        )
        boundaries = workspace.save(_find_path_boundaries(_build_edges(walks, window)))
        paths = workspace.save(
            _build_paths(walks.join(boundaries, "walk", "left"), window)
        )
        repeated_spans = Workspace(spark).save(_find_repeated_spans(paths, segments))

    def remove_spans(texts, raw_spans):
        words = texts.words()
        spans = merge_spans_per_row(raw_spans)
        return {
            "text": words.without(spans),
            "n_words": words.counts,
            "n_removed": span_sizes(spans),
            "removed": spans,
        }

    schema = f"text string, n_words long, n_removed long, removed {WORD_SPANS_TYPE}"
    return annotate(
        attach_sparse_findings(docs, repeated_spans), remove_spans, schema, "removed"
    )


def _compute_seeds(texts: DataFrame, window: int) -> DataFrame:
    """Return the ``[first, end)`` runs of consecutive windows that share a minimizer ``seed``.

    A window's seed is its half-window with the smallest hash, so equal windows have equal seeds.
    Ties resolve to the leftmost, so equal windows within a text fall into different runs.
    """
    seed_size = (window + 1) // 2
    n_positions = window - seed_size + 1

    def process_block(texts, block):
        words = texts.words()
        hashes = hash_windows(words.hashes, seed_size)
        rolling_min = hashes << 32 | np.arange(len(hashes), dtype=np.uint64)
        width = 1
        while width < n_positions:
            step = min(width, n_positions - width)
            rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
            width = width + step
        starts = words.window_starts(window)
        seed_indices = rolling_min[starts].astype(np.uint32)
        runs = run_offsets(seed_indices)
        row = words.row[starts[runs[:-1]]]
        first = starts[runs[:-1]] - words.offsets[row]
        return {
            **{name: block[name].take(row) for name in ROW_KEY},
            "seed": hashes[seed_indices[runs[:-1]]].view(np.int64),
            "first": first,
            "end": first + np.diff(runs),
        }

    return flat_map_blocks(
        texts, process_block, f"{ROW_KEY_SCHEMA}, seed long, first int, end int"
    )


def _find_candidate_windows(seeds: DataFrame) -> DataFrame:
    """Collect each row's ``runs`` of windows whose seed occurs more than once."""
    duplicate_seeds = seeds.groupBy("seed").count().filter("count > 1")
    candidates = join_summary(seeds, duplicate_seeds, "seed", "left_semi")
    return candidates.groupBy(*ROW_KEY).agg(
        F.collect_set(F.struct("first", "end")).alias("runs")
    )


def _extract_candidate_segments(candidates: DataFrame, window: int) -> DataFrame:
    """Extract each contiguous run of candidate windows, keyed by its text digest (``stretch``)."""

    def process_block(texts, block):
        words = texts.words()
        runs = [
            (row, *run)
            for row, row_runs in enumerate(merge_spans_per_row(block["runs"]))
            for run in row_runs
        ]
        rows, starts, _ = zip(*runs)
        passages = [
            b" ".join(words.passage(row, first, end + window - 1).split())
            for row, first, end in runs
        ]
        return {
            **{name: block[name].take(list(rows)) for name in ROW_KEY},
            "origin": starts,
            "stretch": [sha256(passage).digest() for passage in passages],
            "text": passages,
        }

    schema = f"{ROW_KEY_SCHEMA}, origin int, stretch binary, text string"
    return flat_map_blocks(candidates, process_block, schema)


def _build_edges(walks: DataFrame, window: int) -> DataFrame:
    """Return one row per k-mer in each walk, with its position and adjacent word hashes."""

    def process_block(texts, block):
        words = texts.words()
        starts = words.window_starts(window)
        row = words.row[starts]
        step = starts - words.offsets[row]
        padded_hashes = np.append(words.hashes.view(np.int64), _BOUNDARY_TOKEN)
        return {
            "edge": hash_windows(words.hashes, window)[starts].view(np.int64),
            "walk": block["walk"].take(row),
            "step": step,
            "before": np.where(step > 0, padded_hashes[starts - 1], _BOUNDARY_TOKEN),
            "after": np.where(
                step + window < words.counts[row],
                padded_hashes[starts + window],
                _BOUNDARY_TOKEN,
            ),
        }

    schema = "edge long, walk long, step int, before long, after long"
    return flat_map_blocks(walks.select("walk", "text"), process_block, schema)


def _find_path_boundaries(edges: DataFrame) -> DataFrame:
    """Find the positions in each walk where a new non-branching path begins."""

    def is_branching(side: str):
        return ((F.min(side) != F.max(side)) | (F.min(side) == _BOUNDARY_TOKEN)).alias(
            f"branches_{side}"
        )

    junctions = (
        edges.groupBy("edge")
        .agg(F.count("*").alias("n"), is_branching("before"), is_branching("after"))
        .filter("n > 1 AND (branches_before OR branches_after)")
    )
    step = F.col("step")
    boundaries = F.array(
        F.when(F.col("branches_before"), step),
        F.when(F.col("branches_after"), step + 1),
    )
    return (
        join_summary(edges, junctions, "edge")
        .select("walk", F.explode(F.array_compact(boundaries)).alias("cut"))
        .groupBy("walk")
        .agg(F.collect_set("cut").alias("cuts"))
    )


def _build_paths(walks: DataFrame, window: int) -> DataFrame:
    """Split each segment into paths, returned as word spans keyed by the digest of their text."""

    def process_block(texts, block):
        words = texts.words()
        paths = [
            (row, first, end + window - 1)
            for row, boundaries in enumerate(block["cuts"].to_pylist())
            for first, end in pairwise(
                sorted({0, *(boundaries or ()), words.counts[row] - window + 1})
            )
        ]
        rows, starts, ends = zip(*paths)
        return {
            **{name: block[name].take(list(rows)) for name in ("stretch", "copies")},
            "first": starts,
            "end": ends,
            "path": [sha256(words.passage(*path)).digest() for path in paths],
        }

    schema = "stretch binary, copies long, first int, end int, path binary"
    return flat_map_blocks(walks, process_block, schema)


def _find_repeated_spans(paths: DataFrame, segments: DataFrame) -> DataFrame:
    """Map paths that occur more than once back to word spans in each row's text."""
    duplicate_paths = (
        paths.groupBy("path").agg(F.sum("copies").alias("n")).filter("n > 1")
    )
    spans_by_segment = (
        join_summary(paths, duplicate_paths, "path", "left_semi")
        .groupBy("stretch")
        .agg(F.collect_list(F.struct("first", "end")).alias("spans"))
    )
    span = F.struct(
        *((F.col("origin") + F.col(bound)).alias(bound) for bound in ("first", "end"))
    )
    return (
        join_summary(segments, spans_by_segment, "stretch")
        .select(*ROW_KEY, "origin", F.inline("spans"))
        .groupBy(*ROW_KEY)
        .agg(F.collect_set(span).alias("removed"))
    )
