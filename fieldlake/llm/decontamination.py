"""Benchmark decontamination by matching documents against a suffix automaton of the test items."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldlake.llm.arrays import KeyIndex, find_true_runs
from fieldlake.llm.findings import ROW_KEY, attach_sparse_findings, select_keyed_texts
from fieldlake.llm.frames import WORD_SPANS_TYPE, Workspace, annotate, with_valid_utf8
from fieldlake.llm.suffix_automaton import SuffixAutomaton
from fieldlake.llm.texts import (
    ALPHANUMERIC,
    Texts,
    WordBlock,
    merge_spans,
    merge_spans_per_row,
    span_sizes,
)

_FINDINGS_SCHEMA = f"removed {WORD_SPANS_TYPE}, item_ids array<string>"


def decontaminate(
    docs: DataFrame,
    items: DataFrame,
    min_words: int = 10,
    min_coverage: float = 1.0,
    shard_bytes: int = 2 << 20,
) -> DataFrame:
    """Remove passages whose overlap with a benchmark item meets a length or coverage threshold.

    ``items`` has the columns ``item_id`` and ``text``. Words are runs of letters, digits and
    non-ASCII characters, with A to Z lowercased. A match must span at least ``min_words`` words or
    the fraction ``min_coverage`` of the item's words, whichever is fewer. Matching runs on the
    original text, before anything is removed.

    Replaces ``text`` and adds ``n_words``, ``n_hit`` (the number of words removed), ``removed``
    (their spans) and the sorted ``item_ids`` that matched. Texts without matches, including null
    and empty ones, are returned unchanged. Items without words never match. ``item_ids`` is
    deduplicated and excludes nulls.

    Each automaton holds about ``shard_bytes`` of items, which bounds the data sent to tasks. A
    larger benchmark needs one pass over the corpus per shard; sharding does not affect the result.
    """
    if min_words < 1 or not 0 < min_coverage <= 1:
        raise ValueError(
            "min_words must be positive, and min_coverage above 0 and at most 1"
        )
    workspace = Workspace(docs.sparkSession)
    shards = _shard_items(items, shard_bytes)
    benchmark, shard_findings = (
        _BenchmarkIndex(next(shards), min_words, min_coverage),
        [],
    )
    for shard in shards:
        shard_findings.append(workspace.save(_find_matches(docs, benchmark)))
        benchmark = _BenchmarkIndex(shard, min_words, min_coverage)

    def remove_matches(texts, *previous_findings):
        findings = benchmark.scan(texts, *previous_findings)
        words = findings["words"]
        spans = findings["removed"]
        return findings | {
            "text": words.without(spans),
            "n_words": words.counts,
            "n_hit": span_sizes(spans),
        }

    schema = f"text string, n_words long, n_hit long, {_FINDINGS_SCHEMA}"
    if not shard_findings:
        return annotate(docs, remove_matches, schema)
    finding_cols = ("removed", "item_ids")
    agg_exprs = (F.flatten(F.collect_set(name)).alias(name) for name in finding_cols)
    matches = workspace.save(
        reduce(DataFrame.union, shard_findings).groupBy(ROW_KEY).agg(*agg_exprs)
    )
    return annotate(
        attach_sparse_findings(docs, matches), remove_matches, schema, *finding_cols
    )


def _find_matches(docs: DataFrame, benchmark: _BenchmarkIndex) -> DataFrame:
    """Return the findings for one benchmark shard, keeping only rows with a match."""
    findings = annotate(select_keyed_texts(docs), benchmark.scan, _FINDINGS_SCHEMA)
    return findings.filter(F.size("removed") > 0).drop("text")


def _shard_items(items: DataFrame, shard_bytes: int) -> Iterator[pa.Table]:
    """Deduplicate the items and yield one or more Arrow tables of about ``shard_bytes`` each."""
    items = with_valid_utf8(
        items.select(F.col("item_id").cast("string"), "text")
    ).distinct()
    (total_bytes,) = items.agg(F.sum(F.octet_length("text"))).first()
    n_shards = max(1, math.ceil((total_bytes or 0) / shard_bytes))
    shard_expr = F.pmod(F.xxhash64("item_id", "text"), n_shards)
    for shard_id in range(n_shards):
        yield items.filter((shard_expr == shard_id) & (F.col("text") != "")).toArrow()


class _BenchmarkIndex:
    """A suffix automaton of benchmark items that maps each state to the word windows ending there."""

    def __init__(self, items: pa.Table, min_words: int, min_coverage: float):
        words = _tokenise(Texts(items["text"].combine_chunks()))
        sequences = [
            hashes.tolist() for hashes in np.split(words.hashes, words.offsets[1:-1])
        ]
        self.automaton = SuffixAutomaton(sequences)
        self.vocabulary = KeyIndex(np.unique(words.hashes))
        self.shortest = min_words

        # Map each window, keyed by (state, size), to the ids of the items that contain it.
        self.owners: dict[tuple[int, int], set] = defaultdict(set)
        for item_id, sequence in zip(items["item_id"].to_pylist(), sequences):
            if window_size := min(min_words, math.ceil(min_coverage * len(sequence))):
                self.shortest = min(self.shortest, window_size)
                for state in self.automaton.windows(sequence, window_size):
                    self.owners[state, window_size].add(item_id)

        # Each state inherits the windows along its suffix links, as they end at the same position.
        self.windows: list[tuple] = [()] * len(self.automaton.link)
        for window in self.owners:
            self.windows[window[0]] += (window,)
        for state in self.automaton.by_length():
            self.windows[state] += self.windows[self.automaton.link[state]]

    def scan(self, texts: Texts, removed=None, item_ids=None) -> dict:
        """Find the matches in a block and merge them with any findings from previous shards."""
        words = _tokenise(texts)
        if removed is None:
            spans, matched_ids = [[] for _ in words.counts], [
                set() for _ in words.counts
            ]
        else:
            spans, matched_ids = merge_spans_per_row(removed), [
                set(ids or ()) for ids in item_ids.to_pylist()
            ]
        for row, run_start, tokens in self._known_runs(words):
            matched_windows = set()
            for end, (state, match_length) in enumerate(
                self.automaton.matches(tokens), run_start + 1
            ):
                for window in self.windows[state]:
                    if match_length >= window[1]:
                        spans[row].append((end - window[1], end))
                        matched_windows.add(window)
            matched_ids[row].update(
                *(self.owners[window] for window in matched_windows)
            )
        return {
            "words": words,
            "removed": [merge_spans(row_spans) for row_spans in spans],
            "item_ids": [sorted(ids - {None}) for ids in matched_ids],
        }

    def _known_runs(self, words: WordBlock) -> Iterator[tuple[int, int, list[int]]]:
        """Yield runs of in-vocabulary words long enough to match; any other word resets the match."""
        in_vocabulary = np.zeros(len(words) + len(words.counts), bool)
        in_vocabulary[np.arange(len(words)) + words.row] = (
            self.vocabulary.find(words.hashes) >= 0
        )
        starts, ends = find_true_runs(in_vocabulary)
        is_long_enough = ends - starts >= self.shortest
        padded_offsets = words.offsets + np.arange(len(words.offsets))
        rows = np.searchsorted(padded_offsets, starts[is_long_enough], side="right") - 1
        for row, start, end in zip(
            rows.tolist(), starts[is_long_enough] - rows, ends[is_long_enough] - rows
        ):
            yield row, int(start - words.offsets[row]), words.hashes[start:end].tolist()


def _tokenise(texts: Texts) -> WordBlock:
    return texts.words(ALPHANUMERIC, lower=True)
