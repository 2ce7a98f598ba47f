"""An n-gram language model that stores its counts in a broadcast log-frequency Bloom filter.

Tokens are the words of a text, with A to Z lowercased, followed by one end token. The end token also
serves as the context of the first word. A null or empty text consists of the end token only.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldlake.llm.arrays import (
    GOLDEN_RATIO_64,
    KeyIndex,
    to_list_array,
    expand_segments,
    counts_to_offsets,
    segment_sums,
)
from fieldlake.llm.bloom import (
    build_filter,
    filter_capacity,
    levels_to_counts,
    count_to_level,
    probe_levels,
)
from fieldlake.llm.counting import count_hashes
from fieldlake.llm.findings import ROW_KEY, attach_findings, select_keyed_texts
from fieldlake.llm.frames import Workspace, annotate
from fieldlake.llm.lookups import look_up_levels
from fieldlake.llm.texts import Texts, hash_windows

_END_TOKEN = GOLDEN_RATIO_64


class _Tokens:
    """The tokens of a block, with each text prefixed by an end token used only as context."""

    def __init__(self, texts: Texts):
        words = texts.words(lower=True)
        self.counts = words.counts + 1
        self.offsets = counts_to_offsets(self.counts)
        self.row, self.place = expand_segments(words.counts + 2)
        self.scored = self.place > 0
        self._hashes = np.full(len(self.row), _END_TOKEN)
        self._hashes[np.arange(len(words)) + 2 * words.row + 1] = words.hashes

    def grams(self, size: int) -> np.ndarray:
        """Return the key of the n-gram ending at each position. Only unigram keys are odd."""
        if size == 1:
            return self._hashes | 1
        keys = np.zeros(len(self._hashes), np.uint64)
        keys[size - 1 :] = hash_windows(self._hashes, size) << 1
        return keys

    def complete(self, size: int) -> np.ndarray:
        """Return a mask of the scored positions with enough context for an n-gram of this size."""
        return self.place >= max(size - 1, 1)


@dataclass(frozen=True)
class LanguageModel:
    order: int
    # The Bloom filter, and the ``key`` and ``level`` of the rare n-grams that did not fit in it.
    pages: Broadcast
    overflow: DataFrame | None
    # The highest level in ``overflow``, or 0. Every n-gram in the filter has a higher level.
    left_out: int
    # The exact count ``n`` per token ``key``, followed by the total and distinct token counts.
    vocabulary: DataFrame
    n_tokens: int
    n_distinct: int


def fit_language_model(
    docs: DataFrame, order: int = 2, max_filter_bytes: int = 128 << 20
) -> LanguageModel:
    """Fit a model by counting all n-grams of up to ``order`` tokens, without deduplicating rows.

    The Bloom filter grows with the corpus up to ``max_filter_bytes``. Beyond that it holds the
    highest frequency levels, and the rest go to an overflow table that is queried during scoring,
    so no n-gram is dropped. A model fitted on an empty table contains only the unknown token and
    scores every text as 0.
    """
    spark = docs.sparkSession
    workspace = Workspace(spark)

    def extract_ngram_keys(texts, _):
        tokens = _Tokens(texts)
        sizes = range(1, order + 1)
        return np.concatenate(
            [tokens.grams(size)[tokens.complete(size)] for size in sizes]
        )

    counts = workspace.save(count_hashes(docs.select("text"), extract_ngram_keys))
    vocabulary = workspace.save(counts.filter(F.col("key").bitwiseAND(1) == 1))
    n_tokens, n_distinct = vocabulary.agg(F.sum("n"), F.count("*")).first()

    levels = counts.select("key", count_to_level(F.col("n")).alias("level"))
    cutoff_level, n_entries = _find_level_cutoff(
        levels, F.col("level"), filter_capacity(max_filter_bytes)
    )
    pages = build_filter(levels.filter(F.col("level") > cutoff_level), n_entries)
    overflow = levels.filter(F.col("level") <= cutoff_level) if cutoff_level else None
    broadcast_pages = spark.sparkContext.broadcast(pages)
    return LanguageModel(
        order,
        broadcast_pages,
        overflow,
        cutoff_level,
        vocabulary,
        n_tokens or 0,
        n_distinct,
    )


def _find_level_cutoff(
    levels: DataFrame, row_size: Column, capacity: int
) -> tuple[int, int]:
    """Fill ``capacity`` by descending ``level``; return the first excluded level (or 0) and the space used."""
    used = 0
    for level, required in sorted(
        levels.groupBy("level").agg(F.sum(row_size)).collect(), reverse=True
    ):
        if used + required > capacity:
            return level, used
        used += required
    return 0, used


def score_texts(
    docs: DataFrame,
    model: LanguageModel,
    smoothing: float = 50.0,
    pseudocount: float = 0.1,
) -> DataFrame:
    """Add ``n_tokens`` and ``score``, the base-10 log probability of the text.

    Unigrams use additive smoothing with ``pseudocount``. Higher-order n-grams use Witten-Bell
    interpolation with lower-order ones. The lower-order weight is the number of distinct
    successors of the context, estimated by Heaps' law as ``smoothing * sqrt(count)``.
    """
    order = model.order
    pages = model.pages
    cutoff_level = model.left_out
    smoothed_total = model.n_tokens + pseudocount * (model.n_distinct + 1)

    def probe_filter(texts):
        tokens = _Tokens(texts)
        keys = [
            tokens.grams(size) * (tokens.place >= size - 1)
            for size in range(1, order + 1)
        ]
        levels = np.column_stack(
            [probe_levels(pages.value, ngram_keys) for ngram_keys in keys]
        ).ravel()
        # A hit at or below the cutoff is a false positive, and the true level may be higher.
        # Reset it so that the key is looked up in the overflow table.
        levels[levels <= cutoff_level] = 0
        keys_per_text = (tokens.counts + 1) * order
        return np.column_stack(keys).ravel(), levels, keys_per_text

    def compute_scores(levels, keys_per_text):
        n_tokens, (_, positions) = keys_per_text // order - 1, expand_segments(
            keys_per_text // order
        )
        counts = levels_to_counts(levels[::order])
        probabilities = np.minimum((counts + pseudocount) / smoothed_total, 1.0)
        for size in range(2, order + 1):
            context_counts = np.roll(counts, 1) * (positions >= size - 1)
            # An n-gram cannot outnumber its prefix or suffix; capping it suppresses most false positives.
            estimated_counts = levels_to_counts(levels[size - 1 :: order])
            counts = np.minimum(estimated_counts, np.minimum(counts, context_counts))
            weight = smoothing * np.sqrt(np.maximum(context_counts, 1.0))
            probabilities = (counts + weight * probabilities) / (
                context_counts + weight
            )
        score = segment_sums(
            np.log10(probabilities[positions > 0]), counts_to_offsets(n_tokens)
        )
        return {"n_tokens": n_tokens, "score": score}

    schema = "n_tokens long, score double"
    if model.overflow is None:
        return annotate(
            docs, lambda texts: compute_scores(*probe_filter(texts)[1:]), schema
        )
    return attach_findings(
        docs, look_up_levels(docs, model.overflow, probe_filter, compute_scores, schema)
    )


def score_unigrams(
    docs: DataFrame,
    model: LanguageModel,
    pseudocount: float = 0.1,
    broadcast_words: int = 500_000,
) -> DataFrame:
    """Compute the exact unigram baseline as findings for :func:`~fieldlake.llm.findings.attach_findings`.

    ``n_known`` counts the tokens of a text that occurred in training, and ``base_score`` is the
    text's base-10 log probability. The counts of up to ``broadcast_words`` frequent tokens are sent
    to every task. Only the remaining tokens are joined with the vocabulary, which avoids skew from
    hot keys.
    """
    spark = docs.sparkSession
    levels = model.vocabulary.withColumn("level", count_to_level(F.col("n")))
    cutoff_level, _ = _find_level_cutoff(levels, F.lit(1), broadcast_words)
    frequent_tokens = levels.filter(F.col("level") > cutoff_level).toArrow()
    frequent_index = KeyIndex(frequent_tokens["key"].to_numpy().view(np.uint64))
    log_gains = np.append(
        np.log10(frequent_tokens["n"].to_numpy() / pseudocount + 1), 0.0
    )

    def score_frequent_tokens(texts):
        tokens = _Tokens(texts)
        keys = tokens.grams(1)[tokens.scored]
        key_indices = frequent_index.find(keys)
        n_rare = segment_sums(key_indices < 0, tokens.offsets)
        return {
            "n_tokens": tokens.counts,
            "n_frequent": tokens.counts - n_rare,
            "gain": segment_sums(log_gains[key_indices], tokens.offsets),
            "rare": to_list_array(
                keys[key_indices < 0].view(np.int64), counts_to_offsets(n_rare)
            ),
        }

    schema = "n_tokens long, n_frequent long, gain double, rare array<long>"
    frequent_scores = annotate(
        select_keyed_texts(docs), score_frequent_tokens, schema
    ).drop("text")
    partial_scores = Workspace(spark).save(frequent_scores.dropDuplicates(ROW_KEY))
    # Cast to decimal so that the sum does not depend on aggregation order.
    log_gain = F.log10(F.col("n") / pseudocount + 1).cast("decimal(18,15)")
    rare_scores = (
        partial_scores.select(*ROW_KEY, F.explode("rare").alias("key"))
        .join(model.vocabulary, "key")
        .groupBy(*ROW_KEY)
        .agg(
            F.count("*").alias("n_rare"),
            F.sum(log_gain).cast("double").alias("rare_gain"),
        )
    )
    unknown_log_prob = float(
        np.log10(pseudocount / (model.n_tokens + pseudocount * (model.n_distinct + 1)))
    )
    score = (
        F.col("n_tokens") * unknown_log_prob + F.col("gain") + F.zeroifnull("rare_gain")
    )
    return partial_scores.join(rare_scores, ROW_KEY, "left").select(
        *ROW_KEY,
        (F.col("n_frequent") + F.zeroifnull("n_rare")).alias("n_known"),
        score.alias("base_score"),
    )
