from __future__ import annotations

import math
import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from fieldlake.llm.bloom import PAGE_BYTES, build_filter, probe_levels
from fieldlake.llm.findings import attach_findings
from fieldlake.llm.language_model import fit_language_model, score_texts, score_unigrams
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    collect_sorted_by_id,
    generate_text,
    windows,
    words_of,
)

END_TOKEN = " "
PHRASES = [generate_text(5, i) for i in range(200)]


def phrased(seed):
    return " ".join(random.Random(seed).choices(PHRASES, k=30))


TRAINING_TEXTS = [
    *map(phrased, range(150)),
    phrased(0),
    "The THE the",
    *EDGE_CASE_TEXTS,
]


def tokenize(text):
    return [*words_of(ascii_lower(text)), END_TOKEN]


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(documents(spark, TRAINING_TEXTS), order=3)


def test_bloom_filter_never_underestimates_and_rarely_overestimates_levels(spark):
    rng = np.random.default_rng(5)
    keys = rng.integers(0, 2**64, 40_000, np.uint64)
    levels = rng.geometric(0.5, 40_000) - 1
    levels_df = spark.createDataFrame(
        pa.table({"key": keys.view(np.int64), "level": levels})
    )
    probed = probe_levels(
        build_filter(levels_df.filter("level > 0"), levels.sum()), keys
    )
    assert (probed >= levels).all()
    assert (probed > levels).mean() < 0.02


@pytest.mark.parametrize("broadcast_words", [0, 40, 500_000])
def test_unigram_baseline_matches_reference_counts(spark, model, broadcast_words):
    counts = Counter(token for text in TRAINING_TEXTS for token in tokenize(text))
    total = counts.total() + 0.1 * (len(counts) + 1)
    docs = documents(spark, [*TRAINING_TEXTS[-12:], generate_text(50, "new")])
    actual = attach_findings(
        docs, score_unigrams(docs, model, broadcast_words=broadcast_words)
    ).collect()

    assert (model.n_tokens, model.n_distinct, len(actual)) == (
        counts.total(),
        len(counts),
        13,
    )
    for row in actual:
        token_counts = [counts[token] for token in tokenize(row.text)]
        assert row.n_known == np.count_nonzero(token_counts)
        assert row.base_score == pytest.approx(
            sum(math.log10((n + 0.1) / total) for n in token_counts)
        )


@pytest.mark.parametrize("max_filter_bytes", [0, PAGE_BYTES, 1 << 20])
def test_scores_match_quantised_reference_for_any_filter_size(spark, max_filter_bytes):
    counts = Counter()
    for text in TRAINING_TEXTS:
        counts.update(windows(tokenize(text), 1))
        for size in (2, 3):
            counts.update(windows([END_TOKEN, *tokenize(text)], size))
    model = fit_language_model(documents(spark, TRAINING_TEXTS), 3, max_filter_bytes)

    def quantised_count(ngram):
        return 0.75 * 2 ** counts[ngram].bit_length() - 0.5 if counts[ngram] else 0

    def reference_score(text):
        tokens, score = (END_TOKEN, *tokenize(text)), 0.0
        for end in range(2, len(tokens) + 1):
            unigram_count = quantised_count(tokens[end - 1 : end])
            prob = (unigram_count + 0.1) / (
                model.n_tokens + 0.1 * (model.n_distinct + 1)
            )
            for ngram in (tokens[end - size : end] for size in (2, 3) if size <= end):
                weight = 50 * math.sqrt(max(quantised_count(ngram[:-1]), 1))
                prob = (quantised_count(ngram) + weight * prob) / (
                    quantised_count(ngram[:-1]) + weight
                )
            score += math.log10(prob)
        return score

    texts = [phrased(1), phrased(-1000), generate_text(150, "new")]
    scores = [
        row.score
        for row in collect_sorted_by_id(score_texts(documents(spark, texts), model))
    ]
    assert (model.overflow is None) == (max_filter_bytes > PAGE_BYTES)
    tolerance = 0.01 if max_filter_bytes else 1e-9
    assert scores == pytest.approx(list(map(reference_score, texts)), rel=tolerance)


def test_false_positive_does_not_override_overflow_ngram_count(spark):
    exact_model = fit_language_model(
        documents(spark, TRAINING_TEXTS), 2, max_filter_bytes=0
    )
    # Build a synthetic Bloom filter in which every overflow n-gram is a false positive.
    pages = build_filter(
        exact_model.overflow.selectExpr("key", "1 AS level"), 1_000_000
    )
    false_positive_model = replace(
        exact_model, pages=spark.sparkContext.broadcast(pages)
    )
    docs = documents(spark, [phrased(1), phrased(-1000)])
    assert collect_sorted_by_id(
        score_texts(docs, false_positive_model)
    ) == collect_sorted_by_id(score_texts(docs, exact_model))


def test_word_order_affects_scores_of_unseen_texts(spark, model):
    fluent = phrased(-1000)
    shuffled = " ".join(random.Random(6).sample(fluent.split(), 150))
    scored = collect_sorted_by_id(
        score_texts(
            documents(spark, [fluent, shuffled, generate_text(150, "new")]), model
        )
    )
    assert [row.n_tokens for row in scored] == [151] * 3
    assert 0 > scored[0].score > scored[1].score > scored[2].score
