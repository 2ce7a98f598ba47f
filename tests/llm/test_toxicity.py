from __future__ import annotations

import random
from string import ascii_lowercase

import numpy as np
import pytest

from fieldlake.llm.factorization_machine import FactorizationMachine, SparseRows
from fieldlake.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.corpus import (
    documents,
    collect_sorted_by_id,
    make_labels_df,
    generate_words,
)


def test_factorization_machine_matches_pairwise_sum_and_numerical_gradient():
    rng = np.random.default_rng(2)
    dense = rng.random((6, 5)) * (rng.random((6, 5)) < 0.6)
    dense[2] = 0
    row_idx, col_idx = dense.nonzero()
    sparse = SparseRows(
        np.searchsorted(row_idx, np.arange(7)), col_idx, dense[row_idx, col_idx]
    )
    params = rng.normal(size=(5, 4))
    targets = np.array([0, 1, 1, 0, 1, 0])

    def predict_proba(params):
        normalised = dense / np.maximum(
            np.linalg.norm(dense, axis=1, keepdims=True), 1e-9
        )
        pair_weights = np.triu(params[:, 1:] @ params[:, 1:].T, 1)
        return 1 / (
            1
            + np.exp(
                -(
                    0.3
                    + dense @ params[:, 0]
                    + (normalised @ pair_weights * normalised).sum(1)
                )
            )
        )

    def loss(params):
        return -np.log(
            np.where(targets, predict_proba(params), 1 - predict_proba(params))
        ).sum()

    model = FactorizationMachine(0.3, params[:, 0], params[:, 1:])
    deltas = 1e-6 * np.eye(20).reshape(20, 5, 4)
    numerical_grad = [
        (loss(params + delta) - loss(params - delta)) / 2e-6 for delta in deltas
    ]
    assert model.probabilities(sparse) == pytest.approx(predict_proba(params))
    assert model.gradients(sparse, targets)[1].ravel() == pytest.approx(
        numerical_grad, abs=1e-6
    )


def test_latent_factors_learn_term_interactions(spark):
    # Synthetic abuse of fictional groups. Each word is equally common in toxic and non-toxic texts.
    pair_labels = {
        ("vile", "elves"): 1,
        ("foul", "orcs"): 1,
        ("vile", "orcs"): 0,
        ("foul", "elves"): 0,
    }
    rng = random.Random(3)
    filler = generate_words(30, "filler")
    sampled_pairs = rng.choices(list(pair_labels), k=600)
    docs = documents(
        spark, [" ".join([*rng.sample(filler, 4), *pair]) for pair in sampled_pairs]
    )
    labels = [pair_labels[pair] for pair in sampled_pairs]

    def held_out_accuracy(**fit_options):
        model = fit_toxicity(docs, make_labels_df(spark, labels[:400]), **fit_options)
        scored = collect_sorted_by_id(score_toxicity(docs, model))[400:]
        return np.mean([(row.score > 0.5) == labels[row.doc_id] for row in scored])

    assert held_out_accuracy() >= 0.95
    assert held_out_accuracy(rank=0) <= 0.65


def test_learns_term_interactions_in_large_vocabulary(spark):
    # Synthetic abuse of fictional groups. No group term is frequent or predictive on its own.
    rng = random.Random(4)

    def make_random_words(count, length):
        return ["".join(rng.choices(ascii_lowercase, k=length)) for _ in range(count)]

    groups = make_random_words(40, 8)
    common = make_random_words(40, 8)
    rare = make_random_words(3000, 8)
    sampled_pairs = [(rng.randrange(2), rng.randrange(40)) for _ in range(6000)]
    texts = [
        " ".join(
            [
                *rng.sample(common, 2),
                *rng.sample(rare, 2),
                ("vile", "foul")[insult_idx],
                groups[group_idx],
            ]
        )
        for insult_idx, group_idx in sampled_pairs
    ]
    docs = documents(spark, texts)
    labels = [
        int(insult_idx == group_idx % 2) for insult_idx, group_idx in sampled_pairs
    ]
    model = fit_toxicity(docs, make_labels_df(spark, labels[:5000]))
    scored = collect_sorted_by_id(score_toxicity(docs, model))[5000:]
    assert np.mean([(row.score > 0.5) == labels[row.doc_id] for row in scored]) >= 0.95


def test_learns_every_toxic_term_in_large_vocabulary(spark):
    # Synthetic words; every second one is labelled toxic.
    rng = random.Random(5)
    words = ["".join(rng.choices(ascii_lowercase, k=8)) for _ in range(4000)]
    model = fit_toxicity(
        documents(spark, words * 2), make_labels_df(spark, [0, 1] * 4000)
    )
    scored = collect_sorted_by_id(score_toxicity(documents(spark, words), model))
    assert [row.score > 0.5 for row in scored] == [False, True] * 2000


def test_scores_default_to_half_without_labels(spark):
    docs = documents(spark, ["some words", None])
    scored_df = score_toxicity(docs, fit_toxicity(docs, make_labels_df(spark, [None])))
    assert [row.score for row in scored_df.collect()] == [0.5, 0.5]
