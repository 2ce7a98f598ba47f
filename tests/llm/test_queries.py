"""Test the named queries on the sample corpus, against SQL where possible, else by accuracy."""

from __future__ import annotations

import hashlib
import zlib
from collections import Counter
from itertools import cycle

import pandas as pd
import pytest

from fieldlake.expected import load_expected_sql
from fieldlake.llm import queries
from fieldlake.llm.mixing import compute_source_targets
from tests.compare import assert_matches_sql
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_document_rows,
    generate_text,
    words_of,
    write_corpus,
)
from tests.llm.test_pii import reference_pii_spans


@pytest.fixture(scope="module")
def sample(test_data):
    return str(test_data / "sf0.01")


@pytest.fixture(scope="module")
def awkward(tmp_path_factory):
    rows = make_document_rows(
        [
            generate_text(50, 1),
            generate_text(50, 2),
            f"{generate_text(9, 3)}\n" * 9,
            *EDGE_CASE_TEXTS,
        ]
    )
    items = [
        (9, generate_text(12, 1)),
        (10, generate_text(4, 1)),
        (10, "X"),
        (None, "字"),
        (3, None),
    ]
    return write_corpus(
        tmp_path_factory.mktemp("corpus"),
        documents=[*rows, rows[0], {"text": generate_text(40, 2)}, {}],
        benchmark=[{"item_id": item_id, "text": text} for item_id, text in items],
    )


@pytest.fixture
def run(spark, sample):
    """Return a function that runs a query and joins its result to the documents and labels."""

    def run_and_join(query):
        docs = pd.read_parquet(f"{sample}/documents.parquet")
        result = (
            query(spark, sample)
            .toArrow()
            .to_pandas()
            .drop(columns="source", errors="ignore")
        )
        assert sorted(result.doc_id) == sorted(docs.doc_id)
        return result.merge(docs).merge(
            pd.read_parquet(f"{sample}/labels.parquet"), how="left"
        )

    return run_and_join


def get_fold_mask(df, folds, fold):
    return [zlib.crc32(str(doc_id).encode()) % folds == fold for doc_id in df.doc_id]


@pytest.mark.parametrize("data", ["sample", "awkward"])
@pytest.mark.parametrize(
    "name", ["benchmark_overlap", "repeated_passages", "quality_ledger"]
)
def test_query_matches_reference_sql(spark, request, name, data):
    corpus_dir = request.getfixturevalue(data)
    assert_matches_sql(
        getattr(queries, name)(spark, corpus_dir), load_expected_sql(name), corpus_dir
    )


@pytest.mark.parametrize(
    ("query", "label", "folds", "fold"),
    [
        (queries.toxicity_scores, "toxic", 4, 2),
        (queries.quality_scores, "quality", 5, 0),
    ],
)
def test_classifier_error_is_under_half_of_majority_class_baseline(
    run, query, label, folds, fold
):
    df = run(query)
    assert list(df.held_out) == get_fold_mask(df, folds, fold)
    assert df.score.between(0, 1).all() and (df.predicted == (df.score >= 0.3)).all()
    held_out_df = df[df.held_out].dropna(subset=label)
    assert (held_out_df.predicted != held_out_df[label]).sum() < held_out_df[
        label
    ].value_counts().min() / 2


def test_language_detection_accuracy_on_held_out_documents(run):
    df = run(queries.document_languages)
    assert list(df.held_out) == get_fold_mask(df, 3, 1)
    assert (df.lang_pred == df.lang)[df.held_out].mean() >= 0.97


def test_language_model_beats_baseline_on_held_out_documents(run):
    df = run(queries.language_model_scores)
    assert list(df.held_out) == get_fold_mask(df, 10, 0)
    assert list(df.n_tokens) == [len(words_of(text)) + 1 for text in df.text]
    assert set(df.train_tokens) == {df.n_tokens[~df.held_out].sum()}
    assert (df.n_known == df.n_tokens)[~df.held_out].all()
    assert df.base_score[df.held_out].sum() < df.score[df.held_out].sum() < 0


def test_source_mix_meets_targets(run):
    df = run(queries.source_mix)
    assert list(df["size"]) == [len(words_of(text)) for text in df.text]
    sizes = df.groupby("source")["size"].sum().to_dict()
    weights = dict(zip(sorted(sizes), cycle((5, 2, 1))))
    targets = compute_source_targets(sizes, weights, 1.5 * sum(sizes.values()), 2)
    assert df.groupby("source").taken.sum().to_dict() == pytest.approx(targets, abs=0.5)
    assert (df.taken <= 2 * df["size"]).all()


def test_personal_data_includes_all_reference_spans(run):
    for row in run(queries.personal_data).itertuples():
        spans = reference_pii_spans(row.text)
        span_strings, kind_counts = [
            ":".join(map(str, span)) for span in spans
        ], Counter(s[0] for s in spans)
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(span_strings).encode()).hexdigest()
        )
        assert all(
            getattr(row, f"n_{k}") == kind_counts[k]
            for k in ("email", "ip", "card", "phone")
        )
        assert set(span_strings) <= set(row.spans.split(","))
