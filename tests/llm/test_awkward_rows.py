"""Test all operators and stages on nulls, extreme text, duplicates, name clashes and empty input."""

from __future__ import annotations

import math
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from itertools import cycle

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from fieldlake.llm.decontamination import decontaminate
from fieldlake.llm.language_id import fit_languages, identify_languages
from fieldlake.llm.language_model import fit_language_model, score_texts
from fieldlake.llm.near_duplicates import duplicate_classes
from fieldlake.llm.pii import fit_span_model, mask_personal_data
from fieldlake.llm.quality_classifier import fit_quality, score_quality
from fieldlake.llm.quality_rules import apply_policy, build_ledger
from fieldlake.llm.queries import read_labels, read_table, build_standard_mixture
from fieldlake.llm.substrings import remove_repeats
from fieldlake.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_document_rows,
    generate_text,
    words_of,
    write_corpus,
)

LONG_TEXT = generate_text(200_000, "long")
DISTINCT_ROWS = make_document_rows(
    [
        generate_text(60, 0),
        generate_text(60, 1),
        LONG_TEXT,
        "w" * 1_000_000,
        *EDGE_CASE_TEXTS,
    ],
    lang=cycle(["aa", None]),
    source=cycle(["web", "", None]),
)
ROWS = [
    *DISTINCT_ROWS,
    DISTINCT_ROWS[0],
    {"doc_id": 1, "text": "same id"},
    {"text": "no id"},
    {},
]

# Column names that collide with the operators' intermediate and output columns.
INTERNAL_COLUMN_NAMES = (
    "node own turn first group payload key count copy size label row_id row_hash others was a.b`c"
).split()
OUTPUT_COLUMN_NAMES = (
    "SCORE n_words n_hit removed class_id kept spans slot lang_pred".split()
)


def decontamination(spark, docs, folder):
    return decontaminate(docs, read_table(spark, folder, "benchmark"))


def toxicity(spark, docs, folder):
    return score_toxicity(
        docs, fit_toxicity(docs, read_labels(spark, folder, "toxic"), steps=20)
    )


def quality(spark, docs, folder):
    return score_quality(docs, fit_quality(docs, read_labels(spark, folder, "quality")))


OPERATORS = {
    "decontaminate": decontamination,
    "score_toxicity": toxicity,
    "identify_languages": lambda _, docs, __: identify_languages(
        docs, fit_languages(docs)
    ),
    "score_texts": lambda _, docs, __: score_texts(docs, fit_language_model(docs)),
    "score_quality": quality,
    "duplicate_classes": lambda _, docs, __: duplicate_classes(docs),
    "remove_repeats": lambda _, docs, __: remove_repeats(docs),
    "apply_policy": lambda _, docs, __: apply_policy(build_ledger(docs)),
    "mask_personal_data": lambda _, docs, __: mask_personal_data(
        docs, fit_span_model(docs)
    ),
}
STAGES = dict(corpus_pipeline.STAGES)
STEPS = {
    **OPERATORS,
    **STAGES,
    "mix_sources": lambda _, docs, __: build_standard_mixture(docs).documents,
}


@pytest.fixture(scope="module")
def outcome(spark, tmp_path_factory):
    """Run all steps concurrently and yield a getter for (input dtypes, output dtypes, rows)."""
    labels = [
        {"doc_id": n, "quality": 1, "toxic": int(n == 1)}
        for n in (0, 0, 1, 2, 99, None)
    ]
    tables = {
        "documents": ROWS,
        "labels": [*labels, {"doc_id": 3}],
        "benchmark": [{}, {"item_id": 1, "text": ""}, {"text": LONG_TEXT[-200:]}],
    }
    data_dirs = {
        "awkward": write_corpus(tmp_path_factory.mktemp("awkward"), **tables),
        "empty": write_corpus(tmp_path_factory.mktemp("empty")),
    }

    def run_step(name, dataset):
        extra_cols = (
            F.lit("mine").alias(column)
            for column in INTERNAL_COLUMN_NAMES + OUTPUT_COLUMN_NAMES
        )
        docs = read_table(spark, data_dirs[dataset], "documents").select(
            "*", *extra_cols
        )
        result = STEPS[name](spark, docs, data_dirs[dataset])
        return docs.dtypes, result.dtypes, result.collect()

    with ThreadPoolExecutor(3) as pool:
        futures = {
            (name, dataset): pool.submit(run_step, name, dataset)
            for dataset in data_dirs
            for name in STEPS
        }
        yield lambda name, dataset="awkward": futures[name, dataset].result()
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_preserves_rows_and_passthrough_columns(outcome, name):
    input_dtypes, output_dtypes, rows = outcome(name)
    assert Counter(row.doc_id for row in rows) == Counter(
        row.get("doc_id") for row in ROWS
    )
    assert len({column.lower() for column, _ in output_dtypes}) == len(output_dtypes)
    for row in rows:
        assert {row[extra_col] for extra_col in INTERNAL_COLUMN_NAMES} == {"mine"}
        for column, dtype in set(output_dtypes) - set(input_dtypes):
            assert row[column] is not None or (column, row.doc_id) == ("class_id", None)
            assert dtype != "double" or math.isfinite(row[column])


@pytest.mark.parametrize(
    ("name", "column", "expected"),
    [
        ("decontaminate", "n_hit", len(LONG_TEXT[-200:].split()) - 1),
        ("score_texts", "n_tokens", 200_001),
        ("remove_repeats", "n_words", 200_000),
        ("apply_policy", "n_words", 200_000),
        ("mix_sources", "size", 200_000),
    ],
)
def test_long_text_is_not_truncated(outcome, name, column, expected):
    assert [row[column] for row in outcome(name)[2] if row.doc_id == 2] == [expected]


@pytest.mark.parametrize("name", list(STAGES)[:-1])
def test_stage_preserves_input_schema(outcome, name):
    input_dtypes, output_dtypes, rows = outcome(name)
    assert output_dtypes == input_dtypes
    dropped_ids = [0, 1, 5, 6] if name == "near_dedup" else []
    output_ids = Counter(row.doc_id for row in rows)
    assert output_ids + Counter(dropped_ids) == Counter(
        row.get("doc_id") for row in ROWS
    )
    assert {
        row[extra_col]
        for row in rows
        for extra_col in INTERNAL_COLUMN_NAMES + OUTPUT_COLUMN_NAMES
    } == {"mine"}


def test_source_mixing_counts_all_rows_and_emits_only_non_empty_chunks(outcome):
    plan_rows = outcome("mix_sources")[2]
    chunks = outcome("source_mixing")[2]
    assert len(plan_rows) == len(ROWS)
    assert sum(row.size for row in plan_rows) == sum(
        len(words_of(row.get("text"))) for row in ROWS
    )
    assert sum(row.taken for row in plan_rows) == sum(chunk.n_words for chunk in chunks)
    assert all(0 < chunk.n_words == len(words_of(chunk.text)) for chunk in chunks)
    assert {
        chunk[extra_col] for chunk in chunks for extra_col in INTERNAL_COLUMN_NAMES
    } == {"mine"}


@pytest.mark.parametrize("name", STEPS)
def test_empty_input_returns_empty_result_with_same_schema(outcome, name):
    assert outcome(name, "empty")[1:] == (outcome(name)[1], [])
