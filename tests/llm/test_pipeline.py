from __future__ import annotations

from collections import Counter
from itertools import cycle

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    make_document_rows,
    replace_words,
    generate_text,
    words_of,
    write_corpus,
)

BENCHMARK_ITEM = generate_text(25, "item")
CLEAN_TEXTS = [generate_text(80 + 3 * i, i) for i in range(40)]
# The low-quality texts are deliberately corrupted, and the email address is synthetic.
LOW_QUALITY_TEXTS = [
    generate_text(60 + i, -i - 1).replace(" ", "### ") for i in range(12)
]
INJECTED_TEXTS = {
    "exact copy": CLEAN_TEXTS[0],
    "near copy": replace_words(CLEAN_TEXTS[30], 50),
    "only a test item": BENCHMARK_ITEM,
    "leak": f"{generate_text(60, 'before')} {BENCHMARK_ITEM} {generate_text(60, 'after')}",
    "private": f"{generate_text(60, 'dear')} ann@mail.example.com {generate_text(60, 'yours')}",
}
TEXTS = [*CLEAN_TEXTS, *LOW_QUALITY_TEXTS, *INJECTED_TEXTS.values()]
INJECTED_DOC_IDS = dict(
    zip(INJECTED_TEXTS, range(len(CLEAN_TEXTS + LOW_QUALITY_TEXTS), len(TEXTS)))
)


@pytest.fixture(scope="module")
def pieces(spark, tmp_path_factory):
    corpus_dir = write_corpus(
        tmp_path_factory.mktemp("corpus"),
        documents=make_document_rows(TEXTS, source=cycle("aab")),
        labels=[
            {"doc_id": n, "quality": int(n < len(CLEAN_TEXTS))} for n in range(0, 52, 2)
        ],
        benchmark=[{"item_id": 1, "text": BENCHMARK_ITEM}],
    )
    return (
        corpus_pipeline.run(spark, corpus_dir).orderBy("epoch", "first_word").collect()
    )


def get_first_epoch_words(pieces, doc_id):
    return [
        w
        for p in pieces
        if (p.doc_id, p.epoch) == (doc_id, 0)
        for w in words_of(p.text)
    ]


def test_drops_low_quality_duplicate_and_benchmark_only_docs_and_preserves_clean_docs(
    pieces,
):
    assert {piece.doc_id for piece in pieces} == {
        *range(len(CLEAN_TEXTS)),
        INJECTED_DOC_IDS["leak"],
        INJECTED_DOC_IDS["private"],
    }
    assert [
        " ".join(get_first_epoch_words(pieces, doc_id))
        for doc_id in range(len(CLEAN_TEXTS))
    ] == CLEAN_TEXTS


def test_removes_benchmark_contamination_and_masks_pii(pieces):
    assert (
        get_first_epoch_words(pieces, INJECTED_DOC_IDS["leak"])
        == INJECTED_TEXTS["leak"].replace(BENCHMARK_ITEM, "").split()
    )
    masked = INJECTED_TEXTS["private"].replace("ann@mail.example.com", "[EMAIL]")
    assert get_first_epoch_words(pieces, INJECTED_DOC_IDS["private"]) == masked.split()


def test_mixture_targets_use_word_counts_after_cleaning(pieces):
    word_counts = Counter()
    remaining_words = sum(len(text.split()) for text in CLEAN_TEXTS) + 120 + 121
    for piece in pieces:
        word_counts[piece.source] += piece.n_words
    assert word_counts == pytest.approx(
        {"a": 1.5 * remaining_words * 5 / 7, "b": 1.5 * remaining_words * 2 / 7},
        abs=0.5,
    )
