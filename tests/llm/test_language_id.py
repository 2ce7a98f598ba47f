from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from fieldlake.llm.language_id import fit_languages, identify_languages
from fieldlake.llm.texts import Texts
from tests.llm.corpus import documents, collect_sorted_by_id, generate_text

# Syllables for synthetic languages.
SYLLABLES = {
    "aa": ["ta", "ki", "ro", "mu", "sa"],
    "bb": ["sch", "ei", "ün", "ta", "ro"],
    "cc": ["да", "ки", "ро"],
}
LANGUAGES = list(SYLLABLES) * 10
TEXTS = [
    generate_text(40, seed, SYLLABLES[language])
    for seed, language in enumerate(LANGUAGES)
]


def get_byte_contexts(text, order):
    """Yield each normalised byte with its contexts, longest first."""
    data = (
        b" " * order
        + re.sub(rb"[^a-z\x80-\xff]+", b" ", (text.lower() + " ").encode()).lstrip()
    )
    for offset in range(order, len(data)):
        yield data[offset], [
            data[offset - size : offset] for size in range(order, -1, -1)
        ]


def reference_code_length(text, training_texts, order):
    counts_by_context = defaultdict(Counter)
    for training_text in training_texts:
        for byte, contexts in get_byte_contexts(training_text, order):
            for context in contexts:
                counts_by_context[context][byte] += 1
    bits = 0.0
    for byte, contexts in get_byte_contexts(text, order):
        excluded = set()
        for counts in (
            counts_by_context[context]
            for context in contexts
            if counts_by_context[context]
        ):
            total = sum(
                n for symbol, n in counts.items() if symbol not in excluded
            ) + len(counts)
            bits -= math.log2((counts[byte] or len(counts)) / total)
            if byte in counts:
                break
            excluded.update(counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.mark.parametrize("order", [0, 3, 5])
def test_code_lengths_match_bytewise_reference(spark, order):
    model = fit_languages(documents(spark, TEXTS, lang=LANGUAGES), order)
    texts = ["", "12 Taki, RO!", "unheard-of ещё 字", "  schei", *TEXTS[:3]]
    for text, bits in zip(texts, model.code_lengths(Texts(pa.array(texts)))):
        assert bits == pytest.approx(
            [reference_code_length(text, TEXTS[n::3], order) for n in range(3)]
        )


def test_sharding_within_a_language_preserves_code_lengths_and_scores(spark):
    rare_language_text = generate_text(40, 99, ["zu", "xe", "qo", "vy", "ta"])
    training_docs = documents(
        spark,
        [*TEXTS, rare_language_text, rare_language_text],
        lang=[*LANGUAGES, "dd", "ee"],
    )
    unsharded = fit_languages(training_docs)
    sharded = fit_languages(training_docs, max_cells=250)
    texts = ["ta", "ro", "zuxe", "unheard-of ещё 字", "", *TEXTS[:3]]
    language_corpora = [
        *(TEXTS[n::3] for n in range(3)),
        [rare_language_text],
        [rare_language_text],
    ]
    for text, bits in zip(texts, sharded.code_lengths(Texts(pa.array(texts)))):
        assert bits == pytest.approx(
            [reference_code_length(text, corpus, 3) for corpus in language_corpora]
        )

    docs = documents(spark, [*texts, None])
    docs = docs.union(docs)
    assert sharded.n_shards > len(language_corpora)
    assert collect_sorted_by_id(
        identify_languages(docs, sharded)
    ) == collect_sorted_by_id(identify_languages(docs, unsharded))


@pytest.mark.parametrize("max_cells", [4_000_000, 450])
def test_identifies_language_of_unseen_texts_with_and_without_sharding(
    spark, max_cells
):
    training_docs = documents(
        spark, [*TEXTS, "unlabelled", None], lang=[*LANGUAGES, None, "aa"]
    )
    texts = [
        generate_text(8, -index - 1, SYLLABLES[language])
        for index, language in enumerate(LANGUAGES)
    ]
    docs = documents(spark, [*texts, None, "", "12 + 3 — 🙂"])
    predictions = collect_sorted_by_id(
        identify_languages(docs, fit_languages(training_docs, max_cells=max_cells))
    )

    assert [row.lang_pred for row in predictions] == [*LANGUAGES, "und", "und", "und"]
    assert all(0.9 < row.score <= 1 for row in predictions[:-3])
    assert [row.score for row in predictions[-3:]] == [0, 0, 0]


@pytest.mark.parametrize(
    ("learned", "answer"), [(["y", "x"], ("x", 0.5)), ([None], ("und", 0))]
)
def test_breaks_ties_alphabetically_and_returns_undetermined_without_labels(
    spark, learned, answer
):
    docs = documents(spark, ["the same text"] * len(learned), lang=learned)
    predictions = identify_languages(docs, fit_languages(docs))
    assert {(row.lang_pred, row.score) for row in predictions.collect()} == {answer}
