from __future__ import annotations

import random
from collections import Counter

import pytest

from fieldlake.llm.substrings import remove_repeats
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_words,
    generate_text,
    windows,
    words_of,
)


def reference_substring_dedup(texts, size):
    counts = Counter(
        window for text in texts for window in windows(words_of(text), size)
    )
    for words in map(words_of, texts):
        starts = [
            start
            for start, window in enumerate(windows(words, size))
            if counts[window] > 1
        ]
        removed_positions = {
            start + offset for start in starts for offset in range(size)
        }
        yield [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]


def make_shared_passage_texts():
    passage = generate_text(35, "passage")
    original = generate_text(200, "copied")
    return [
        f"{generate_text(20, 1)} {passage} {generate_text(20, 2)}",
        passage.replace(" ", " \n\t"),
        passage.upper(),
        passage.rpartition(" ")[0],
        f"{generate_text(40, 3)} between {generate_text(40, 3)}",
        original,
        replace_words(original, 20, 100, 130),
        "again " * 35,
        "more " * 36,
        "to and fro " * 30,
    ]


def make_branching_texts():
    """Generate texts from a three-word vocabulary so their n-gram graph branches heavily."""
    rng = random.Random(8)
    return [" ".join(rng.choices("abc", k=rng.randrange(60))) for _ in range(40)]


@pytest.mark.parametrize(
    ("size", "texts"), [(35, make_shared_passage_texts()), (7, make_branching_texts())]
)
def test_substring_dedup_matches_reference(spark, size, texts):
    texts = [
        *texts,
        *EDGE_CASE_TEXTS,
        generate_text(50, "twice"),
        generate_text(50, "twice"),
        generate_text(50, "alone"),
    ]
    ids = [None, None, *range(len(texts) - 5), -1, -1, -1]
    docs = documents(spark, texts, doc_id=ids, n_chars=range(len(texts)))
    actual = remove_repeats(docs, size).orderBy("n_chars").collect()

    for row, text, expected_words in zip(
        actual, texts, reference_substring_dedup(texts, size), strict=True
    ):
        assert words_of(row.text) == expected_words
        assert (row.n_words, row.n_words - row.n_removed) == (
            len(words_of(text)),
            len(expected_words),
        )
        assert row.n_removed or row.text == text
    assert any(0 < row.n_removed < row.n_words for row in actual)
