from __future__ import annotations

import math
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fieldlake.llm.decontamination import decontaminate
from fieldlake.llm.suffix_automaton import SuffixAutomaton
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    make_benchmark_df,
    documents,
    collect_sorted_by_id,
    windows,
)


def tokenize(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def reference_matches(text, items, min_words, min_coverage):
    """Return the positions of contaminated words and the IDs of the matching benchmark items."""
    words = tokenize(text)
    positions = set()
    item_ids = set()
    for item_id, item in items:
        item = tokenize(item)
        size = min(min_words, math.ceil(min_coverage * len(item)))
        for start, ngram in enumerate(windows(words, size) if item else []):
            if ngram in windows(item, size):
                positions.update(range(start, start + size))
                item_ids.add(item_id)
    return positions, sorted(str(item_id) for item_id in item_ids - {None})


@settings(deadline=None, database=None)
@given(st.lists(st.text("abc", max_size=12), max_size=4), st.text("abcd", max_size=20))
def test_suffix_automaton_tracks_longest_match(sequences, text):
    automaton = SuffixAutomaton(sequences)
    expected_lengths = [
        max(
            n
            for n in range(end + 1)
            if any(text[end - n : end] in s for s in ["", *sequences])
        )
        for end in range(1, len(text) + 1)
    ]
    assert [length for _, length in automaton.matches(text)] == expected_lengths
    assert len(automaton.length) <= 2 * sum(map(len, sequences)) + 1


@pytest.mark.parametrize(
    ("min_words", "min_coverage", "shard_bytes"),
    [(6, 1, 1 << 20), (10, 0.6, 1 << 20), (6, 1, 99)],
)
def test_matches_brute_force_ngram_search(spark, min_words, min_coverage, shard_bytes):
    rng = random.Random(1)

    def make_text(size):
        return "".join(
            rng.choice("aABÉé") + rng.choice([" ", ", ", "\n_"]) for _ in range(size)
        )

    items = [
        (n, make_text(size))
        for n, size in zip([9, 10, 10, None, 2, 3], [3, 5, 8, 9, 14, 25])
    ]
    items += [(4, None), (5, "?!"), items[0]]
    texts = (
        [make_text(rng.randrange(80)) for _ in range(60)]
        + [item for _, item in items]
        + EDGE_CASE_TEXTS
    )
    cleaned = decontaminate(
        documents(spark, texts),
        make_benchmark_df(spark, items),
        min_words,
        min_coverage,
        shard_bytes,
    )

    for row, original in zip(collect_sorted_by_id(cleaned), texts, strict=True):
        positions, item_ids = reference_matches(
            original, items, min_words, min_coverage
        )
        words = tokenize(original)
        assert (row.n_words, row.n_hit, row.item_ids) == (
            len(words),
            len(positions),
            item_ids,
        )
        assert tokenize(row.text) == [
            w for position, w in enumerate(words) if position not in positions
        ]
        assert positions or row.text == original


def test_removes_matches_ignoring_case_and_punctuation_but_not_across_documents(spark):
    texts = ["Before. WHAT is two, plus two? After.", "what is two", "plus two"]
    benchmark = make_benchmark_df(spark, [(7, "What is two plus two")])
    assert [
        row.text
        for row in collect_sorted_by_id(
            decontaminate(documents(spark, texts), benchmark)
        )
    ] == [
        "Before. ? After.",
        "what is two",
        "plus two",
    ]


def test_rejects_zero_min_words(spark):
    with pytest.raises(ValueError, match="min_words"):
        decontaminate(documents(spark, []), make_benchmark_df(spark, []), min_words=0)
