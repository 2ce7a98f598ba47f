"""All names, addresses, numbers and keys in this file are synthetic test data."""

from __future__ import annotations

import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fieldlake.llm.pii import estimate_accuracies, fit_span_model, mask_personal_data
from fieldlake.llm.pii_patterns import find_pattern_spans
from tests.llm.corpus import documents, collect_sorted_by_id, generate_text

MASKING_CASES = {
    "𝔽 write to ann@mail.example.com.": "𝔽 write to [EMAIL].",
    "reach ann [at] example [dot] org": "reach [EMAIL]",
    "é\nseen at 203.0.113.7 and 203.0.113.256": "é\nseen at [IP] and 203.0.113.256",
    "paid with 4111 1111 1111 1111": "paid with [CARD]",
    "order 4111111111111112 shipped": "order 4111111111111112 shipped",
    "dial +1 (202) 555-0143 or call (202) 555-0188": "dial [PHONE] or call [PHONE]",
    "social security 078-05-1120": "social security [NATIONAL_ID]",
    'token = "00112233445566778899aabbccddeeff"': 'token = "[SECRET]"',
    "commit 00112233445566778899aabbccddeeff": "commit 00112233445566778899aabbccddeeff",
    "signed Maria Example, who lives at 12 Sample Street": "signed [NAME], who lives at [ADDRESS]",
    "the General Public License, version 3.": "the General Public License, version 3.",
}


def reference_pii_spans(text):
    def extract_digits(value):
        return [int(char) for char in value if char in "0123456789"]

    def passes_luhn(digits):
        doubled = [0, 2, 4, 6, 8, 1, 3, 5, 7, 9]
        return (
            sum(doubled[n] if i % 2 else n for i, n in enumerate(reversed(digits))) % 10
            == 0
        )

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (r"[0-9]+(\.[0-9]+){3}", lambda v: max(map(int, v.split("."))) <= 255),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda v: 16 <= len(extract_digits(v)) <= 19
            and passes_luhn(extract_digits(v)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda v: 8 <= len(extract_digits(v)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


TEXT_FRAGMENTS = [
    *"a@.-+ (0",
    "b.c",
    "1.2",
    ".255",
    ".256",
    "4111",
    "11111111",
    "4111111111111111",
    "é٣",
]


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=16).map("".join))
def test_linear_time_patterns_match_reference_regexes(text):
    assert list(find_pattern_spans(text)) == reference_pii_spans(text)


def test_accuracies_are_estimated_without_labels():
    rng = np.random.default_rng(9)
    accuracies = np.array([0.95, 0.8, 0.7, 0.55])
    true_labels = rng.choice([-1, 1], (50_000, 1))
    votes = np.where(rng.random((50_000, 4)) < accuracies, true_labels, -true_labels)
    votes *= rng.random(votes.shape) < 0.7
    estimated = estimate_accuracies(*np.unique(votes, axis=0, return_counts=True))
    assert estimated == pytest.approx(accuracies, abs=0.02)


@pytest.fixture(scope="module")
def model(spark):
    lines = [
        f"{generate_text(3, (n, text))} {text}"
        for n in range(20)
        for text in MASKING_CASES
    ]
    return fit_span_model(documents(spark, lines))


def test_masks_pii_without_false_positives(spark, model):
    masked = collect_sorted_by_id(
        mask_personal_data(documents(spark, MASKING_CASES), model)
    )
    assert [row.text for row in masked] == list(MASKING_CASES.values())
    for row, text in zip(masked, MASKING_CASES):
        assert list(map(tuple, row.base_spans)) == reference_pii_spans(text)
        assert set(row.base_spans) <= set(row.spans)


def test_long_near_matches_avoid_quadratic_backtracking(spark, model):
    texts = [
        fragment * 100_000 + " x@example.com"
        for fragment in ("a", "1", "a@", "1.", "+1 (", "a1-")
    ]
    masked = mask_personal_data(documents(spark, texts), model).collect()
    assert all(row.text.endswith(" [EMAIL]") for row in masked)
