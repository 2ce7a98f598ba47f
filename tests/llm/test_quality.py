from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import PySparkException

from fieldlake.llm.quality_classifier import features, fit_quality, score_quality
from fieldlake.llm.quality_rules import (
    BASE_POLICY,
    FULL_POLICY,
    RULES,
    Policy,
    Rule,
    compute_ablations,
    apply_policy,
    build_ledger,
)
from fieldlake.llm.texts import Texts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted_by_id,
    make_labels_df,
    generate_words,
    generate_text,
)

EIGHT_WORD_PHRASE = generate_text(8, "eight")
# Synthetic texts, most deliberately corrupted, mapped to the rules they violate.
RULE_VIOLATION_CASES = {
    generate_text(20, 1): [],
    generate_text(19, 2): ["too_few_words"],
    None: ["too_few_words"],
    f"{EIGHT_WORD_PHRASE} {generate_text(28, 3)} {EIGHT_WORD_PHRASE} {generate_text(28, 4)} {EIGHT_WORD_PHRASE}": [],
    f"{EIGHT_WORD_PHRASE} {generate_text(28, 3)} {EIGHT_WORD_PHRASE} {generate_text(27, 4)} {EIGHT_WORD_PHRASE}": [
        "repeated_passages"
    ],
    generate_text(20, 5) + "##": [],
    generate_text(20, 5) + "###": ["many_symbols"],
    generate_text(10, 6) + "###": ["too_few_words", "many_symbols"],
    generate_text(30, 7) + "\nthe end" * 4: ["repeated_lines"],
    " ".join(word * 7 for word in generate_words(20, 8)): ["odd_word_length"],
    generate_text(15, 9) + " 10 20 30 40 50": ["few_letters"],
    generate_text(20, 10)
    .upper()
    .replace(" ", "! "): ["mostly_capitals", "many_exclamations"],
    " ".join(f"{word} {word}" for word in generate_words(10, 11)): ["stuttering"],
}


@pytest.fixture(scope="module")
def ledger(spark):
    return spark.createDataFrame(
        build_ledger(documents(spark, RULE_VIOLATION_CASES)).toArrow()
    )


def test_each_rule_sets_failure_bit_just_past_threshold(ledger):
    for row in ledger.collect():
        assert [
            r.name for r in RULES if row.failure_bits & r.mask
        ] == RULE_VIOLATION_CASES[row.text]


@pytest.mark.parametrize("policy", [BASE_POLICY, FULL_POLICY, Policy("0-none", ())])
def test_policy_checks_only_its_own_rule_bits(ledger, policy):
    rule_names = {rule.name for rule in policy.rules}
    actual = collect_sorted_by_id(apply_policy(ledger.drop("text"), policy))
    assert [row.kept for row in actual] == [
        rule_names.isdisjoint(violations)
        for violations in RULE_VIOLATION_CASES.values()
    ]
    assert {row.policy_version for row in actual} == {policy.version}


def test_ablations_report_data_recovered_by_dropping_each_rule(ledger):
    report = {row.rule: row for row in compute_ablations(ledger).collect()}
    for rule in RULES:
        recovered = [
            text or ""
            for text, violations in RULE_VIOLATION_CASES.items()
            if violations == [rule.name]
        ]
        assert report[rule.name][1:4] == (
            sum(
                rule.name in violations for violations in RULE_VIOLATION_CASES.values()
            ),
            len(recovered),
            sum(len(text.split()) for text in recovered),
        )
    assert report["many_symbols"][4:] == (RULES[0].mask, 0)
    assert report["mostly_capitals"][4:] == (RULES[7].mask, RULES[7].mask)
    assert {row[1:] for row in compute_ablations(ledger.limit(0)).collect()} == {
        (0,) * 5
    }


def test_rejects_ledger_with_missing_rules_or_duplicate_bits(spark):
    base_ledger = build_ledger(documents(spark, ["a text"]), BASE_POLICY.rules)
    with pytest.raises(PySparkException, match="lacks rules"):
        apply_policy(base_ledger, FULL_POLICY).collect()
    with pytest.raises(ValueError, match="distinct bits"):
        build_ledger(base_ledger, [*RULES, Rule(0, "again", "n_words > 5")])


def test_discriminant_scores_match_reference_formula(spark):
    texts = [
        generate_text(20 + i, i) + "#" * (i % 5) for i in range(40)
    ] + EDGE_CASE_TEXTS
    labels = np.array([i % 5 < 2 or i % 7 == 0 for i in range(40)])
    feature_matrix = features(Texts(pa.array(texts)))
    class_samples = [feature_matrix[:40][labels == label] for label in (0, 1)]
    pooled_cov = (
        sum(len(samples) * np.cov(samples.T, bias=True) for samples in class_samples)
        / 40
    )

    def log_density(samples):
        shrunk_cov = (
            0.8 * np.cov(samples.T, bias=True)
            + 0.2 * pooled_cov
            + 0.1 * np.eye(feature_matrix.shape[1])
        )
        centred = feature_matrix - samples.mean(axis=0)
        distances = (centred @ np.linalg.inv(shrunk_cov) * centred).sum(axis=1)
        return (
            np.log(len(samples) + 1)
            - (np.linalg.slogdet(shrunk_cov)[1] + distances) / 2
        )

    docs = documents(spark, texts)
    model = fit_quality(
        docs, make_labels_df(spark, map(int, labels)), pooling=0.2, ridge=0.1
    )
    expected = 1 / (
        1 + np.exp(log_density(class_samples[0]) - log_density(class_samples[1]))
    )
    assert [
        row.score for row in collect_sorted_by_id(score_quality(docs, model))
    ] == pytest.approx(expected)


@pytest.mark.parametrize(("known", "score"), [([None], 0.5), ([1, 1, 1], 0.8)])
def test_scores_fall_back_to_priors_with_fewer_than_two_classes(spark, known, score):
    docs = documents(spark, [generate_text(30, 1), generate_text(9, 2), "###", None])
    scored_df = score_quality(docs, fit_quality(docs, make_labels_df(spark, known)))
    assert [row.score for row in scored_df.collect()] == pytest.approx([score] * 4)
