"""Quality rules, evaluated once into a ledger of per-document failure bitmasks that policies read.

Persist the ledger alongside the corpus to apply new policies or run rule ablations without
rescanning the texts.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldlake.llm.frames import annotate
from fieldlake.llm.measurements import MEASUREMENTS, measure


@dataclass(frozen=True)
class Rule:
    """A quality rule that fails when ``fails_if``, an SQL predicate on the measurements, is true.

    Persisted ledgers depend on ``bit``, so assign a new bit whenever a rule changes.
    """

    bit: int
    name: str
    fails_if: str

    @property
    def mask(self) -> int:
        return 1 << self.bit


RULES = (
    Rule(0, "too_few_words", "n_words < 20"),
    Rule(1, "repeated_passages", "100 * n_repeat_words > 30 * n_words"),
    Rule(2, "many_symbols", "100 * n_symbols > 10 * n_words"),
    Rule(3, "repeated_lines", "100 * n_dup_lines > 50 * n_lines"),
    Rule(4, "odd_word_length", "word_chars NOT BETWEEN 2 * n_words AND 12 * n_words"),
    Rule(5, "few_letters", "100 * n_letterless_words > 20 * n_words"),
    Rule(6, "mostly_capitals", "100 * n_capitals > 40 * word_chars"),
    Rule(7, "many_exclamations", "100 * n_exclamations > 30 * n_words"),
    Rule(8, "stuttering", "100 * n_stutters > 25 * n_words"),
)


@dataclass(frozen=True)
class Policy:
    """A versioned set of rules that a text must pass."""

    version: str
    rules: tuple[Rule, ...]

    @property
    def mask(self) -> int:
        return sum({rule.mask for rule in self.rules})

    def violations(self) -> Column:
        """Return ``failure_bits`` masked to this policy's rules."""
        return F.col("failure_bits").bitwiseAND(self.mask)

    def rejects(self) -> Column:
        return self.violations() != 0


BASE_POLICY = Policy("1-base", RULES[:2])
FULL_POLICY = Policy("2-full", RULES)


def build_ledger(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Add all measurements, ``failure_bits`` (failed rules) and ``checked_bits`` (evaluated rules).

    Null or empty texts have all-zero measurements and fail only the minimum word count rule. A rule
    passes when a value is exactly at its threshold or its predicate evaluates to null.
    """
    bits = [rule.bit for rule in rules]
    if len(set(bits)) < len(bits) or not set(bits) <= set(range(63)):
        raise ValueError(f"rules need distinct bits from 0 to 62, not {bits}")
    empty_mask = F.lit(0).cast("long")
    failures = (
        F.when(F.expr(rule.fails_if), rule.mask).otherwise(empty_mask) for rule in rules
    )
    measured = annotate(
        docs, measure, ", ".join(f"{name} long" for name in MEASUREMENTS)
    )
    return measured.withColumns(
        {
            "failure_bits": reduce(
                lambda acc, mask: acc.bitwiseOR(mask), failures, empty_mask
            ),
            "checked_bits": empty_mask + sum(rule.mask for rule in rules),
        }
    )


def apply_policy(ledger: DataFrame, policy: Policy = FULL_POLICY) -> DataFrame:
    """Add ``kept`` and ``policy_version``. The query fails if the ledger lacks a policy rule."""
    is_checked = F.col("checked_bits").bitwiseAND(policy.mask) == policy.mask
    stale_ledger_error = F.raise_error(
        f"the ledger lacks rules of the policy {policy.version}"
    )
    passes_policy = F.when(is_checked, ~policy.rejects()).otherwise(stale_ledger_error)
    return ledger.withColumns(
        {"kept": passes_policy, "policy_version": F.lit(policy.version)}
    )


def compute_ablations(ledger: DataFrame, policy: Policy = FULL_POLICY) -> DataFrame:
    """Return each rule's failure count and the documents and words recovered by dropping it.

    ``fails_with_bits`` marks the other rules violated by any of its failing rows, and
    ``implied_bits`` marks those violated by all of them. All metrics are zero for an empty ledger.
    """
    bits = F.col("bits")
    counts_by_mask = ledger.groupBy(policy.violations().alias("bits")).agg(
        F.count("*").alias("n_docs"), F.sum("n_words").alias("n_words")
    )

    def build_report(rule: Rule) -> Column:
        fails_rule = bits.bitwiseAND(rule.mask) != 0
        is_only_failure = bits == rule.mask
        other_failures = F.when(fails_rule, bits.bitwiseXOR(rule.mask))
        metrics = {
            "n_failed": F.sum(F.when(fails_rule, F.col("n_docs"))),
            "docs_regained": F.sum(F.when(is_only_failure, F.col("n_docs"))),
            "words_regained": F.sum(F.when(is_only_failure, F.col("n_words"))),
            "fails_with_bits": F.bit_or(other_failures),
            "implied_bits": F.bit_and(other_failures),
        }
        metric_cols = (
            F.zeroifnull(metric).alias(name) for name, metric in metrics.items()
        )
        return F.struct(F.lit(rule.name).alias("rule"), *metric_cols)

    reports = counts_by_mask.agg(
        F.array(*map(build_report, policy.rules)).alias("reports")
    )
    return reports.select(F.inline("reports"))
