"""Named queries that apply each operator to the corpus tables in a data directory.

The directory contains ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality,
toxic) and ``benchmark`` (item_id, text), each stored as ``<name>.parquet``.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldlake.llm.decontamination import decontaminate
from fieldlake.llm.findings import attach_findings
from fieldlake.llm.language_id import fit_languages, identify_languages
from fieldlake.llm.language_model import fit_language_model, score_texts, score_unigrams
from fieldlake.llm.mixing import Mixture, Source, mix_sources
from fieldlake.llm.near_duplicates import duplicate_classes
from fieldlake.llm.pii import fit_span_model, mask_personal_data
from fieldlake.llm.pii_patterns import PATTERNS
from fieldlake.llm.quality_classifier import fit_quality, score_quality
from fieldlake.llm.quality_rules import (
    BASE_POLICY,
    FULL_POLICY,
    apply_policy,
    build_ledger,
)
from fieldlake.llm.substrings import remove_repeats
from fieldlake.llm.toxicity import fit_toxicity, score_toxicity

# Classifiers predict label 1 for scores at or above this threshold.
DECISION_THRESHOLD = 0.3


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_labels(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").select(
        "doc_id", F.col(column).alias("label")
    )


def build_standard_mixture(docs: DataFrame) -> Mixture:
    """Build a mixture of 1.5x the corpus word count, cycling through source weights 5, 2 and 1."""

    def assign_weights(sources: Sequence[Source]) -> dict[Source, int]:
        return dict(zip(sources, cycle((5, 2, 1))))

    return mix_sources(docs, assign_weights, scale=1.5, max_repeats=2)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap the benchmark and summarise the matched items."""
    docs, items = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontaminate(docs, items, min_words=10).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        _sha256(F.array_join("item_ids", ",")).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability, holding out a quarter of the labels."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _is_held_out(4, 2)
    model = fit_toxicity(docs, read_labels(spark, data_dir, "toxic").filter(~held_out))
    return score_toxicity(docs, model).select(
        "doc_id", held_out, "score", _predicted_label()
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the standard mixture samples from each document."""
    documents = build_standard_mixture(
        read_table(spark, data_dir, "documents")
    ).documents
    return documents.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _is_held_out(3, 1)
    trees = fit_languages(docs.filter(~held_out))
    return identify_languages(docs, trees).select(
        "doc_id", held_out, "lang_pred", "score"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log probability under a Bloom filter model and a unigram baseline."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _is_held_out(10, 0)
    model = fit_language_model(docs.filter(~held_out))
    return attach_findings(
        score_texts(docs, model), score_unigrams(docs, model)
    ).select(
        "doc_id",
        held_out,
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of good quality, holding out a fifth of the labels."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _is_held_out(5, 0)
    model = fit_quality(docs, read_labels(spark, data_dir, "quality").filter(~held_out))
    return score_quality(docs, model).select(
        "doc_id", held_out, "score", _predicted_label()
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact and near duplicates into classes and flag the canonical document of each."""
    classes = duplicate_classes(read_table(spark, data_dir, "documents"))
    return classes.select(
        "doc_id", "class_id", F.expr("class_id <=> doc_id").alias("kept")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 35-word passages and return word counts and a hash of the remaining text."""
    deduped = remove_repeats(read_table(spark, data_dir, "documents"), window=35)
    clean_text = F.trim(F.regexp_replace("text", r"\s{2,}|[\x09-\x0D]", " "))
    return deduped.select(
        "doc_id", "n_words", "n_removed", _sha256(clean_text).alias("kept_sha256")
    )


def quality_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's measurements, failure bits, and base and full policy results."""
    ledger = build_ledger(read_table(spark, data_dir, "documents"))
    return apply_policy(ledger, FULL_POLICY).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        BASE_POLICY.rejects().alias("base_failed"),
        "kept",
        "failure_bits",
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans and its regex match count per PII type."""
    docs = read_table(spark, data_dir, "documents")

    def count_spans(kind: str) -> Column:
        matching_spans = F.filter("base_spans", lambda span: span["kind"] == kind)
        return F.size(matching_spans).cast("long").alias(f"n_{kind}")

    def format_spans(column: str) -> Column:
        parts = F.transform(
            column, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(parts, ",")

    return mask_personal_data(docs, fit_span_model(docs)).select(
        "doc_id",
        *map(count_spans, PATTERNS),
        _sha256(format_spans("base_spans")).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def _is_held_out(n_folds: int, fold: int) -> Column:
    """Return whether a row is in the holdout fold, based on the CRC32 of its ``doc_id``.

    The result is null for a null id, so such rows are scored but also excluded from training.
    """
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds == fold).alias("held_out")


def _predicted_label() -> Column:
    return (F.col("score") >= DECISION_THRESHOLD).cast("int").alias("predicted")


def _sha256(text: Column) -> Column:
    return F.sha2(F.coalesce(text, F.lit("")), 256)
