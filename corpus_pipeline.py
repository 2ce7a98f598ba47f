"""Five-stage pipeline that turns raw documents into a training mixture.

Every stage takes a session, the previous stage's output, and the directory of the corpus tables.
All but the last preserve the input columns, regardless of their names. Every stage accepts empty
input. Null text is treated as empty and remains null in the output.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldlake.llm.decontamination import decontaminate
from fieldlake.llm.frames import Workspace, quoted_column
from fieldlake.llm.mixing import materialise_mixture
from fieldlake.llm.near_duplicates import drop_near_duplicates
from fieldlake.llm.pii import fit_span_model, mask_personal_data
from fieldlake.llm.quality_classifier import fit_quality, score_quality
from fieldlake.llm.queries import (
    DECISION_THRESHOLD,
    read_labels,
    read_table,
    build_standard_mixture,
)


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labelled data in ``sf_dir``.

    Scores depend only on the text, so duplicate rows are either all kept or all dropped.
    """
    training_docs = read_table(spark, sf_dir, "documents")
    model = fit_quality(training_docs, read_labels(spark, sf_dir, "quality"))
    meets_threshold = F.col("score") >= DECISION_THRESHOLD
    return _apply_preserving_schema(
        docs, lambda df: score_quality(df, model).filter(meets_threshold)
    )


def keep_one_of_each_copy(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Reduce exact and near duplicates to one row with the lowest id. Null-id rows are kept."""
    return drop_near_duplicates(docs)


def cut_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove benchmark passages from the text and drop fully contaminated rows."""
    benchmark = read_table(spark, sf_dir, "benchmark")
    keep_condition = "n_hit = 0 OR n_hit < n_words"
    return _apply_preserving_schema(
        docs, lambda df: decontaminate(df, benchmark).filter(keep_condition)
    )


def mask_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII and credentials with their entity type. No rows are dropped."""
    model = fit_span_model(docs)
    return _apply_preserving_schema(docs, lambda df: mask_personal_data(df, model))


def mix_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the mixture's chunks with their text, to be read in ``slot``, ``place`` order.

    Documents with no words produce no chunks, and duplicate rows count once.
    """
    return materialise_mixture(docs, build_standard_mixture(docs))


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("near_dedup", keep_one_of_each_copy),
    ("decontamination", cut_benchmark_passages),
    ("pii", mask_documents),
    ("source_mixing", mix_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, writing each result to Parquet and reading it back."""
    workspace = Workspace(spark)
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = workspace.save(stage(spark, docs, sf_dir))
    return docs


def _apply_preserving_schema(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a transform that filters rows or edits text, and return only the input columns.

    Passthrough columns are packed into a struct so that output columns with the same name cannot
    overwrite them. ``n_chars`` is recomputed where the text has changed.
    """
    passthrough = F.struct(
        *(quoted_column(name) for name in docs.columns if name != "text")
    )
    transformed = transform(
        docs.select(
            "text", passthrough.alias("others"), F.xxhash64("text").alias("was")
        )
    )
    columns = {name: F.col("others")[name] for name in docs.columns} | {
        "text": F.col("text")
    }
    if "n_chars" in columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        is_unchanged = F.xxhash64("text") == F.col("was")
        columns["n_chars"] = F.when(is_unchanged, columns["n_chars"]).otherwise(length)
    return transformed.select(*(column.alias(name) for name, column in columns.items()))
