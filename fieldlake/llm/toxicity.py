"""Toxicity scoring with a factorization machine over hashed term features.

Terms are lowercased words and their stems (prefixes of four to seven bytes), which generalize across
word forms. The latent factors capture pairwise term interactions, such as an insult co-occurring
with the name of a group.
"""

from __future__ import annotations

import tempfile
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldlake.llm.arrays import (
    KeyIndex,
    pack_segments,
    run_offsets,
    salt_hashes,
    scale_hashes,
)
from fieldlake.llm.counting import count_hashes
from fieldlake.llm.factorization_machine import (
    FactorizationMachine,
    SparseRows,
    DiskBackedRows,
    train,
)
from fieldlake.llm.frames import Workspace, annotate, clean_labels
from fieldlake.llm.texts import ALPHANUMERIC, LOW_BYTES, Texts

_STEM_BYTES = (4, 5, 6, 7)
# A term is the high bits of a hash. The low bits are reserved for a row index or a label.
_FREE_BITS = 20
# Out-of-vocabulary terms are hashed into the first _N_BUCKETS feature columns.
_N_BUCKETS = 1 << 18


@dataclass(frozen=True)
class ToxicityModel:
    terms: KeyIndex
    machine: FactorizationMachine


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 30_000,
    n_discriminative_terms: int = 1024,
    n_frequent_terms: int = 128,
    **train_kwargs,
) -> ToxicityModel:
    """Train on up to ``max_rows`` documents with a ``label`` in ``labels``, where 1 means toxic.

    Documents are sampled by a hash of the id. Term weights and factors are stored in a fixed-size
    table of hash buckets. The ``n_discriminative_terms`` most associated with toxic texts and the
    ``n_frequent_terms`` most common get dedicated feature columns, since hash collisions would hurt
    them most. The encoded sample is spilled to a temporary file, so training holds one batch in
    memory at a time. ``train_kwargs`` is passed to :func:`~.factorization_machine.train`.

    Null labels and ids are ignored, and ids are deduplicated. Without any labels all scores are 0.5.
    """
    with Workspace(
        docs.sparkSession
    ) as workspace, tempfile.TemporaryFile() as spill_file:
        sample = workspace.save(_sample_labelled_docs(docs, labels, max_rows))
        vocabulary = _select_candidate_terms(
            sample, n_discriminative_terms, n_frequent_terms, workspace
        )
        term_index = KeyIndex(vocabulary)

        def encode(texts):
            features = _encode_terms(texts, term_index)
            return {
                "columns": pack_segments(features.columns, features.offsets),
                "values": pack_segments(features.values, features.offsets),
            }

        encoded = annotate(sample, encode, "columns binary, values binary")
        encoded = workspace.save(encoded.select("doc_id", "columns", "values"))
        features = DiskBackedRows(spill_file, encoded.toLocalIterator())
        targets = sample.drop("text").toArrow().sort_by("doc_id")["label"].to_numpy()
        return ToxicityModel(
            term_index,
            train(features, targets, _N_BUCKETS + len(vocabulary), **train_kwargs),
        )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability that the text is toxic.

    Texts without terms, including null and empty texts, get the model's base rate.
    """

    def predict(texts):
        return {"score": model.machine.probabilities(_encode_terms(texts, model.terms))}

    return annotate(docs, predict, "score double")


def _sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    matched_labels = clean_labels(labels).join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    sampled_labels = matched_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_rows
    )
    examples = docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    return examples.groupBy("doc_id", "label").agg(F.min("text").alias("text"))


def _extract_terms(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and term hash of every term occurrence in a block."""
    words = texts.words(ALPHANUMERIC, lower=True)
    word_lengths = words.ends - words.starts
    prefixes = texts.lower.eight_bytes[words.starts]
    row_indices, hashes = [words.row], [words.hashes]
    for stem_length in _STEM_BYTES:
        has_stem = word_lengths >= stem_length
        row_indices.append(words.row[has_stem])
        hashes.append(
            salt_hashes(prefixes[has_stem] & LOW_BYTES[stem_length], -stem_length)
        )
    return (
        np.concatenate(row_indices),
        np.concatenate(hashes) >> _FREE_BITS << _FREE_BITS,
    )


def _encode_terms(texts: Texts, term_index: KeyIndex) -> SparseRows:
    """Encode each text as a sparse vector of ``log1p``-scaled term counts."""
    row_indices, terms = _extract_terms(texts)
    vocab_indices = term_index.find(terms)
    columns = np.where(
        vocab_indices >= 0, _N_BUCKETS + vocab_indices, scale_hashes(terms, _N_BUCKETS)
    )
    packed_keys, counts = np.unique(row_indices << 32 | columns, return_counts=True)
    offsets = np.searchsorted(packed_keys >> 32, np.arange(len(texts) + 1))
    return SparseRows(
        offsets, packed_keys.astype(np.int32), np.log1p(counts).astype(np.float32)
    )


def _select_candidate_terms(
    sample: DataFrame, n_discriminative: int, n_frequent: int, workspace: Workspace
) -> np.ndarray:
    def extract_distinct_term_keys(texts, block):
        row_indices, terms = _extract_terms(texts)
        packed_keys = np.sort(terms | row_indices.view(np.uint64))
        packed_keys = packed_keys[run_offsets(packed_keys)[:-1]]
        row_indices = packed_keys & (1 << _FREE_BITS) - 1
        return (
            packed_keys ^ row_indices
            | block["label"].to_numpy().astype(np.uint64)[row_indices]
        )

    n_rows, n_toxic = sample.agg(F.count("*"), F.count_if(F.col("label") == 1)).first()
    label = F.col("key").bitwiseAND(1)
    counts = workspace.save(
        count_hashes(sample.select("text", "label"), extract_distinct_term_keys)
        .groupBy(F.col("key").bitwiseXOR(label).alias("term"))
        .agg(F.sum("n").alias("n"), F.sum(F.col("n") * label).alias("toxic"))
    )
    signed_llr = _signed_log_likelihood_ratio(
        F.col("toxic"), F.col("n"), (n_toxic + 1) / (n_rows + 2)
    )
    top_terms = [
        counts.orderBy(score.desc(), "term").limit(limit).toArrow()["term"].to_numpy()
        for score, limit in ((signed_llr, n_discriminative), (F.col("n"), n_frequent))
    ]
    return np.unique(np.concatenate(top_terms)).view(np.uint64)


def _signed_log_likelihood_ratio(
    n_toxic: Column, n: Column, base_rate: float
) -> Column:
    """Return the log-likelihood ratio of ``n_toxic`` in ``n`` texts, negated if below ``base_rate``."""

    def class_contribution(observed: Column, rate: float) -> Column:
        return F.when(observed > 0, observed * F.log(observed / (n * rate))).otherwise(
            0.0
        )

    ratio = class_contribution(n_toxic, base_rate) + class_contribution(
        n - n_toxic, 1 - base_rate
    )
    return F.signum(n_toxic - n * base_rate) * ratio
