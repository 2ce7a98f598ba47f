"""Regularised quadratic discriminant analysis (Friedman, 1989) on text statistics."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fieldlake.llm.arrays import to_list_array, sigmoid
from fieldlake.llm.frames import annotate, clean_labels
from fieldlake.llm.measurements import measure
from fieldlake.llm.texts import Texts

# Ratio features as (numerator, denominator, prior), where the prior is the typical value in prose.
_RATIOS = (
    ("word_chars", "n_words", 5.0),
    ("n_short_words", "n_words", 0.35),
    ("n_capitals", "n_words", 0.15),
    ("n_symbols", "n_words", 0.0),
    ("n_exclamations", "n_words", 0.0),
    ("n_letterless_words", "n_words", 0.0),
    ("n_stutters", "n_words", 0.0),
    ("n_repeat_words", "n_words", 0.0),
    ("n_dup_lines", "n_lines", 0.0),
)
# Pseudocount, in words or lines, that smooths each ratio towards its prior. Without it, sampling
# noise would make very short texts outliers for both classes.
_RATIO_SMOOTHING = 4
# Ratios well below this value are nearly indistinguishable after the log transform.
_RATIO_EPSILON = 0.1
N_FEATURES = len(_RATIOS) + 1


def features(texts: Texts) -> np.ndarray:
    """Return one feature row per text with its log-scaled word count and smoothed ratios."""
    counts = measure(texts)
    ratios = [
        (counts[numerator] + _RATIO_SMOOTHING * prior)
        / (counts[denominator] + _RATIO_SMOOTHING)
        for numerator, denominator, prior in _RATIOS
    ]
    return np.log1p(
        np.column_stack([counts["n_words"], *np.divide(ratios, _RATIO_EPSILON)])
    )


@dataclass(frozen=True)
class Gaussian:
    """A class-conditional Gaussian; ``whitening`` is its covariance's inverse Cholesky factor."""

    mean: np.ndarray
    whitening: np.ndarray
    log_prior: float

    def log_density(self, feature_matrix: np.ndarray) -> np.ndarray:
        """Return log(prior * density), up to a constant shared by all classes."""
        whitened = np.einsum("ij,nj->ni", self.whitening, feature_matrix - self.mean)
        mahalanobis = np.square(whitened).sum(axis=1)
        return self.log_prior + np.log(np.diag(self.whitening)).sum() - mahalanobis / 2


@dataclass(frozen=True)
class QualityModel:
    poor: Gaussian
    good: Gaussian

    def scores(self, feature_matrix: np.ndarray) -> np.ndarray:
        return sigmoid(
            self.good.log_density(feature_matrix)
            - self.poor.log_density(feature_matrix)
        )


def fit_quality(
    docs: DataFrame, labels: DataFrame, pooling: float = 0.05, ridge: float = 0.01
) -> QualityModel:
    """Fit the model on all rows with a ``label`` in ``labels``, where 1 means good quality.

    Each class covariance is shrunk towards the pooled covariance by the fraction ``pooling``, and
    ``ridge`` is added to its diagonal. This keeps the fit stable with constant features and tiny
    classes. An empty class uses the other class's distribution; with no labels, all scores are 0.5.
    Null labels are ignored, and duplicate rows count once per occurrence.
    """
    moments = _compute_class_moments(docs, clean_labels(labels))
    class_counts = moments[:, 0, 0]
    imputed_moments = np.where(
        class_counts[:, None, None] > 0, moments, moments.sum(axis=0)
    )
    mean_moments = imputed_moments / np.maximum(imputed_moments[:, :1, :1], 1)
    means = mean_moments[:, 0, 1:]
    covariances = mean_moments[:, 1:, 1:] - means[:, :, None] * means[:, None, :]
    pooled_cov = np.tensordot(class_counts, covariances, 1) / max(class_counts.sum(), 1)
    shrunk_covs = (
        (1 - pooling) * covariances + pooling * pooled_cov + ridge * np.eye(N_FEATURES)
    )
    whitening_matrices = np.linalg.inv(np.linalg.cholesky(shrunk_covs))
    return QualityModel(
        *map(Gaussian, means, whitening_matrices, np.log(class_counts + 1))
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, the probability of good quality. Null and empty texts are also scored."""
    return annotate(
        docs, lambda texts: {"score": model.scores(features(texts))}, "score double"
    )


def _compute_class_moments(docs: DataFrame, labels: DataFrame) -> np.ndarray:
    """Sum the outer products of the feature vectors per class, with a constant 1 prepended."""
    width = N_FEATURES + 1

    def extract_features(texts):
        feature_matrix = np.column_stack([np.ones(len(texts)), features(texts)])
        return {
            "point": to_list_array(
                feature_matrix.ravel(), np.arange(len(texts) + 1) * width
            )
        }

    def accumulate_moments(batches):
        sums = np.zeros((2, width, width))
        for batch in batches:
            feature_matrix = batch["point"].flatten().to_numpy().reshape(-1, width)
            for label in (0, 1):
                class_features = feature_matrix[batch["label"].to_numpy() == label]
                sums[label] += class_features.T @ class_features
        yield pa.record_batch({"cell": np.arange(sums.size), "value": sums.ravel()})

    doc_features = annotate(
        docs.select("doc_id", "text"), extract_features, "point array<double>"
    )
    examples = doc_features.join(labels, "doc_id").select("label", "point")
    partial_sums = examples.mapInArrow(accumulate_moments, "cell long, value double")
    moments = np.zeros(2 * width * width)
    for cell, value in partial_sums.groupBy("cell").sum("value").collect():
        moments[cell] = value
    return moments.reshape(2, width, width)
