"""Finding and masking personal data by weak supervision (Ratner et al., 2016).

Labelers vote on candidate spans. Expectation-maximisation over the votes of the whole corpus
estimates how often each labeler is right, which turns the votes into soft labels. A logistic
classifier learns from those and decides about every candidate. No labelled data is needed.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldlake.llm.arrays import counts_to_offsets, segment_sums, sigmoid
from fieldlake.llm.frames import Workspace, annotate, flat_map_blocks
from fieldlake.llm.pii_labelers import (
    PREFILTER_PATTERN,
    LABELERS,
    Candidate,
    find_candidates,
    features,
)
from fieldlake.llm.pii_patterns import PATTERNS, Span, find_pattern_spans
from fieldlake.llm.texts import Texts

PII_KINDS = (*PATTERNS, "national_id", "secret", "name", "address")

_SPANS_TYPE = "array<struct<kind: string, start: int, end: int>>"
_N_WEIGHTS = 1 << 18
# Before any evidence a labeler is taken to be right this often, as if seen on so many votes.
_PRIOR_ACCURACY, _PRIOR_VOTES = 0.85, 20


@dataclass(frozen=True)
class SpanModel:
    # The estimated accuracy of each labeler, and the classifier's weights for hashed features.
    accuracies: dict[str, float]
    weights: np.ndarray

    def probability(self, candidate: Candidate) -> float:
        return float(sigmoid(self.weights[_hash_features(candidate)].sum()))


def fit_span_model(docs: DataFrame, examples_per_case: int = 500) -> SpanModel:
    """Estimate the labelers' accuracies on all candidates, and train the classifier.

    A case is a kind with a pattern of votes, so the labelers bound the number of cases and the
    corpus does not. The classifier learns from about ``examples_per_case`` distinct candidates of
    each, chosen by hash. A corpus without candidates gives a model that accepts none.
    """

    def vote(texts, _):
        found = [
            c
            for _, _, line in _iter_candidate_lines(texts)
            for c in find_candidates(line)
        ]
        return {
            "kind": [c.kind for c in found],
            "votes": [[labeler(c) for labeler in LABELERS] for c in found],
            "features": [_hash_features(c) for c in found],
        }

    case = ["kind", "votes"]
    schema = "kind string, votes array<tinyint>, features array<int>"
    with Workspace(docs.sparkSession) as work:
        voted = flat_map_blocks(docs.select("text"), vote, schema)
        distinct = work.save(voted.groupBy(*case, "features").count())
        cases = distinct.groupBy(*case).agg(
            F.sum("count").alias("n"), F.count("*").alias("size")
        )
        is_drawn = F.pmod(F.xxhash64("features"), F.col("size")) < examples_per_case
        drawn = distinct.join(F.broadcast(cases), case).filter(is_drawn)
        examples = sorted(drawn["votes", "features"].collect())
        tallies = sorted(cases["votes", "n"].collect())

    accuracies = estimate_accuracies(
        _build_vote_matrix(tallies), np.array([row.n for row in tallies])
    )
    targets = compute_soft_labels(_build_vote_matrix(examples), accuracies)
    labelled = [
        (row.features, target)
        for row, target in zip(examples, targets)
        if any(row.votes)
    ]
    names = (labeler.__name__ for labeler in LABELERS)
    return SpanModel(
        dict(zip(names, accuracies.tolist())), _fit_logistic_regression(labelled)
    )


def mask_personal_data(
    docs: DataFrame, model: SpanModel, threshold: float = 0.6
) -> DataFrame:
    """Replace personal data in ``text`` by its kind, as in ``[EMAIL]``, and list where it was.

    Adds ``base_spans``, the checked pattern matches, and ``spans``, which are those and the other
    candidates that the classifier gives a probability above ``threshold``. Both count code points
    of the input and are ordered by ``KINDS`` and then by start. A candidate inside another span is
    left out, and spans that overlap are masked as one, of the kind that starts first. A text
    without findings, null and empty ones too, is returned as it came.
    """

    def compute(texts):
        base = [[] for _ in range(len(texts))]
        spans = [[] for _ in range(len(texts))]
        for row, shift, line in _iter_candidate_lines(texts):
            certain = list(find_pattern_spans(line))
            likely = [
                c.span
                for c in find_candidates(line)
                if model.probability(c) > threshold
            ]
            for found, own in (
                (base, certain),
                (spans, _add_uncovered_spans(certain, likely)),
            ):
                found[row] += [
                    Span(kind, start + shift, end + shift) for kind, start, end in own
                ]
        return {
            "text": list(map(_masked, texts.column.to_pylist(), spans)),
            "base_spans": list(map(_in_order, base)),
            "spans": list(map(_in_order, spans)),
        }

    return annotate(
        docs, compute, f"text string, base_spans {_SPANS_TYPE}, spans {_SPANS_TYPE}"
    )


def compute_soft_labels(votes: np.ndarray, accuracies: np.ndarray) -> np.ndarray:
    """The probability of personal data for each row of votes, if labelers err independently."""
    return sigmoid(votes @ np.log(accuracies / (1 - accuracies)))


def estimate_accuracies(
    votes: np.ndarray, counts: np.ndarray, steps: int = 200
) -> np.ndarray:
    """How often each labeler is right when it votes, from rows of votes seen ``counts`` times."""
    accuracies = np.full(votes.shape[1], _PRIOR_ACCURACY)
    for _ in range(steps):
        personal = compute_soft_labels(votes, accuracies)[:, None]
        right = counts @ ((votes > 0) * personal + (votes < 0) * (1 - personal))
        cast = counts @ (votes != 0)
        accuracies = (right + _PRIOR_VOTES * _PRIOR_ACCURACY) / (cast + _PRIOR_VOTES)
    return accuracies


def _build_vote_matrix(rows: Sequence) -> np.ndarray:
    return np.array([row.votes for row in rows], float).reshape(-1, len(LABELERS))


def _hash_features(candidate: Candidate) -> list[int]:
    return [
        zlib.crc32(feature.encode()) % _N_WEIGHTS for feature in features(candidate)
    ]


def _fit_logistic_regression(
    examples: Sequence[tuple[list[int], float]], ridge: float = 0.3, steps: int = 300
) -> np.ndarray:
    """Logistic regression on soft labels, by AdaGrad over all examples at once."""
    sizes = np.array([len(hashed) for hashed, _ in examples], int)
    entries = np.array([feature for hashed, _ in examples for feature in hashed], int)
    targets = np.array([target for _, target in examples])
    offsets = counts_to_offsets(sizes)
    used, column = np.unique(entries, return_inverse=True)
    fitted = np.zeros(len(used))
    history = np.full(len(used), 1.0)
    for _ in range(steps):
        errors = sigmoid(segment_sums(fitted[column], offsets)) - targets
        slopes = (
            np.bincount(column, np.repeat(errors, sizes), len(used)) + ridge * fitted
        )
        history += slopes**2
        fitted -= 0.5 * slopes / np.sqrt(history)
    weights = np.zeros(_N_WEIGHTS, np.float32)
    weights[used] = fitted
    return weights


def _iter_candidate_lines(texts: Texts) -> Iterator[tuple[int, int, str]]:
    """The lines that could hold a span, each with its row and its first code point.

    No span crosses a line feed, and one fast search rules out nearly all lines.
    """
    split = pc.split_pattern(texts.column.fill_null(""), "\n")
    lines = split.flatten()
    first_line = split.offsets.to_numpy()
    starts = counts_to_offsets(pc.utf8_length(lines).to_numpy() + 1)
    chosen = np.flatnonzero(pc.match_substring_regex(lines, PREFILTER_PATTERN))
    rows = np.searchsorted(first_line, chosen, side="right") - 1
    shifts = starts[chosen] - starts[first_line[rows]]
    return zip(rows.tolist(), shifts.tolist(), lines.take(chosen).to_pylist())


def _add_uncovered_spans(certain: list[Span], likely: list[Span]) -> list[Span]:
    """All certain spans, and the likely ones that do not lie inside another span."""
    ranked = [(span, False) for span in certain] + [(span, True) for span in likely]
    kept, reach = [], 0
    for span, is_optional in sorted(
        ranked, key=lambda x: (x[0].start, -x[0].end, x[1])
    ):
        if not is_optional or span.end > reach:
            kept.append(span)
        reach = max(reach, span.end)
    return kept


def _in_order(spans: list[Span]) -> list[tuple]:
    return sorted(
        map(tuple, spans), key=lambda span: (PII_KINDS.index(span[0]), span[1:])
    )


def _masked(text: str | None, spans: list[Span]) -> str | None:
    if not spans:
        return text
    parts, done = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span.start, -span.end)):
        if start >= done:
            parts += [text[done:start], f"[{kind.upper()}]"]
        done = max(done, end)
    return "".join([*parts, text[done:]])
