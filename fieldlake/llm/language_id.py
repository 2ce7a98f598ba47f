"""Language identification using prediction by partial matching (PPM; Cleary and Witten, 1984).

Each language has a tree of byte contexts with next-byte counts. A byte is encoded in the longest
context in which it was observed, after an escape from every longer one. Escapes follow method C,
with exclusion. The statistics are frozen after training, so all code lengths can be precomputed.
The predicted language is the one that encodes a text in the fewest bits.

A tree node is an n-gram packed into an integer, with its last byte in the lowest position and a
leading 1 bit as a sentinel.

A tree is stored as cells, each a key and a cost in bits. A byte costs 8 bits plus the escape cost of
each of its contexts. Each of its n-grams observed in the language then subtracts the bits it saves
over the next shorter one. A code length is thus a sum over cells and can be computed shard by shard.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldlake.llm.arrays import (
    KeyIndex,
    to_list_array,
    counts_to_offsets,
    run_offsets,
    segment_sums,
)
from fieldlake.llm.counting import coalesce_arrays
from fieldlake.llm.findings import ROW_KEY, attach_findings, select_keyed_texts
from fieldlake.llm.frames import (
    Workspace,
    annotate,
    temp_column_name,
    iter_text_blocks,
    with_valid_utf8,
)
from fieldlake.llm.texts import Texts

UNDETERMINED = "und"

_MAX_ORDER = 5
_GRAM_BITS = 8 * (_MAX_ORDER + 1)
_MAX_LANGUAGES = 1 << 63 - _GRAM_BITS
# Multiples of this step sum to the same value in any order, so sharding does not affect ties.
_BIT_STEP = 2.0**-30
_SPACE = ord(" ")
# Digits, punctuation and whitespace say little about the language, so they are mapped to a space.
_LETTERS_ONLY = bytes(b if b > 127 or chr(b).isalpha() else _SPACE for b in range(256))


class _Shard:
    """A subset of the model's cells, with a sparse lookup table for each of its ``languages``."""

    def __init__(self, cells: pa.Table, order: int):
        cells = cells.sort_by("language")
        language_ids, keys, bits = (
            cells[name].to_numpy() for name in ("language", "key", "bits")
        )
        offsets = run_offsets(language_ids)
        self.order = order
        self.languages = language_ids[offsets[:-1]]
        # Append a zero cost as the default for keys that have no cell.
        self.tables = [
            (KeyIndex(keys[start:end].view(np.uint64)), np.append(bits[start:end], 0.0))
            for start, end in pairwise(offsets)
        ]

    def code_lengths(self, texts: Texts) -> np.ndarray:
        """Return this shard's contribution to each text's code length, with one column per language."""
        ngrams, offsets = _extract_ngrams(texts, self.order)
        ngrams, ngram_indices = _unique_with_inverse(ngrams)
        nodes = [_suffix_node(ngrams, size) for size in range(1, self.order + 2)]
        keys, key_indices = _unique_with_inverse(
            np.concatenate([*nodes, *(~(node >> 8) for node in nodes)])
        )
        key_indices = key_indices.reshape(2 * len(nodes), len(ngrams))
        bits = np.zeros((len(texts), len(self.tables)))
        for column, (index, cell_bits) in enumerate(self.tables):
            ngram_bits = cell_bits[index.find(keys)][key_indices].sum(axis=0)
            bits[:, column] = segment_sums(ngram_bits[ngram_indices], offsets)
        return bits


@dataclass(frozen=True)
class LanguageTrees:
    """Unpruned context trees for all languages, stored in a table that is read one shard at a time."""

    languages: tuple[str, ...]
    order: int
    # One row per ``language`` and ``key``, with its ``bits`` and ``shard``.
    cells: DataFrame
    n_shards: int
    prior_bits: np.ndarray

    def shards(self) -> Iterator[_Shard]:
        for shard_id in range(self.n_shards):
            shard_cells = self.cells.filter(F.col("shard") == shard_id).drop("shard")
            yield _Shard(shard_cells.toArrow(), self.order)

    def code_lengths(self, texts: Texts) -> np.ndarray:
        """Return each text's code length in bits per language. Driver only, as it reads ``cells``."""
        bits = np.zeros((len(texts), len(self.languages)))
        for shard in self.shards():
            bits[:, shard.languages] += shard.code_lengths(texts)
        return bits


def fit_languages(
    docs: DataFrame, order: int = 3, max_cells: int = 4_000_000
) -> LanguageTrees:
    """Fit a tree of contexts of up to ``order`` bytes per language, using rows with a non-null ``lang``.

    Texts are lowercased, and runs of ASCII non-letters collapse to one space. Rows are not
    deduplicated and counts are not pruned. Each shard holds about ``max_cells`` n-grams and
    contexts, which bounds the data sent to tasks. Scoring needs one pass over the corpus per shard;
    sharding does not affect the result.
    """
    if max_cells < 1:
        raise ValueError("max_cells must be positive")
    labelled = with_valid_utf8(docs.select("text", "lang").dropna(subset="lang"))
    doc_counts = dict(
        sorted(labelled.groupBy("lang").count().limit(_MAX_LANGUAGES + 1).collect())
    )
    if not 0 <= order <= _MAX_ORDER or len(doc_counts) > _MAX_LANGUAGES:
        raise ValueError(
            f"at most order {_MAX_ORDER} and {_MAX_LANGUAGES} languages are supported"
        )
    languages = tuple(doc_counts)
    n_docs = np.array(list(doc_counts.values()), float)

    with Workspace(docs.sparkSession) as workspace:
        counts = workspace.save(_count_nodes(labelled, languages, order))
        cells = Workspace(docs.sparkSession).save(_build_cells(counts, order))
    prior_bits = np.log2(n_docs.sum() / n_docs)
    return LanguageTrees(
        languages, order, *_assign_shards(cells, max_cells), prior_bits
    )


def identify_languages(docs: DataFrame, trees: LanguageTrees) -> DataFrame:
    """Add the predicted language ``lang_pred`` and ``score``, its probability among trained languages.

    Ties resolve to the language that sorts first. Texts that are null or contain no letters get
    ``und`` with a score of 0, as do all texts if the model has no languages.
    """
    labels = np.array([*trees.languages, UNDETERMINED], object)
    prior_bits = trees.prior_bits
    workspace = Workspace(docs.sparkSession)
    shards = trees.shards()
    shard, shard_findings, previous_languages = next(shards), [], []
    for shard_id in range(trees.n_shards - 1):
        shard_findings.append(workspace.save(_partial_bits(docs, shard, shard_id)))
        previous_languages.extend(shard.languages)
        shard = next(shards)

    def predict_block(texts, previous_bits=None):
        predicted_ids = np.full(len(texts), -1)
        score = np.zeros(len(texts))
        has_letters = np.asarray(
            pc.match_substring_regex(texts.column, r"\pL").fill_null(False)
        )
        if len(prior_bits):
            bits = np.zeros((len(texts), len(prior_bits)))
            bits[:, shard.languages] = shard.code_lengths(texts)
            if previous_languages:
                partial_bits = (
                    previous_bits.flatten().to_numpy().reshape(len(texts), -1)
                )
                np.add.at(bits.T, previous_languages, partial_bits.T)
            bits = (bits + prior_bits)[has_letters]
            predicted_ids[has_letters] = bits.argmin(axis=1)
            score[has_letters] = 1 / np.exp2(
                bits.min(axis=1, keepdims=True) - bits
            ).sum(axis=1)
        return {"lang_pred": labels[predicted_ids], "score": score}

    schema = "lang_pred string, score double"
    if not shard_findings:
        return annotate(docs, predict_block, schema)
    temp_col = temp_column_name()
    ordered_bits = F.flatten(F.sort_array(F.collect_set("part"))["bits"])
    findings = (
        reduce(DataFrame.union, shard_findings)
        .groupBy(ROW_KEY)
        .agg(ordered_bits.alias(temp_col))
    )
    return annotate(
        attach_findings(docs, findings), predict_block, schema, temp_col
    ).drop(temp_col)


def _partial_bits(docs: DataFrame, shard: _Shard, shard_id: int) -> DataFrame:
    """Score rows against one shard, returning a ``part`` struct of shard id and per-language ``bits``."""

    def score_block(texts):
        bits = shard.code_lengths(texts)
        return {
            "bits": to_list_array(
                bits.ravel(), np.arange(len(texts) + 1) * bits.shape[1]
            )
        }

    scored = annotate(select_keyed_texts(docs), score_block, "bits array<double>")
    return scored.select(
        *ROW_KEY, F.struct(F.lit(shard_id).alias("shard"), "bits").alias("part")
    )


def _unique_with_inverse(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the unique keys and the index of each input key among them."""
    sorted_keys = np.sort(keys)
    unique_keys = sorted_keys[run_offsets(sorted_keys)[:-1]]
    return unique_keys, KeyIndex(unique_keys).find(keys)


def _extract_ngrams(texts: Texts, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each normalised byte packed with its ``order`` preceding bytes, and the text offsets.

    Each text ends with a space, and its initial context is padded with spaces.
    """
    texts = Texts(pc.utf8_lower(texts.column))
    data = texts.translated(_LETTERS_ONLY)
    keep_mask = data != _SPACE
    keep_mask[1:] |= data[:-1] != _SPACE
    offsets = counts_to_offsets(segment_sums(keep_mask, texts.offsets))
    data = data[keep_mask]
    ngram_bytes = np.zeros((len(data), 8), np.uint8)
    starts = offsets[offsets < len(data)]
    for lag in range(order + 1):
        ngram_bytes[:, lag] = data
        data = np.roll(data, 1)
        data[starts] = _SPACE
    return ngram_bytes.view("<u8").ravel(), offsets


def _suffix_node(ngrams: np.ndarray, size: int) -> np.ndarray:
    """Return the node for the last ``size`` bytes of each n-gram or node."""
    sentinel_bit = np.uint64(256**size)
    return ngrams & sentinel_bit - 1 | sentinel_bit


def _count_nodes(
    labelled: DataFrame, languages: tuple[str, ...], order: int
) -> DataFrame:
    """Count the occurrences ``n`` of each ``node`` per ``language`` (an index into ``languages``)."""

    def build_ngram_keys(texts, block):
        ngrams, offsets = _extract_ngrams(texts, order)
        language_ids = pc.index_in(
            block["lang"], pa.array(languages, block["lang"].type)
        ).to_numpy()
        return ngrams | np.repeat(
            language_ids.astype(np.uint64) << _GRAM_BITS, np.diff(offsets)
        )

    def count_partition(batches):
        for ngrams in coalesce_arrays(
            build_ngram_keys(*block) for block in iter_text_blocks(batches)
        ):
            keys, counts = np.unique(ngrams, return_counts=True)
            yield pa.record_batch({"key": keys.view(np.int64), "n": counts})

    max_order_counts = (
        labelled.mapInArrow(count_partition, "key long, n long").groupBy("key").sum("n")
    )
    sentinel_bits = [F.lit(256**size).cast("long") for size in range(1, order + 2)]
    suffixes = F.array(
        *(F.col("key").bitwiseAND(bit - 1) + bit for bit in sentinel_bits)
    )
    language = F.shiftright("key", _GRAM_BITS).cast("int").alias("language")
    nodes = max_order_counts.select(
        language, F.explode(suffixes).alias("node"), "sum(n)"
    )
    return nodes.groupBy("language", "node").agg(F.sum("sum(n)").alias("n"))


def _build_cells(counts: DataFrame, order: int) -> DataFrame:
    """Compute ``bits`` per ``language`` and ``key`` (a node, or the bitwise complement of a context)."""
    node = F.col("node")
    n = F.col("n")
    total = F.col("total")
    # At most 256 nodes share a context, so window partitions stay small.
    context_window = Window.partitionBy("language", "context")
    nodes = counts.withColumn("context", F.shiftright(node, 8))
    nodes = nodes.withColumn("total", F.sum(n + 1).over(context_window))

    sentinel_bits = [256**size for size in range(order, -1, -1)]
    suffix = F.coalesce(
        *(F.when(node >= 256 * bit, node % bit + bit) for bit in sentinel_bits)
    )
    suffix_nodes = nodes.selectExpr(
        "language", "node AS suffix", "n AS n_below", "total AS below"
    )
    nodes = nodes.withColumn("suffix", suffix).join(
        suffix_nodes, ["language", "suffix"], "left"
    )
    # The empty context backs off to a uniform distribution over all bytes.
    suffix_count = F.coalesce("n_below", F.lit(1))
    suffix_total = F.coalesce("below", F.lit(256))

    # Exclusion: after an escape, the shorter context omits the bytes observed in this one.
    n_distinct = F.count("*").over(context_window)
    excluded = F.sum(suffix_count).over(context_window)
    nodes = nodes.withColumn(
        "escape",
        _code_length(n_distinct, total)
        - _code_length(suffix_total - excluded, suffix_total),
    )
    nodes = nodes.withColumn("is_first", node == F.min(node).over(context_window))

    def make_cell(key: Column, bits: Column) -> Column:
        return F.struct(
            key.alias("key"), (F.rint(bits / _BIT_STEP) * _BIT_STEP).alias("bits")
        )

    symbol_cell = make_cell(
        node,
        _code_length(n, total)
        - _code_length(suffix_count, suffix_total)
        - F.col("escape"),
    )
    base_bits = F.when(F.col("context") == 1, 8).otherwise(0)
    escape_cell = make_cell(F.bitwise_not("context"), F.col("escape") + base_bits)
    node_cells = F.when(F.col("is_first"), F.array(symbol_cell, escape_cell)).otherwise(
        F.array(symbol_cell)
    )
    return nodes.select("language", F.inline(node_cells))


def _assign_shards(cells: DataFrame, max_cells: int) -> tuple[DataFrame, int]:
    """Return the cells with a ``shard`` column added, and the number of shards.

    Shards are filled in language order. A language that crosses a shard boundary is split by key hash.
    """
    cell_counts = dict(cells.groupBy("language").count().collect())
    sizes = [
        cell_counts.get(language_id, 0)
        for language_id in range(max(cell_counts, default=0) + 1)
    ]
    start, size = (
        F.lit(values).cast("array<long>")[F.col("language")]
        for values in (counts_to_offsets(sizes).tolist(), sizes)
    )
    shard_expr = F.floor((start + F.pmod(F.xxhash64("key"), size)) / max_cells)
    return cells.withColumn("shard", shard_expr), max(
        1, math.ceil(sum(sizes) / max_cells)
    )


def _code_length(count: Column, total: Column) -> Column:
    """Return the code length ``-log2(count / total)``, with ``count`` clamped to at least 1."""
    return F.log2(total) - F.log2(F.greatest(count, F.lit(1)))
