"""Detect near-duplicates using LSH banding of DartMinHash signatures, then verify on the texts.

1. Deduplicate texts with identical shingles to one representative.
2. Treat representatives that share a band as candidates if their full signatures are similar.
3. Verify connected candidates by computing the exact similarity of their texts.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldlake.llm.arrays import to_list_array, salt_hashes
from fieldlake.llm.dart_minhash import Shingles, compute_signatures
from fieldlake.llm.findings import join_texts, bloom_might_contain
from fieldlake.llm.frames import Workspace, annotate, flat_map_blocks, temp_column_name
from fieldlake.llm.linking import MatcherFactory, link_within_groups
from fieldlake.llm.texts import Texts
from fieldlake.operators.components import star_components
from fieldlake.operators.joins import join_summary

# A pair goes on to verification if its signature similarity is within this many standard errors
# of the threshold.
_STANDARD_ERRORS = 4.5
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class MatchConfig:
    """Settings for near-duplicate matching.

    Two texts match if the weighted Jaccard similarity of their shingles is at least ``threshold``.
    With the default bands, the false negative rate is about 2 in 100,000 at a similarity of exactly
    0.8, and below 1 in a million at 0.85. ``block_rows`` limits how many rows a task compares at
    once and does not affect the result.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 28
    band_rows: int = 5
    block_rows: int = 64

    @property
    def coordinates(self) -> int:
        return self.bands * self.band_rows


def duplicate_classes(
    docs: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Add ``class_id``, the smallest id in each document's connected component of near-duplicates.

    Every edge is verified on the texts, so there are no false positives. Texts shorter than one
    shingle match only if they have the same words, and all texts without words, including nulls,
    form one class. Rows that share an id get the smallest class of any of their texts. Rows with a
    null id get a null class.
    """
    node_col = temp_column_name()
    class_col = temp_column_name()
    duplicate_ids = _find_duplicate_ids(docs, config).toDF(node_col, class_col)
    joined = join_texts(
        docs.withColumn(node_col, F.col("doc_id")), duplicate_ids, [node_col]
    )
    return joined.withColumn("class_id", F.coalesce(class_col, "doc_id")).drop(
        node_col, class_col
    )


def drop_near_duplicates(
    docs: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each duplicate class, breaking ties by text order.

    Rows with a null id are always kept. The output has the same columns as ``docs``.
    """
    duplicate_ids = _find_duplicate_ids(docs, config)
    maybe_duplicate = F.col("doc_id").isNotNull() & bloom_might_contain(
        F.col("doc_id"), duplicate_ids.select("node")
    )
    candidates = docs.filter(maybe_duplicate).select(
        F.col("doc_id").alias("node"), F.struct("*").alias("own")
    )
    node_window = Window.partitionBy("node").orderBy(
        "own.text", F.hash(F.col("own").cast("string"))
    )
    first_per_id = candidates.withColumn(
        "turn", F.row_number().over(node_window)
    ).filter("turn = 1")
    deduplicated = join_texts(
        first_per_id, duplicate_ids.filter("first != node"), ["node"], "left_anti"
    )
    return docs.filter(~maybe_duplicate).union(deduplicated.select("own.*"))


def _find_duplicate_ids(docs: DataFrame, config: MatchConfig) -> DataFrame:
    """Return each id (``node``) that is repeated or is not its class's smallest id (``first``)."""
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long").alias("node"), "text").dropna(
        subset="node"
    )
    with Workspace(spark) as workspace:
        sketches = workspace.save(_compute_sketches(texts, config))
        representatives = workspace.save(
            sketches.groupBy("digest").agg(
                F.min("node").alias("node"),
                F.first("bands").alias("bands"),
                F.first("sketch").alias("payload"),
            )
        )
        verified = _verify_candidates(
            _find_candidates(representatives, config, workspace),
            texts,
            config,
            workspace,
        )
        class_by_digest = representatives.join(verified, "node", "left").select(
            "digest", F.coalesce("component", "node").alias("first")
        )
        return Workspace(spark).save(
            sketches.join(class_by_digest, "digest")
            .groupBy("node")
            .agg(F.min("first").alias("first"), F.count("*").alias("rows"))
            .filter("first != node OR rows > 1")
            .drop("rows")
        )


def _find_candidates(
    representatives: DataFrame, config: MatchConfig, workspace: Workspace
) -> DataFrame:
    """Return each candidate ``node`` with the ``component`` containing its possible duplicates."""

    def link_all_to_pivot(sparse_members: DataFrame) -> DataFrame:
        return sparse_members.select("node", F.col("pivot").alias("other"))

    buckets = _find_bucket_collisions(representatives)
    sketch_matcher = _make_sketch_matcher(config)
    edges = link_within_groups(
        buckets, sketch_matcher, config.block_rows, workspace, link_all_to_pivot
    )
    return star_components(edges, workspace)


def _verify_candidates(
    candidates: DataFrame, texts: DataFrame, config: MatchConfig, workspace: Workspace
) -> DataFrame:
    """Return each ``node`` with a verified near-duplicate, and its ``component`` (minimum node)."""
    link_args = _make_text_matcher(config), config.block_rows, workspace

    def regroup_and_link(sparse_members: DataFrame) -> DataFrame:
        regrouped = _link_by_prefix_filter(sparse_members, config, workspace)
        return link_within_groups(regrouped, *link_args, pivot_by=("oddness", "node"))

    candidate_texts = texts.filter(
        bloom_might_contain(F.col("node"), candidates.select("node"))
    )
    members = join_texts(candidate_texts, candidates, ["node"], "inner").select(
        F.col("component").alias("group"),
        "node",
        F.make_valid_utf8("text").alias("payload"),
    )
    return star_components(
        link_within_groups(members, *link_args, regroup_and_link), workspace
    )


def _link_by_prefix_filter(
    members: DataFrame, config: MatchConfig, workspace: Workspace
) -> DataFrame:
    """Split groups that are connected only by a shared passage, without losing any match.

    Uses the prefix filter of Xiao et al. (2008). With shingles ordered from rarest to most
    frequent, the overlap of two texts lies in the suffix that starts at their rarest shared
    shingle. For near-duplicates at threshold ``t``, that suffix (``rest``) holds at least a
    fraction ``t`` of either text's weight, and ``2t / (1 + t)`` of the lower-weight text's.
    ``oddness`` is lowest for the most typical text of each new group, which is the most likely to
    match all the others.
    """

    def explode_shingles(texts, block):
        shingles = Shingles(texts, config.shingle_words)
        return {
            "node": block["node"].take(shingles.row),
            "shingle": shingles.hashes.view(np.int64),
            "share": shingles.weights / shingles.totals[shingles.row],
        }

    threshold = config.threshold
    texts = members.select("node", F.col("payload").alias("text"))
    shingles = flat_map_blocks(
        texts, explode_shingles, "node long, shingle long, share double"
    )
    shingle_counts = shingles.groupBy("shingle").count().filter("count > 1")
    node_window = Window.partitionBy("node")
    metrics = {
        "rest": F.sum("share").over(node_window.orderBy(F.desc("count"), "shingle"))
        + _ROUNDING_TOLERANCE,
        "oddness": -F.sum(F.col("share") * F.col("count")).over(node_window),
    }
    shared_shingles = join_summary(shingles, shingle_counts, "shingle").withColumns(
        metrics
    )
    probe_prefix = workspace.save(shared_shingles.filter(F.col("rest") >= threshold))
    index_prefix = probe_prefix.filter(F.col("rest") >= 2 * threshold / (1 + threshold))
    min_nodes = index_prefix.groupBy("shingle").agg(F.min("node").alias("other"))
    groups = star_components(
        join_summary(probe_prefix, min_nodes, "shingle"), workspace
    ).toDF("node", "group")
    assignments = groups.join(probe_prefix["node", "oddness"].distinct(), "node")
    return join_texts(members["node", "payload"], assignments, ["node"], "inner")


def _compute_sketches(texts: DataFrame, config: MatchConfig) -> DataFrame:
    """Compute each text's shingle ``digest``, band keys, and sketch (one byte per coordinate)."""

    def sketch_block(texts):
        shingles = Shingles(texts, config.shingle_words)
        rows = range(len(texts))
        signatures = salt_hashes(
            compute_signatures(shingles, config.coordinates),
            np.arange(config.coordinates),
        )
        band_keys = signatures.reshape(-1, config.band_rows).sum(axis=1).view(np.int64)
        return {
            "digest": [
                blake2b(b"".join(shingles.of(r)), digest_size=16).digest() for r in rows
            ],
            "bands": to_list_array(band_keys, np.arange(len(texts) + 1) * config.bands),
            "sketch": [sketch.tobytes() for sketch in signatures.astype(np.uint8)],
        }

    return annotate(
        texts, sketch_block, "digest binary, bands array<long>, sketch binary"
    ).drop("text")


def _find_bucket_collisions(representatives: DataFrame) -> DataFrame:
    """Return the members, with their sketches, of every LSH bucket with more than one member."""
    buckets = representatives.select("node", F.explode("bands").alias("group"))
    shared_buckets = buckets.groupBy("group").count().filter("count > 1")
    members = join_summary(buckets, shared_buckets, "group", "left_semi")
    return members.join(representatives["node", "payload"], "node")


def _make_sketch_matcher(config: MatchConfig) -> MatcherFactory:
    size = config.coordinates
    threshold = config.threshold
    min_matches = size * threshold - _STANDARD_ERRORS * math.sqrt(
        size * threshold * (1 - threshold)
    )

    def build_matcher(payloads):
        sketches = np.frombuffer(b"".join(payloads.to_pylist()), np.uint8).reshape(
            -1, size
        )
        return (
            lambda left, right: (sketches[left] == sketches[right]).sum(axis=1)
            >= min_matches
        )

    return build_matcher


def _make_text_matcher(config: MatchConfig) -> MatcherFactory:
    def build_matcher(payloads):
        shingles = Shingles(Texts(payloads), config.shingle_words)

        def is_match(left, right):
            similarities = np.fromiter(
                map(shingles.similarity, left, right), float, len(left)
            )
            return similarities >= config.threshold - _ROUNDING_TOLERANCE

        return is_match

    return build_matcher
