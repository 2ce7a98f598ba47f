"""Cluster similar rows within groups of any size, without materialising all pairs.

Rows are compared in tiles of bounded size. Each tile skips pairs that are already connected and
emits one edge per row, so the output stays linear even when all rows match.

1. Hash-partition each group into blocks and replicate one of its rows, the pivot, to every block.
   This resolves all small groups, and all large groups whose rows are similar to each other.
2. Compare the unmatched rows of a large group (those not connected to its pivot) against all of its
   blocks. This finds every remaining edge, at one extra group scan per block of unmatched rows.
3. A group with more than one block of unmatched rows is *sparse*. The caller can supply a cheaper
   linking strategy for these groups.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldlake.llm.arrays import run_offsets, salt_hashes
from fieldlake.llm.frames import Workspace, iter_block_slices

# Takes a payload column and returns a pairwise match predicate over two arrays of row indices.
MatcherFactory = Callable[[pa.Array], Callable[[np.ndarray, np.ndarray], np.ndarray]]

# A row with a larger payload counts as several rows towards the block size.
_BYTES_PER_SLOT = 8192


def link_within_groups(
    members: DataFrame,
    likeness: MatcherFactory,
    block_rows: int,
    workspace: Workspace,
    link_sparse: Callable[[DataFrame], DataFrame] | None = None,
    pivot_by: Sequence[str] = ("node",),
) -> DataFrame:
    """Return edges (``node``, ``other``) that connect all matching rows within each group.

    ``members`` has the long columns ``group`` and ``node``, and a ``payload`` to compare. The pivot
    is a group's first row ordered by ``pivot_by``. If given, ``link_sparse`` replaces step 2 for
    sparse groups: it takes their members, including the ``pivot`` column, and returns their edges.
    """
    members = workspace.save(
        members.withColumn("places", _places(F.octet_length("payload")))
    )
    pivot = F.min_by("node", F.struct(*pivot_by))
    large_groups = workspace.save(
        members.groupBy("group")
        .agg(_count_blocks(block_rows).alias("n_blocks"), pivot.alias("pivot"))
        .filter("n_blocks > 1")
    )
    assigned = members.join(large_groups, "group", "left").withColumn(
        "block", _assign_block("n_blocks")
    )
    block_ids = F.when(F.expr("node = pivot"), _all_block_ids("n_blocks")).otherwise(
        F.array("block")
    )
    tiles = assigned.withColumn("block", F.explode(block_ids)).withColumns(
        {"tile": F.xxhash64("group", "block"), "side": F.col("node")}
    )
    initial_edges = workspace.save(_link_tiles(tiles, likeness))
    edges = initial_edges.drop("group")
    if large_groups.isEmpty():
        return edges

    large_members = assigned.filter("n_blocks > 1").join(
        initial_edges, ["group", "node"], "left"
    )
    large_members = workspace.save(
        large_members.withColumn("root", F.coalesce("other", "node")).drop("other")
    )
    unmatched_by_group = large_members.filter("root != pivot").groupBy("group")
    block_counts = workspace.save(
        unmatched_by_group.agg(_count_blocks(block_rows).alias("stray_blocks"))
    )
    if (
        link_sparse
        and not (sparse_groups := block_counts.filter("stray_blocks > 1")).isEmpty()
    ):
        edges = edges.unionByName(
            link_sparse(large_members.join(sparse_groups, "group", "left_semi"))
        )
        block_counts = block_counts.filter("stray_blocks = 1")
    tiles = _build_unmatched_tiles(large_members.join(block_counts, "group"))
    return edges.unionByName(_link_tiles(tiles, likeness).drop("group"))


def _build_unmatched_tiles(members: DataFrame) -> DataFrame:
    """Build tiles that pair each block of a group's unmatched rows with each block of the group."""
    replicated = members.withColumn("visit", F.explode(_all_block_ids("stray_blocks")))
    unmatched = (
        members.filter("root != pivot")
        .withColumn("block", F.explode(_all_block_ids("n_blocks")))
        .withColumns({"visit": _assign_block("stray_blocks"), "side": F.lit(1)})
    )
    return unmatched.unionByName(replicated.withColumn("side", F.lit(0))).withColumns(
        {"tile": F.xxhash64("group", "block", "visit"), "node": F.col("root")}
    )


def _places(size: Column) -> Column:
    return F.greatest(F.ceil(size / _BYTES_PER_SLOT), F.lit(1))


def _count_blocks(block_rows: int) -> Column:
    return F.least(F.ceil(F.sum("places") / block_rows), F.count("*"))


def _assign_block(n_blocks_col: str) -> Column:
    return F.pmod(F.xxhash64("node"), n_blocks_col)


def _all_block_ids(n_blocks_col: str) -> Column:
    return F.sequence(F.lit(0), F.col(n_blocks_col) - 1)


def _link_tiles(tiles: DataFrame, likeness: MatcherFactory) -> DataFrame:
    """Link each ``node`` to ``other``, the root of its connected component within the tile.

    The root is the pivot if the component contains it, and otherwise the smallest node. Rows on
    the same ``side`` of a tile are not compared.
    """

    def link_partition(batches):
        for batch in _rebatch_by_tile(batches):
            tile, node, side = (
                batch[name].to_numpy() for name in ("tile", "node", "side")
            )
            root = node[
                _find_component_roots(tile, node, side, likeness(batch["payload"]))
            ]
            edges = pa.record_batch(
                {"group": batch["group"], "node": node, "other": root}
            )
            yield edges.filter(root != node)

    projected = tiles.select("tile", "group", "pivot", "node", "side", "payload")
    sorted_tiles = projected.repartition("tile").sortWithinPartitions(
        "tile", F.expr("node != pivot"), "node"
    )
    return sorted_tiles.mapInArrow(link_partition, "group long, node long, other long")


def _rebatch_by_tile(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup rows sorted by tile into small batches, never splitting a tile across batches."""
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        for row_slice in iter_block_slices(batch["payload"]):
            block = batch[row_slice]
            tile = block["tile"].to_numpy()
            last_tile_start = int(np.searchsorted(tile, tile[-1]))
            if last_tile_start or (
                buffer and buffer[-1]["tile"][0].as_py() != tile[-1]
            ):
                yield pa.concat_batches([*buffer, block[:last_tile_start]])
                buffer = []
            buffer.append(block[last_tile_start:])
    if buffer:
        yield pa.concat_batches(buffer)


def _find_component_roots(
    tile: np.ndarray, node: np.ndarray, side: np.ndarray, is_match
) -> np.ndarray:
    """Return, for each row, the index of the first row it is connected to within its tile.

    Runs a vectorised union-find over all tiles at once.
    """
    tile_offsets = run_offsets(tile)
    node_offsets = run_offsets(salt_hashes(tile.view(np.uint64), node))
    tile_end = np.repeat(tile_offsets[1:], np.diff(tile_offsets))
    roots = np.repeat(node_offsets[:-1], np.diff(node_offsets))
    rows = np.arange(len(tile))
    for offset in count(1):
        rows = rows[rows + offset < tile_end[rows]]
        if not len(rows):
            return roots
        left = rows[
            (roots[rows] != roots[rows + offset]) & (side[rows] != side[rows + offset])
        ]
        left = left[is_match(left, left + offset)]
        while len(left := left[roots[left] != roots[left + offset]]):
            root_pairs = roots[left], roots[left + offset]
            np.minimum.at(roots, np.maximum(*root_pairs), np.minimum(*root_pairs))
            while (roots != roots[roots]).any():
                roots = roots[roots]
