"""Connected components for general and spatially partitioned graphs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldlake.operators.joins import join_summary
from fieldlake.sources.folders import ScratchFolder


def star_components(
    input_edges: DataFrame, scratch: ScratchFolder, edges_per_task: int = 1 << 20
) -> DataFrame:
    """Label each non-isolated ``node`` with its ``component``, the smallest node id connected to it.

    ``input_edges`` has integer columns ``node`` and ``other``. Each task first contracts its edges
    locally. The large-star and small-star steps of Kiveris et al. (2014) then alternate, converging
    in a logarithmic number of iterations on a path graph. Neighbours are only aggregated and joined,
    never collected into a list, so nodes may have any degree.
    """
    endpoints = F.greatest("node", "other").alias("high"), F.least(
        "node", "other"
    ).alias("low")
    edges = scratch.save(input_edges.select(*endpoints).where("high != low"))
    n_partitions = edges.count() // edges_per_task + 1
    edges = scratch.save(
        _contract_edges_locally(edges.coalesce(n_partitions), edges_per_task)
    )
    # Local contraction produces stars, so only stars from different tasks can still share nodes.
    while n_partitions > 1 and not _is_star_forest(edges):
        edges = scratch.save(_small_star(_large_star(edges)))
    leaves = edges.select(F.col("high").alias("node"), F.col("low").alias("component"))
    return leaves.union(edges.select("low", "low").distinct())


def _contract_edges_locally(edges: DataFrame, edges_per_task: int) -> DataFrame:
    """Connect each node directly to the smallest node reachable through its task's edges."""

    def contract_chunk(batches):
        import numpy as np
        import pyarrow as pa

        table = pa.Table.from_batches(batches)
        nodes, endpoints = np.unique(np.concatenate(table.columns), return_inverse=True)
        endpoints = endpoints.reshape(2, -1)
        parent = np.arange(len(nodes))
        while (parent[endpoints[0]] != parent[endpoints[1]]).any():
            np.minimum.at(
                parent, parent[endpoints].max(axis=0), parent[endpoints].min(axis=0)
            )
            while (parent != parent[parent]).any():
                parent = parent[parent]
        return pa.record_batch({"high": nodes, "low": nodes[parent]}).filter(
            nodes != nodes[parent]
        )

    def contract_partition(batches):
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= edges_per_task:
                yield contract_chunk(buffer)
                buffer = []
        if buffer:
            yield contract_chunk(buffer)

    return edges.mapInArrow(contract_partition, edges.schema)


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("n")
    )
    return degrees.where("is_high = 1 AND n > 1").count() == 0


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with the minimum of that endpoint and its neighbours."""
    min_neighbours = edges.groupBy("high").agg(F.min("low")).toDF("low", "lowest")
    new_low = F.coalesce("lowest", "low").alias("low")
    return join_summary(edges, min_neighbours, "low", "left").select("high", new_low)


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("lowest"))
    new_high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    new_edges = join_summary(edges, min_neighbours, "high").select(new_high, "lowest")
    return new_edges.toDF("high", "low").distinct()


def connected_components(
    edges: DataFrame, group_cols: Sequence[str], scratch: ScratchFolder
) -> DataFrame:
    """Label each ``node`` with its ``component``, for graphs of any diameter.

    ``edges`` has ``group_cols``, ``node``, ``other`` and the ``region`` containing ``node``. Each
    region is processed by a single task, so the caller must bound its size. A second stage merges
    the regional components using only their cross-region connections. This takes two stages,
    whereas label propagation would take one per hop of the longest path.
    """
    regional_components = scratch.save(
        _label_components(edges, [*group_cols, "region"])
    )
    node_window = Window.partitionBy(*group_cols, "node")
    with_min_component = regional_components.withColumn(
        "chosen", F.min("component").over(node_window)
    )
    cross_region_edges = (
        with_min_component.where(F.col("component") != F.col("chosen"))
        .select(
            *group_cols,
            F.col("component").alias("node"),
            F.col("chosen").alias("other"),
        )
        .distinct()
    )
    merged_components = _label_components(
        cross_region_edges, group_cols
    ).withColumnRenamed("node", "chosen")
    return (
        regional_components.groupBy(*group_cols, "node")
        .agg(F.min("component").alias("chosen"))
        .join(merged_components, [*group_cols, "chosen"], "left")
        .select(
            *group_cols, "node", F.coalesce("component", "chosen").alias("component")
        )
    )


def _label_components(edges: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Run union-find per group, labelling each node with the smallest node in its component."""

    def union_find(key, pdf):
        import pandas as pd

        parent = {}

        def find_root(node):
            while parent.setdefault(node, node) != node:
                parent[node] = parent[parent[node]]
                node = parent[node]
            return node

        for node, neighbour in zip(pdf["node"], pdf["other"]):
            smaller, larger = sorted((find_root(node), find_root(neighbour)))
            parent[larger] = smaller
        return pd.DataFrame([(*key, node, find_root(node)) for node in parent])

    schema = edges.select(*group_cols, "node", F.col("node").alias("component")).schema
    return edges.groupBy(*group_cols).applyInPandas(union_find, schema)
