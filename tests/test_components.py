from __future__ import annotations

import random

import pytest

from fieldlake.operators.components import star_components
from tests.rows import collect_all_values, make_df


@pytest.mark.parametrize("edges_per_task", [10, 1 << 20])
def test_chain_and_star_components_are_labelled_by_min_node_id(
    spark, scratch, edges_per_task
):
    rng = random.Random(4)
    chain = rng.sample(range(-5, 60), 65)
    edges = [
        *zip(chain, chain[1:]),
        *((150, leaf) for leaf in range(100, 200)),
        (300, 300),
    ]
    rng.shuffle(edges)
    edges_df = make_df(
        spark, "node bigint, other bigint", [{"node": a, "other": b} for a, b in edges]
    )
    assert collect_all_values(
        star_components(edges_df.repartition(8), scratch, edges_per_task)
    ) == [
        *((node, -5) for node in range(-5, 60)),
        *((node, 100) for node in range(100, 200)),
    ]
