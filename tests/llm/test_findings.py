from __future__ import annotations

from pyspark.sql import functions as F

from fieldlake.llm import findings
from fieldlake.llm.findings import bloom_might_contain


def get_passing_ids(spark):
    ids = spark.range(0, 20_000, 10)
    filtered_df = spark.range(20_000).filter(
        bloom_might_contain(F.col("id").cast("int"), ids)
    )
    return set(filtered_df.toArrow()["id"].to_pylist())


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    passing_ids = get_passing_ids(spark)
    assert passing_ids >= set(range(0, 20_000, 10))
    assert len(passing_ids) < 2_000 + 0.02 * 18_000


def test_saturated_bloom_filter_passes_all_ids(spark, monkeypatch):
    monkeypatch.setattr(findings, "_MAX_CELLS", 2)
    assert get_passing_ids(spark) == set(range(20_000))
