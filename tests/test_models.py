"""Accuracy tests for approximate aggregations and statistical models."""

from __future__ import annotations

import random
import statistics
from datetime import timedelta
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from fieldlake.agronomy import models
from fieldlake.agronomy import queries as agronomy
from fieldlake.quality import queries as quality
from fieldlake.quality.baselines import compute_clipped_baselines
from fieldlake.schemas import FIELD_DAY_KEY, RECORD_KEY
from fieldlake.sources.snapshot import Snapshot
from tests.rows import (
    MEASUREMENT_TYPES,
    timestamp_at,
    make_raw_df,
    make_reading,
    values,
)

FEATURES = {
    "air_c": ("air_temperature", -50, 60),
    "humidity_pct": ("air_humidity", 0, 100),
    "moisture_pct": ("soil_moisture", 0, 100),
}


@pytest.fixture(scope="module")
def sample(test_data) -> str:
    return str(test_data / "sf0.01")


@pytest.fixture(scope="module")
def readings(spark, sample):
    df = Snapshot(spark, sample).readings.withColumn(
        "value", F.col("value").cast("double")
    )
    return (
        df.withColumn("event_date", F.to_date("event_timestamp")).toArrow().to_pandas()
    )


@pytest.fixture(scope="module")
def records(readings):
    max_values = readings.groupby([*RECORD_KEY, "event_date", "measurement_type"])[
        "value"
    ].max()
    return max_values.unstack().reset_index()


def test_quantile_rank_error_is_within_half_a_percent(spark, sample, readings):
    valid_pdf = readings[readings.measurement_type.isin(MEASUREMENT_TYPES)].dropna(
        subset="value"
    )
    rows = quality.approx_metric_quantiles(spark, sample).collect()
    assert len(rows) == valid_pdf.groupby(
        ["measurement_type", "event_date"]
    ).ngroups + len(MEASUREMENT_TYPES)
    for row in rows:
        group = valid_pdf[valid_pdf.measurement_type == row.measurement_type]
        observed = (
            group[group.event_date == row.event_date] if row.event_date else group
        ).value
        assert row.readings == len(observed)
        for estimate, rank in zip(map(float, row[-3:]), (0.05, 0.5, 0.95)):
            assert estimate in observed.values
            assert (
                (observed < estimate).mean() - 0.005
                <= rank
                <= (observed <= estimate).mean() + 0.005
            )


def test_distinct_counts_are_within_five_percent(spark, sample, readings):
    rows = quality.approx_active_sensors(spark, sample).collect()
    assert {row.event_date for row in rows} == set(readings.event_date)
    for row in rows:
        day_pdf = readings[readings.event_date == row.event_date]
        week_pdf = readings[
            readings.event_date.between(row.event_date - timedelta(6), row.event_date)
        ]
        exact_counts = [
            day_pdf.groupby(list(RECORD_KEY)).ngroups,
            *(
                pdf.groupby(["field_id", "measurement_type"]).ngroups
                for pdf in (day_pdf, week_pdf)
            ),
        ]
        assert row.readings == len(day_pdf)
        assert list(row[-3:]) == pytest.approx(exact_counts, rel=0.05)


def test_baselines_match_reference_sigma_clipping(spark, scratch):
    rng = random.Random(7)
    series = {
        "constant": [99999999.99] * 5,
        "exactly at the limit": [0] * 49 + [53] * 4,
        "layers of outliers": [round(rng.gauss(20, 1), 2) for _ in range(99)]
        + [30, -90, 999],
        "single": [-3],
    }
    rows = [
        make_reading(value=value, time=timestamp_at(minutes=step), field=field_id)
        for field_id, points in series.items()
        for step, value in enumerate(points)
    ]

    def sigma_clipped_stats(points):
        mean = statistics.mean(points)
        stddev = statistics.pstdev(points)
        inliers = [point for point in points if abs(point - mean) <= 3.5 * stddev]
        return (
            (len(inliers), mean, stddev)
            if inliers == points
            else sigma_clipped_stats(inliers)
        )

    baselines_df = compute_clipped_baselines(make_raw_df(spark, rows), scratch)
    baseline_rows = values(
        baselines_df, "field_id", "dropped", "kept", "mean_value", "stddev_value"
    )
    assert [row[:2] for row in baseline_rows] == list(zip(series, [0, 0, 3, 0]))
    for field_id, _, *stats in baseline_rows:
        assert stats == pytest.approx(sigma_clipped_stats(series[field_id]), rel=1e-12)


def test_clusters_are_compact_and_converged(spark, sample, records):
    clusters_pdf = (
        agronomy.field_climate_clusters(spark, sample)
        .orderBy(*FIELD_DAY_KEY)
        .toPandas()
    )
    in_range_pdf = records.assign(
        **{
            feature: records[metric].where(records[metric].between(low, high))
            for feature, (metric, low, high) in FEATURES.items()
        }
    )
    means = (
        in_range_pdf.groupby(["field_id", "event_date"])[list(FEATURES)]
        .mean()
        .dropna()
        .to_numpy()
    )
    assert clusters_pdf[list(FEATURES)].to_numpy() == pytest.approx(means)

    points = (means - means.mean(axis=0)) / means.std(axis=0)
    assert set(clusters_pdf.cluster) == {0, 1, 2, 3}
    centroids = np.array(
        [points[clusters_pdf.cluster == cluster].mean(axis=0) for cluster in range(4)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == clusters_pdf.cluster).mean() >= 0.95
    assert ((points - centroids[clusters_pdf.cluster]) ** 2).sum() <= 0.6 * (
        points**2
    ).sum()


@pytest.mark.parametrize(
    ("temperatures", "clusters"),
    [([], 0), ([5, 5], 1), ([5, 5, 9], 2), ([5] * 40 + [6, 7, 50], 4)],
)
def test_cluster_count_is_capped_by_distinct_points(
    spark, scratch, temperatures, clusters
):
    rows = [
        make_reading(metric, value, field=str(index))
        for index, temperature in enumerate(temperatures)
        for metric, value in (
            ("air_temperature", temperature),
            ("air_humidity", 0.1),
            ("soil_moisture", 50),
        )
    ]
    clusters_df = models.compute_climate_clusters(make_raw_df(spark, rows), scratch)
    assert len(set(values(clusters_df, "cluster"))) == clusters


def test_soil_temperature_imputation_outperforms_median_baseline(
    spark, sample, records
):
    valid_pdf = records[records.air_temperature.between(-50, 60)]
    event_time = valid_pdf.event_timestamp.dt
    is_holdout = event_time.day.isin(range(1, 32, 2)) & (event_time.hour >= 12)
    imputed_pdf = agronomy.impute_soil_temperature(spark, sample).toPandas()

    assert len(imputed_pdf) == (is_holdout | valid_pdf.soil_temperature.isna()).sum()
    assert np.isfinite(imputed_pdf.predicted_c).all()
    measured = imputed_pdf.soil_temperature_c.astype(float)
    baseline_error = (
        (measured - valid_pdf[~is_holdout].soil_temperature.median()).abs().median()
    )
    assert (measured - imputed_pdf.predicted_c).abs().median() <= baseline_error / 4


def test_holdout_soil_temperatures_do_not_leak_into_predictions(spark, scratch, sample):
    original_df = Snapshot(spark, sample).readings
    is_holdout_label = models.is_default_holdout() & (
        F.col("measurement_type") == "soil_temperature"
    )
    modified_df = original_df.withColumn(
        "value", F.when(is_holdout_label, Decimal(21)).otherwise(F.col("value"))
    )
    before, after = (
        values(models.impute_soil_temperature(df, scratch), "predicted_c")
        for df in (original_df, modified_df)
    )
    assert after == pytest.approx(before)


def test_imputation_falls_back_to_air_temperature_without_training_data(spark, scratch):
    imputed_df = models.impute_soil_temperature(
        make_raw_df(spark, [make_reading(value=17)]), scratch
    )
    assert values(imputed_df, "predicted_c") == [17]
