"""Statistical models of field measurements."""

from __future__ import annotations

import math
from itertools import combinations

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldlake.functions.aggregates import mean, null_outside_bounds
from fieldlake.functions.times import event_date
from fieldlake.metrics import (
    AIR_HUMIDITY,
    AIR_TEMPERATURE,
    METRICS,
    PLAUSIBLE_CELSIUS,
    PLAUSIBLE_PERCENT,
    SOIL_MOISTURE,
    SOIL_TEMPERATURE,
)
from fieldlake.operators.joins import join_summary
from fieldlake.operators.records import pivot_readings, pivot_non_null_readings
from fieldlake.schemas import RECORD_KEY
from fieldlake.sources.folders import ScratchFolder

_CLIMATE_FEATURES = {
    "air_c": (AIR_TEMPERATURE, PLAUSIBLE_CELSIUS),
    "humidity_pct": (AIR_HUMIDITY, PLAUSIBLE_PERCENT),
    "moisture_pct": (SOIL_MOISTURE, PLAUSIBLE_PERCENT),
}

# Retry k-means with another seed if the unexplained fraction of the variance exceeds this value.
_TARGET_EXPLAINED_VARIANCE = 0.55
_CLUSTERING_STARTS = 5

# First-fit residuals above this, in Celsius, indicate sensor faults and are excluded from training.
_FAULT_THRESHOLD_C = 8

# Shrinkage strength: a field's offset gets half weight at this many training records.
_MIN_RECORDS_PER_FIELD = 24


def compute_metric_correlations(readings: DataFrame) -> DataFrame:
    """Compute Pearson correlation per field and metric pair; null if either metric is constant."""
    a, b = F.col("a"), F.col("b")
    metric_pairs = list(
        combinations(sorted(METRICS, key=lambda metric: metric.type), 2)
    )
    pair_values = F.array(
        *(
            F.struct(
                F.when(
                    F.col(metric_b.column).isNotNull(), F.col(metric_a.column)
                ).alias("a"),
                F.when(
                    F.col(metric_a.column).isNotNull(), F.col(metric_b.column)
                ).alias("b"),
            )
            for metric_a, metric_b in metric_pairs
        )
    )
    has_variance = (F.min(a) < F.max(a)) & (F.min(b) < F.max(b))
    coefficient = F.try_divide(F.covar_pop(a, b), F.sqrt(F.var_pop(a) * F.var_pop(b)))
    clamped = F.least(F.greatest(coefficient, F.lit(-1.0)), F.lit(1.0))
    return (
        pivot_readings(readings)
        .withColumns(
            {metric.column: F.col(metric.column).cast("double") for metric in METRICS}
        )
        .select("field_id", F.posexplode(pair_values).alias("pair", "values"))
        .select("field_id", "pair", "values.*")
        .groupBy("field_id", "pair")
        .agg(
            F.count(a).alias("pairs"),
            F.when(has_variance, clamped).alias("correlation"),
        )
        .select(
            "field_id",
            F.lit([metric_a.type for metric_a, _ in metric_pairs])[F.col("pair")].alias(
                "type_a"
            ),
            F.lit([metric_b.type for _, metric_b in metric_pairs])[F.col("pair")].alias(
                "type_b"
            ),
            "pairs",
            "correlation",
        )
    )


def compute_climate_clusters(
    readings: DataFrame, scratch: ScratchFolder, num_clusters: int = 4
) -> DataFrame:
    """Cluster field-days with k-means on standardised temperature, humidity and moisture."""
    feature_names = list(_CLIMATE_FEATURES)
    daily_means = scratch.save(
        pivot_non_null_readings(
            readings, *(metric for metric, _ in _CLIMATE_FEATURES.values())
        )
        .groupBy("field_id", event_date())
        .agg(
            *(
                mean(null_outside_bounds(metric.column, bounds)).alias(name)
                for name, (metric, bounds) in _CLIMATE_FEATURES.items()
            )
        )
        .dropna(subset=feature_names)
    )
    row_count, *feature_stats = daily_means.agg(
        F.count("*"),
        *(
            F.struct(F.avg(n), F.stddev_pop(n), F.min(n) < F.max(n))
            for n in feature_names
        ),
    ).first()
    scaled_features = [
        (F.col(name) - avg) / stddev
        for name, (avg, stddev, has_variance) in zip(feature_names, feature_stats)
        if has_variance
    ]
    if not scaled_features:
        return daily_means.withColumn("cluster", F.lit(0))

    features_df = daily_means.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )
    fits = []
    for seed in range(_CLUSTERING_STARTS):
        k_means = KMeans(
            k=num_clusters, seed=seed, maxIter=50, tol=0.01, predictionCol="cluster"
        )
        model = k_means.fit(features_df)
        num_empty_clusters = num_clusters - np.count_nonzero(model.summary.clusterSizes)
        unexplained_variance = model.summary.trainingCost / (
            row_count * len(scaled_features)
        )
        fits.append((num_empty_clusters, unexplained_variance, seed, model))
        if (
            not num_empty_clusters
            and unexplained_variance <= _TARGET_EXPLAINED_VARIANCE
        ):
            break
    return min(fits)[-1].transform(features_df).drop("features")


def is_default_holdout() -> Column:
    """Return the default holdout predicate: odd days of the month, from noon onwards."""
    event_time = F.col("event_timestamp")
    return (F.dayofmonth(event_time.cast("date")) % 2 == 1) & (F.hour(event_time) >= 12)


def impute_soil_temperature(
    readings: DataFrame, scratch: ScratchFolder, is_holdout: Column | None = None
) -> DataFrame:
    """Predict soil temperature where it is missing, and on ``is_holdout`` records for validation.

    Soil temperature tracks air temperature with damping and lag. This is modelled by a global
    regression on air temperature and time of day, plus a per-field offset.
    """
    is_holdout = is_default_holdout() if is_holdout is None else is_holdout
    air_temp = F.col(AIR_TEMPERATURE.column)
    soil_temp = F.col(SOIL_TEMPERATURE.column)
    records = scratch.save(
        pivot_non_null_readings(readings, AIR_TEMPERATURE, SOIL_TEMPERATURE).filter(
            air_temp.between(*PLAUSIBLE_CELSIUS)
        )
    )
    event_time = F.col("event_timestamp")
    angle = (F.hour(event_time) + F.minute(event_time) / 60) * (math.tau / 24)
    features = [F.lit(1.0), air_temp.cast("double"), F.sin(angle), F.cos(angle)]

    def fit_predictor(df: DataFrame) -> Column:
        return air_temp + _fit_ridge_regression(
            df, features, (soil_temp - air_temp).cast("double")
        )

    plausible_df = records.filter(~is_holdout & soil_temp.between(*PLAUSIBLE_CELSIUS))
    training_df = plausible_df.filter(
        F.abs(soil_temp - fit_predictor(plausible_df)) <= _FAULT_THRESHOLD_C
    )
    global_prediction = fit_predictor(training_df)
    offsets = training_df.groupBy("field_id").agg(
        (
            F.sum(soil_temp - global_prediction)
            / (F.count("*") + _MIN_RECORDS_PER_FIELD)
        ).alias("offset")
    )
    scoring_df = join_summary(
        records.filter(is_holdout | soil_temp.isNull()), offsets, "field_id", "left"
    )
    prediction = global_prediction + F.coalesce("offset", F.lit(0.0))
    return scoring_df.select(*RECORD_KEY, soil_temp, prediction.alias("predicted_c"))


def _fit_ridge_regression(
    training_df: DataFrame, features: list[Column], target: Column
) -> Column:
    """Fit ``target`` by aggregating the normal equations in one pass and return the prediction.

    A small L2 penalty keeps the system solvable for constant features and gives 0 for empty input.
    """
    terms = training_df.select(
        *(term.alias(f"t{n}") for n, term in enumerate([*features, target]))
    )
    equation_rows = [
        F.array(
            *(F.sum(F.col(row_term) * F.col(col_term)) for col_term in terms.columns)
        )
        for row_term in terms.columns[:-1]
    ]
    sums = np.nan_to_num(np.array(terms.agg(*equation_rows).first(), dtype=float))
    weights = np.linalg.solve(sums[:, :-1] + 1e-3 * np.eye(len(features)), sums[:, -1])
    return sum(feature * float(weight) for feature, weight in zip(features, weights))
