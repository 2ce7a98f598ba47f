"""Fit a piecewise linear ramp (constant, linear trend, constant) to a short time series."""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Pickle this module by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_N_PARAMETERS = 4
_MIN_VARIANCE = 1e-9


def fit_ramp_column(points: Column, min_steps: int) -> Column:
    """Fit a least-squares ramp spanning at least ``min_steps`` steps to an array of points.

    ``points`` must contain more than ``min_steps`` structs, sorted by time, each with an integer
    ``time``, a ``value`` and a ``weight``. The result contains the ramp's ``start``, ``end``,
    ``slope`` and ``advantage``: the gain in explained sum of squares over the best ramp shorter
    than ``min_steps``, divided by the residual variance.
    """

    @F.pandas_udf("start int, end int, slope double, advantage double")
    def fit_ramp_udf(
        times: pd.Series, values: pd.Series, weights: pd.Series
    ) -> pd.DataFrame:
        return pd.DataFrame(
            fit_ramp(*series, min_steps) for series in zip(times, values, weights)
        )

    return fit_ramp_udf(points["time"], points["value"], points["weight"])


def fit_ramp(
    times: np.ndarray, values: np.ndarray, weights: np.ndarray, min_steps: int
) -> tuple[int, int, float, float]:
    """Find the best ramp by vectorised regression on times clipped to each (start, end) pair."""
    x = (times - times[0]).astype(float)
    y = values - np.average(values, weights=weights)
    start, end = np.triu_indices(len(x), 1)

    def clipped_sum(factors: np.ndarray, power: int) -> np.ndarray:
        cum_factors = np.cumsum(factors)
        cum_moments = np.cumsum(factors * x**power)
        before = cum_factors[start] * x[start] ** power
        after = (cum_factors[-1] - cum_factors[end]) * x[end] ** power
        return before + cum_moments[end] - cum_moments[start] + after

    covariance = clipped_sum(weights * y, 1)
    slopes = covariance / (
        clipped_sum(weights, 2) - clipped_sum(weights, 1) ** 2 / weights.sum()
    )
    explained_ss = slopes * covariance
    is_gradual = end - start >= min_steps
    best_idx = np.where(is_gradual, explained_ss, -1).argmax()
    variance = (weights @ y**2 - explained_ss[best_idx]) / max(
        len(x) - _N_PARAMETERS, 1
    )
    advantage = (explained_ss[best_idx] - explained_ss[~is_gradual].max()) / max(
        variance, _MIN_VARIANCE
    )
    return times[start[best_idx]], times[end[best_idx]], slopes[best_idx], advantage
