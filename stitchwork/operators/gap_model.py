"""Estimates the session gap threshold from the time gaps between each key's consecutive events.

Log gaps are modelled as a two-component Gaussian mixture: within-session gaps and between-session
gaps. Spark computes the gaps and aggregates them into weighted moments in narrow histogram bins.
Any input yields fewer than 50,000 bins, and the mixture is fitted to those on the driver.
"""

import math
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, floor, log, xxhash64

from stitchwork.functions.times import MICROS_PER_SECOND, micros_between
from stitchwork.operators.chunks import add_preceding_max
from stitchwork.operators.sessions import SessionConfig
from stitchwork.sources.inputs import create_settings_df

MIN_STDDEV = 0.05

_BIN_WIDTH = 0.001
_TOLERANCE = 1e-9
_MAX_ITERATIONS = 10_000
_RESULT_SCHEMA = (
    "component string, pause_count bigint, weight double, mean_log double, sd_log double, "
    "gap_seconds double"
)


class GaussianParams(NamedTuple):
    """Weights, means and variances of either the two mixture components or the histogram bins."""

    weight: np.ndarray
    mean: np.ndarray
    variance: np.ndarray

    def log_density(
        self, x: np.ndarray, x_variance: np.ndarray | float = 0.0
    ) -> np.ndarray:
        """Return each weighted component's expected log density for values with mean ``x``."""
        weight, mean, variance = (param[:, None] for param in self)
        squared_error = (x - mean) ** 2 + x_variance
        return np.log(weight / np.sqrt(2 * np.pi * variance)) - squared_error / (
            2 * variance
        )


def build_gap_histogram(events: DataFrame, rule: SessionConfig) -> DataFrame:
    """Compute gap counts and moments per bin of log seconds. Each key has a total weight of 1,
    so a hot key cannot dominate the fit. Bin 0 starts at the configured session gap."""
    event_times_df = events.select(
        rule.key, rule.time, xxhash64(rule.key).alias("_tie")
    ).distinct()
    lagged_df = add_preceding_max(
        event_times_df, rule.time, "before", rule.time, "_tie", by=[rule.key]
    )
    gaps_df = lagged_df.select(
        rule.key, micros_between("before", rule.time).alias("pause")
    )
    log_gap = log(col("pause") / MICROS_PER_SECOND)
    per_key_df = (
        gaps_df.filter("pause IS NOT NULL")
        .groupBy(
            rule.key, floor(log(col("pause") / rule.gap) / _BIN_WIDTH).alias("bin")
        )
        .agg(
            count("*").alias("pauses"),
            F.sum(log_gap).alias("logs"),
            F.sum(log_gap * log_gap).alias("squares"),
            F.min("pause").alias("shortest"),
            F.max("pause").alias("longest"),
        )
    )
    weighted_df = per_key_df.withColumn(
        "of_key", F.sum("pauses").over(Window.partitionBy(rule.key))
    )
    return weighted_df.groupBy("bin").agg(
        F.sum("pauses").alias("pauses"),
        expr("sum(pauses / of_key) AS weight"),
        expr("sum(logs / of_key) AS logs"),
        expr("sum(squares / of_key) AS squares"),
        F.min("shortest").alias("shortest"),
        F.max("longest").alias("longest"),
    )


def _fit_components(
    bins: GaussianParams, responsibilities: np.ndarray
) -> GaussianParams:
    mass = np.maximum(responsibilities, 1e-200) * bins.weight
    weight = mass.sum(axis=1)
    mean = mass @ bins.mean / weight
    variance = (mass * ((bins.mean - mean[:, None]) ** 2 + bins.variance)).sum(
        axis=1
    ) / weight
    return GaussianParams(
        weight / weight.sum(), mean, np.maximum(variance, MIN_STDDEV**2)
    )


def fit_mixture(bins: GaussianParams, is_short: np.ndarray) -> GaussianParams:
    """Run expectation-maximisation from the ``is_short`` split. Components are sorted by mean."""
    if is_short.all() or not is_short.any():
        is_short = bins.mean < np.average(bins.mean, weights=bins.weight)
    responsibilities = np.array([is_short, ~is_short], dtype=float)
    log_likelihood = -math.inf
    for _ in range(_MAX_ITERATIONS):
        mixture = _fit_components(bins, responsibilities)
        log_densities = mixture.log_density(bins.mean, bins.variance)
        log_marginal = np.logaddexp(*log_densities)
        responsibilities = np.exp(log_densities - log_marginal)
        prev_log_likelihood = log_likelihood
        log_likelihood = np.average(log_marginal, weights=bins.weight)
        if log_likelihood - prev_log_likelihood < _TOLERANCE:
            break
    return GaussianParams(*(param[np.argsort(mixture.mean)] for param in mixture))


def find_decision_boundary(mixture: GaussianParams) -> float | None:
    """Bisect between the means for the gap, in seconds, where both components are equally likely."""

    def is_first_more_likely(log_gap: float) -> bool:
        first, second = mixture.log_density(np.array([log_gap]))
        return bool(first[0] > second[0])

    low, high = mixture.mean
    if not is_first_more_likely(low) or is_first_more_likely(high):
        return None
    while low < (middle := (low + high) / 2) < high:
        low, high = (middle, high) if is_first_more_likely(middle) else (low, middle)
    return math.exp(low)


def fit_gap_model(events: DataFrame, rule: SessionConfig) -> DataFrame:
    """Fit the "within" and "between" components. Return no rows for under two distinct gaps."""
    table = build_gap_histogram(events, rule).toArrow().sort_by("bin")
    histogram = {name: table[name].to_numpy() for name in table.column_names}
    rows = []
    if table.num_rows and histogram["shortest"].min() < histogram["longest"].max():
        mean = histogram["logs"] / histogram["weight"]
        variance = np.maximum(histogram["squares"] / histogram["weight"] - mean**2, 0)
        mixture = fit_mixture(
            GaussianParams(histogram["weight"], mean, variance), histogram["bin"] < 0
        )
        gap_count = int(histogram["pauses"].sum())
        gap_threshold = find_decision_boundary(mixture)
        rows = [
            (name, gap_count, weight, mean_log, math.sqrt(variance_log), gap_threshold)
            for name, weight, mean_log, variance_log in zip(
                ("within", "between"), *mixture
            )
        ]
    return create_settings_df(events.sparkSession, rows, _RESULT_SCHEMA)
