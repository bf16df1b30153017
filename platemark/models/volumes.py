"""Forecast monthly volume top-down: citywide trend and seasonality, times each borough's share.

A single borough's monthly counts are too noisy to estimate seasonality reliably, so the city total
is used. Spark aggregates the counts, and the curve is fitted to one value per calendar month.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platemark.functions.dates import month_start
from platemark.functions.inspections import was_visited
from platemark.reports.joins import with_borough
from platemark.sources.tables import Star
from platemark.workspace import materialize

_HALF_LIFE_MONTHS = 36
_HARMONICS = (1, 2)


def forecast_year(star: Star, year: int) -> DataFrame:
    """Return each borough's ``actual`` monthly fact counts and a ``forecast`` from prior years."""
    month_offset = (F.year("month") - year) * 12 + F.month("month") - 1
    counts = materialize(
        with_borough(star.facts.filter(was_visited()), star.locations)
        .groupBy("borough", month_start("inspection_date").alias("month"))
        .agg(F.count("*").alias("actual"))
        .select("borough", month_offset.alias("step"), "actual")
    )
    training = counts.filter(F.col("step") < 0)
    history = dict(training.groupBy("step").agg(F.sum("actual")).collect())
    last_step = max(history, default=0)
    city_weight = sum(
        count * _recency_weight(step - last_step) for step, count in history.items()
    )

    share = (
        F.sum(F.col("actual") * _recency_weight(F.col("step") - last_step))
        / city_weight
    )
    return (
        training.groupBy("borough")
        .agg(share.alias("share"))
        .select(
            "*",
            F.posexplode(F.lit(_forecast_city_volume(history))).alias("step", "city"),
        )
        .join(counts, ["borough", "step"], "left")
        .select(
            "borough",
            F.format_string(f"{year:04d}-%02d", F.col("step") + 1).alias(
                "inspection_month"
            ),
            F.coalesce("actual", F.lit(0)).alias("actual"),
            (F.col("share") * F.col("city")).alias("forecast"),
        )
    )


def _recency_weight(months_after_latest):
    """Return a month's exponential decay weight. Accepts scalars, arrays and columns."""
    return 2.0 ** (months_after_latest / _HALF_LIFE_MONTHS)


def _forecast_city_volume(history: dict[int, int]) -> list[float]:
    """Forecast the next twelve months using a log-linear trend and Fourier seasonality.

    A month with no facts is treated as an outage and excluded from the fit.
    """
    if not history:
        return []
    steps, counts = np.array(sorted(history.items()), dtype=float).T
    weights = _recency_weight(steps - steps[-1]) * counts
    weights *= len(steps) / weights.sum()

    def build_design_matrix(step: np.ndarray) -> np.ndarray:
        angles = [2 * np.pi * harmonic * step / 12 for harmonic in _HARMONICS]
        years = (np.minimum(step, steps[-1] + 24) - steps[-1]) / 12
        return np.column_stack(
            [np.ones_like(step), years, *np.sin(angles), *np.cos(angles)]
        )

    # A small ridge penalty on all but the intercept keeps the curve flat when history is short.
    design = build_design_matrix(steps)
    penalty = np.diag([0.0] + [0.2] * (design.shape[1] - 1))
    weighted = design.T * weights
    coefficients = np.linalg.solve(
        weighted @ design + penalty, weighted @ np.log(counts)
    )
    return np.exp(build_design_matrix(np.arange(12.0)) @ coefficients).tolist()
