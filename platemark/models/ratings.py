"""Adjusted ratings: a ridge regression of score on one effect per restaurant and one per month.

Given the month effects, each restaurant effect has a closed form. Substituting it leaves a linear
system with one unknown per month, which is solved by conjugate gradients. Each iteration scans a
compact per-restaurant table once; only per-month vectors are collected to the driver.
"""

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platemark.functions.dates import format_month, month_start
from platemark.functions.inspections import was_visited
from platemark.workspace import materialize


def compute_adjusted_scores(
    facts: DataFrame, penalty: float = 5.0, tolerance: float = 1e-8
) -> DataFrame:
    """Return the global mean score plus the fitted effect, for each restaurant and each month.

    ``penalty`` is the L2 regularization strength. It acts like that many facts at the global mean,
    shrinking restaurants with few observations towards it. Results are within about ``tolerance``
    points of the exact solution.
    """
    restaurant_months = materialize(
        facts.filter(was_visited() & F.isnotnull("score"))
        .groupBy("restaurant_id", month_start("inspection_date").alias("month"))
        .agg(F.count("*").alias("facts"), F.sum("score").alias("points"))
        .withColumn("month", format_month("month"))
    )
    sums = [F.sum(name).alias(name) for name in ("facts", "points")]
    months = restaurant_months.groupBy("month").agg(*sums)
    month_rows = sorted(months.collect())
    month_counts = np.array([row.facts for row in month_rows], dtype=float)
    mean = sum(row.points for row in month_rows) / max(month_counts.sum(), 1)
    month_labels = F.lit([row.month for row in month_rows]).cast("array<string>")
    month_index = (
        (F.array_position(month_labels, F.col("month")) - 1).cast("int").alias("slot")
    )

    residual_sum = F.col("points") - F.col("facts") * mean
    restaurants = materialize(
        restaurant_months.groupBy("restaurant_id")
        .agg(
            *sums,
            F.collect_list(F.struct(month_index, F.col("facts").alias("weight"))).alias(
                "cells"
            )
        )
        .withColumn("surplus", residual_sum)
    )

    def sum_restaurant_effects(restaurant_total: Column) -> np.ndarray:
        """Convert per-restaurant totals to regularized effects, summed over each month's facts."""
        effect = (restaurant_total / (F.col("facts") + penalty)).alias("effect")
        exploded = restaurants.select(effect, "cells").select(
            "effect", F.inline("cells")
        )
        totals = exploded.groupBy("slot").agg(F.sum(F.col("effect") * F.col("weight")))
        return np.array([total for _, total in sorted(totals.collect())])

    def matvec(effects: np.ndarray) -> np.ndarray:
        return (month_counts + penalty) * effects - sum_restaurant_effects(
            _sum_month_effects(effects)
        )

    month_residuals = np.array([row.points for row in month_rows]) - month_counts * mean
    rhs = month_residuals - sum_restaurant_effects(F.col("surplus"))
    effects = _conjugate_gradients(matvec, rhs, month_counts + penalty, tolerance)

    def select_scores(
        df: DataFrame, kind: str, member_col: str, effect: Column
    ) -> DataFrame:
        score = (effect + mean).alias("adjusted_score")
        return df.select(
            F.lit(kind).alias("kind"), F.col(member_col).alias("member"), "facts", score
        )

    restaurant_effect = (F.col("surplus") - _sum_month_effects(effects)) / (
        F.col("facts") + penalty
    )
    by_restaurant = select_scores(
        restaurants, "restaurant", "restaurant_id", restaurant_effect
    )
    return by_restaurant.union(
        select_scores(
            months, "month", "month", F.get(_vector_literal(effects), month_index)
        )
    )


def _vector_literal(values: np.ndarray) -> Column:
    return F.lit(np.asarray(values, dtype=float))


def _sum_month_effects(effects: np.ndarray) -> Column:
    """Sum the month effects over a restaurant's facts."""
    vector = _vector_literal(effects)
    return F.aggregate(
        "cells", F.lit(0.0), lambda acc, cell: acc + vector[cell.slot] * cell.weight
    )


def _conjugate_gradients(
    matvec: Callable[[np.ndarray], np.ndarray],
    rhs: np.ndarray,
    preconditioner: np.ndarray,
    tolerance: float,
) -> np.ndarray:
    """Solve a positive definite system using a diagonal ``preconditioner``."""
    solution = np.zeros_like(rhs)
    residual = rhs
    direction = scaled_residual = residual / preconditioner
    while np.abs(scaled_residual).max(initial=0) > tolerance:
        product = matvec(direction)
        rho = residual @ scaled_residual
        step_size = rho / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        scaled_residual = residual / preconditioner
        direction = scaled_residual + (residual @ scaled_residual) / rho * direction
    return solution
