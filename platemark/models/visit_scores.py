"""Predict a visit's score from the restaurant's history, cuisine, location and seasonality."""

import math
from datetime import date

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from platemark.functions.inspections import VISIT_KEY, date_literal, was_visited
from platemark.operators.joins import lookup
from platemark.reports.visits import visit_window
from platemark.sources.tables import Star
from platemark.workspace import materialize

# Pseudo-counts that smooth restaurant means and cuisine or location means towards the global mean.
_HISTORY_PRIOR = 3
_GROUP_PRIOR = 50
_MIN_EXAMPLES = 30


def predict_scores(star: Star, holdout_start: date) -> DataFrame:
    """Return the actual and predicted score of each visit on or after ``holdout_start``.

    A linear model is trained on the visits before that date. A visit's features use only earlier
    visits, so its own score never leaks into its prediction.
    """
    visits = materialize(_visits_with_history(star))
    is_training = F.col("inspection_date") < date_literal(holdout_start)
    training = visits.filter(is_training)
    count, mean, stddev = training.agg(
        F.count("*"), F.avg("score"), F.stddev("score")
    ).first()

    if count < _MIN_EXAMPLES or not stddev:
        predictions = visits.withColumn("prediction", F.lit(mean or 0.0))
    else:
        for group_col in ("category", "location_id"):
            effect = F.sum(F.col("score") - mean) / (F.count("*") + _GROUP_PRIOR)
            effects = materialize(
                training.groupBy(group_col).agg(effect.alias(f"{group_col}_level"))
            )
            visits = lookup(
                visits, effects, [group_col], spread_by="restaurant_id", how="left"
            )
        features = _build_features(mean)
        assembler = VectorAssembler(inputCols=list(features), outputCol="features")
        visits = assembler.transform(
            visits.withColumns(features).fillna(0.0, list(features))
        )
        estimator = LinearRegression(labelCol="score", regParam=0.1, solver="normal")
        predictions = estimator.fit(visits.filter(is_training)).transform(visits)

    score = F.greatest("prediction", F.lit(0.0)).alias("predicted_score")
    return predictions.filter(~is_training).select(
        *VISIT_KEY, "score", "earlier_visits", score
    )


def _visits_with_history(star: Star) -> DataFrame:
    history_window = visit_window().rowsBetween(Window.unboundedPreceding, -1)
    return (
        star.facts.filter(was_visited() & F.isnotnull("score"))
        .groupBy(*VISIT_KEY)
        .agg(F.max("score").alias("score"), F.min("location_id").alias("location_id"))
        .withColumns(
            {
                "earlier_visits": F.count("*").over(history_window),
                "earlier_mean": F.avg("score").over(history_window),
                "last_score": F.lag("score").over(visit_window()),
            }
        )
        .join(
            star.restaurants.select("restaurant_id", "category"),
            "restaurant_id",
            "left",
        )
    )


def _build_features(mean: float) -> dict[str, Column]:
    """Build the features, shifting weight from cuisine and location to history as it grows."""
    history_weight = F.col("earlier_visits") / (
        F.col("earlier_visits") + _HISTORY_PRIOR
    )
    season_angle = F.dayofyear("inspection_date") * (2 * math.pi / 365.25)
    return {
        "history": history_weight * (F.col("earlier_mean") - mean),
        "last_visit": F.col("last_score") - mean,
        "cuisine": (1 - history_weight) * F.col("category_level"),
        "place": (1 - history_weight) * F.col("location_id_level"),
        "season_sine": F.sin(season_angle),
        "season_cosine": F.cos(season_angle),
    }
