"""Queries that train and apply the models on the star schema in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from platemark.models import (
    critical_flags,
    cuisines,
    profiles,
    ratings,
    themes,
    visit_scores,
    volumes,
)
from platemark.sources.tables import read_star, read_table

# By default, models are trained on data before this date and evaluated on the rest.
HOLDOUT_START_DATE = date(2024, 1, 1)


def adjusted_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scores adjusted for month effects and shrunk towards the mean for small samples."""
    return ratings.compute_adjusted_scores(
        read_table(spark, data_dir, "fact_inspection")
    )


def predict_critical_flag(
    spark: SparkSession, data_dir: str, holdout_start: date = HOLDOUT_START_DATE
) -> DataFrame:
    """Predict the critical flag of each holdout or unlabelled fact from its text alone."""
    facts = read_table(spark, data_dir, "fact_inspection")
    return critical_flags.predict_flags(facts, holdout_start)


def predict_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each restaurant's cuisine, to impute missing values or validate existing ones."""
    return cuisines.predict_categories(read_table(spark, data_dir, "dim_restaurant"))


def predict_visit_score(
    spark: SparkSession, data_dir: str, holdout_start: date = HOLDOUT_START_DATE
) -> DataFrame:
    """Predict the score of each holdout visit, for prioritizing inspections."""
    return visit_scores.predict_scores(read_star(spark, data_dir), holdout_start)


def cluster_restaurants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster restaurants into five profiles by score, critical violations and A grades."""
    return profiles.build_risk_profiles(read_table(spark, data_dir, "fact_inspection"))


def forecast_monthly_volume(
    spark: SparkSession, data_dir: str, year: int = HOLDOUT_START_DATE.year
) -> DataFrame:
    """Return each borough's forecast and actual monthly volume for a year."""
    return volumes.forecast_year(read_star(spark, data_dir), year)


def group_violation_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a labelled theme to each violation text, so violations can be counted by theme."""
    return themes.cluster_violation_themes(
        read_table(spark, data_dir, "fact_inspection")
    )
