"""The six published reports.

A fact is one record of a visit, usually one violation, and ``total_inspections`` counts facts.
Scores are penalty points, so lower is better.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from platemark.functions.dates import format_month, month_start
from platemark.functions.inspections import (
    CRITICAL,
    mean_score,
    rollup_total_aggs,
    total_aggs,
)
from platemark.functions.rounding import rounded_mean, rounded_percent
from platemark.reports.joins import aggregate_by_restaurant, with_borough
from platemark.sources.tables import Star


def cleanest_per_borough(star: Star, min_facts: int = 3, top: int = 3) -> DataFrame:
    """Rank each borough's restaurants by lowest mean score and keep the ``top`` ranks.

    Restaurants with the same name and category in a borough are grouped together. Ranking uses
    the unrounded mean, and ties share a rank.
    """
    rank_window = Window.partitionBy("borough").orderBy(mean_score().asc_nulls_last())
    return (
        aggregate_by_restaurant(
            with_borough(star.facts, star.locations), star.restaurants, "borough"
        )
        .groupBy("borough", "name", "category")
        .agg(*rollup_total_aggs())
        .filter(F.col("total_inspections") >= min_facts)
        .withColumn("safety_rank", F.rank().over(rank_window))
        .filter(F.col("safety_rank") <= top)
        .select(
            "borough",
            F.col("name").alias("restaurant_name"),
            "category",
            rounded_mean("score_sum", "scores").alias("avg_score"),
            "total_inspections",
            F.col("safety_rank").cast("bigint"),
        )
    )


def _cuisine_totals(star: Star, more_than: int) -> DataFrame:
    return (
        aggregate_by_restaurant(star.facts, star.restaurants)
        .groupBy(F.col("category").alias("cuisine_type"))
        .agg(*rollup_total_aggs())
        .filter(F.col("total_inspections") > more_than)
    )


def riskiest_cuisines(star: Star, more_than: int = 100, top: int = 10) -> DataFrame:
    """Return the top cuisines by critical violation rate, among those with enough facts."""
    critical_rate = rounded_percent("critical_violations", "total_inspections")
    return (
        _cuisine_totals(star, more_than)
        .select("cuisine_type", "total_inspections", "critical_violations")
        .withColumn("critical_violation_rate_pct", critical_rate)
        .orderBy(
            F.desc("critical_violation_rate_pct"), F.asc_nulls_last("cuisine_type")
        )
        .limit(top)
    )


def critical_trend(star: Star) -> DataFrame:
    """Return the monthly count and mean score of critical violations, newest first."""
    return (
        star.facts.filter(F.col("critical_flag") == CRITICAL)
        .groupBy(month_start("inspection_date").alias("month"))
        .agg(*total_aggs())
        .select(
            F.year("month").cast("bigint").alias("inspection_year"),
            F.month("month").cast("bigint").alias("inspection_month"),
            F.col("total_inspections").alias("total_critical_violations"),
            rounded_mean("score_sum", "scores").alias("monthly_average_score"),
        )
        .orderBy(F.desc("inspection_year"), F.desc("inspection_month"))
    )


def worst_cuisines(star: Star, more_than: int = 50, top: int = 10) -> DataFrame:
    """Return the cuisines with the highest mean score, among those with enough facts."""
    avg_score = rounded_mean("score_sum", "scores").alias("average_inspection_score")
    return (
        _cuisine_totals(star, more_than)
        .select("cuisine_type", avg_score, "total_inspections")
        .orderBy(
            F.desc_nulls_first("average_inspection_score"),
            F.asc_nulls_last("cuisine_type"),
        )
        .limit(top)
    )


def monthly_volume(star: Star) -> DataFrame:
    """Count facts per month, newest first. Months with no facts are omitted."""
    return (
        star.facts.groupBy(month_start("inspection_date").alias("month"))
        .agg(F.count("*").alias("total_inspections"))
        .select(format_month("month").alias("inspection_month"), "total_inspections")
        .orderBy(F.desc("inspection_month"))
    )


def borough_scores(star: Star) -> DataFrame:
    """Return each borough's mean score and exact count of inspected restaurants, worst first."""
    return (
        with_borough(star.facts, star.locations)
        .groupBy("borough")
        .agg(
            *total_aggs(),
            F.countDistinct("restaurant_id").alias("unique_restaurants_inspected")
        )
        .select(
            "borough",
            rounded_mean("score_sum", "scores").alias("average_score"),
            "unique_restaurants_inspected",
        )
        .orderBy(F.desc_nulls_first("average_score"), "borough")
    )


REPORTS = {
    "cleanest_per_borough": cleanest_per_borough,
    "riskiest_cuisines": riskiest_cuisines,
    "critical_trend": critical_trend,
    "worst_cuisines": worst_cuisines,
    "monthly_volume": monthly_volume,
    "borough_scores": borough_scores,
}
