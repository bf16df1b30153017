"""Trends, subtotals and comparisons for dashboards."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from platemark.functions.dates import month_start
from platemark.functions.inspections import (
    MISSING_NAME,
    TOTAL_COLUMNS,
    UNKNOWN,
    mean_score,
    rollup_total_aggs,
    total_aggs,
)
from platemark.functions.rounding import rounded_mean
from platemark.reports.joins import aggregate_by_restaurant, with_borough
from platemark.sources.tables import Star


def critical_year_over_year(facts: DataFrame) -> DataFrame:
    """Compare each month's critical violation count with the same month of the previous year."""
    previous_year_window = (
        Window.partitionBy("inspection_month")
        .orderBy("inspection_year")
        .rangeBetween(-1, -1)
    )
    scaled_change = (F.col("critical_violations") - F.col("previous_year")) * 100
    return (
        facts.groupBy(month_start("inspection_date").alias("month"))
        .agg(*total_aggs())
        .select(
            F.year("month").cast("bigint").alias("inspection_year"),
            F.month("month").cast("bigint").alias("inspection_month"),
            "critical_violations",
        )
        .withColumn(
            "previous_year", F.max("critical_violations").over(previous_year_window)
        )
        .withColumn("change_pct", F.try_divide(scaled_change, F.col("previous_year")))
    )


def score_cube(star: Star) -> DataFrame:
    """Aggregate by every combination of borough, category and year, including all subtotals.

    ``rolled_up`` is the grouping ID bitmask (4 = borough, 2 = category, 1 = year), which
    distinguishes a subtotal from a null category. Facts are pre-aggregated by restaurant, so the
    cube expands only those totals.
    """
    year = F.year("inspection_date").cast("bigint").alias("inspection_year")
    facts = with_borough(star.facts, star.locations)
    return (
        aggregate_by_restaurant(facts, star.restaurants, "borough", year)
        .cube("borough", "category", "inspection_year")
        .agg(
            F.grouping_id().cast("int").alias("rolled_up"),
            F.countDistinct("restaurant_id").alias("restaurants"),
            *rollup_total_aggs(),
        )
        .select(
            "rolled_up",
            "borough",
            "category",
            "inspection_year",
            "total_inspections",
            "critical_violations",
            "restaurants",
            rounded_mean("score_sum", "scores").alias("average_score"),
        )
    )


def rolling_borough_scores(star: Star, window_days: int = 90) -> DataFrame:
    """Compute each borough's rolling volume, mean score and critical share over ``window_days``.

    The window runs over daily totals, so its size is bounded by the number of days.
    """
    trailing_window = (
        Window.partitionBy("borough")
        .orderBy(F.unix_date("inspection_date"))
        .rangeBetween(1 - window_days, 0)
    )
    return (
        with_borough(star.facts, star.locations)
        .groupBy("borough", "inspection_date")
        .agg(*total_aggs())
        .withColumns(
            {name: F.sum(name).over(trailing_window) for name in TOTAL_COLUMNS}
        )
        .select(
            "borough",
            "inspection_date",
            "total_inspections",
            mean_score().alias("average_score"),
            (F.col("critical_violations") / F.col("total_inspections")).alias(
                "critical_share"
            ),
        )
    )


def chain_scorecard(star: Star, min_outlets: int = 2) -> DataFrame:
    """Return the totals and worst outlet of each chain (inspected restaurants sharing a name)."""
    named_restaurants = star.restaurants.filter(
        ~F.col("name").isin(MISSING_NAME, UNKNOWN)
    )
    sort_key = F.struct((-mean_score()).alias("order"), "restaurant_id")
    worst_outlet = F.min(F.when(F.col("scores") > 0, sort_key))
    return (
        aggregate_by_restaurant(star.facts, named_restaurants)
        .groupBy("name")
        .agg(
            F.count("*").alias("outlets"),
            *rollup_total_aggs(),
            worst_outlet["restaurant_id"].alias("worst_restaurant_id"),
            F.max(mean_score()).alias("worst_score"),
        )
        .filter(F.col("outlets") >= min_outlets)
        .select(
            "name",
            "outlets",
            "total_inspections",
            mean_score().alias("average_score"),
            "worst_restaurant_id",
            "worst_score",
        )
    )
