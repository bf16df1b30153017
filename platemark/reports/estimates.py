"""Approximate aggregates from fixed-size, mergeable sketches, and samples for manual review."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platemark.functions.dates import format_month, month_start
from platemark.functions.text import null_if_missing
from platemark.operators.sampling import stratified_sample
from platemark.reports.joins import with_borough, with_category
from platemark.sources.tables import Star

# Per-task sketches are merged into this many intermediate groups before the final merge.
_MERGE_GROUPS = 256


def restaurant_sketches(star: Star, precision: int = 14) -> DataFrame:
    """Compute the fact count and a HyperLogLog sketch of restaurant IDs per borough and month.

    At the default precision a sketch takes at most 16 KB, and its standard error is 0.8%.
    """
    # Hash the IDs first because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("restaurant_id"), precision)
    return (
        with_borough(star.facts, star.locations)
        .groupBy("borough", month_start("inspection_date").alias("month"))
        .agg(F.count("*").alias("total_inspections"), sketch.alias("sketch"))
    )


def estimate_restaurants_per_period(sketches: DataFrame) -> DataFrame:
    """Estimate distinct restaurants per borough by month, year and ``all`` from monthly sketches."""
    periods = F.array(
        format_month("month"), F.date_format("month", "yyyy"), F.lit("all")
    )
    return (
        sketches.withColumn("period", F.explode(periods))
        .groupBy("borough", "period")
        .agg(
            F.sum("total_inspections").alias("total_inspections"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("restaurants"),
        )
    )


def estimate_score_quantiles(star: Star, rank_error: float = 0.001) -> DataFrame:
    """Estimate each category's median, 90th and 99th percentile scores within ``rank_error``."""
    percentiles = (50, 90, 99)
    quantiles = F.percentile_approx(
        "score", [p / 100 for p in percentiles], math.ceil(1 / rank_error)
    )
    return (
        with_category(star.facts.filter(F.isnotnull("score")), star.restaurants)
        .groupBy("category")
        .agg(
            F.count("*").alias("scores"),
            *(
                quantiles[i].alias(f"p{percentile}")
                for i, percentile in enumerate(percentiles)
            ),
        )
    )


def estimate_frequent_violations(
    raw_df: DataFrame, min_share: float = 0.01
) -> DataFrame:
    """Estimate which violations account for at least ``min_share`` of non-missing descriptions.

    Runs in a single pass and shuffles only frequent-item sketches, not the long tail of rare
    descriptions. The count error is less than ``0.1 * min_share`` of the rows, so no description
    at the threshold is missed and none below ``0.8 * min_share`` is reported.
    """
    max_tracked = math.ceil(30 / min_share)
    top_k = math.ceil(2 / min_share)
    descriptions = raw_df.select(
        null_if_missing("violation_description").alias("text")
    ).dropna()
    sketches = (
        descriptions.withColumn("part", F.spark_partition_id() % _MERGE_GROUPS)
        .groupBy("part")
        .agg(
            F.count("*").alias("rows"),
            F.expr(f"approx_top_k_accumulate(text, {max_tracked})").alias("sketch"),
        )
    )
    # Group by a constant so that empty input yields no rows; a global aggregate would fail.
    merged = sketches.groupBy(F.lit(True)).agg(
        F.sum("rows").alias("rows"),
        F.expr(f"approx_top_k_combine(sketch, {max_tracked})").alias("sketch"),
    )
    return (
        merged.select(
            "rows", F.inline(F.expr(f"approx_top_k_estimate(sketch, {top_k})"))
        )
        .filter(F.col("count") >= F.col("rows") * (0.9 * min_share))
        .select(
            F.col("item").alias("violation_description"),
            F.col("count").alias("citations"),
        )
    )


def audit_sample(star: Star, sampling_interval: int = 100, seed: int = 0) -> DataFrame:
    """Sample one in ``sampling_interval`` facts, with at least one per borough and category."""
    enriched_facts = with_category(
        with_borough(star.facts, star.locations), star.restaurants
    )
    facts = enriched_facts.select("borough", "category", "inspection_id")
    sample = stratified_sample(
        facts, ["borough", "category"], "inspection_id", sampling_interval, seed
    )
    return sample.select(
        "borough", "category", "draw_no", "inspection_id", "stratum_rows"
    )
