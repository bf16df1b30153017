"""File layouts that enable partition pruning and data skipping for selective reads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platemark.sources.parts import cluster_by_range
from platemark.sources.store import Store

FACTS_BY_YEAR = "facts_by_year"
WIDE_EXPORT = "wide_inspections"


def write_facts_by_year(store: Store, facts: DataFrame) -> DataFrame:
    """Overwrite ``facts_by_year``, partitioned by year and clustered by location and restaurant.

    Year filters use partition pruning, and location filters use min/max statistics. A restaurant
    has few locations, so its facts span few row groups, and a Bloom filter skips the rest.
    """
    facts_with_year = facts.withColumn("inspection_year", F.year("inspection_date"))
    cluster_cols = ["inspection_year", "location_id", "restaurant_id"]
    clustered = cluster_by_range(facts_with_year, cluster_cols, "inspection_id")
    return store.replace(
        FACTS_BY_YEAR,
        clustered,
        partition_by=["inspection_year"],
        bloom_filter=["restaurant_id"],
    )


def summarize_year_partitions(facts_by_year: DataFrame) -> DataFrame:
    """Compute summary statistics for each year partition."""
    year = F.col("inspection_year").cast("bigint").alias("inspection_year")
    return facts_by_year.groupBy(year).agg(
        F.count("*").alias("facts"),
        F.countDistinct("restaurant_id").alias("restaurants"),
        F.countDistinct("location_id").alias("locations"),
        F.min("inspection_date").alias("first_date"),
        F.max("inspection_date").alias("last_date"),
        F.sum("score").alias("score_sum"),
    )


def write_wide_export(store: Store, wide_df: DataFrame) -> DataFrame:
    """Overwrite ``wide_inspections``, clustered by borough and category for data skipping.

    The table is not partitioned by these columns, as that would turn empty strings into nulls.
    """
    return store.replace(
        WIDE_EXPORT, cluster_by_range(wide_df, ["borough", "category"], "inspection_id")
    )
