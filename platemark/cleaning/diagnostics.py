"""Diagnostics that measure how the cleaning rules affect raw data and bias the results.

When a result depends only on a field's raw value, rows are aggregated by that value first so the
rules are evaluated once per distinct value.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platemark.cleaning.records import (
    DEFAULT_RULES,
    count_clean_values,
    select_valid_raw_records,
    collapse_duplicates,
    with_fingerprint,
)
from platemark.functions.dates import (
    DAY_FIRST_SLASHES,
    detect_date_order,
    format_month,
    parse_date,
)
from platemark.functions.scores import coerce_score, classify_score
from platemark.functions.text import null_if_missing

STANDARDIZED_FIELDS = ("name", "borough", "category", "zipcode")


def _count_raw_values(raw: DataFrame, column: str) -> DataFrame:
    return raw.groupBy(F.col(column).alias("raw_text")).agg(
        F.count("*").alias("raw_rows")
    )


def date_spellings(raw: DataFrame) -> DataFrame:
    """Return each distinct date string with its detected date order, parsed date and row count."""
    raw_text = F.col("raw_text")
    return _count_raw_values(raw, "inspection_date").select(
        raw_text,
        detect_date_order(raw_text).alias("reading"),
        parse_date(raw_text).alias("parsed_date"),
        parse_date(raw_text).cast("string").alias("iso_text"),
        "raw_rows",
    )


def profile_score_values(raw: DataFrame) -> DataFrame:
    """Return each distinct score string with its parse outcome, coerced score and row count."""
    return _count_raw_values(raw, "score").select(
        "raw_text",
        classify_score(null_if_missing("raw_text")).alias("outcome"),
        coerce_score(F.col("raw_text")).alias("score"),
        "raw_rows",
    )


def profile_standardized_values(raw: DataFrame) -> DataFrame:
    """Count rows and raw variants for each standardized name, borough, category and zip code."""
    return count_clean_values(raw, STANDARDIZED_FIELDS)


def find_duplicate_records(raw: DataFrame) -> DataFrame:
    """Return records that are duplicated within or across batches."""
    return (
        collapse_duplicates(with_fingerprint(raw), "fingerprint", "restaurant_id")
        .groupBy("fingerprint", "restaurant_id")
        .agg(
            F.min_by("row_id", "batch_id").alias("first_row_id"),
            F.min("batch_id").alias("first_batch_id"),
            F.sum("copies").alias("copies"),
            F.count("*").alias("batches"),
        )
        .filter(F.col("copies") > 1)
        .select("first_row_id", "first_batch_id", "restaurant_id", "copies", "batches")
    )


def ambiguous_date_impact(raw: DataFrame) -> DataFrame:
    """Compare monthly row counts under default and day-first parsing of slash-separated dates."""
    raw_text = F.col("raw_text")
    months_df = _count_raw_values(raw, "inspection_date").select(
        "raw_rows",
        format_month(parse_date(raw_text)).alias("loaded"),
        format_month(parse_date(raw_text, DAY_FIRST_SLASHES)).alias("intended"),
    )

    def count_rows(side: str, only_moved: bool = False) -> Column:
        condition = (F.col("side") == side) & (F.col("moved") | F.lit(not only_moved))
        return F.sum(F.when(condition, F.col("raw_rows")).otherwise(0))

    # Filter null dates last: an earlier filter would be pushed down and evaluated on every raw row.
    return (
        months_df.withColumn("moved", F.col("loaded") != F.col("intended"))
        .unpivot(
            ["raw_rows", "moved"], ["loaded", "intended"], "side", "inspection_month"
        )
        .groupBy("inspection_month")
        .agg(
            count_rows("loaded").alias("loaded_rows"),
            count_rows("intended").alias("intended_rows"),
            count_rows("loaded", only_moved=True).alias("moved_in"),
            count_rows("intended", only_moved=True).alias("moved_out"),
        )
        .filter(F.isnotnull("inspection_month"))
    )


def zero_fill_bias(raw: DataFrame) -> DataFrame:
    """Return each category's mean score with and without zero-filled scores."""
    record_count = F.sum("count")
    filled_count = F.sum(
        F.when(classify_score(F.col("score")) == "ok", 0).otherwise(F.col("count"))
    )
    total_score = F.sum(DEFAULT_RULES.value("score") * F.col("count"))
    return (
        select_valid_raw_records(raw, "category", "score")
        .groupBy("category", "score")
        .count()
        .groupBy(DEFAULT_RULES.value("category").alias("category"))
        .agg(
            record_count.alias("records"),
            filled_count.alias("filled"),
            (total_score / record_count).alias("mean_with_fill"),
            F.try_divide(total_score, record_count - filled_count).alias(
                "mean_without_fill"
            ),
        )
    )
