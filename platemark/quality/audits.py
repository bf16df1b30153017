"""Audits of incoming batches and source-to-warehouse reconciliation."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from platemark.cleaning.records import (
    nullify_missing_values,
    count_clean_values,
    cleaning_count_aggs,
)
from platemark.functions.dates import (
    DAY_FIRST_DASHES,
    DAY_FIRST_SLASHES,
    month_start,
    parse_date,
    parse_service_date,
)
from platemark.functions.inspections import NOT_VISITED_DATE, VISIT_KEY, date_literal
from platemark.functions.text import most_frequent
from platemark.operators.joins import lookup
from platemark.quality.screening import is_acceptable, screened_outline
from platemark.schemas import FACT_SCHEMA, FIELDS, column_names
from platemark.workspace import materialize

CATEGORICAL_FIELDS = ("borough", "category", "grade", "critical_flag")


def batch_accounts(raw: DataFrame) -> DataFrame:
    """Return each raw batch's row, restaurant and location counts, and whether it would load."""
    screened_df = screened_outline(raw, "borough", "zipcode")
    # Pre-aggregate by restaurant and location so the two distinct counts run on fewer rows.
    partial_counts = screened_df.groupBy(
        "batch_id", "restaurant_id", "borough", "zipcode"
    ).agg(*cleaning_count_aggs(), is_acceptable().alias("accepted"))
    has_clean_rows = F.col("rows_kept") > 0
    count_cols = ("rows_read", "duplicates_removed", "dates_dropped", "rows_kept")
    batch_stats = partial_counts.groupBy("batch_id").agg(
        *(F.sum(name).alias(name) for name in count_cols),
        F.countDistinct(F.when(has_clean_rows, F.col("restaurant_id"))).alias(
            "restaurants"
        ),
        F.countDistinct(F.when(has_clean_rows, F.struct("borough", "zipcode"))).alias(
            "locations"
        ),
        F.bool_and("accepted").alias("accepted"),
    )
    facts_loaded = F.when(F.col("accepted"), F.col("rows_kept")).otherwise(0)
    return batch_stats.withColumn("facts_loaded", facts_loaded)


def profile_fields(raw: DataFrame) -> DataFrame:
    """Profile each field per batch: missing and distinct counts, maximum length and mode."""
    has_value = F.isnotnull("text")
    return (
        nullify_missing_values(raw)
        .unpivot("batch_id", list(FIELDS), "field", "text")
        .groupBy("batch_id", "field", "text")
        .count()
        .groupBy("batch_id", "field")
        .agg(
            F.sum("count").alias("total_rows"),
            F.sum(F.when(has_value, 0).otherwise(F.col("count"))).alias("missing_rows"),
            F.count("text").alias("distinct_values"),
            F.max(F.length("text")).alias("max_length"),
            most_frequent("text", "count").alias("top_value"),
            F.max(F.when(has_value, F.col("count"))).alias("top_rows"),
        )
    )


def batch_drift(raw: DataFrame) -> DataFrame:
    """Measure, per field, how far each batch's cleaned values drift from the overall distribution.

    ``drift`` is the total variation distance: the fraction of the batch's rows that would have to
    change to match the distribution across all batches. ``swollen_value`` is the most
    overrepresented value; an empty string represents a missing flag.
    """
    value_key = ["field", "clean_value"]
    counts = count_clean_values(raw, CATEGORICAL_FIELDS, "batch_id").fillna(
        {"clean_value": ""}
    )
    counts = materialize(
        counts.withColumn("raw_rows", F.col("raw_rows").cast("decimal(18,0)"))
    )
    baseline_counts = counts.groupBy(*value_key).agg(F.sum("raw_rows").alias("usual"))
    first_field_counts = counts.filter(F.col("field") == CATEGORICAL_FIELDS[0])
    batch_sizes = first_field_counts.groupBy("batch_id").agg(
        F.sum("raw_rows").alias("batch_rows")
    )
    joined_df = lookup(counts, baseline_counts, value_key, spread_by="batch_id")
    joined_df = lookup(joined_df, batch_sizes, ["batch_id"], spread_by="clean_value")

    # Compare proportions over a common denominator so that equal ones cancel exactly.
    excess = F.col("raw_rows") * F.col("all_rows") - F.col("usual") * F.col(
        "batch_rows"
    )
    denominator = (F.col("batch_rows") * F.col("all_rows")).cast("double")
    most_overrepresented = F.when(
        F.max("surplus") > 0, most_frequent("clean_value", "surplus")
    )
    return (
        joined_df.withColumn(
            "all_rows", first_field_counts.agg(F.sum("raw_rows")).scalar()
        )
        .withColumn("surplus", F.greatest(excess, F.lit(0)))
        .groupBy("batch_id", "field", "batch_rows", "all_rows")
        .agg(
            (F.sum("surplus") / denominator).alias("drift"),
            most_overrepresented.alias("swollen_value"),
        )
        .drop("batch_rows", "all_rows")
    )


def reconcile(source_df: DataFrame, facts: DataFrame) -> DataFrame:
    """Return the visits whose source record count differs from their fact count."""
    source_keys = source_df.select(
        "camis", parse_service_date(F.col("inspection_date")), F.lit(True)
    )
    warehouse_keys = facts.select(*VISIT_KEY, F.lit(False).alias("from_source"))
    status = (
        F.when(F.col("facts") == 0, "not_loaded")
        .when(F.col("source_records") == 0, "not_in_source")
        .when(F.col("facts") < F.col("source_records"), "fewer_loaded")
        .otherwise("more_loaded")
    )
    return (
        warehouse_keys.union(source_keys)
        .dropna()
        .groupBy(*VISIT_KEY)
        .agg(
            F.count_if("from_source").alias("source_records"),
            F.count_if(~F.col("from_source")).alias("facts"),
        )
        .filter(F.col("source_records") != F.col("facts"))
        .withColumn("status", status)
    )


def doubled_facts(facts: DataFrame) -> DataFrame:
    """Find duplicate facts that differ only by id, with each group's minimum and maximum id."""
    content_cols = [
        name for name in column_names(FACT_SCHEMA) if name != "inspection_id"
    ]
    return (
        facts.groupBy(*content_cols)
        .agg(
            F.min("inspection_id").alias("first_id"),
            F.max("inspection_id").alias("last_id"),
            F.count("*").alias("copies"),
        )
        .filter(F.col("copies") > 1)
        .select("first_id", "last_id", *VISIT_KEY, "copies")
    )


def arrival_delays(raw: DataFrame) -> DataFrame:
    """Count each batch's rows by calendar months from visit to landing, with a cumulative share.

    The feed writes slash dates day first and dash dates month first. Dates are parsed that way,
    falling back to the opposite order if the result is after the landing date. Rows dated after
    landing in both formats have a null ``months_late`` and are excluded from ``share_so_far``.
    """
    date_str = F.col("inspection_date")
    landed_on = F.col("landed_on")
    primary_date, fallback_date = (
        F.nullif(parse_date(date_str, formats), date_literal(NOT_VISITED_DATE))
        for formats in (DAY_FIRST_SLASHES, DAY_FIRST_DASHES)
    )
    visit_date = F.coalesce(
        *(F.when(F.col(name) <= landed_on, F.col(name)) for name in ("usual", "other"))
    )
    months_late = F.months_between(
        month_start(landed_on), month_start(visit_date)
    ).cast("int")
    # Exclude undated rows inside the sum. A filter would be pushed down and run on every raw row.
    dated_row_count = F.sum(F.when(F.isnotnull("usual"), F.col("count")))
    has_valid_delay = F.isnotnull("months_late")
    batch_window = Window.partitionBy("batch_id", has_valid_delay)
    cumulative_share = F.sum("raw_rows").over(
        batch_window.orderBy("months_late")
    ) / F.sum("raw_rows").over(batch_window)
    return (
        raw.groupBy(
            "batch_id", F.to_date("landed_at").alias("landed_on"), "inspection_date"
        )
        .count()
        .withColumns({"usual": primary_date, "other": fallback_date})
        .groupBy("batch_id", months_late.alias("months_late"))
        .agg(dated_row_count.alias("raw_rows"))
        .filter(F.isnotnull("raw_rows"))
        .withColumn("share_so_far", F.when(has_valid_delay, cumulative_share))
    )
