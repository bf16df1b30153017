"""A monthly summary table, updated incrementally from new batches without rescanning the facts.

It stores sums and counts rather than means, so batches can be merged in any order.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from platemark.functions.dates import format_month, month_start
from platemark.functions.inspections import TOTAL_COLUMNS, rollup_total_aggs, total_aggs
from platemark.functions.rounding import rounded_mean
from platemark.operators.joins import lookup
from platemark.quality.screening import is_acceptable, screened_outline
from platemark.sources.store import Store
from platemark.workspace import materialize

SUMMARY_TABLE = "monthly_summary"
MERGED_BATCHES_TABLE = "merged_batches"


def initialize_summary(store: Store, facts: DataFrame) -> None:
    """Create the initial summary by aggregating the facts by month."""
    monthly_totals = facts.groupBy(month_start("inspection_date").alias("month")).agg(
        *total_aggs()
    )
    txn = store.begin()
    txn.replace(
        SUMMARY_TABLE,
        monthly_totals.withColumn("last_batch", F.lit(None).cast("bigint")),
    )
    txn.link(MERGED_BATCHES_TABLE, [], "batch_id bigint")
    txn.publish()


def merge_batches(store: Store, raw: DataFrame) -> None:
    """Merge the raw batches that pass load validation, skipping any that are already merged."""
    txn = store.begin()
    new_rows = lookup(
        raw,
        txn.table(MERGED_BATCHES_TABLE),
        ["batch_id"],
        spread_by="row_id",
        how="left_anti",
    )
    accepted = materialize(
        screened_outline(new_rows, "critical_flag")
        .groupBy("batch_id", month_start("inspection_date").alias("month"))
        .agg(*total_aggs(), is_acceptable().alias("is_sound"))
        .withColumn(
            "loads", F.bool_and("is_sound").over(Window.partitionBy("batch_id"))
        )
        .filter(F.col("loads") & F.isnotnull("month"))
        .select("month", *TOTAL_COLUMNS, F.col("batch_id").alias("last_batch"))
    )
    by_month = txn.table(SUMMARY_TABLE).unionByName(accepted).groupBy("month")
    txn.replace(
        SUMMARY_TABLE,
        by_month.agg(*rollup_total_aggs(), F.max("last_batch").alias("last_batch")),
    )
    txn.append(
        MERGED_BATCHES_TABLE,
        accepted.select(F.col("last_batch").alias("batch_id")).distinct(),
    )
    txn.publish()


def read_summary(store: Store) -> DataFrame:
    """Return each month's volume, critical violations, mean score and last contributing batch."""
    return (
        store.current()
        .table(SUMMARY_TABLE)
        .select(
            format_month("month").alias("inspection_month"),
            "total_inspections",
            "critical_violations",
            rounded_mean("score_sum", "scores").alias("average_score"),
            "last_batch",
        )
    )
