"""Reports and alerts that follow a stream of facts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platemark.functions.dates import format_month, month_start
from platemark.functions.inspections import (
    CRITICAL,
    is_critical,
    rollup_total_aggs,
    total_aggs,
)
from platemark.functions.rounding import rounded_mean, rounded_percent
from platemark.reports.joins import aggregate_by_restaurant, with_borough
from platemark.sources.parts import monthly_layout
from platemark.sources.store import Transaction, to_schema_ddl
from platemark.streaming.sink import ROCKSDB_STATE_CONF, StreamJob, append_if_not_empty
from platemark.warehouse.tables import RESTAURANT_BUCKETS, restaurant_layout
from platemark.workspace import materialize

MONTHLY_TREND = "monthly_trend"
CUISINE_RISK = "cuisine_risk"
RESTAURANT_STATUS = "restaurant_status"
CRITICAL_ALERTS = "critical_alerts"

_ALERT_LAYOUT = monthly_layout("week_start", "restaurant_id")


def monthly_trend(facts: DataFrame) -> StreamJob:
    """Keep ``monthly_trend``: each month's facts, and the number and mean of its critical ones."""
    critical_score = F.when(is_critical(), F.col("score"))
    trend = (
        facts.withColumn("score", critical_score)
        .groupBy(month_start("inspection_date").alias("month"))
        .agg(*total_aggs())
        .select(
            format_month("month").alias("inspection_month"),
            "total_inspections",
            F.col("critical_violations").alias("total_critical_violations"),
            rounded_mean("score_sum", "scores").alias("critical_average_score"),
        )
    )
    return StreamJob(
        trend, lambda change, rows: change.replace(MONTHLY_TREND, rows), "complete"
    )


def cuisine_risk(
    facts: DataFrame, restaurants: DataFrame, locations: DataFrame
) -> StreamJob:
    """Keep ``cuisine_risk``: the share of critical facts for each borough and cuisine.

    The stored totals are the state. That lets each micro-batch be summed per restaurant before it
    meets the restaurant table, which a chain of streaming aggregates would not allow.
    """

    def write(change: Transaction, arrived: DataFrame) -> None:
        added = aggregate_by_restaurant(
            with_borough(arrived, locations), restaurants, "borough"
        )
        added = added.withColumnRenamed("category", "cuisine_type").drop(
            "restaurant_id", "name"
        )
        rate = rounded_percent("critical_violations", "total_inspections")
        risk = (
            added.unionByName(change.table(CUISINE_RISK, to_schema_ddl(added)))
            .groupBy("borough", "cuisine_type")
            .agg(*rollup_total_aggs())
            .withColumn("critical_violation_rate_pct", rate)
        )
        change.replace(CUISINE_RISK, risk)

    # Columns are not pruned across a micro-batch sink, so the long texts are left out here.
    return StreamJob(
        facts.drop("inspection_date", "grade", "violation_description"), write
    )


def restaurant_status(facts: DataFrame, buckets: int = 32) -> StreamJob:
    """Keep ``restaurant_status``: each restaurant's latest visit, and its number of facts.

    A fact is treated as the status of a restaurant with that one fact. Statuses merge in any order,
    so late facts need no special care. The table starts out in ``buckets``, and a micro-batch
    rewrites only those that it hits.
    """
    statuses = facts.select(
        "restaurant_id",
        F.col("inspection_date").alias("last_date"),
        F.col("score").alias("last_score"),
        is_critical().cast("bigint").alias("last_critical"),
        F.lit(1).cast("bigint").alias("total_inspections"),
    )

    def write(change: Transaction, arrived: DataFrame) -> None:
        all_facts = F.sum("total_inspections").alias("total_inspections")
        latest = F.max(F.struct("last_date", "last_score", "last_critical")).alias(
            "latest"
        )
        change.marks.setdefault(RESTAURANT_BUCKETS, buckets)
        layout = restaurant_layout(change)
        hit = layout.parts_of(arrived)
        merged = (
            arrived.unionByName(
                change.table(RESTAURANT_STATUS, to_schema_ddl(arrived), hit)
            )
            .groupBy("restaurant_id", "last_date")
            .agg(
                F.max("last_score").alias("last_score"),
                F.sum("last_critical").alias("last_critical"),
                all_facts,
            )
            .groupBy("restaurant_id")
            .agg(latest, all_facts)
            .select("restaurant_id", "latest.*", "total_inspections")
        )
        outdated = change.folders(RESTAURANT_STATUS, hit)
        append_if_not_empty(
            change, RESTAURANT_STATUS, merged, layout, instead_of=outdated
        )

    return StreamJob(statuses, write)


def critical_alerts(facts: DataFrame, threshold: int = 3) -> StreamJob:
    """Add to ``critical_alerts`` each restaurant and week with that many different critical texts.

    A week's state is a sketch of bounded size, not the texts themselves. It is sized to count
    exactly until well past the threshold. Past alerts are read only for the months that are due.
    """
    log_capacity = max(4, threshold.bit_length() + 1)
    different = F.theta_sketch_agg(F.xxhash64("violation_description"), log_capacity)
    weeks = (
        facts.filter(
            (F.col("critical_flag") == CRITICAL) & F.isnotnull("violation_description")
        )
        .groupBy(
            "restaurant_id", F.trunc("inspection_date", "week").alias("week_start")
        )
        .agg(F.theta_sketch_estimate(different).alias("violations"))
    )

    def write(change: Transaction, updated: DataFrame) -> None:
        due = materialize(
            updated.filter(F.col("violations") >= threshold).drop("violations")
        )
        raised = change.table(
            CRITICAL_ALERTS, to_schema_ddl(due), _ALERT_LAYOUT.parts_of(due)
        )
        fresh = due.join(raised, due.columns, "left_anti")
        append_if_not_empty(change, CRITICAL_ALERTS, fresh, _ALERT_LAYOUT)

    return StreamJob(weeks, write, "update", ROCKSDB_STATE_CONF)
