"""Publishing the six reports as tables."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platemark.operators.merging import union_all
from platemark.reports.published import REPORTS
from platemark.sources.store import Store, Version
from platemark.warehouse.tables import get_star
from platemark.workspace import run_concurrently


def publish_reports(warehouse: Store, reports: Store) -> Version:
    """Compute all reports from one warehouse snapshot and publish them in a single commit."""
    snapshot = warehouse.current()
    star = get_star(snapshot)
    transaction = reports.begin()
    writes = (
        partial(transaction.replace, name, report(star))
        for name, report in REPORTS.items()
    )
    run_concurrently(reports.spark, *writes)
    transaction.marks["warehouse_version"] = snapshot.number
    transaction.publish()
    return reports.version(transaction.number)


def digest(reports: Version) -> DataFrame:
    """Union the reports into one schema: up to three labels, an ``amount`` and a ``measure``."""

    def normalize_report(
        name: str, labels: list[Column | str], amount_col: str, measure: Column
    ) -> DataFrame:
        return reports.table(name).select(
            F.lit(name).alias("report"),
            *(F.get(F.array(*labels), i).alias(f"label_{i + 1}") for i in range(3)),
            F.col(amount_col).alias("amount"),
            measure.cast("double").alias("measure"),
        )

    restaurant_cols = ["borough", "restaurant_name", "category"]
    month = F.format_string("%04d-%02d", "inspection_year", "inspection_month")
    column_mappings = {
        "cleanest_per_borough": (
            restaurant_cols,
            "total_inspections",
            F.col("avg_score"),
        ),
        "riskiest_cuisines": (
            ["cuisine_type"],
            "critical_violations",
            F.col("critical_violation_rate_pct"),
        ),
        "critical_trend": (
            [month],
            "total_critical_violations",
            F.col("monthly_average_score"),
        ),
        "worst_cuisines": (
            ["cuisine_type"],
            "total_inspections",
            F.col("average_inspection_score"),
        ),
        "monthly_volume": (["inspection_month"], "total_inspections", F.lit(None)),
        "borough_scores": (
            ["borough"],
            "unique_restaurants_inspected",
            F.col("average_score"),
        ),
    }
    return union_all(
        normalize_report(name, *mapping) for name, mapping in column_mappings.items()
    )
