"""Entry points that run the streaming jobs over all available data in a data directory.

Each job stores its table and checkpoint under ``home``, which defaults to a new subdirectory of the
shared directory. Rerunning with the same ``home`` processes only files added since the last run.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platemark.sources.store import get_output_store
from platemark.sources.tables import read_star, stream_table
from platemark.streaming import loading, monitors
from platemark.streaming.sink import StreamJob
from platemark.warehouse.tables import (
    FACTS,
    FACT_WITH_LINEAGE_SCHEMA,
    get_star,
    get_or_create_warehouse,
)


def _run_until_caught_up(job: StreamJob, table: str, home: str | None) -> DataFrame:
    store = get_output_store(job.stream.sparkSession, table, home)
    job.catch_up(store)
    return store.current().table(table)


def stream_star_load(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Stream the landed files into a copy of the warehouse and return fact counts per restaurant."""
    warehouse = get_or_create_warehouse(spark, data_dir, home)
    loading.build_star_load_job(stream_table(spark, data_dir, "landed_files")).catch_up(
        warehouse
    )
    version = warehouse.current()
    fact_counts = (
        version.table(FACTS, FACT_WITH_LINEAGE_SCHEMA)
        .groupBy("restaurant_id")
        .agg(F.count("*").alias("facts"), F.count("batch_id").alias("new_facts"))
    )
    return (
        get_star(version)
        .restaurants.join(fact_counts, "restaurant_id", "left")
        .fillna(0)
    )


def stream_clean_records(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Stream the raw inspections and return the deduplicated, cleaned records."""
    job = loading.clean_records(stream_table(spark, data_dir, "raw_inspections"))
    return _run_until_caught_up(job, loading.CLEAN_RECORDS, home).drop("fingerprint")


def stream_monthly_trend(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Stream the facts and return inspection volume and critical violations per month."""
    job = monitors.monthly_trend(stream_table(spark, data_dir, "fact_inspection"))
    return _run_until_caught_up(job, monitors.MONTHLY_TREND, home)


def stream_cuisine_risk(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Stream the facts and return the critical violation rate per borough and cuisine."""
    star = read_star(spark, data_dir)
    facts = stream_table(spark, data_dir, "fact_inspection")
    job = monitors.cuisine_risk(facts, star.restaurants, star.locations)
    return _run_until_caught_up(job, monitors.CUISINE_RISK, home).drop(
        "score_sum", "scores"
    )


def stream_restaurant_status(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Stream the facts and return the result of each restaurant's latest visit."""
    job = monitors.restaurant_status(stream_table(spark, data_dir, "fact_inspection"))
    return _run_until_caught_up(job, monitors.RESTAURANT_STATUS, home)


def stream_critical_alerts(
    spark: SparkSession, data_dir: str, home: str | None = None, threshold: int = 3
) -> DataFrame:
    """Return each restaurant and week with at least ``threshold`` distinct critical violations."""
    job = monitors.critical_alerts(
        stream_table(spark, data_dir, "fact_inspection"), threshold
    )
    return _run_until_caught_up(job, monitors.CRITICAL_ALERTS, home)
