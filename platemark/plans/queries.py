"""Entry points that run the end-to-end jobs on the tables in a data directory.

The ``lake``, ``staging``, ``warehouse`` and ``reports`` outputs are written under ``output_dir``,
which defaults to a new subdirectory of the shared directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platemark.cleaning.records import nullify_missing_values
from platemark.plans import etl, ingestion, reporting
from platemark.plans.rebuild import rebuild
from platemark.reports.joins import denormalize_facts
from platemark.sources.store import Store
from platemark.sources.tables import read_table, table_path
from platemark.warehouse.tables import (
    FACTS,
    FACT_WITH_LINEAGE_SCHEMA,
    get_star,
    get_or_create_warehouse,
)
from platemark.workspace import materialize, output_folder


def ingest_batches(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Land each logged run as a CSV batch with injected faults; return records and copy counts."""
    output_dir = output_dir or output_folder(spark, "ingestion")
    return ingestion.ingest(
        read_table(spark, data_dir, "api_pages"), f"{output_dir}/lake"
    ).records


def api_to_star_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the logged runs into an empty warehouse via CSV; return a summary per restaurant."""
    output_dir = output_dir or output_folder(spark, "run")
    settings = etl.Settings(
        source=table_path(data_dir, "api_pages"),
        lake=f"{output_dir}/lake",
        staging=f"{output_dir}/staging",
        warehouse=f"{output_dir}/warehouse",
    )
    etl.run(spark, settings)
    snapshot = Store(spark, settings.warehouse).current()
    restaurant_stats = (
        snapshot.table(FACTS, FACT_WITH_LINEAGE_SCHEMA)
        .groupBy("restaurant_id")
        .agg(
            F.countDistinct("batch_id").alias("runs"),
            F.countDistinct("violation_description").alias("violations"),
            F.count("*").alias("facts"),
        )
    )
    return get_star(snapshot).restaurants.join(restaurant_stats, "restaurant_id")
