"""Warehouse jobs that run on a copy of a data directory's star schema, leaving the source intact.

Jobs store their tables under ``home``, which defaults to a new subdirectory of the shared
directory. Pass the ``home`` of an earlier job to continue from its state.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platemark.cleaning.records import (
    DEFAULT_RULES,
    nullify_missing_values,
    select_valid_raw_records,
    select_valid_records,
)
from platemark.operators.joins import lookup
from platemark.operators.merging import union_all
from platemark.operators.numbering import with_row_number
from platemark.reports.joins import denormalize_facts
from platemark.sources.database import Database
from platemark.sources.store import get_output_store
from platemark.sources.tables import STAR_TABLES, read_draft, read_star, read_table
from platemark.warehouse import drafts, reading, removal, summary
from platemark.warehouse.tables import (
    FACTS,
    LOCATIONS,
    RESTAURANTS,
    FACT_WITH_LINEAGE_SCHEMA,
    VERSIONED_RESTAURANT_SCHEMA,
    get_max_key,
    last_key,
    partition_linked_facts,
    update_key_high_water_mark,
    get_star,
    get_or_create_warehouse,
)
from platemark.workspace import materialize


def cascade_delete(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Apply the removal requests and return the primary key of every remaining row."""
    warehouse = get_or_create_warehouse(spark, data_dir, home)
    removal.delete_with_cascade(
        warehouse, read_table(spark, data_dir, "removal_requests")
    )
    return union_all(
        df.select(
            F.lit(name).alias("table_name"), df[0].cast("string").alias("row_key")
        )
        for name, df in zip(STAR_TABLES, get_star(warehouse.current()))
    )


def update_monthly_summary(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Initialize the monthly summary from the stored facts if needed, then merge pending batches."""
    store = get_output_store(spark, "summary", home)
    if not store.current().tables:
        summary.initialize_summary(
            store, read_table(spark, data_dir, "fact_inspection")
        )
    summary.merge_batches(store, read_table(spark, data_dir, "raw_inspections"))
    return summary.read_summary(store)


def publish_valid_draft(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Publish the draft's valid rows and return row counts by table and outcome."""
    warehouse = get_output_store(spark, "warehouse", home)
    return drafts.publish_draft(warehouse, read_draft(spark, data_dir))
