"""Entry points that run the sources and sinks on the tables in a data folder.

File sinks write to ``output_dir``, which defaults to a new subfolder of the shared folder. Each
sink reads its output back and returns the result.
"""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platemark.operators.joins import lookup
from platemark.reports.joins import denormalize_facts
from platemark.sources import catalog, landing, layout, pages
from platemark.sources.csv_text import ParsedFiles
from platemark.sources.database import Database
from platemark.sources.store import get_output_store
from platemark.sources.tables import read_star, read_table
from platemark.workspace import materialize, output_folder, report_findings


def scan_api_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all records that each logged run received before its first empty or failed page."""
    return pages.scan_pages(read_table(spark, data_dir, "api_pages"))


def first_api_records(
    spark: SparkSession, data_dir: str, target: int = 100
) -> DataFrame:
    """Return the first ``target`` records of each logged run."""
    return pages.scan_pages(read_table(spark, data_dir, "api_pages"), target)


def service_run_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each logged run's outcome to distinguish partial batches from complete ones."""
    return pages.summarize_runs(read_table(spark, data_dir, "api_pages"))


def map_api_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map API records to the landing schema, filling missing values with defaults."""
    return pages.to_landed_fields(read_table(spark, data_dir, "api_records"))


def read_landed_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records of all readable landed files and report the unreadable files."""
    parsed = ParsedFiles.stored(read_table(spark, data_dir, "landed_files"))
    unreadable = parsed.files().filter(~F.col("readable")).select("batch_id", "file_id")
    report_findings(unreadable, "unreadable_files")
    return parsed.records()


def land_raw_batches(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive pending batches as CSV, with one timestamped folder per batch."""
    records = landing.with_batch_timestamp(
        read_table(spark, data_dir, "raw_inspections")
    )
    locations = landing.land_batches(
        records, output_dir or output_folder(spark, "lake")
    )
    return landing.read_archive(spark, list(locations.values()))


def database_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite ``dim_location`` and load a new fact table over JDBC, then read and join them."""
    star = read_star(spark, data_dir)
    database = Database.from_settings(spark)
    fact_table = f"fact_inspection_{uuid4().hex[:12]}"
    database.replace("dim_location", star.locations)
    database.create(fact_table, star.facts)

    key_cols = ["inspection_id", "restaurant_id"]
    location_cols = ["borough", "zipcode"]
    value_cols = ["inspection_date", "score", "violation_description"]
    facts = database.read(
        fact_table, [*key_cols, "location_id", *value_cols], "inspection_id"
    )
    locations = materialize(
        database.read("dim_location", ["location_id", *location_cols], "location_id")
    )
    joined = lookup(
        facts, locations, ["location_id"], spread_by="inspection_id", how="left"
    )
    return joined.select(*key_cols, *location_cols, *value_cols)


def write_fact_layout(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Partition and cluster the facts for selective reads, then summarize each year partition."""
    store = get_output_store(spark, "layout", output_dir)
    facts_by_year = layout.write_facts_by_year(
        store, read_table(spark, data_dir, "fact_inspection")
    )
    return layout.summarize_year_partitions(facts_by_year)


def export_wide_inspections(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export denormalized facts so that downstream tools do not need to join the dimensions."""
    store = get_output_store(spark, "export", output_dir)
    return layout.write_wide_export(
        store, denormalize_facts(read_star(spark, data_dir))
    )
