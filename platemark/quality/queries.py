"""Entry points that run the data quality checks and audits on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from platemark.quality import audits, checks
from platemark.sources.csv_text import ParsedFiles, parse_csv_files
from platemark.sources.tables import DRAFT_TABLES, read_draft, read_table


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate ids and duplicate (borough, zip code) pairs in the draft tables."""
    return checks.find_unique_key_violations(read_draft(spark, data_dir))


def check_required_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the eight required columns of the draft tables for nulls."""
    return checks.count_required_nulls(read_draft(spark, data_dir), DRAFT_TABLES)


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find restaurant and location keys in the draft facts with no matching dimension row."""
    return checks.find_foreign_key_violations(read_draft(spark, data_dir))


def check_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find draft facts with a negative score."""
    return checks.find_negative_scores(read_table(spark, data_dir, "draft_fact"))


def check_text_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find strings in the draft tables that exceed their column's length limit."""
    return checks.find_length_violations(read_draft(spark, data_dir), DRAFT_TABLES)


def check_landed_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each landed batch should be loaded or skipped."""
    return ParsedFiles(
        parse_csv_files(read_table(spark, data_dir, "landed_files"))
    ).batches()


def batch_audit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the load, counting the rows that would be dropped and loaded per pending batch."""
    return audits.batch_accounts(read_table(spark, data_dir, "raw_inspections"))


def raw_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each field per pending batch to help detect upstream changes."""
    return audits.profile_fields(read_table(spark, data_dir, "raw_inspections"))


def batch_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in each pending batch's borough, cuisine, grade and flag distributions."""
    return audits.batch_drift(read_table(spark, data_dir, "raw_inspections"))


def reconcile_source_with_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find visits whose record counts differ between a fresh API extract and the warehouse."""
    source_df = read_table(spark, data_dir, "api_records")
    return audits.reconcile(source_df, read_table(spark, data_dir, "fact_inspection"))


def doubled_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate facts from replayed or overlapping loads, which inflate every report."""
    return audits.doubled_facts(read_table(spark, data_dir, "fact_inspection"))


def arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure arrival delays per pending batch, showing how long monthly figures keep changing."""
    return audits.arrival_delays(read_table(spark, data_dir, "raw_inspections"))
