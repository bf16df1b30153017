"""Cleaning, diagnostic and fault injection queries over the tables in a data directory."""

import logging

from pyspark.sql import DataFrame, Observation, SparkSession

from platemark.cleaning import diagnostics, faults, records, repairs
from platemark.operators.sizes import ensure_parallelism
from platemark.sources.pages import to_landed_fields
from platemark.sources.store import get_output_store
from platemark.sources.tables import read_star, read_table
from platemark.workspace import bounded_scans, materialize

log = logging.getLogger(__name__)


def clean_inspections(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Clean all pending batches into a table at ``home`` and log dropped and kept row counts."""
    observation = Observation()
    standardized_df = records.standardize_records(
        read_table(spark, data_dir, "raw_inspections")
    )
    valid_df = records.select_valid_records(
        standardized_df.observe(observation, *records.cleaning_count_aggs())
    )
    with bounded_scans(spark):
        output_df = get_output_store(spark, "cleaning", home).replace(
            "clean_inspections", valid_df
        )
    log.info("cleaned: %s", observation.get)
    return output_df


def parse_mixed_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each date string is parsed, to trace dropped and misparsed dates."""
    return diagnostics.date_spellings(read_table(spark, data_dir, "raw_inspections"))


def coerce_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each score string is coerced, to distinguish imputed zeros from real ones."""
    return diagnostics.profile_score_values(
        read_table(spark, data_dir, "raw_inspections")
    )


def standardize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the standardized values and the number of raw variants mapped to each."""
    return diagnostics.profile_standardized_values(
        read_table(spark, data_dir, "raw_inspections")
    )


def repeated_raw_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate records. Cross-batch duplicates survive cleaning and would load twice."""
    return diagnostics.find_duplicate_records(
        read_table(spark, data_dir, "raw_inspections")
    )


def fill_gaps_from_visit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing fields from other rows of the same visit."""
    return repairs.impute_visit_fields(read_table(spark, data_dir, "raw_inspections"))


def resolve_ambiguous_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve ambiguous dates such as 04/03 using the restaurant's other rows."""
    return repairs.resolve_slash_dates(read_table(spark, data_dir, "raw_inspections"))


def infer_unknown_boroughs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the borough of locations currently reported under a placeholder."""
    return repairs.infer_boroughs(read_star(spark, data_dir))


def ambiguous_date_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows assigned to the wrong month by month-first parsing (04/03 as 3 April)."""
    return diagnostics.ambiguous_date_impact(
        read_table(spark, data_dir, "raw_inspections")
    )


def zero_fill_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the bias per cuisine from filling missing or invalid scores with 0 (perfect)."""
    return diagnostics.zero_fill_bias(read_table(spark, data_dir, "raw_inspections"))


def inject_field_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inject deterministic case changes, blanks and mixed date formats into the API records."""
    mapped_df = to_landed_fields(read_table(spark, data_dir, "api_records"))
    return faults.with_field_faults(mapped_df, ["record_id"])


def measure_cleaning_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate how well cleaning reverses injected faults and log counts by field and outcome."""
    mapped_df = to_landed_fields(
        ensure_parallelism(read_table(spark, data_dir, "api_records"), "record_id")
    )
    outcomes_df = materialize(faults.evaluate_cleaning_recovery(mapped_df, "record_id"))
    for field, outcome, count in sorted(
        outcomes_df.groupBy("field", "outcome").count().collect()
    ):
        log.info("%s: %d %s", field, count, outcome)
    return outcomes_df


def inject_duplicates_and_shuffle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add 400 random duplicates to the API records and assign a reproducible random order."""
    return faults.duplicate_and_shuffle(
        read_table(spark, data_dir, "api_records"), "record_id"
    )
