"""Entity resolution jobs that run on the pending batches in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from platemark.matching import businesses
from platemark.sources.tables import read_table


def similar_restaurant_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely misspellings. The name with fewer rows is usually the misspelled one."""
    return businesses.find_similar_names(read_table(spark, data_dir, "raw_inspections"))


def link_restaurant_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign one id per business to preserve its history across permit number changes."""
    return businesses.link_permits(read_table(spark, data_dir, "raw_inspections"))
