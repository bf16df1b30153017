"""Readers for the tables in a data directory, each a file or directory named ``<table>.parquet``."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from platemark.files import literal
from platemark.schemas import TABLE_SCHEMAS

STAR_TABLES = ("dim_restaurant", "dim_location", "fact_inspection")
DRAFT_TABLES = ("draft_restaurant", "draft_location", "draft_fact")


class Star(NamedTuple):
    """A star schema: two dimension tables and the fact table that references them."""

    restaurants: DataFrame
    locations: DataFrame
    facts: DataFrame


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in a data directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_trigger: int = 10_000
) -> DataFrame:
    """Read a table as a stream with its declared schema, picking up each new Parquet file."""
    # The file stream source rejects a plain path to a single file, but accepts a matching glob.
    pattern = literal(table_path(data_dir, name)).removesuffix("parquet") + "{parquet}"
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_trigger
    )
    return reader.parquet(pattern)


def read_star(spark: SparkSession, data_dir: str) -> Star:
    """Read the published star schema tables from a data directory."""
    return Star(*(read_table(spark, data_dir, name) for name in STAR_TABLES))


def read_draft(spark: SparkSession, data_dir: str) -> Star:
    """Read the unvalidated draft star schema tables from a data directory."""
    return Star(*(read_table(spark, data_dir, name) for name in DRAFT_TABLES))
