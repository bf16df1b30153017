"""Register tables in the Spark catalog so they can be queried with SQL."""

from collections.abc import Iterable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platemark.files import literal
from platemark.operators.merging import union_all
from platemark.schemas import column_names
from platemark.sources.store import Store, Version, to_schema_ddl, empty_table_sql
from platemark.sources.tables import STAR_TABLES, Star
from platemark.workspace import run_concurrently


def get_warehouse_tables(star: Star, staging: DataFrame) -> dict[str, DataFrame]:
    """Return the staging and star schema tables, keyed by qualified name."""
    presentation_tables = {
        f"presentation.{name}": df for name, df in zip(STAR_TABLES, star)
    }
    return {"transformation.inspections_staging": staging, **presentation_tables}


def register_tables(store: Store, tables: Mapping[str, DataFrame]) -> None:
    """Write each DataFrame to its ``namespace.table``, creating the namespace and table if needed.

    All data is written to the store first. The catalog entries are then pointed at the new
    directories, so a rerun replaces the table contents without deleting any files.
    """
    spark = store.spark
    transaction = store.begin()
    run_concurrently(
        spark, *(partial(transaction.replace, name, df) for name, df in tables.items())
    )
    transaction.publish()

    for name, df in tables.items():
        _create_namespace(store, name.partition(".")[0])
        location = _text(transaction.folders(name)[0])
        if spark.catalog.tableExists(name):
            spark.sql(f"ALTER TABLE {name} SET LOCATION {location}")
        else:
            spark.sql(
                f"CREATE TABLE {name} ({to_schema_ddl(df)}) USING parquet LOCATION {location}"
            )


def register_view(version: Version, namespace: str, table: str, schema: str) -> None:
    """Create or replace ``<namespace>.<table>`` as a view over a stored table's directories."""
    columns = ", ".join(column_names(schema))
    root_prefix = f"{version.store.root}/"
    directories = version.folders(table)
    patterns = [
        literal(directory)
        for directory in directories
        if not directory.startswith(root_prefix)
    ]
    if relative_paths := [
        directory.removeprefix(root_prefix)
        for directory in directories
        if directory.startswith(root_prefix)
    ]:
        patterns.append(literal(root_prefix) + "{" + ",".join(relative_paths) + "}")
    selects = [
        f"SELECT {columns} FROM parquet.`{path.replace('`', '``')}`"
        for path in patterns
    ]
    view_sql = " UNION ALL ".join(selects) or empty_table_sql(schema)
    _create_namespace(version.store, namespace)
    version.store.spark.sql(f"CREATE OR REPLACE VIEW {namespace}.{table} AS {view_sql}")


def _create_namespace(store: Store, namespace: str) -> None:
    location = _text(f"{store.root}/{namespace}.db")
    store.spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace} LOCATION {location}")


def _text(value: str) -> str:
    escaped = value.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def describe_tables(spark: SparkSession, names: Iterable[str]) -> DataFrame:
    """Return one row per table column with its ordinal, data type, and total and non-null counts."""
    return union_all(
        _describe_table(spark.table(name), *name.split(".")) for name in names
    )


def _describe_table(table: DataFrame, namespace: str, table_name: str) -> DataFrame:
    column_stats = [
        F.struct(
            F.lit(namespace).alias("namespace"),
            F.lit(table_name).alias("table_name"),
            F.lit(name).alias("column_name"),
            F.lit(ordinal).alias("ordinal"),
            F.lit(data_type).alias("data_type"),
            F.count("*").alias("total_rows"),
            F.count(name).alias("filled_rows"),
        )
        for ordinal, (name, data_type) in enumerate(table.dtypes, start=1)
    ]
    return table.agg(F.array(*column_stats).alias("columns")).select(
        F.inline("columns")
    )
