"""Cascading deletes of restaurants, locations and the facts that reference them."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platemark import files
from platemark.operators.joins import lookup
from platemark.operators.sizes import fits_broadcast
from platemark.schemas import LOCATION
from platemark.sources.parts import may_contain_partitions
from platemark.sources.store import Transaction, Store
from platemark.warehouse.tables import (
    FACT_LAYOUT,
    FACTS,
    LOCATIONS,
    RESTAURANTS,
    SURROGATE_KEYS,
    FACT_WITH_LINEAGE_SCHEMA,
    VERSIONED_RESTAURANT_SCHEMA,
    last_key,
)
from platemark.workspace import materialize, run_concurrently

_DIMENSION_SCHEMAS = {RESTAURANTS: VERSIONED_RESTAURANT_SCHEMA, LOCATIONS: LOCATION}


def delete_with_cascade(warehouse: Store, requests: DataFrame) -> None:
    """Delete each requested ``restaurant_id`` and ``location_id``, cascading to their facts.

    Keys not found in the warehouse are ignored; if none match, nothing is written.
    Only fact files that contain a deleted row are rewritten.
    Deleted surrogate keys are never reused. Earlier versions retain the deleted rows.
    """
    spark, change = warehouse.spark, warehouse.begin()
    run_concurrently(
        spark, *(partial(last_key, change, table) for table in SURROGATE_KEYS)
    )
    delete_steps = (
        partial(_delete_dimension_rows, change, table, requests)
        for table in _DIMENSION_SCHEMAS
    )
    deleted = [
        keys for keys in run_concurrently(spark, *delete_steps) if keys is not None
    ]
    if deleted:
        if change.folders(FACTS):
            _delete_facts(change, deleted)
        change.publish()


def _delete_facts(change: Transaction, deleted: list[DataFrame]) -> None:
    """Rewrite the fact files that reference a deleted key, found by scanning only the key columns.

    Rows are repartitioned only if their file has no layout or the keys are too large to broadcast.
    """
    affected_files = _find_affected_files(
        deleted, change.table(FACTS, FACT_WITH_LINEAGE_SCHEMA)
    )
    preserves_order = all(map(fits_broadcast, deleted))
    clustered_files = {
        path
        for path in affected_files
        if preserves_order and not may_contain_partitions(path, parts=())
    }
    if clustered_files:
        change.thin_out(
            FACTS,
            sorted(clustered_files),
            FACT_LAYOUT,
            partial(_exclude_deleted_keys, deleted),
        )
    if files_to_repartition := [
        path for path in affected_files if path not in clustered_files
    ]:
        facts = change.store.spark.read.schema(FACT_WITH_LINEAGE_SCHEMA).parquet(
            *map(files.literal, files_to_repartition)
        )
        change.unlist(FACTS, files_to_repartition)
        change.append(
            FACTS, _exclude_deleted_keys(deleted, facts), FACT_LAYOUT, probe=facts
        )


def _find_affected_files(
    deleted: list[DataFrame], stored_facts: DataFrame
) -> list[str]:
    """Return the paths of fact files that reference any deleted key, in one pass over the facts."""
    facts = stored_facts.withColumn("file", F.col("_metadata.file_path"))
    flag_cols = [f"deleted_{keys.columns[0]}" for keys in deleted]
    for keys, flag_col in zip(deleted, flag_cols):
        flagged_keys = keys.withColumn(flag_col, F.lit(True))
        facts = lookup(
            facts,
            flagged_keys,
            keys.columns,
            spread_by="inspection_id",
            how="left",
            probe=stored_facts,
        )
    affected_files = facts.filter(F.coalesce(*flag_cols)).select("file").distinct()
    return [files.uri_to_path(row.file) for row in affected_files.collect()]


def _exclude_deleted_keys(deleted: list[DataFrame], held: DataFrame) -> DataFrame:
    """Return the facts in ``held`` that do not reference any deleted key."""
    facts = held
    for keys in deleted:
        facts = lookup(
            facts,
            keys,
            keys.columns,
            spread_by="inspection_id",
            how="left_anti",
            probe=held,
        )
    return facts.select(*held.columns)


def _delete_dimension_rows(
    change: Transaction, dimension: str, requests: DataFrame
) -> DataFrame | None:
    """Delete the requested rows from a dimension and return their keys, or None if none match."""
    dimension_df = change.table(dimension, _DIMENSION_SCHEMAS[dimension])
    key = dimension_df.columns[0]
    keys_to_delete = materialize(
        requests.select(key).distinct().join(dimension_df, key, "left_semi")
    )
    if keys_to_delete.isEmpty():
        return None
    change.replace(dimension, dimension_df.join(keys_to_delete, key, "left_anti"))
    return keys_to_delete
