"""Validate a draft star schema, publish its valid rows and quarantine the rest."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platemark.operators.constraints import find_duplicate_keys, first_matching_label
from platemark.operators.joins import lookup
from platemark.operators.merging import repeat_rows, union_all
from platemark.operators.sizes import materialize_for_size_estimate
from platemark.quality.rules import STAR_KEYS, get_row_violation_conditions
from platemark.sources.store import Transaction, Store, Version
from platemark.sources.tables import DRAFT_TABLES, STAR_TABLES, Star
from platemark.warehouse.tables import (
    FACTS,
    LOCATIONS,
    RESTAURANTS,
    SURROGATE_KEYS,
    update_key_high_water_mark,
)
from platemark.workspace import materialize, run_concurrently

PUBLISHED = "published"

_KEYS_BY_TABLE = dict(zip(STAR_TABLES, STAR_KEYS))


def publish_draft(warehouse: Store, draft: Star) -> DataFrame:
    """Overwrite the star schema with the draft's valid rows; return counts by table and outcome.

    Rejected rows are quarantined in ``set_aside_<table>`` with their ``outcome``: ``repeat``,
    ``invalid``, ``key_clash`` or, for a fact whose restaurant or location is not published,
    ``orphan``. All six tables are committed atomically.
    """
    change = warehouse.begin()
    run_concurrently(
        warehouse.spark,
        partial(_write_valid_and_rejected, change, RESTAURANTS, draft.restaurants),
        partial(_write_valid_and_rejected, change, LOCATIONS, draft.locations),
    )
    _write_valid_and_rejected(
        change, FACTS, draft.facts, parents=(RESTAURANTS, LOCATIONS)
    )
    for table, key in SURROGATE_KEYS.items():
        if key in change.marks:
            update_key_high_water_mark(change, table, change.table(table))
    change.publish()

    outcomes = union_all(
        _read_outcomes(change, table).withColumn("table_name", F.lit(draft_table))
        for table, draft_table in zip(STAR_TABLES, DRAFT_TABLES)
    )
    return outcomes.groupBy("table_name", "outcome").agg(
        F.count("*").alias("draft_rows")
    )


def _write_valid_and_rejected(
    change: Transaction, table: str, rows: DataFrame, parents: Sequence[str] = ()
) -> None:
    """Write a table's valid and rejected rows separately, validating each distinct row once."""
    violation = first_matching_label(get_row_violation_conditions(rows.columns))
    distinct_rows = materialize_for_size_estimate(rows.groupBy(*rows.columns).count())
    classified = distinct_rows.withColumns(
        {
            "outcome": F.when(violation.isNotNull(), "invalid"),
            "spread": F.hash(*rows.columns),
        }
    )
    for key in _KEYS_BY_TABLE[table].unique.values():
        duplicate_keys = materialize_for_size_estimate(
            find_duplicate_keys(distinct_rows.filter(violation.isNull()), key)
        )
        classified = _assign_outcome(
            classified,
            distinct_rows,
            "key_clash",
            duplicate_keys.select(*key),
            if_found=True,
        )
    for parent in parents:
        parent_keys = change.table(parent).select(_KEYS_BY_TABLE[parent].primary)
        classified = _assign_outcome(
            classified, distinct_rows, "orphan", parent_keys, if_found=False
        )
    classified = materialize(classified.select(*rows.columns, "count", "outcome"))

    valid_rows = classified.filter(F.isnull("outcome")).select(*rows.columns)
    outcome = F.when(F.col("copy_no") > 1, "repeat").otherwise(F.col("outcome"))
    expanded_rows = repeat_rows(classified, "count").select(
        *rows.columns, outcome.alias("outcome")
    )
    run_concurrently(
        rows.sparkSession,
        partial(change.replace, table, valid_rows),
        partial(
            change.replace,
            f"set_aside_{table}",
            expanded_rows.filter(F.isnotnull("outcome")),
        ),
    )


def _assign_outcome(
    classified: DataFrame,
    probe: DataFrame,
    outcome: str,
    keys: DataFrame,
    if_found: bool,
) -> DataFrame:
    """Set ``outcome`` on rows without one whose key is in ``keys`` (absent if not ``if_found``)."""
    flagged_keys = keys.withColumn("found", F.lit(True))
    joined = lookup(
        classified,
        flagged_keys,
        keys.columns,
        spread_by="spread",
        how="left",
        probe=probe,
    )
    new_outcome = F.when(F.isnotnull("found") == if_found, outcome)
    return joined.withColumn("outcome", F.coalesce("outcome", new_outcome)).drop(
        "found"
    )


def _read_outcomes(version: Version, table: str) -> DataFrame:
    published = version.table(table).select(F.lit(PUBLISHED).alias("outcome"))
    return published.unionByName(version.table(f"set_aside_{table}").select("outcome"))
