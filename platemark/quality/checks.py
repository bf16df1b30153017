"""Constraint checks on a star schema. ``table_names`` label its three tables in the results."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platemark.operators.constraints import (
    find_duplicate_keys,
    count_nulls,
    find_orphan_keys,
    find_overlong_values,
)
from platemark.operators.merging import union_all
from platemark.quality.rules import (
    STAR_KEYS,
    has_negative_score,
    get_length_limits,
    get_required_columns,
)
from platemark.sources.tables import STAR_TABLES, Star

# Rule names to report when a fact references a missing key or lacks a required value.
_UNMET_RULE_NAMES = {
    "restaurant_key": "fk_restaurant",
    "location_key": "fk_location",
    "absent_value": "required_value",
}


class IntegrityError(Exception):
    """Raised when tables about to be published have duplicate, orphaned or missing keys."""


def find_unique_key_violations(star: Star) -> DataFrame:
    """Return each duplicate key with its rule name, its one or two parts, and its row count."""
    return union_all(
        duplicates.select(
            F.lit(rule).alias("rule_name"),
            *_key_parts(duplicates.columns[:-1]),
            "copies",
        )
        for rule, duplicates in _find_duplicates_by_rule(star).items()
    )


def find_foreign_key_violations(star: Star) -> DataFrame:
    """Return each restaurant or location key referenced by facts but missing from its dimension."""
    return union_all(
        orphans.select(
            F.lit(rule).alias("rule_name"),
            orphans[0].cast("string").alias("missing_key"),
            F.col("orphans").alias("facts"),
        )
        for rule, orphans in _find_orphans_by_rule(star).items()
    )


def count_required_nulls(
    star: Star, table_names: Sequence[str] = STAR_TABLES
) -> DataFrame:
    """Return the null count of each required column and whether it ``passed``."""
    null_counts = union_all(
        count_nulls(df, get_required_columns(df.columns)).withColumn(
            "table_name", F.lit(name)
        )
        for df, name in zip(star, table_names)
    )
    passed = (F.col("null_rows") == 0).alias("passed")
    return null_counts.select(
        "table_name", "column_name", "total_rows", "null_rows", passed
    )


def find_negative_scores(facts: DataFrame) -> DataFrame:
    """Return the facts with a negative score."""
    invalid_df = facts.filter(has_negative_score())
    return invalid_df.select(
        "inspection_id", "restaurant_id", "inspection_date", "score"
    )


def find_length_violations(
    star: Star, table_names: Sequence[str] = STAR_TABLES
) -> DataFrame:
    """Report each value that exceeds its column's length limit, with its row's primary key."""
    return union_all(
        find_overlong_values(
            df,
            get_length_limits(df.columns),
            F.col(keys.primary).cast("string").alias("row_key"),
        ).select(
            F.lit(name).alias("table_name"),
            "column_name",
            "row_key",
            "text_length",
            "max_length",
        )
        for df, keys, name in zip(star, STAR_KEYS, table_names)
    )


def validate_integrity(star: Star) -> dict[str, int | None]:
    """Raise ``IntegrityError`` on duplicate or orphaned keys, or facts missing a required value.

    All rules are checked in one pass with one shuffle, which also computes and returns the maximum
    ``location_id`` and ``inspection_id``. Each row that defines a key sets a bit in a bitmap.
    Fact ids share one bitmap per 64 values, so dense ids shuffle few rows.
    """
    restaurant_id, location_id, inspection_id = map(
        F.col, ("restaurant_id", "location_id", "inspection_id")
    )
    location_natural_key = F.concat(
        F.length("borough"), F.lit(":"), "borough", "zipcode"
    )
    is_incomplete = reduce(or_, map(F.isnull, get_required_columns(star.facts.columns)))
    fact_bit = F.expr("shiftleft(1L, int(inspection_id & 63))")
    dimension_bit = F.lit(1)
    entries_by_table = (
        [_build_key_entry("restaurant_key", text=restaurant_id, bit=dimension_bit)],
        [
            _build_key_entry(
                "location_key", number=location_id, bit=dimension_bit, id=location_id
            ),
            _build_key_entry(
                "unique_location", text=location_natural_key, bit=dimension_bit
            ),
        ],
        [
            _build_key_entry(
                "fact_key",
                number=F.shiftright(inspection_id, 6),
                bit=fact_bit,
                id=inspection_id,
            ),
            _build_key_entry("restaurant_key", text=restaurant_id),
            _build_key_entry("location_key", number=location_id),
            _build_key_entry("absent_value", number=F.when(is_incomplete, 0)),
        ],
    )
    rule = F.col("rule")
    missing_key_rule = F.coalesce(
        *(
            F.when(rule == key_rule, name)
            for key_rule, name in _UNMET_RULE_NAMES.items()
        )
    )
    key_count = F.count("bit")
    violation = F.when(key_count == 0, missing_key_rule).when(
        key_count > F.bit_count(F.bit_or("bit")), rule
    )
    violated_rules, max_location_id, max_inspection_id = (
        union_all(
            df.select(F.inline(F.array(*entries)))
            for df, entries in zip(star, entries_by_table)
        )
        .filter(F.isnotnull("text") | F.isnotnull("number"))
        .groupBy("rule", "text", "number")
        .agg(violation.alias("breach"), F.max("id").alias("id"))
        .agg(
            F.collect_set("breach"),
            *(
                F.max(F.when(rule == name, F.col("id")))
                for name in ("location_key", "fact_key")
            ),
        )
        .first()
    )
    if violated_rules:
        rules = [
            *(name for keys in STAR_KEYS for name in keys.unique),
            *_UNMET_RULE_NAMES.values(),
        ]
        raise IntegrityError(
            f"broken rules: {', '.join(sorted(violated_rules, key=rules.index))}"
        )
    return {"location_id": max_location_id, "inspection_id": max_inspection_id}


def _build_key_entry(rule: str, **values: Column) -> Column:
    """Build a struct of a rule and a ``text`` or ``number`` key; omit ``bit`` for a reference."""
    types = {"text": "string", "number": "bigint", "bit": "bigint", "id": "bigint"}
    fields = (
        values.get(name, F.lit(None)).cast(dtype).alias(name)
        for name, dtype in types.items()
    )
    return F.struct(F.lit(rule).alias("rule"), *fields)


def _find_duplicates_by_rule(star: Star) -> dict[str, DataFrame]:
    return {
        rule: find_duplicate_keys(df, key_cols)
        for df, keys in zip(star, STAR_KEYS)
        for rule, key_cols in keys.unique.items()
    }


def _find_orphans_by_rule(star: Star) -> dict[str, DataFrame]:
    return {
        "fk_restaurant": find_orphan_keys(
            star.facts, star.restaurants, "restaurant_id"
        ),
        "fk_location": find_orphan_keys(star.facts, star.locations, "location_id"),
    }


def _key_parts(key_cols: Sequence[str]) -> list[Column]:
    parts = F.array(*(F.col(name).cast("string") for name in key_cols))
    return [F.get(parts, 0).alias("key_1"), F.get(parts, 1).alias("key_2")]
