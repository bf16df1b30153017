"""Constraints for all published tables. Parquet does not enforce constraints, so the jobs do."""

from collections.abc import Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from platemark.operators.constraints import is_too_long

# Maximum string length per column, in code points. Other columns have no limit.
MAX_LENGTHS = {
    "restaurant_id": 50,
    "name": 255,
    "borough": 100,
    "zipcode": 20,
    "category": 255,
    "grade": 10,
    "critical_flag": 50,
}

# Columns that must be non-null in every table that contains them.
REQUIRED_COLUMNS = (
    "inspection_id",
    "restaurant_id",
    "location_id",
    "name",
    "borough",
    "inspection_date",
)


class TableKeys(NamedTuple):
    """A table's primary key and its unique constraints, keyed by rule name."""

    primary: str
    unique: Mapping[str, tuple[str, ...]]


# Same order as the tables in Star: restaurants, locations, facts.
STAR_KEYS = (
    TableKeys("restaurant_id", {"restaurant_key": ("restaurant_id",)}),
    TableKeys(
        "location_id",
        {"location_key": ("location_id",), "unique_location": ("borough", "zipcode")},
    ),
    TableKeys("inspection_id", {"fact_key": ("inspection_id",)}),
)


def get_required_columns(columns: Iterable[str]) -> list[str]:
    """Return the subset of ``columns`` that must be non-null."""
    return [name for name in columns if name in REQUIRED_COLUMNS]


def get_length_limits(columns: Iterable[str]) -> dict[str, int]:
    """Return the maximum length of each given column that has a limit."""
    return {name: MAX_LENGTHS[name] for name in columns if name in MAX_LENGTHS}


def has_negative_score() -> Column:
    """Return a condition that is true when the score is negative."""
    return F.col("score") < 0


def get_row_violation_conditions(columns: Iterable[str]) -> dict[str, Column]:
    """Return the row-level constraint violation conditions for ``columns``, by description."""
    columns = list(columns)
    conditions = {
        f"{name} is missing": F.isnull(name) for name in get_required_columns(columns)
    }
    for name, limit in get_length_limits(columns).items():
        conditions[f"{name} is longer than {limit}"] = is_too_long(F.col(name), limit)
    if "score" in columns:
        conditions["score is negative"] = has_negative_score()
    return conditions
