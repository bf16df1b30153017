"""Table constraint checks, implemented as queries that return the violations."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platemark.functions.text import stored_length


def find_duplicate_keys(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their row count as ``copies``, ignoring keys containing nulls."""
    non_null = df.dropna(subset=list(key_cols))
    return (
        non_null.groupBy(*key_cols)
        .agg(F.count("*").alias("copies"))
        .filter(F.col("copies") > 1)
    )


def count_nulls(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count ``total_rows`` and ``null_rows`` for each ``column_name`` in a single scan."""
    null_counts = [F.count_if(F.isnull(name)).alias(name) for name in columns]
    counts = df.agg(F.count("*").alias("total_rows"), *null_counts)
    return counts.unpivot("total_rows", list(columns), "column_name", "null_rows")


def find_orphan_keys(child: DataFrame, parent: DataFrame, key_col: str) -> DataFrame:
    """Return non-null foreign keys missing from ``parent``, with their row count as ``orphans``."""
    counts = (
        child.filter(F.isnotnull(key_col))
        .groupBy(key_col)
        .agg(F.count("*").alias("orphans"))
    )
    # Spark may push an anti join below the aggregation, which sends a hot key to a single task.
    parent_keys = parent.select(key_col).distinct().withColumn("_known", F.lit(True))
    return (
        counts.join(parent_keys, key_col, "left")
        .filter(F.isnull("_known"))
        .drop("_known")
    )


def is_too_long(text: Column, limit: int) -> Column:
    """Check whether text exceeds the limit, short-circuiting on byte length for short values."""
    return (F.octet_length(text) > limit) & (stored_length(text) > limit)


def find_overlong_values(
    df: DataFrame, limits: Mapping[str, int], key: Column
) -> DataFrame:
    """Return ``key``, ``column_name`` and the actual and maximum length of each overlong value."""
    length_structs = [
        F.struct(
            F.lit(name).alias("column_name"),
            stored_length(F.col(name)).alias("text_length"),
            F.lit(limit).alias("max_length"),
        )
        for name, limit in limits.items()
    ]
    too_long = {name: is_too_long(F.col(name), limit) for name, limit in limits.items()}
    return (
        df.filter(first_matching_label(too_long).isNotNull())
        .select(key, F.inline(F.array(*length_structs)))
        .filter(F.col("text_length") > F.col("max_length"))
    )


def first_matching_label(conditions: Mapping[str | int, Column]) -> Column:
    """Return the label of the first condition that is true for a row, or null if none is."""
    return F.coalesce(
        *(F.when(condition, label) for label, condition in conditions.items())
    )
