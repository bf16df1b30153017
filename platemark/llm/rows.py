"""Helpers for document keys, pass-through columns and materializing intermediate results."""

from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platemark.files import TemporaryFolder
from platemark.operators.bloom import flag_possible_matches
from platemark.operators.sizes import allows_broadcast
from platemark.workspace import materialize, session_settings, shared_folder

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_MOST_BROADCAST_ROWS = 250_000


def document_key() -> Column:
    """Return a non-null key that identifies a document and defines its sort order."""
    return F.struct(
        F.isnull("doc_id").alias("unnamed"),
        F.col("doc_id").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    )


def nest_rows(df: DataFrame, **columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions, and add ``columns``."""
    aliased_cols = (column.alias(name) for name, column in columns.items())
    return df.select(F.struct("*").alias("row"), *aliased_cols)


def unnest_rows(df: DataFrame, **results: Column) -> DataFrame:
    """Flatten the ``row`` struct. Each result replaces the column of that name or is appended."""
    names = df.schema["row"].dataType.names
    row_cols = [
        results.pop(name.lower(), F.col("row")[name]).alias(name) for name in names
    ]
    return df.select(
        *row_cols, *(column.alias(name) for name, column in results.items())
    )


def prevent_inlining(expr: Column) -> Column:
    """Wrap an expensive expression so the optimizer cannot inline it at every reference."""
    return F.explode(F.array(expr))


def stored(step: DataFrame) -> DataFrame:
    """Materialize a DataFrame in the shared folder and clean up its obsolete shuffle files."""
    with session_settings(step.sparkSession, {_SHUFFLE_CLEANUP_CONF: "true"}):
        return materialize(step)


@contextmanager
def stored_briefly(step: DataFrame) -> Iterator[DataFrame]:
    """Materialize a large DataFrame in the shared folder and delete it when the context exits."""
    spark = step.sparkSession
    with closing(TemporaryFolder(spark, shared_folder(spark), "step")) as folder:
        step.write.parquet(f"{folder.path}/rows")
        yield spark.read.schema(step.schema).parquet(f"{folder.path}/rows")


def broadcast_if_small(keys: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized table of fixed-width rows if its row count is small.

    This avoids shuffling the texts it is joined to. If the table is too large or the session
    disables broadcasts, the join falls back to a shuffle.
    """
    return F.broadcast(keys) if _is_broadcastable(keys) else keys


def sparse_join(
    df: DataFrame, keys: DataFrame, on: str, how: str = "inner"
) -> DataFrame:
    """Run an ``inner``, ``left_semi`` or ``left_anti`` join, shuffling only rows that may match.

    ``keys`` is a materialized table of fixed-width rows and is broadcast if small. Otherwise, a
    broadcast Bloom filter prunes ``df`` before the exact join; an anti join then scans it twice.
    """
    if how not in ("inner", "left_semi", "left_anti"):
        raise ValueError(f"a sparse join cannot be a {how} join")
    if _is_broadcastable(keys):
        return df.join(F.broadcast(keys), on, how)
    flagged = flag_possible_matches(df, keys.select(on), "_may_match")
    joined = flagged.filter("_may_match").join(keys, on, how)
    if how == "left_anti":
        joined = joined.unionByName(flagged.filter("NOT _may_match"))
    return joined.drop("_may_match")


def _is_broadcastable(keys: DataFrame) -> bool:
    return allows_broadcast(keys) and keys.count() <= _MOST_BROADCAST_ROWS
