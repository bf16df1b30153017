"""Union, row replication and upsert operators."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def repeat_rows(df: DataFrame, count_col: str, run_length: int = 100_000) -> DataFrame:
    """Replicate each row by its positive ``count_col`` value, adding a 1-based ``copy_no``.

    Copies beyond the first ``run_length`` are repartitioned in chunks, so that no single task
    generates every copy of a heavily repeated row. The input is read twice.
    """
    first_chunks = df.withColumn("_from", F.lit(1).cast("bigint"))
    starts = F.sequence(
        F.lit(run_length + 1).cast("bigint"), count_col, F.lit(run_length)
    )
    extra_chunks = df.filter(F.col(count_col) > run_length).withColumn(
        "_from", F.explode(starts)
    )
    num_partitions = df.sparkSession.sparkContext.defaultParallelism
    chunks = first_chunks.unionByName(extra_chunks.repartition(num_partitions, "_from"))
    copy_numbers = F.sequence(
        "_from", F.least(count_col, F.col("_from") + (run_length - 1))
    )
    return chunks.select(*df.columns, F.explode(copy_numbers).alias("copy_no"))


def upsert(
    current_df: DataFrame,
    incoming_df: DataFrame,
    key_cols: Sequence[str],
    version_col: str,
    version_scope_cols: Sequence[str] = (),
) -> DataFrame:
    """Upsert ``incoming_df`` into ``current_df``; both need the same columns and unique keys.

    An incoming row replaces the entire current row, unless the current row has a higher
    ``version_col`` and the same ``version_scope_cols``, which identify the source of the versions.
    Upserts from one source are therefore idempotent and can arrive in any order. The added
    ``action`` column gives the outcome for each key: ``inserted``, ``updated``, ``unchanged``
    (replaced by equal values) or ``untouched``.
    """
    metadata_cols = [version_col, *version_scope_cols]
    value_cols = [
        name for name in current_df.columns if name not in (*key_cols, *metadata_cols)
    ]

    def pack_columns(df: DataFrame, side: str) -> DataFrame:
        return df.select(
            *key_cols,
            F.struct(F.struct(*value_cols).alias("values"), *metadata_cols).alias(side),
        )

    is_older = F.col("_new")[version_col] < F.col("_old")[version_col]
    for name in version_scope_cols:
        is_older &= F.col("_new")[name] == F.col("_old")[name]
    is_stale = F.coalesce(is_older, F.lit(False))
    keep_current = F.isnull("_new") | is_stale
    action = (
        F.when(keep_current, "untouched")
        .when(F.isnull("_old"), "inserted")
        .when(F.col("_old.values") == F.col("_new.values"), "unchanged")
        .otherwise("updated")
    )
    merged_row = F.when(keep_current, F.col("_old")).otherwise(F.col("_new"))
    return (
        pack_columns(current_df, "_old")
        .join(pack_columns(incoming_df, "_new"), list(key_cols), "full")
        .select(*key_cols, merged_row.alias("_row"), action.alias("action"))
        .select(
            *key_cols,
            "_row.values.*",
            *(f"_row.{name}" for name in metadata_cols),
            "action",
        )
    )
