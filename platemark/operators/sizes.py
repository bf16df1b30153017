"""Size estimates for broadcast, materialization and repartitioning decisions."""

import re

from pyspark.sql import DataFrame

from platemark.workspace import materialize

# Spark's minimum file split size, and the smallest partition worth scheduling a task for.
_MIN_SPLIT_BYTES = 4 * 2**20
_MIN_PARTITION_BYTES = 64 * 2**10

_EXPENSIVE_OPERATOR_PATTERN = re.compile(
    r"^[ :+-]*(Join|Aggregate|Window|Sort|Repartition|\w*(Python|Pandas|Arrow))",
    re.MULTILINE,
)


def estimated_bytes(frame: DataFrame) -> int:
    """Return the optimizer's size estimate, which assumes filters and aggregates remove no rows."""
    return int(str(frame._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(frame: DataFrame) -> bool:
    """Return whether the estimated size is within the session's broadcast threshold."""
    return estimated_bytes(frame) <= _broadcast_threshold(frame)


def allows_broadcast(frame: DataFrame) -> bool:
    """Return whether automatic broadcast joins are enabled in the DataFrame's session."""
    return _broadcast_threshold(frame) >= 0


def should_reduce_shuffle(frame: DataFrame) -> bool:
    """Return whether a DataFrame is large enough to justify a broadcast that reduces its shuffle.

    Joins inflate the estimate, so its source tables must together exceed the threshold as well.
    """
    if not allows_broadcast(frame) or fits_broadcast(frame):
        return False
    leaves = frame._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = (
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )
    return sum(sizes) > _broadcast_threshold(frame)


def _broadcast_threshold(frame: DataFrame) -> int:
    return (
        frame.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def is_plain_scan(frame: DataFrame) -> bool:
    """Return whether a DataFrame can be recomputed without a join, shuffle or Python operator."""
    return not _EXPENSIVE_OPERATOR_PATTERN.search(
        frame._jdf.queryExecution().optimizedPlan().toString()
    )


def materialize_for_size_estimate(agg_df: DataFrame) -> DataFrame:
    """Materialize an aggregate of large tables so its estimate reflects its size, not theirs."""
    return agg_df if fits_broadcast(agg_df) else materialize(agg_df)


def ensure_parallelism(df: DataFrame, unique_key: str) -> DataFrame:
    """Repartition a table with too few input partitions before expensive per-row work.

    A few megabytes of compressed text can keep a core busy for seconds. A table that already
    uses at least half of the cores is returned unchanged.
    """
    size_bytes = estimated_bytes(df)
    num_partitions = min(
        size_bytes // _MIN_PARTITION_BYTES,
        df.sparkSession.sparkContext.defaultParallelism,
    )
    if num_partitions <= 2 * (
        size_bytes // _MIN_SPLIT_BYTES + 1
    ) or num_partitions <= 2 * len(df.inputFiles()):
        return df
    return df.repartition(num_partitions, unique_key)
