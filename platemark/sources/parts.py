"""Table partitioning, so that reads and updates touch only the relevant partitions."""

import math
import re
from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platemark.operators.codes import shuffle_with_dictionary_encoding
from platemark.operators.sizes import fits_broadcast

PARTITION_COLUMN = "part"

_SORTED_BYTES_PER_TASK = 128 * 2**20
# Estimated sort memory per short value, including its share of the row header and pointer.
_SORTED_BYTES_PER_VALUE = 20


def cluster_by_range(
    df: DataFrame, columns: Sequence[str], unique_key: str
) -> DataFrame:
    """Range-partition and sort rows so that each file covers a narrow range of ``columns``.

    Using ``unique_key`` as the last sort key lets a skewed value span multiple files.
    """
    return df.repartitionByRange(*columns, unique_key).sortWithinPartitions(
        *columns, unique_key
    )


class PartitionLayout(NamedTuple):
    """The partitioning and sort order of a table.

    ``part`` is a SQL expression for a row's integer partition value.
    ``order`` lists the sort columns within a partition, ending with a key.
    ``long_text`` names a column outside ``order`` whose frequent values are dictionary-encoded
    for the shuffle.
    ``known_bytes`` is the input's ``sorted_bytes``, if the caller has already computed it.
    """

    part: str
    order: tuple[str, ...]
    bloom_filter: tuple[str, ...] = ()
    long_text: str | None = None
    known_bytes: int | None = None

    def arrange(self, df: DataFrame, probe: DataFrame | None = None) -> DataFrame:
        """Range-partition and sort ``df`` for writing, adding ``part``. Scans the input twice.

        ``probe`` is a materialized table with a similar row count and the same text values. If
        given, the number of sort tasks scales with the data to keep the task size bounded. See
        also ``shuffle_with_dictionary_encoding``.
        """
        range_keys = F.expr(self.part), *self.order
        num_tasks = (
            None if probe is None else self._sorting_tasks(probe, len(df.columns))
        )

        def repartition(input_df: DataFrame) -> DataFrame:
            if num_tasks:
                return input_df.repartitionByRange(num_tasks, *range_keys)
            return input_df.repartitionByRange(*range_keys)

        shuffled = (
            shuffle_with_dictionary_encoding(df, self.long_text, repartition, probe)
            if self.long_text
            else repartition(df)
        )
        return self.with_part(shuffled).sortWithinPartitions(
            PARTITION_COLUMN, *self.order
        )

    def with_part(self, df: DataFrame) -> DataFrame:
        """Add the ``part`` column without shuffling or sorting."""
        return df.withColumn(PARTITION_COLUMN, F.expr(self.part))

    def parts_of(self, df: DataFrame) -> set[int]:
        """Collect the distinct partition values in ``df``, such as years, months or buckets."""
        return {
            partition for (partition,) in df.selectExpr(self.part).distinct().collect()
        }

    def sorted_bytes(self, num_columns: int) -> Column:
        """Return an aggregate that estimates sort memory for rows with ``num_columns`` columns."""
        text_bytes = (
            F.zeroifnull(F.octet_length(self.long_text)) if self.long_text else F.lit(0)
        )
        return F.sum(text_bytes + num_columns * _SORTED_BYTES_PER_VALUE)

    def _sorting_tasks(self, probe: DataFrame, num_columns: int) -> int | None:
        """Estimate the sort task count from the decoded size, or return None if one task is enough.

        Spark's default uses the encoded, compressed size and is capped at a fixed task count.
        """
        if fits_broadcast(probe):
            return None
        sort_bytes = self.known_bytes
        if sort_bytes is None:
            (sort_bytes,) = probe.agg(self.sorted_bytes(num_columns)).first()
        num_tasks = math.ceil((sort_bytes or 0) / _SORTED_BYTES_PER_TASK)
        cores = probe.sparkSession.sparkContext.defaultParallelism
        return max(num_tasks, cores) if num_tasks > 1 else None


def monthly_layout(
    date_col: str, key: str, long_text: str | None = None
) -> PartitionLayout:
    """Return a layout partitioned by the calendar month of ``date_col``."""
    return PartitionLayout(
        f"year({date_col}) * 100 + month({date_col})", (key,), long_text=long_text
    )


def bucketed_layout(key: str, num_buckets: int) -> PartitionLayout:
    """Return a layout hash-partitioned on ``key`` into a fixed number of buckets."""
    return PartitionLayout(f"pmod(hash({key}), {num_buckets})", (key,))


def may_contain_partitions(path: str, parts: Collection[int]) -> bool:
    """Return whether a folder or file belongs to one of ``parts`` or is unpartitioned."""
    match = re.search(rf"/{PARTITION_COLUMN}=(-?\d+)(/[^/]*)?$", path)
    return not match or int(match[1]) in parts
