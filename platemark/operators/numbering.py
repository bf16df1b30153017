"""Ordered prefix sums, row numbers and surrogate keys without a global sort.

Rows are bucketed into blocks by the high bits of their last ordering column. Each block is summed
independently, and block offsets are computed recursively from the much smaller table of block
totals. Block sizes are bounded by the bit width, so per-task work does not depend on data skew,
and the results do not depend on partitioning. A table that is small enough to broadcast is
summed as a single block.

Each function reads its input more than once, so pass a materialized table or a cheap plan.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from platemark.operators.joins import lookup
from platemark.operators.sizes import (
    estimated_bytes,
    fits_broadcast,
    materialize_for_size_estimate,
)
from platemark.workspace import materialize

# Number of low bits covered by each block level. Unique ids give at most 2**12 rows per block
# and 2**16 blocks per parent block.
_ID_LEVELS = (12, 16, 16)
_RANGE_BITS = 24
_RANGE_LEVELS = (20,)
# Hashes are uniformly distributed, so the number of blocks can scale with the table size.
_HASH_BLOCK_BYTES = 2**14
_MAX_HASH_BITS = 20


def with_prefix_sum(
    df: DataFrame,
    output_col: str,
    weight: Column,
    order: Sequence[str],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Add the exclusive prefix sum of ``weight`` within each ``group_cols`` group.

    ``order`` must name non-null integer columns that together are unique within a group.
    """
    return _compute_prefix_sums(df, output_col, weight, order, group_cols, _ID_LEVELS)


def with_row_number(
    df: DataFrame, output_col: str, order: Sequence[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Add a consecutive, 1-based row number within each group; see ``with_prefix_sum``."""
    return with_prefix_sum(df, output_col, F.lit(1), order, group_cols).withColumn(
        output_col, F.col(output_col) + 1
    )


def with_row_number_by_hash(
    df: DataFrame,
    output_col: str,
    hash_expr: Column,
    key_cols: Sequence[str],
    leading_order: Sequence[str] = (),
    size_bytes: int | None = None,
) -> DataFrame:
    """Add a 1-based row number ordered by ``leading_order``, a 64-bit hash, then the unique key.

    ``size_bytes`` only sets the number of blocks. Pass it after a join, which makes the
    optimizer's size estimate unreliable.
    """
    num_blocks = (size_bytes or estimated_bytes(df)) // _HASH_BLOCK_BYTES + 1
    block_bits = min(num_blocks.bit_length(), _MAX_HASH_BITS)
    hashed_df = df.withColumn("_hash", hash_expr)
    order = [*leading_order, "_hash"]
    numbered_df = _compute_prefix_sums(
        hashed_df, output_col, F.lit(1), order, (), [64 - block_bits], ties=key_cols
    )
    return numbered_df.withColumn(output_col, F.col(output_col) + 1).drop("_hash")


def aggregate_by_block(
    df: DataFrame,
    order: Sequence[str],
    group_cols: Sequence[str],
    aggs: Sequence[Column],
) -> DataFrame:
    """Compute ``aggs`` grouped by ``with_ascending_key`` block and ``group_cols``."""
    *leading_cols, last_col = order
    bounds = F.min(last_col).alias("_lowest"), F.max(last_col).alias("_highest")
    return (
        _with_range_id(df, last_col)
        .groupBy(*leading_cols, "_span", *group_cols)
        .agg(*bounds, *aggs)
    )


def with_ascending_key(
    df: DataFrame,
    output_col: str,
    order: Sequence[str],
    above: int,
    block_stats: DataFrame | None = None,
) -> DataFrame:
    """Add unique keys greater than ``above`` that increase with ``order`` but may have gaps.

    Each block reserves a key range as wide as its value range, and a row's key comes from its
    offset in the block. Unlike consecutive numbering, this neither sorts nor shuffles the rows.
    To skip the scan that finds the blocks, pass the ``aggregate_by_block`` result for exactly
    these rows as ``block_stats``.
    """
    *leading_cols, last_col = order
    block_key = [*leading_cols, "_span"]
    bucketed_df = _with_range_id(df, last_col)
    bounds_df, min_col, max_col = (
        (bucketed_df, last_col, last_col)
        if block_stats is None
        else (block_stats, "_lowest", "_highest")
    )
    blocks = bounds_df.groupBy(*block_key).agg(
        F.min(min_col).alias("_lowest"),
        (F.max(max_col) - F.min(min_col) + 1).alias("_total"),
    )
    key_ranges = materialize(_with_block_offsets(blocks, block_key, (), _RANGE_LEVELS))
    key = F.col(last_col) - F.col("_lowest") + F.col("_start") + (above + 1)
    return lookup(bucketed_df, key_ranges, block_key, spread_by=last_col).select(
        *df.columns, key.alias(output_col)
    )


def _with_range_id(df: DataFrame, order_col: str) -> DataFrame:
    return df.withColumn("_span", F.shiftright(order_col, _RANGE_BITS))


def _earlier(weight: Column, group_cols: Sequence[str], order: Sequence[str]) -> Column:
    window = (
        Window.partitionBy(*group_cols)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum(weight).over(window) - weight


def _compute_prefix_sums(
    df: DataFrame,
    output_col: str,
    weight: Column,
    order: Sequence[str],
    group_cols: Sequence[str],
    levels: Sequence[int],
    ties: Sequence[str] = (),
) -> DataFrame:
    """Compute prefix sums within blocks, then add each block's offset.

    Blocks are formed by dropping the next level's low bits from the last ordering column, or by
    dropping that column from the ordering when no levels remain.
    """
    if fits_broadcast(df):
        return df.withColumn(output_col, _earlier(weight, group_cols, [*order, *ties]))
    *block_order, last_col = order
    bucketed_df, next_levels = df, _ID_LEVELS
    if levels:
        block_order.append(f"_{last_col}_block")
        high_bits = F.shiftright(F.col(last_col).cast("bigint"), levels[0])
        bucketed_df = df.withColumn(block_order[-1], high_bits)
        next_levels = levels[1:]

    block_key = [*group_cols, *block_order]
    block_totals = bucketed_df.groupBy(*block_key).agg(F.sum(weight).alias("_total"))
    block_offsets = _with_block_offsets(
        block_totals, block_order, group_cols, next_levels
    )
    return (
        bucketed_df.withColumn(
            "_inside", _earlier(weight, block_key, [last_col, *ties])
        )
        .join(block_offsets.drop("_total"), block_key)
        .select(*df.columns, (F.col("_start") + F.col("_inside")).alias(output_col))
    )


def _with_block_offsets(
    block_totals: DataFrame,
    order: Sequence[str],
    group_cols: Sequence[str],
    levels: Sequence[int],
) -> DataFrame:
    """Add ``_start``, the prefix sum of ``_total``, using one window once few blocks remain."""
    block_totals = materialize_for_size_estimate(block_totals)
    if fits_broadcast(block_totals) or (len(order) == 1 and not levels):
        return block_totals.withColumn(
            "_start", _earlier(F.col("_total"), group_cols, order)
        )
    return _compute_prefix_sums(
        block_totals, "_start", F.col("_total"), order, group_cols, levels
    )
