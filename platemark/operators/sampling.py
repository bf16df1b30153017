"""Deterministic random sampling with exact sample sizes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from platemark.functions.draws import random_bits, uniform
from platemark.operators.joins import lookup
from platemark.workspace import materialize

_NUM_BLOCKS = 2**16


def stratified_sample(
    df: DataFrame, strata_cols: Sequence[str], key_col: str, one_in: int, seed: int
) -> DataFrame:
    """Sample exactly one in ``one_in`` rows per stratum, rounded up, without replacement.

    Selects the rows with the lowest random values and adds ``draw_no`` and ``stratum_rows``.
    A histogram of those values identifies the blocks needed to fill each quota. Only their rows
    are shuffled and sorted, per block, so a large stratum never ends up in a single task.
    """
    if one_in < 1:
        raise ValueError("one_in must be at least 1")
    # High values share one overflow block. Only a small stratum could need it to fill its quota.
    block = F.floor(F.least("_draw", F.lit(2 / one_in)) * _NUM_BLOCKS)
    candidates = df.withColumns(
        {"_stratum": F.struct(*strata_cols), "_draw": uniform(seed, "row", [key_col])}
    )
    candidates = candidates.withColumn("_block", block)

    stratum_window = Window.partitionBy("_stratum")
    quota = F.expr(f"(stratum_rows + {one_in - 1}) div {one_in}")
    selected_blocks = materialize(
        candidates.groupBy("_stratum", "_block")
        .count()
        .select(
            "_stratum",
            "_block",
            F.sum("count").over(stratum_window).alias("stratum_rows"),
            (
                F.sum("count").over(stratum_window.orderBy("_block")) - F.col("count")
            ).alias("_earlier"),
        )
        .filter(F.col("_earlier") < quota)
    )
    rank_in_block = F.row_number().over(
        Window.partitionBy("_stratum", "_block").orderBy("_draw", key_col)
    )
    return (
        lookup(candidates, selected_blocks, ["_stratum", "_block"], spread_by=key_col)
        .select(
            *df.columns,
            (F.col("_earlier") + rank_in_block).alias("draw_no"),
            "stratum_rows",
        )
        .filter(F.col("draw_no") <= quota)
    )


def sample_positions(
    df: DataFrame,
    num_draws: int,
    seed: int,
    position_col: str,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Sample exactly ``num_draws`` row positions from each non-empty group, with replacement.

    Returns the group columns, the 1-based position in ``position_col``, and ``times_drawn``.
    """
    group_sizes = df.groupBy(*group_cols).count().filter(F.col("count") > 0)
    draws = group_sizes.withColumn(
        "_turn", F.explode(F.sequence(F.lit(0), F.lit(num_draws), F.lit(1)))
    )
    sampled_position = (
        F.pmod(random_bits(seed, "position", [*group_cols, "_turn"]), "count") + 1
    )
    return (
        draws.filter(F.col("_turn") > 0)
        .groupBy(*group_cols, sampled_position.alias(position_col))
        .agg(F.count("*").alias("times_drawn"))
    )
