"""Exact co-occurrence counts for item pairs that meet a minimum support."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platemark.operators.joins import lookup
from platemark.workspace import materialize

_MAX_HELD_BACK = 32


def find_frequent_pairs(
    members: DataFrame,
    group_cols: Sequence[str],
    min_support: int,
    strip_size: int = 256,
) -> DataFrame:
    """Return frequent pairs ``item_a < item_b`` with their joint (``both``) and per-item support.

    ``members`` is a materialized table with one row per group and integer ``item``. Support is
    the number of groups containing an item or pair. These optimizations keep the result exact:

    * Items in fewer than ``min_support`` groups cannot be in a frequent pair and are pruned.
    * The largest ``min_support - 1`` groups cannot make a pair frequent by themselves. If they
      exceed ``strip_size`` they are never expanded, only checked for pairs from other groups.
    * The remaining groups are counted in tiles of bounded size, pre-aggregated before the shuffle.
    """
    group_cols = list(group_cols)
    sizes = members.groupBy(*group_cols).agg(F.count("*").alias("_size"))
    large_groups = materialize(sizes.filter(F.col("_size") > strip_size))
    largest = large_groups.orderBy(F.desc("_size"), *group_cols).limit(
        min(min_support - 1, _MAX_HELD_BACK)
    )
    deferred = F.broadcast(largest)
    items = materialize(
        _find_frequent_items(members, group_cols, min_support, deferred)
    )

    remaining = members.join(deferred, group_cols, "left_anti").withColumn(
        "_spread", F.hash(*group_cols)
    )
    remaining = lookup(remaining, items, ["item"], spread_by="_spread", how="left_semi")
    with_sizes = lookup(
        remaining, large_groups, group_cols, spread_by="item", how="left"
    )
    num_strips = F.coalesce(F.ceil(F.col("_size") / strip_size), F.lit(1))
    pairs = _count_in_tiles(with_sizes.withColumn("_strips", num_strips), group_cols)

    for side in "ab":
        item_stats = items.toDF(*(f"{name}_{side}" for name in items.columns))
        pairs = pairs.join(item_stats, f"item_{side}")
    support = F.col("count") + F.size(F.array_intersect("held_in_a", "held_in_b"))
    pair_counts = pairs.select(
        "item_a", "item_b", support.alias("both"), "groups_a", "groups_b"
    )
    return pair_counts.filter(F.col("both") >= min_support)


def _find_frequent_items(
    members: DataFrame, group_cols: list[str], min_support: int, deferred: DataFrame
) -> DataFrame:
    """Return each frequent item with its support (``groups``) and deferred groups (``held_in``)."""
    deferred_by_item = members.join(deferred, group_cols, "left_semi").groupBy("item")
    return (
        members.groupBy("item")
        .agg(F.count("*").alias("groups"))
        .filter(F.col("groups") >= min_support)
        .join(
            deferred_by_item.agg(
                F.collect_list(F.struct(*group_cols)).alias("held_in")
            ),
            "item",
            "left",
        )
        .withColumn("held_in", F.coalesce("held_in", F.array()))
    )


def _count_in_tiles(members: DataFrame, group_cols: list[str]) -> DataFrame:
    """Hash-partition each group's items into ``_strips`` strips and count the pairs in each tile.

    A diagonal tile pairs a strip with itself and is the only tile for most groups. An off-diagonal
    tile pairs two strips of a group and has its own join key, so a large group spans many tasks.
    """
    strip_id = F.pmod(F.xxhash64("item"), "_strips").alias("_strip")
    strips = members.groupBy(*group_cols, "_strips", strip_id).agg(
        F.collect_list("item").alias("_items")
    )
    row_strips = strips.filter(F.col("_strip") < F.col("_strips") - 1).select(
        *group_cols,
        F.col("_strip").alias("_row"),
        F.explode(F.sequence(F.col("_strip") + 1, F.col("_strips") - 1)).alias(
            "_column"
        ),
        "_items",
    )
    column_strips = strips.filter(F.col("_strip") > 0).select(
        *group_cols,
        F.explode(F.sequence(F.lit(0), F.col("_strip") - 1)).alias("_row"),
        F.col("_strip").alias("_column"),
        F.col("_items").alias("_partners"),
    )
    off_diagonal = row_strips.join(
        column_strips.hint("merge"), [*group_cols, "_row", "_column"]
    )
    return (
        off_diagonal.unionByName(strips, allowMissingColumns=True)
        .withColumn("x", F.explode("_items"))
        .withColumn("y", F.explode(F.coalesce("_partners", "_items")))
        .filter(F.isnotnull("_partners") | (F.col("x") < F.col("y")))
        .groupBy(
            F.least("x", "y").alias("item_a"), F.greatest("x", "y").alias("item_b")
        )
        .count()
    )
