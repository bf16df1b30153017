"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). A path
graph converges in a logarithmic number of iterations, and the edge count never grows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platemark.operators.joins import lookup
from platemark.workspace import materialize


def find_component_roots(pairs: DataFrame) -> DataFrame:
    """Return each connected ``node`` with the minimum node of its component as ``root``.

    ``pairs`` is an edge list with two non-null columns of the same orderable type. Root nodes have
    no row of their own in the result.
    """
    node_cols = pairs.columns
    edges = pairs.select(
        F.greatest(*node_cols).alias("high"), F.least(*node_cols).alias("low")
    )
    edges = materialize(edges.filter(F.col("high") != F.col("low")).distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    return edges.toDF("node", "root")


def _lowest_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's higher neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _lowest_neighbours(edges).withColumnRenamed("high", "low")
    joined = lookup(edges, min_neighbours, ["low"], spread_by="high", how="left")
    return joined.select("high", F.coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbours to the minimum among them."""
    joined = lookup(edges, _lowest_neighbours(edges), ["high"], spread_by="low")
    child = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return joined.select(child.alias("high"), F.col("lowest").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a lower neighbour has degree one."""
    endpoints = edges.unpivot([], ["high", "low"], "end", "node")
    degrees = endpoints.groupBy("node").agg(
        F.count("*").alias("degree"),
        F.bool_or(F.col("end") == "high").alias("has_lower"),
    )
    return degrees.filter(F.col("has_lower") & (F.col("degree") > 1)).isEmpty()
