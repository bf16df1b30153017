"""K-means clustering with cluster ids ordered by a ranking metric."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def assign_ranked_clusters(
    points: DataFrame, estimator: KMeans, rank_by: Column
) -> DataFrame:
    """Cluster rows by ``features`` and add a ``cluster`` id.

    Clusters are numbered from 1 in ascending order of the ``rank_by`` aggregate. There are fewer
    than k clusters if there are fewer than k distinct points.
    """
    feature_hash = F.xxhash64("features")
    (has_distinct_points,) = points.agg(
        F.min(feature_hash) != F.max(feature_hash)
    ).first()
    if not has_distinct_points:
        # KMeans fails with fewer than two distinct points.
        return points.withColumn("cluster", F.lit(1))

    predictions = estimator.fit(points).transform(points)
    ranked = (
        predictions.groupBy("prediction")
        .agg(rank_by.alias("rank"))
        .orderBy("rank", "prediction")
    )
    cluster_order = [row.prediction for row in ranked.take(estimator.getK())]
    cluster_id = F.array_position(F.lit(cluster_order), F.col("prediction")).cast("int")
    return predictions.withColumn("cluster", cluster_id)
