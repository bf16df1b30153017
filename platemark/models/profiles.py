"""Risk profiles: k-means clusters of the restaurants' inspection records."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platemark.functions.inspections import is_critical
from platemark.models.clustering import assign_ranked_clusters
from platemark.workspace import materialize

FEATURE_COLUMNS = ["mean_score", "critical_share", "a_share"]


def build_risk_profiles(
    facts: DataFrame, num_profiles: int = 5, seed: int = 0
) -> DataFrame:
    """Return each scored restaurant's features and ``profile`` (1 has the best mean score)."""
    metrics = materialize(
        facts.groupBy("restaurant_id")
        .agg(
            F.avg("score").alias("mean_score"),
            F.avg(is_critical().cast("int")).alias("critical_share"),
            F.avg(F.col("grade").eqNullSafe("A").cast("int")).alias("a_share"),
        )
        .filter(F.isnotnull("mean_score"))
    )
    if metrics.isEmpty():
        return metrics.withColumn("profile", F.lit(1))

    points = VectorAssembler(inputCols=FEATURE_COLUMNS, outputCol="measures").transform(
        metrics
    )
    points = (
        StandardScaler(inputCol="measures", outputCol="features")
        .fit(points)
        .transform(points)
    )
    estimator = KMeans(k=num_profiles, seed=seed, maxIter=30, tol=0.01)
    clustered = assign_ranked_clusters(points, estimator, F.avg("mean_score"))
    return clustered.select(
        "restaurant_id", *FEATURE_COLUMNS, F.col("cluster").alias("profile")
    )
