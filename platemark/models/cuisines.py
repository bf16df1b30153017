"""Predict a restaurant's cuisine from its name using a decision list.

The features of a name are its tokens, the full name, which identifies chains, and an empty default
feature shared by all names. Each feature predicts its most frequent cuisine, and the feature with
the highest confidence is used. The model is a table of counts, so a restaurant's own row can be
subtracted, which gives exact leave-one-out predictions from a single fit.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from platemark.functions.inspections import GENERAL, UNKNOWN
from platemark.functions.text import words
from platemark.operators.joins import lookup
from platemark.operators.sizes import ensure_parallelism
from platemark.workspace import materialize


def predict_categories(restaurants: DataFrame) -> DataFrame:
    """Return each restaurant's ``predicted_category``, trained on all other ``labelled`` rows."""
    is_labelled = F.coalesce(~F.col("category").isin(UNKNOWN, GENERAL), F.lit(False))
    full_name = F.concat_ws(" ", F.lit("="), "words")
    tokenized = ensure_parallelism(restaurants, "restaurant_id").withColumn(
        "words", words(F.col("name"))
    )
    features = tokenized.select(
        "restaurant_id",
        "category",
        is_labelled.alias("labelled"),
        F.explode(F.array_union("words", F.array(full_name, F.lit("")))).alias("clue"),
    )
    votes = lookup(
        features,
        _top_categories(features),
        ["clue"],
        spread_by="restaurant_id",
        how="left",
    )

    own_vote = F.col("category").eqNullSafe(F.col("candidate")).cast("int")
    support = F.col("count") - own_vote
    coverage = F.col("total") - F.col("labelled").cast("int")
    # Smooth the confidence to penalize low support; a single supporting restaurant scores zero.
    confidence = (support - 1) / (coverage + 1)
    best_rule = F.min(F.when(support > 0, F.struct(-confidence, coverage, "candidate")))
    return (
        votes.select("*", F.inline_outer("leaders"))
        .groupBy("restaurant_id", "category", "labelled")
        .agg(best_rule["candidate"].alias("predicted_category"))
    )


def _top_categories(features: DataFrame) -> DataFrame:
    """Return each feature's ``total`` and top two cuisines, which suffice for leave-one-out."""
    counts = materialize(
        features.filter("labelled")
        .groupBy("clue", F.col("category").alias("candidate"))
        .count()
    )
    rank = F.row_number().over(
        Window.partitionBy("clue").orderBy(F.desc("count"), "candidate")
    )
    top_candidates = (
        counts.withColumn("place", rank)
        .filter(F.col("place") <= 2)
        .groupBy("clue")
        .agg(F.collect_list(F.struct("candidate", "count")).alias("leaders"))
    )
    totals = counts.groupBy("clue").agg(F.sum("count").alias("total"))
    return materialize(top_candidates.join(totals, "clue"))
