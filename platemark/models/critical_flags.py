"""Classify violations as critical or not from their description text.

Descriptions are heavily duplicated, so training and scoring run on distinct texts, with the
fact row count as the sample weight.
"""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platemark.functions.inspections import (
    CRITICAL,
    NOT_CRITICAL,
    date_literal,
    is_critical,
)
from platemark.functions.text import words
from platemark.operators.joins import lookup
from platemark.workspace import materialize


def predict_flags(facts: DataFrame, train_cutoff: date) -> DataFrame:
    """Train on labelled facts before ``train_cutoff`` and predict P(``Critical``) for the rest."""
    has_label = F.coalesce(
        F.col("critical_flag").isin(CRITICAL, NOT_CRITICAL), F.lit(False)
    )
    is_training = has_label & (F.col("inspection_date") < date_literal(train_cutoff))
    facts = facts.withColumn("text", F.coalesce("violation_description", F.lit("")))
    label = F.when(is_training, is_critical().cast("double")).alias("label")
    texts = materialize(facts.groupBy("text", label).agg(F.count("*").alias("weight")))

    probabilities = _predict_probabilities(
        texts.filter(F.isnotnull("label")), texts.filter(F.isnull("label"))
    )
    to_score = facts.filter(~is_training).select(
        "text", "inspection_id", "critical_flag"
    )
    scored = lookup(
        to_score, materialize(probabilities), ["text"], spread_by="inspection_id"
    )
    flag = F.when(F.col("p_critical") >= 0.5, CRITICAL).otherwise(NOT_CRITICAL)
    return scored.drop("text").withColumn("predicted_flag", flag)


def _predict_probabilities(examples: DataFrame, texts: DataFrame) -> DataFrame:
    """Predict ``p_critical`` per text, using a Laplace-smoothed prior if a class is missing."""
    weights = dict(examples.groupBy("label").agg(F.sum("weight")).collect())
    if len(weights) < 2:
        prior = (weights.get(1.0, 0) + 1) / (sum(weights.values()) + 2)
        return texts.select("text", F.lit(prior).alias("p_critical"))
    # Texts that differ only in numbers tokenize identically, so merge them into one example.
    grouped = examples.groupBy(words(F.col("text")).alias("words"), "label")
    training = materialize(grouped.agg(F.sum("weight").alias("weight")))
    estimator = LogisticRegression(
        weightCol="weight", regParam=1e-4, standardization=False, maxIter=20
    )
    model = estimator.fit(_with_features(training))
    # The summary references the session, which is not serializable once it has observed a query.
    model._java_obj.setSummary(training.sparkSession._jvm.scala.Option.empty())
    scored = model.transform(
        _with_features(texts.withColumn("words", words(F.col("text"))))
    )
    return scored.select(
        "text", vector_to_array(F.col("probability"))[1].alias("p_critical")
    )


def _with_features(texts: DataFrame) -> DataFrame:
    """Add hashed unigram and trigram features. Trigrams tie a problem to the item it affects."""
    with_trigrams = NGram(n=3, inputCol="words", outputCol="phrases").transform(texts)
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=2**15, binary=True
    )
    return hashing_tf.transform(
        with_trigrams.withColumn("terms", F.concat("words", "phrases"))
    )
