"""Violation frequency, recurrence and co-occurrence. Descriptions are matched exactly."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from platemark.functions.inspections import VISIT_KEY, cites_violation
from platemark.operators.cooccurrence import find_frequent_pairs
from platemark.operators.joins import lookup
from platemark.reports.joins import with_category
from platemark.reports.visits import visit_window
from platemark.sources.tables import Star
from platemark.workspace import materialize

VIOLATION_COLUMN = "violation_description"


def repeat_violations(facts: DataFrame) -> DataFrame:
    """Find violations that a restaurant was cited for at two consecutive visits.

    A citation is a recurrence when the same violation was last cited on the date of the
    restaurant's previous visit. Both windows run over distinct dates.
    """
    violation_window = Window.partitionBy("restaurant_id", VIOLATION_COLUMN)
    previous_citation_date = F.lag("inspection_date").over(
        violation_window.orderBy("inspection_date")
    )
    citations = (
        facts.filter(cites_violation())
        .select(*VISIT_KEY, VIOLATION_COLUMN)
        .distinct()
        .withColumns(
            {
                "previous": previous_citation_date,
                "cited_visits": F.count("*").over(violation_window),
            }
        )
    )
    previous_visit_date = F.lag("inspection_date").over(visit_window())
    visits = (
        facts.select(*VISIT_KEY).distinct().withColumn("previous", previous_visit_date)
    )
    return (
        citations.join(visits, [*VISIT_KEY, "previous"], "left_semi")
        .groupBy("restaurant_id", VIOLATION_COLUMN, "cited_visits")
        .agg(
            F.count("*").alias("recurrences"),
            F.max("inspection_date").alias("last_recurrence"),
        )
    )


def top_violations_per_cuisine(star: Star, top: int = 3) -> DataFrame:
    """Return each category's ``top`` violations by citation count; ties share a rank."""
    citations = with_category(star.facts.filter(cites_violation()), star.restaurants)
    violation_counts = materialize(
        citations.groupBy("category", VIOLATION_COLUMN).agg(
            F.count("*").alias("citations"),
            F.countDistinct("restaurant_id").alias("restaurants"),
        )
    )
    # A window sum would shuffle all of a category's descriptions to one task. The rank window
    # avoids this because Spark pushes its limit down before the shuffle.
    category_totals = violation_counts.groupBy(
        F.col("category").alias("of_category")
    ).agg(F.sum("citations").alias("all_citations"))
    rank_window = Window.partitionBy("category").orderBy(F.desc("citations"))
    return (
        violation_counts.withColumn("violation_rank", F.rank().over(rank_window))
        .filter(F.col("violation_rank") <= top)
        .join(category_totals, F.col("category").eqNullSafe(F.col("of_category")))
        .select(
            "category",
            VIOLATION_COLUMN,
            "citations",
            "restaurants",
            (F.col("citations") / F.col("all_citations")).alias("share"),
            F.col("violation_rank").cast("bigint"),
        )
    )


def violation_pairs(facts: DataFrame, min_visits: int = 5) -> DataFrame:
    """Return violation pairs that co-occur in at least ``min_visits`` visits, with their lift.

    Descriptions can be long, so each is encoded as its lowest ``inspection_id`` to count pairs.
    """
    citations = facts.filter(cites_violation())
    violation_codes = materialize(
        citations.groupBy(VIOLATION_COLUMN)
        .agg(F.min("inspection_id").alias("item"), F.count("*").alias("facts"))
        .filter(F.col("facts") >= min_visits)
        .drop("facts")
    )
    encoded_df = lookup(
        citations,
        violation_codes,
        [VIOLATION_COLUMN],
        spread_by="inspection_id",
        how="left",
    )
    visit_items = materialize(encoded_df.select(*VISIT_KEY, "item").distinct())
    cited_visit_count = visit_items.agg(
        F.countDistinct(*VISIT_KEY).cast("double")
    ).scalar()
    support_product = F.col("groups_a").cast("double") * F.col("groups_b")
    return (
        find_frequent_pairs(
            visit_items.filter(F.isnotnull("item")), VISIT_KEY, min_visits
        )
        .join(violation_codes.toDF("text_a", "item_a"), "item_a")
        .join(violation_codes.toDF("text_b", "item_b"), "item_b")
        .select(
            F.least("text_a", "text_b").alias("violation_a"),
            F.greatest("text_a", "text_b").alias("violation_b"),
            F.col("both").alias("visits"),
            (F.col("both") * cited_visit_count / support_product).alias("lift"),
        )
    )
