"""Visit history reports. A visit consists of all facts for one restaurant on one date.

Facts are always aggregated to visits before a window is applied. A restaurant has at most one
visit per calendar day, so window size is bounded by the number of days, not the number of facts.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from platemark.functions.inspections import (
    MISSING_GRADE,
    VISIT_KEY,
    cites_violation,
    has_letter_grade,
    is_critical,
    was_visited,
    worst_grade,
)
from platemark.sources.tables import Star


def visit_window() -> WindowSpec:
    """Return a window over each restaurant's visits, oldest first."""
    return Window.partitionBy("restaurant_id").orderBy("inspection_date")


def inspection_visits(facts: DataFrame) -> DataFrame:
    """Return one row per visit with its worst score, worst grade and distinct violation counts."""
    per_violation = facts.groupBy(*VISIT_KEY, "violation_description").agg(
        F.count("*").alias("records"),
        F.max("score").alias("score"),
        worst_grade().alias("grade"),
        F.bool_or(is_critical()).alias("critical"),
    )
    return (
        per_violation.withColumn("cited", cites_violation())
        .groupBy(*VISIT_KEY)
        .agg(
            F.sum("records").alias("records"),
            F.max("score").alias("score"),
            worst_grade().alias("grade"),
            F.count_if("cited").alias("violations"),
            F.count_if(F.col("cited") & F.col("critical")).alias("critical_violations"),
        )
    )


def current_grades(star: Star) -> DataFrame:
    """Return each restaurant's latest letter grade and the days since its last visit.

    Days are counted as of the latest inspection date in the fact table.
    """
    graded_record = F.when(
        has_letter_grade(), F.struct("inspection_date", "inspection_id", "grade")
    )
    latest = star.facts.groupBy("restaurant_id").agg(
        F.max(graded_record).alias("graded"),
        F.max("inspection_date").alias("last_inspected"),
    )
    as_of_date = star.facts.agg(F.max("inspection_date")).scalar()
    return star.restaurants.join(latest, "restaurant_id", "left").select(
        "restaurant_id",
        "name",
        "graded.grade",
        F.col("graded.inspection_date").alias("graded_on"),
        "last_inspected",
        F.datediff(as_of_date, "last_inspected").alias("days_since"),
    )


def grade_transitions(star: Star) -> DataFrame:
    """Return the count and share of transitions between consecutive letter grades per category."""
    from_grade_total = F.sum("transitions").over(
        Window.partitionBy("category", "from_grade")
    )
    return (
        star.facts.filter(has_letter_grade())
        .groupBy(*VISIT_KEY)
        .agg(worst_grade().alias("to_grade"))
        .withColumn("from_grade", F.lag("to_grade").over(visit_window()))
        .filter(F.col("from_grade").isNotNull())
        .join(star.restaurants, "restaurant_id")
        .groupBy("category", "from_grade", "to_grade")
        .agg(F.count("*").alias("transitions"))
        .withColumn("share", F.col("transitions") / from_grade_total)
    )


def reinspection_gaps(facts: DataFrame) -> DataFrame:
    """Summarize days to the next visit and score change, by year and grade of the earlier visit.

    The median is exact. Spark keeps one counter per distinct gap, so memory use is bounded by the
    date range.
    """
    next_date = F.lead("inspection_date").over(visit_window())
    next_score = F.lead("score").over(visit_window())
    return (
        facts.filter(was_visited())
        .groupBy(*VISIT_KEY)
        .agg(F.max("score").alias("score"), worst_grade().alias("grade"))
        .select(
            F.year("inspection_date").cast("bigint").alias("inspection_year"),
            F.coalesce("grade", F.lit(MISSING_GRADE)).alias("grade"),
            F.datediff(next_date, "inspection_date").alias("days"),
            (next_score.cast("bigint") - F.col("score")).alias("score_change"),
        )
        .filter(F.col("days").isNotNull())
        .groupBy("inspection_year", "grade")
        .agg(
            F.count("*").alias("pairs"),
            F.avg("days").alias("mean_days"),
            F.median("days").alias("median_days"),
            F.avg("score_change").alias("mean_score_change"),
        )
    )


def critical_streaks(facts: DataFrame, min_visits: int = 3) -> DataFrame:
    """Find streaks of consecutive visits with a critical violation and flag the ongoing ones."""
    streak_id = F.count_if(~F.col("critical")).over(
        visit_window().rowsBetween(Window.unboundedPreceding, 0)
    )
    is_latest = F.lead("inspection_date").over(visit_window()).isNull()
    return (
        facts.groupBy(*VISIT_KEY)
        .agg(F.bool_or(is_critical()).alias("critical"))
        .withColumns({"streak": streak_id, "is_latest": is_latest})
        .filter("critical")
        .groupBy("restaurant_id", "streak")
        .agg(
            F.min("inspection_date").alias("first_date"),
            F.max("inspection_date").alias("last_date"),
            F.count("*").alias("visits"),
            F.bool_or("is_latest").alias("ongoing"),
        )
        .filter(F.col("visits") >= min_visits)
        .drop("streak")
    )
