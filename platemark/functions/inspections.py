"""What the values of an inspection record mean, and the totals that reports are built from."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# Values with a fixed meaning in the warehouse.
CRITICAL = "Critical"
NOT_CRITICAL = "Not Critical"
MISSING_NAME = "Nan"
UNKNOWN = "Unknown"
GENERAL = "General"
UNKNOWN_BOROUGHS = (MISSING_NAME, UNKNOWN, "0")
MISSING_ZIPCODE = "00000"
MISSING_GRADE = "N/A"
NO_VIOLATION = "No violation recorded"
NOT_VISITED_DATE = date(1900, 1, 1)
LETTER_GRADES = ("A", "B", "C")

# The facts of one visit share these columns.
VISIT_KEY = ("restaurant_id", "inspection_date")

TOTAL_COLUMNS = ("total_inspections", "critical_violations", "score_sum", "scores")


def is_critical() -> Column:
    """Whether a fact is flagged exactly ``Critical``; never null."""
    return F.col("critical_flag").eqNullSafe(CRITICAL)


def cites_violation() -> Column:
    """True for a fact that names a violation."""
    return F.col("violation_description") != NO_VIOLATION


def was_visited() -> Column:
    """True unless a fact has the date that marks a restaurant as not yet visited."""
    return F.col("inspection_date") != date_literal(NOT_VISITED_DATE)


def date_literal(day: date) -> Column:
    """A constant date that does not pass through the machine's time zone."""
    return F.lit(day.isoformat()).cast("date")


def has_letter_grade() -> Column:
    """True for a fact graded exactly ``A``, ``B`` or ``C``."""
    return F.col("grade").isin(*LETTER_GRADES)


def worst_grade() -> Column:
    """Aggregate: the worst letter grade, compared as a number so that no sort is needed."""
    return F.char(F.max(F.when(has_letter_grade(), F.ascii("grade"))))


def total_aggs() -> list[Column]:
    """Aggregates: the ``TOTALS`` of a group of facts. Those that go unused cost nothing."""
    return [
        F.count("*").alias("total_inspections"),
        F.count_if(is_critical()).alias("critical_violations"),
        F.sum("score").alias("score_sum"),
        F.count("score").alias("scores"),
    ]


def rollup_total_aggs() -> list[Column]:
    """Aggregates: the ``TOTALS`` of a group from those of its parts."""
    return [F.sum(name).alias(name) for name in TOTAL_COLUMNS]


def mean_score() -> Column:
    """The unrounded mean score from ``TOTALS``; null without scores."""
    return F.try_divide("score_sum", "scores")
