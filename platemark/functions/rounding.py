"""Exact rounding of ratios to two decimal places, with ties rounded away from zero.

Floating-point division can round ties incorrectly: 23 / 160 is 14.375%, but rounds to 14.37.
These functions use integer arithmetic until the final step.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _rounded_ratio(numerator_col: str, denominator_col: str, factor: int) -> Column:
    numerator = F.col(numerator_col).cast("decimal(20,0)")
    denominator = F.col(denominator_col).cast("decimal(20,0)")
    rounding_offset = F.when(numerator < 0, -denominator).otherwise(denominator)
    divisor = F.when(denominator > 0, denominator * 2)
    return (
        F.call_function("div", numerator * (200 * factor) + rounding_offset, divisor)
        / 100.0
    )


def rounded_mean(sum_col: str, count_col: str) -> Column:
    """Return the rounded mean from integer sum and count columns, or null if the count is 0."""
    return _rounded_ratio(sum_col, count_col, 1)


def rounded_percent(count_col: str, total_col: str) -> Column:
    """Return a count as a rounded percentage of a total, or null if the total is 0."""
    return _rounded_ratio(count_col, total_col, 100)
