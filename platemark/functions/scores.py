"""Parse penalty scores from free text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_SCORE = 2**31 - 1

# Stricter than Spark's cast, which also accepts 12d, inf and hexadecimal floats.
_DECIMAL_NUMBER = r"\A *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *+\z"


def _parse_number(text: Column) -> Column:
    return F.when(text.rlike(_DECIMAL_NUMBER), text).try_cast("double")


def coerce_score(text: Column, default: int | None = 0) -> Column:
    """Parse an integer score, clamping negatives to 0. Use ``default`` if null or invalid."""
    score = _parse_number(text).try_cast("int")
    return F.coalesce(F.when(score < 0, 0).otherwise(score), F.lit(default).cast("int"))


def classify_score(text: Column) -> Column:
    """Classify a raw score as ``missing`` (null), ``bad``, ``negative`` or ``ok``."""
    number = _parse_number(text)
    return (
        F.when(text.isNull(), "missing")
        .when(number.isNull() | (number >= MAX_SCORE + 1), "bad")
        .when(number <= -1, "negative")
        .otherwise("ok")
    )
