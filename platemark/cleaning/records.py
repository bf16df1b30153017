"""Cleaning transformations. Raw rows have ``batch_id``, ``row_id`` and the ten string fields.

Deduplication runs before standardization, so differently formatted versions of a record are all
kept. Partial aggregation collapses any number of duplicates within each task before the shuffle.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platemark.functions.dates import MONTH_FIRST, DateFormat, parse_date
from platemark.functions.inspections import (
    MISSING_GRADE,
    MISSING_NAME,
    NO_VIOLATION,
    MISSING_ZIPCODE,
    UNKNOWN,
)
from platemark.functions.scores import coerce_score
from platemark.functions.text import (
    fingerprint,
    null_if_missing,
    strip_float_artifacts,
    title_case,
)
from platemark.operators.repeats import split_off_singles
from platemark.operators.sizes import should_reduce_shuffle
from platemark.schemas import FIELDS

# Category values treated as missing (case-insensitive).
_EMPTY_CATEGORIES = ("nan", "none")


@dataclass(frozen=True)
class CleaningRules:
    """Rules for standardizing field values. The defaults match the published warehouse.

    ``missing_label`` replaces a missing name or borough. ``score_fill`` replaces a missing or
    invalid score; None leaves it null, excluding it from averages. ``date_spellings`` lists the
    date formats in priority order, which determines how ambiguous dates are parsed.
    """

    missing_label: str = MISSING_NAME
    score_fill: int | None = 0
    date_spellings: tuple[DateFormat, ...] = MONTH_FIRST

    def value(self, field: str, column: str | None = None) -> Column:
        """Return the cleaning expression for ``field``, reading from ``column`` if given."""
        raw_value = F.col(column or field)
        match field:
            case "name" | "borough":
                return F.coalesce(title_case(raw_value), F.lit(self.missing_label))
            case "category":
                has_cuisine = ~F.lower(raw_value).isin(*_EMPTY_CATEGORIES)
                return F.when(has_cuisine, title_case(raw_value)).otherwise(UNKNOWN)
            case "zipcode":
                return strip_float_artifacts(
                    F.coalesce(raw_value, F.lit(MISSING_ZIPCODE))
                )
            case "inspection_date":
                return parse_date(raw_value, self.date_spellings)
            case "score":
                return coerce_score(raw_value, self.score_fill)
            case "grade":
                return F.coalesce(raw_value, F.lit(MISSING_GRADE))
            case "violation_description":
                return F.coalesce(raw_value, F.lit(NO_VIOLATION))
            case _:
                return raw_value

    def apply(self, df: DataFrame, fields: Iterable[str] = FIELDS) -> DataFrame:
        """Clean the given fields. Missing values must already be converted to null."""
        return df.withColumns({field: self.value(field) for field in fields})


DEFAULT_RULES = CleaningRules()


def nullify_missing_values(df: DataFrame) -> DataFrame:
    """Replace missing-value tokens with null in all ten fields."""
    return df.withColumns({name: null_if_missing(name) for name in FIELDS})


def with_fingerprint(raw: DataFrame) -> DataFrame:
    """Apply ``nullify_missing_values`` and add a ``fingerprint`` shared by duplicate records."""
    return nullify_missing_values(raw).withColumn("fingerprint", fingerprint(FIELDS))


def collapse_duplicates(df: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate each batch on ``columns``, keeping the lowest ``row_id`` and counting ``copies``.

    Jobs that need only a few fields can pass those plus ``fingerprint`` to reduce shuffle size.
    """
    # Spark hashes a single struct faster than the equivalent separate string keys.
    return (
        df.groupBy("batch_id", F.struct(*columns).alias("record"))
        .agg(F.min("row_id").alias("row_id"), F.count("*").alias("copies"))
        .select("batch_id", "record.*", "row_id", "copies")
    )


def deduplicate_records(raw: DataFrame) -> DataFrame:
    """Convert missing values to null and deduplicate each batch on all fields.

    For large tables, only duplicate candidates are shuffled and compared.
    """
    df = nullify_missing_values(raw).select("batch_id", *FIELDS, "row_id")
    if not should_reduce_shuffle(df):
        return collapse_duplicates(df, *FIELDS)
    unique_df, candidates_df = split_off_singles(df, ["batch_id", *FIELDS])
    deduped_df = unique_df.withColumn("copies", F.lit(1)).unionByName(
        collapse_duplicates(candidates_df, *FIELDS)
    )
    # The generator is an optimizer barrier: fused with the scan, the cleaning expressions are too
    # large to compile.
    return deduped_df.select(F.inline(F.array(F.struct(*deduped_df.columns))))


def standardize_records(
    raw: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Deduplicate and clean records. Unparseable dates are kept as null so they can be counted."""
    return rules.apply(deduplicate_records(raw))


def has_date() -> Column:
    """Return the validity predicate for standardized records: ``inspection_date`` is not null."""
    return F.isnotnull("inspection_date")


def select_valid_records(standardized_df: DataFrame) -> DataFrame:
    """Drop rows with a null date and select ``row_id``, ``batch_id`` and the ten cleaned fields."""
    return standardized_df.filter(has_date()).select("row_id", "batch_id", *FIELDS)


def clean(raw: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Deduplicate each batch, standardize values and drop rows without a valid date."""
    return select_valid_records(standardize_records(raw, rules))


def select_valid_raw_records(raw: DataFrame, *fields: str) -> DataFrame:
    """Select the given fields, without standardizing them, from the rows that cleaning keeps.

    This lets jobs aggregate first and evaluate the cleaning rules on far fewer values.
    """
    valid_df = raw.filter(F.isnotnull(DEFAULT_RULES.value("inspection_date")))
    deduped_df = collapse_duplicates(with_fingerprint(valid_df), "fingerprint", *fields)
    return deduped_df.select("row_id", "batch_id", *fields)


def count_clean_values(
    raw: DataFrame, fields: Sequence[str], *group_cols: str
) -> DataFrame:
    """Count rows (``raw_rows``) and raw variants (``spellings``) per ``field`` and ``clean_value``.

    Rows are aggregated by raw value first, so the rules are evaluated once per variant.
    """
    clean_exprs = (
        F.when(F.col("field") == f, DEFAULT_RULES.value(f, "text")) for f in fields
    )
    return (
        nullify_missing_values(raw)
        .unpivot(list(group_cols), list(fields), "field", "text")
        .groupBy(*group_cols, "field", "text")
        .count()
        .groupBy(*group_cols, "field", F.coalesce(*clean_exprs).alias("clean_value"))
        .agg(F.sum("count").alias("raw_rows"), F.count("*").alias("spellings"))
    )


def cleaning_count_aggs() -> list[Column]:
    """Return aggregates over standardized records that reconcile with the raw row count."""
    rows_read = F.coalesce(F.sum("copies"), F.lit(0))
    return [
        rows_read.alias("rows_read"),
        (rows_read - F.count("*")).alias("duplicates_removed"),
        F.count(F.when(~has_date(), 1)).alias("dates_dropped"),
        F.count("inspection_date").alias("rows_kept"),
    ]
