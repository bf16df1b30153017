"""Use related rows to infer values that the row-level cleaning rules cannot recover."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platemark.functions.dates import DAY_FIRST_SLASHES, parse_date
from platemark.functions.inspections import MISSING_ZIPCODE, UNKNOWN_BOROUGHS
from platemark.functions.text import most_frequent, null_if_missing
from platemark.operators.joins import lookup
from platemark.operators.sizes import ensure_parallelism
from platemark.sources.tables import Star
from platemark.workspace import materialize

VISIT_LEVEL_FIELDS = ("zipcode", "category", "score", "grade")


def impute_visit_fields(raw: DataFrame) -> DataFrame:
    """Return the most frequent value within the same visit for each missing visit-level field."""
    visit_date = parse_date(F.col("inspection_date")).alias("day")
    field_exprs = (
        null_if_missing(name).alias(name)
        for name in ("restaurant_id", *VISIT_LEVEL_FIELDS)
    )
    unpivoted_df = (
        materialize(
            ensure_parallelism(raw, "row_id").select("row_id", visit_date, *field_exprs)
        )
        .dropna(subset=["restaurant_id", "day"])
        .unpivot(
            ["row_id", "restaurant_id", "day"],
            list(VISIT_LEVEL_FIELDS),
            "field",
            "text",
        )
    )
    join_keys = ["restaurant_id", "day", "field"]
    modes_df = (
        unpivoted_df.groupBy(*join_keys, "text")
        .agg(F.count("text").alias("votes"))
        .groupBy(*join_keys)
        .agg(
            most_frequent("text", "votes").alias("filled_value"),
            F.max("votes").alias("support"),
            F.bool_or(F.isnull("text")).alias("has_gap"),
        )
        .filter("has_gap")
    )
    missing_df = unpivoted_df.filter(F.isnull("text"))
    imputed_df = lookup(missing_df, modes_df, join_keys, spread_by="row_id", how="left")
    return imputed_df.select("row_id", "field", "filled_value", "support")


def resolve_slash_dates(raw: DataFrame) -> DataFrame:
    """Resolve each restaurant's ambiguous slash-separated dates, such as 04/03.

    A visit spans several rows whose date formats can differ. A candidate date's support is the
    number of the restaurant's rows that parse to it unambiguously. ``resolved_date`` is set when
    exactly one candidate has support. If both do, it is null because the rows could belong to
    either visit.
    """
    raw_text = F.col("raw_text")
    candidates = {
        "month_first": parse_date(raw_text),
        "day_first": parse_date(raw_text, DAY_FIRST_SLASHES),
    }
    date_counts_df = materialize(
        raw.filter(F.isnotnull(null_if_missing("restaurant_id")))
        .groupBy("restaurant_id", F.col("inspection_date").alias("raw_text"))
        .agg(F.count("*").alias("raw_rows"))
        .withColumns(candidates)
    )
    is_unambiguous = F.col("month_first") == F.col("day_first")
    unambiguous_df = (
        date_counts_df.filter(is_unambiguous)
        .groupBy("restaurant_id", "day_first")
        .sum("raw_rows")
    )

    ambiguous_df = date_counts_df.filter(~is_unambiguous)
    for date_col in candidates:
        support_df = unambiguous_df.toDF(
            "restaurant_id", date_col, f"{date_col}_support"
        )
        ambiguous_df = ambiguous_df.join(
            support_df, ["restaurant_id", date_col], "left"
        ).fillna(0)
    day_first_supported = F.col("day_first_support") > 0
    month_first_supported = F.col("month_first_support") > 0
    supported_date = F.when(day_first_supported, F.col("day_first")).otherwise(
        F.col("month_first")
    )
    resolved_date = F.when(day_first_supported != month_first_supported, supported_date)
    result_df = ambiguous_df.select(
        *date_counts_df.columns, "month_first_support", "day_first_support"
    )
    return result_df.withColumn("resolved_date", resolved_date)


def infer_boroughs(star: Star) -> DataFrame:
    """Infer the borough for locations that have a zip code but an unknown borough.

    Selects the known borough with the most fact rows in the zip code. ``share`` is its fraction of
    the zip code's fact rows that have a known borough.
    """
    fact_counts_df = star.facts.groupBy("location_id").agg(F.count("*").alias("facts"))
    known_zipcode_df = star.locations.filter(F.col("zipcode") != MISSING_ZIPCODE)
    locations_df = known_zipcode_df.join(fact_counts_df, "location_id", "left").fillna(
        {"facts": 0}
    )
    is_unknown = F.col("borough").isin(*UNKNOWN_BOROUGHS)
    top_borough_df = (
        locations_df.filter(~is_unknown & (F.col("facts") > 0))
        .groupBy("zipcode", "borough")
        .agg(F.sum("facts").alias("facts"))
        .groupBy("zipcode")
        .agg(
            most_frequent("borough", "facts").alias("likely_borough"),
            (F.max("facts") / F.sum("facts")).alias("share"),
        )
    )
    inferred_df = locations_df.filter(is_unknown).join(
        top_borough_df, "zipcode", "left"
    )
    return inferred_df.select(
        "location_id", "borough", "zipcode", "facts", "likely_borough", "share"
    )
