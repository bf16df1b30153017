"""Join dimension attributes to facts. Unmatched facts are dropped by default."""

from functools import partial

from pyspark.sql import Column, DataFrame

from platemark.functions.inspections import total_aggs
from platemark.operators.codes import shuffle_with_dictionary_encoding
from platemark.operators.joins import lookup
from platemark.operators.sizes import fits_broadcast
from platemark.sources.tables import Star

WIDE_COLUMNS = (
    "inspection_id",
    "restaurant_id",
    "name",
    "category",
    "location_id",
    "borough",
    "zipcode",
    "inspection_date",
    "score",
    "grade",
    "violation_description",
    "critical_flag",
)


def with_borough(facts: DataFrame, locations: DataFrame) -> DataFrame:
    """Add the borough from the location dimension to each fact."""
    boroughs = locations.select("location_id", "borough")
    return lookup(facts, boroughs, ["location_id"], spread_by="inspection_id")


def with_category(facts: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Add the category from the restaurant dimension to each fact."""
    categories = restaurants.select("restaurant_id", "category")
    return lookup(facts, categories, ["restaurant_id"], spread_by="inspection_id")


def aggregate_by_restaurant(
    facts: DataFrame, restaurants: DataFrame, *group_cols: Column | str
) -> DataFrame:
    """Aggregate facts by restaurant and ``group_cols``, adding the restaurant name and category.

    Aggregating before the join avoids skew: even the busiest restaurant is reduced to a few rows.
    """
    return (
        facts.groupBy("restaurant_id", *group_cols)
        .agg(*total_aggs())
        .join(restaurants, "restaurant_id")
    )


def denormalize_facts(star: Star, how: str = "inner") -> DataFrame:
    """Join the star schema into one wide table; ``how="left"`` keeps unmatched facts.

    Any fact columns not in ``WIDE_COLUMNS`` come first.
    """
    facts_with_location = lookup(
        star.facts, star.locations, ["location_id"], spread_by="inspection_id", how=how
    )
    join_restaurants = partial(
        lookup,
        table=star.restaurants,
        keys=["restaurant_id"],
        spread_by="inspection_id",
        how=how,
        probe=star.facts,
    )
    if fits_broadcast(star.restaurants):
        wide_df = join_restaurants(facts_with_location)
    else:
        wide_df = shuffle_with_dictionary_encoding(
            facts_with_location, "violation_description", join_restaurants, star.facts
        )
    extra_cols = [name for name in star.facts.columns if name not in WIDE_COLUMNS]
    return wide_df.select(*extra_cols, *WIDE_COLUMNS)
