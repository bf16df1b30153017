"""Filtered reads from a live warehouse, using partition pruning and data skipping."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platemark.operators.bloom import flag_possible_matches
from platemark.operators.sizes import fits_broadcast, materialize_for_size_estimate
from platemark.reports.joins import denormalize_facts
from platemark.sources.store import Version
from platemark.sources.tables import Star
from platemark.warehouse.tables import get_star

# Maps each supported selector to the SQL expression it filters on in the denormalized facts.
SELECTORS = {
    "year": "year(inspection_date)",
    "restaurant": "restaurant_id",
    "location": "location_id",
    "borough": "borough",
    "category": "category",
}


def select_facts(version: Version, selector: str, value: int | str | None) -> DataFrame:
    """Return the denormalized facts where ``selector`` equals ``value``; None matches nulls.

    Year filters use partition pruning. Location filters skip data using file and page min/max
    statistics, and restaurant filters use Bloom filters. Restaurant, borough and category filters
    are applied to their dimension before the join.
    """
    star = get_star(version, years=[value] if selector == "year" else None)
    filter_col = F.expr(SELECTORS[selector])
    predicate = filter_col.isNull() if value is None else filter_col == value
    if selector in ("restaurant", "location"):
        # Large joins sample the facts first, and a post-join filter is not pushed into that scan.
        star = star._replace(facts=star.facts.filter(predicate))
    if selector == "restaurant":
        star = star._replace(
            restaurants=materialize_for_size_estimate(
                star.restaurants.filter(predicate)
            )
        )
    if selector == "category" and value is not None:
        star = _filter_star_by_restaurants(star, predicate)
    return denormalize_facts(star, "left").filter(predicate)


def _filter_star_by_restaurants(star: Star, predicate: Column) -> Star:
    """Filter the restaurants; if too large to broadcast, Bloom-filter the facts to reduce shuffle."""
    restaurants = materialize_for_size_estimate(star.restaurants.filter(predicate))
    if fits_broadcast(restaurants):
        return star._replace(restaurants=restaurants)
    flagged = flag_possible_matches(
        star.facts, restaurants.select("restaurant_id"), "_may_match"
    )
    return star._replace(
        restaurants=restaurants, facts=flagged.filter("_may_match").drop("_may_match")
    )
