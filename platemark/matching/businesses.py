"""Match raw rows on the site key: zip code and lowercased name."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platemark.cleaning.records import nullify_missing_values
from platemark.functions.inspections import MISSING_ZIPCODE, UNKNOWN
from platemark.functions.text import normalize_name, strip_float_artifacts
from platemark.operators.components import find_component_roots
from platemark.operators.edits import find_one_edit_pairs
from platemark.operators.joins import lookup
from platemark.workspace import materialize

SITE_KEY = ["zipcode", "name"]


def _with_site_key(raw: DataFrame) -> DataFrame:
    """Normalize ``name`` and ``zipcode``, replacing empty or placeholder values with null."""
    return nullify_missing_values(raw).withColumns(
        {
            "name": F.nullif(normalize_name(F.col("name")), F.lit("")),
            "zipcode": F.nullif(
                strip_float_artifacts(F.col("zipcode")), F.lit(MISSING_ZIPCODE)
            ),
        }
    )


def find_similar_names(raw: DataFrame) -> DataFrame:
    """Return all name pairs at edit distance 1 within a zip code, with each name's row count."""
    sites = materialize(
        _with_site_key(raw)
        .dropna(subset=SITE_KEY)
        .groupBy(*SITE_KEY)
        .agg(F.min("row_id").alias("first_row"), F.count("*").alias("rows"))
    )
    pairs = find_one_edit_pairs(sites, key="first_row", text="name", within="zipcode")
    return pairs.select(
        F.col("zipcode_a").alias("zipcode"), "name_a", "name_b", "rows_a", "rows_b"
    )


def link_permits(raw: DataFrame) -> DataFrame:
    """Map each permit number to a business: a connected component of permits that share sites.

    Each permit is linked to its site's lowest permit number rather than to every other permit, so
    the number of edges stays linear in the number of permits at a site.
    """
    permits = _with_site_key(raw).filter(F.isnotnull("restaurant_id"))
    permits = materialize(permits.select("restaurant_id", *SITE_KEY).distinct())
    permits_with_site = permits.dropna(subset=SITE_KEY).filter(
        F.col("name") != UNKNOWN.lower()
    )
    shared_sites = (
        permits_with_site.groupBy(*SITE_KEY)
        .agg(F.min("restaurant_id").alias("lowest"), F.count("*").alias("permits"))
        .filter(F.col("permits") > 1)
    )
    edges = lookup(permits_with_site, shared_sites, SITE_KEY, spread_by="restaurant_id")
    roots = find_component_roots(edges.select("restaurant_id", "lowest"))

    roots = roots.toDF("restaurant_id", "business_id")
    sizes = roots.groupBy("business_id").agg((F.count("*") + 1).alias("members"))
    assignments = (
        permits.select("restaurant_id")
        .distinct()
        .join(roots, "restaurant_id", "left")
        .withColumn("business_id", F.coalesce("business_id", "restaurant_id"))
    )
    with_sizes = lookup(
        assignments, sizes, ["business_id"], spread_by="restaurant_id", how="left"
    )
    return with_sizes.select("restaurant_id", "business_id", "members").fillna(
        {"members": 1}
    )
