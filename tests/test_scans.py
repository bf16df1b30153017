"""Tests that warehouse jobs limit repeated scans while still processing every row correctly."""

import pytest
from platemark.plans.rebuild import rebuild
from platemark.schemas import LOCATION, REMOVAL_REQUEST_SCHEMA, RESTAURANT_SCHEMA
from platemark.warehouse.reading import select_facts
from platemark.warehouse.removal import delete_with_cascade
from platemark.warehouse.tables import (
    FACT_LAYOUT,
    FACTS,
    LOCATIONS,
    RESTAURANTS,
    load_log,
    update_key_high_water_mark,
    get_star,
)
from tests.costs import ROWS, measured
from tests.support import (
    NOON,
    to_multiset,
    make_facts_df,
    make_df,
    make_raw_df,
    settings,
)

COUNTS = (
    "rows_read",
    "duplicates_removed",
    "dates_dropped",
    "rows_kept",
    "facts_loaded",
)


def test_chunked_rebuild_processes_each_edge_case_batch_once(spark, store):
    batches = {
        1: [{}, {}],
        2: [{"restaurant_id": None}],
        3: [{"inspection_date": None}],
    }
    raw_df = make_raw_df(spark, batches)
    assert rebuild(store, raw_df.limit(0)) == 0
    assert [rebuild(store, raw_df, batches_per_step=2), rebuild(store, raw_df)] == [
        3,
        0,
    ]
    log_df = load_log(store.current()).select("batch_id", "status", "facts_loaded")
    assert sorted(log_df.collect()) == [
        (1, "loaded", 1),
        (2, "refused", 0),
        (3, "loaded", 0),
    ]


def publish_star(store, restaurants_df, facts_df):
    locations = [(key, "North", str(key)) for key in range(10)]
    txn = store.begin()
    txn.replace(RESTAURANTS, restaurants_df)
    txn.replace(LOCATIONS, make_df(store.spark, LOCATION, locations))
    update_key_high_water_mark(txn, FACTS, txn.append(FACTS, facts_df, FACT_LAYOUT))
    txn.publish()
    return store


@pytest.fixture
def many_restaurants(spark, store):
    """Build a warehouse with one fact per restaurant and a distinct year for each of ten locations."""
    ids_df = spark.range(ROWS).selectExpr("id", "string(id) AS restaurant_id")
    restaurants_df = ids_df.selectExpr(
        "restaurant_id", "md5(restaurant_id) AS name", "'Tea' AS category"
    )
    facts_df = ids_df.selectExpr(
        "id AS inspection_id",
        "restaurant_id",
        "id % 10 AS location_id",
        "make_date(2000 + int(id % 10), 1, 1) AS inspection_date",
        "'Dust' AS violation_description",
    )
    return publish_star(store, restaurants_df, facts_df)


@pytest.mark.parametrize(
    "by, value, count", [("restaurant", "7", 1), ("location", 7, ROWS // 10)]
)
def test_read_by_key_does_not_sample_all_facts(
    spark, many_restaurants, by, value, count
):
    with measured(spark) as metrics:
        result = select_facts(many_restaurants.current(), by, value).collect()
    assert to_multiset((fact.zipcode, fact.category) for fact in result) == {
        ("7", "Tea"): count
    }
    assert metrics.rows_read < 1.5 * ROWS


def test_delete_finds_affected_files_in_one_scan(spark, many_restaurants):
    with measured(spark) as metrics:
        delete_with_cascade(
            many_restaurants,
            make_df(spark, REMOVAL_REQUEST_SCHEMA, [(1, NOON, "3", 4)]),
        )
    remaining_df = get_star(many_restaurants.current()).facts.select("inspection_id")
    assert to_multiset(remaining_df) == to_multiset(
        (key,) for key in range(ROWS) if key != 3 and key % 10 != 4
    )
    # Restaurants are scanned twice and facts once, then two of the ten fact files are reread.
    assert metrics.rows_read < 3.5 * ROWS


@pytest.mark.parametrize("limit", ["10m", "1"])
def test_deletes_and_reads_preserve_null_unmatched_and_duplicate_keys(
    spark, store, limit
):
    keys = [
        (None, 1),
        (None, 2),
        ("1", None),
        ("2", None),
        ("2", 2),
        ("9", 1),
        ("1", 1),
        ("1", 1),
    ]
    facts = [
        {"inspection_id": 1, "restaurant_id": key, "location_id": loc}
        for key, loc in keys
    ]
    restaurants = [("1", "Inn", None), ("1", "Twin", None), ("2", "Bar", None)]
    publish_star(
        store,
        make_df(spark, RESTAURANT_SCHEMA, restaurants),
        make_facts_df(spark, facts),
    )
    requests = [(1, NOON, "2", None), (1, NOON, "2", 2), (2, NOON, None, None)]

    def count_names_by(by, value):
        return to_multiset(select_facts(store.current(), by, value).select("name"))

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": limit}):
        delete_with_cascade(store, make_df(spark, REMOVAL_REQUEST_SCHEMA, requests))
        assert count_names_by("restaurant", "1") == {("Inn",): 3, ("Twin",): 3}
        assert (
            count_names_by("restaurant", "9")
            == count_names_by("restaurant", None)
            == {(None,): 1}
        )
        assert count_names_by("location", None) == {("Inn",): 1, ("Twin",): 1}
    assert get_star(store.current()).facts.count() == 5
