"""Test query plan properties that cannot be verified from results alone."""

import re

import pytest

from platemark.cleaning.records import clean, select_valid_raw_records
from platemark.operators.constraints import find_orphan_keys
from platemark.operators.joins import prefilter_by_keys
from platemark.operators.sizes import (
    ensure_parallelism,
    fits_broadcast,
    materialize_for_size_estimate,
)
from platemark.quality.audits import batch_accounts
from platemark.reports import queries as reports
from platemark.sources.tables import read_star, read_table
from tests.support import to_multiset, physical_plan, settings

# The JVM skips JIT compilation for methods above this bytecode size, so they run several times slower.
MAX_COMPILED_METHOD_BYTES = 8000


def test_reports_push_down_filters_and_limits_and_prune_columns(spark, small_dir):
    def get_plan(report):
        return physical_plan(report(spark, small_dir))

    assert "EqualTo(critical_flag,Critical)" in get_plan(reports.critical_trend)
    assert "ReadSchema: struct<inspection_date:date>" in get_plan(
        reports.monthly_volume
    )
    assert "TakeOrderedAndProject" in get_plan(reports.worst_cuisines)
    assert "3, Partial" in get_plan(reports.cleanest_per_borough)
    assert "3, Partial" in get_plan(reports.top_violations_per_cuisine)


def test_cleaning_uses_one_shuffle_and_no_python_udfs(spark, small_dir):
    plan = physical_plan(clean(read_table(spark, small_dir, "raw_inspections")))
    assert plan.count("Exchange") == 1 and "Python" not in plan


def test_unused_columns_are_pruned_before_shuffle(spark, small_dir, capsys):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        select_valid_raw_records(
            read_table(spark, small_dir, "raw_inspections"), "grade"
        ).explain("formatted")
    (shuffled_fields,) = re.findall(
        r"struct\((.*)\) AS _groupingexpression", capsys.readouterr().out
    )
    assert re.findall(r"(?:^|, )(\w+), (?:unhex|CASE|\1#)", shuffled_fields) == [
        "fingerprint",
        "grade",
    ]


@pytest.mark.parametrize("job", [clean, batch_accounts])
def test_cleaning_codegen_stays_within_jit_limit(spark, small_dir, capsys, job):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        job(read_table(spark, small_dir, "raw_inspections")).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) <= MAX_COMPILED_METHOD_BYTES


def test_orphan_key_check_aggregates_before_join(spark, small_dir):
    star = read_star(spark, small_dir)
    plan = physical_plan(
        find_orphan_keys(star.facts, star.restaurants, "restaurant_id")
    )
    assert plan.index("Join") < plan.index("partial_count")


def test_small_aggregate_fits_broadcast_after_materialization(spark):
    summary_df = (
        spark.range(2_000_000).selectExpr("id % 3 AS rest").groupBy("rest").count()
    )
    assert not fits_broadcast(summary_df)
    assert fits_broadcast(materialize_for_size_estimate(summary_df))


def test_repartitions_small_tables_but_not_tiny_or_large_ones(spark, monkeypatch):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 8)
    tiny_df, small_df, large_df = (
        spark.range(size, numPartitions=1) for size in (10, 10**5, 10**12)
    )
    assert ensure_parallelism(small_df, "id").rdd.getNumPartitions() == 8
    assert (
        ensure_parallelism(tiny_df, "id") is tiny_df
        and ensure_parallelism(large_df, "id") is large_df
    )


def test_history_is_prefiltered_only_by_small_key_sets(spark):
    history_df = spark.range(100)
    assert to_multiset(prefilter_by_keys(history_df, spark.range(98, 103), ["id"])) == {
        (98,): 1,
        (99,): 1,
    }
    assert prefilter_by_keys(history_df, spark.range(10**12), ["id"]) is history_df
