"""Tests for report thresholds, tie-breaking and sort order, and approximation error bounds."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest
from pyspark.sql import functions as F

from platemark.reports import estimates, published, queries
from platemark.sql_text import statement
from tests.support import to_multiset, run_sql, make_star_from_facts


def make_facts_with_scores(scores):
    return [
        {"restaurant_id": key, "score": score}
        for key in scores
        for score in scores[key]
    ]


@pytest.mark.parametrize(
    "report, smallest",
    [
        (published.cleanest_per_borough, 3),
        (published.worst_cuisines, 51),
        (published.riskiest_cuisines, 101),
    ],
)
def test_excludes_groups_below_minimum_size(spark, report, smallest):
    star = make_star_from_facts(
        spark,
        make_facts_with_scores({"in": [1] * smallest, "out": [1] * (smallest - 1)}),
    )
    assert [row.total_inspections for row in report(star).collect()] == [smallest]


def test_ranking_uses_unrounded_mean_and_gives_ties_equal_rank(spark):
    scores = {"a": [2] + [1] * 999, "b": [5] + [1] * 999}
    scores |= {"c": [2] * 3, "d": [1, 2, 3], "e": [3] * 3}
    ranked_df = published.cleanest_per_borough(
        make_star_from_facts(spark, make_facts_with_scores(scores))
    )
    assert sorted(
        ranked_df.select("restaurant_name", "avg_score", "safety_rank").collect()
    ) == [
        ("a", 1.0, 1),
        ("b", 1.0, 2),
        ("c", 2.0, 3),
        ("d", 2.0, 3),
    ]


def test_worst_cuisines_sorts_nulls_first_and_breaks_ties_by_name(spark):
    star = make_star_from_facts(
        spark,
        make_facts_with_scores({"b": [4], "a": [4], "B": [4], "z": [None], "y": [5]}),
    )
    worst_df = published.worst_cuisines(star, more_than=0, top=4)
    assert [row.cuisine_type for row in worst_df.collect()] == ["z", "y", "B", "a"]


@pytest.mark.parametrize(
    "query, columns",
    [
        (queries.riskiest_cuisines, ["critical_violation_rate_pct"]),
        (queries.critical_trend, ["inspection_year", "inspection_month"]),
        (queries.monthly_volume, ["inspection_month"]),
        (queries.borough_scores, ["average_score"]),
    ],
)
def test_reports_are_sorted_descending(spark, medium_dir, query, columns):
    keys = [
        [row[name] for name in columns] for row in query(spark, medium_dir).collect()
    ]
    assert len(keys) > 1 and keys == sorted(keys, reverse=True)


@pytest.fixture(params=["awkward_dir", "large_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_restaurant_counts_are_within_five_percent(spark, data_dir):
    exact = run_sql(
        data_dir,
        """
        SELECT borough, period, count(*) AS facts, count(DISTINCT restaurant_id) AS restaurants
        FROM (
            SELECT *, inspection_date::TEXT AS day, unnest([day[:7], day[:4], 'all']) AS period
            FROM fact_inspection JOIN dim_location USING (location_id)
        )
        GROUP BY ALL
        """,
    )
    estimated_df = queries.approx_restaurants_inspected(spark, data_dir)
    result = {row[:3]: row[3] for row in estimated_df.collect()}
    assert result == pytest.approx(
        {row[:3]: row[3] for row in to_multiset(exact)}, rel=0.05
    )


def test_approx_quantiles_are_within_rank_error_bound(spark, data_dir):
    exact = run_sql(
        data_dir,
        """
        SELECT category, list(score ORDER BY score) AS scores
        FROM fact_inspection JOIN dim_restaurant USING (restaurant_id)
        WHERE score IS NOT NULL GROUP BY ALL
        """,
    )
    scores = {row["category"]: row["scores"] for row in exact.to_pylist()}
    result = queries.approx_score_quantiles(spark, data_dir).collect()
    assert {row.category: row.scores for row in result} == {
        k: len(v) for k, v in scores.items()
    }
    for category, size, *values in result:
        for quantile, value in zip((0.5, 0.9, 0.99), values):
            min_rank = bisect_left(scores[category], value) + 1
            max_rank = bisect_right(scores[category], value)
            tol = 1 + 0.005 * size
            assert (
                min_rank <= max_rank
                and min_rank - tol <= quantile * size <= max_rank + tol
            )


def assert_frequent(estimated_counts, counts):
    total = sum(counts.values())
    assert {text for text, count in counts.items() if count >= 0.01 * total} <= set(
        estimated_counts
    )
    for text, estimate in estimated_counts.items():
        assert (
            counts[text] >= 0.008 * total
            and abs(estimate - counts[text]) <= 0.002 * total
        )


def test_frequent_violations(spark, data_dir):
    texts = run_sql(data_dir, statement("blanked_rows"))[
        "violation_description"
    ].drop_null()
    result = dict(queries.approx_frequent_violations(spark, data_dir).collect())
    assert_frequent(result, Counter(texts.to_pylist()))


def test_frequent_violations_when_long_tail_exceeds_sketch_capacity(spark):
    bucket = F.col("id") % 1000
    text = (
        F.when(bucket < 10, "just in")
        .when(bucket < 17, "out")
        .otherwise(F.col("id").cast("string"))
    )
    raw_df = spark.range(0, 300_000, 1, 6).select(text.alias("violation_description"))
    result = dict(estimates.estimate_frequent_violations(raw_df).collect())
    assert result == {"just in": pytest.approx(3000, abs=600)}


def test_audit_sample_covers_every_stratum_uniformly(spark, data_dir):
    strata = run_sql(
        data_dir,
        """
        SELECT borough, category, list(inspection_id ORDER BY inspection_id) AS ids
        FROM fact_inspection
        JOIN dim_restaurant USING (restaurant_id) JOIN dim_location USING (location_id)
        GROUP BY ALL
        """,
    ).to_pylist()
    sample = queries.audit_sample(spark, data_dir).orderBy("draw_no").collect()
    for borough, category, ids in map(dict.values, strata):
        stratum_sample = [row for row in sample if row[:2] == (borough, category)]
        sample_size = math.ceil(len(ids) / 100)
        assert [(row.draw_no - 1, row.stratum_rows) for row in stratum_sample] == [
            (i, len(ids)) for i in range(sample_size)
        ]
        positions = {ids.index(row.inspection_id) for row in stratum_sample}
        assert len(positions) == sample_size
        lower_half_count = sum(position < len(ids) / 2 for position in positions)
        assert abs(lower_half_count - sample_size / 2) <= 3 * math.sqrt(sample_size)
