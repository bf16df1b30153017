"""Test queries against hand-computed results on small inputs: ties, nulls and boundary values."""

import random
from datetime import date, datetime, timedelta

import pytest

from platemark.cleaning.faults import (
    FaultConfig,
    evaluate_cleaning_recovery,
    with_field_faults,
)
from platemark.cleaning.repairs import resolve_slash_dates
from platemark.quality.audits import arrival_delays
from platemark.registry import all_queries
from tests.support import NOON, DEFAULT_RECORD, to_multiset, make_raw_df, write_tables

CRITICAL = {"critical_flag": "Critical"}
PLACEHOLDER_DATE = date(1900, 1, 1)


def day(offset):
    return date(2023, 1, 1) + timedelta(offset)


def make_fact(restaurant, visit_day, text=None, **overrides):
    visit_day = visit_day if isinstance(visit_day, date) else day(visit_day)
    visit = {
        "restaurant_id": restaurant,
        "inspection_date": visit_day,
        "location_id": 1,
    }
    return visit | {"violation_description": text} | overrides


@pytest.fixture
def result(spark, tmp_path):
    """Return a function that runs a registered query on facts, raw batches or other named tables."""

    def run_query(name, facts=(), batches=None, **tables):
        raw_rows = [
            DEFAULT_RECORD | {"batch_id": batch_id, "landed_at": NOON} | overrides
            for batch_id, records in (batches or {}).items()
            for overrides in records
        ]
        default_tables = {
            "raw_inspections": [
                row | {"row_id": i} for i, row in enumerate(raw_rows, start=1)
            ],
            "fact_inspection": [
                {"inspection_id": i} | row for i, row in enumerate(facts, 1)
            ],
            "dim_restaurant": [
                ("a", "Inn", "Grill"),
                ("b", "Inn", None),
                ("c", "Idle", "Tea"),
            ],
            "dim_location": [(1, "North", "10001")],
        }
        return to_multiset(
            all_queries()[name](spark, write_tables(tmp_path, default_tables | tables))
        )

    return run_query


def test_critical_streaks(result):
    codes_by_restaurant = {"a": "CCCnCC-CCCC", "b": "CCCc"}
    flag_by_code = {"C": "Critical", "c": "critical", "n": "Not Critical", "-": None}
    facts = [
        make_fact(key, 100 * i, critical_flag=flag_by_code[code])
        for key, codes in codes_by_restaurant.items()
        for i, code in enumerate(codes)
    ]
    assert result(
        "critical_streaks", [*facts, *facts[4:6], make_fact("a", 0)]
    ) == to_multiset(
        [
            ("a", day(0), day(200), 3, False),
            ("a", day(700), day(1000), 4, True),
            ("b", day(0), day(200), 3, False),
        ]
    )


def test_repeat_violations(result):
    facts = [make_fact("a", offset, "Mice") for offset in (0, 1, 1, 3, 4)] + [
        make_fact("a", 2)
    ]
    facts += [
        make_fact("a", 0, "Dust"),
        make_fact("a", 1, "dust"),
        make_fact("b", 5, "Mice"),
    ]
    facts += [make_fact("b", offset, "No violation recorded") for offset in (6, 7)]
    assert result("repeat_violations", facts) == to_multiset(
        [("a", "Mice", 4, 2, day(4))]
    )


def test_grade_transitions(result):
    visits = [(0, "A"), (1, "A"), (1, "C"), (2, "a"), (3, "A"), (4, "A"), (5, "A")]
    facts = [make_fact("a", offset, grade=grade) for offset, grade in visits]
    facts += [
        make_fact(key, offset, grade="B")
        for key in ("b", "unknown")
        for offset in (0, 1)
    ]
    assert result("grade_transitions", facts) == to_multiset(
        [
            ("Grill", "A", "C", 1, 1 / 3),
            ("Grill", "A", "A", 2, 2 / 3),
            ("Grill", "C", "A", 1, 1.0),
            (None, "B", "B", 1, 1.0),
        ]
    )


def test_reinspection_gaps(result):
    visits = [(PLACEHOLDER_DATE, 1), (0, 10), (0, 4), (10, 7), (30, None), (70, 5)]
    facts = [
        make_fact("a", visit_day, grade="A", score=score) for visit_day, score in visits
    ]
    facts += [
        make_fact("a", 170, score=6),
        make_fact("b", -1, grade="P"),
        make_fact("b", 2, score=3),
    ]
    assert result("reinspection_gaps", facts) == to_multiset(
        [(2023, "A", 4, 42.5, 30.0, -1.0), (2022, "N/A", 1, 3.0, 3.0, None)]
    )


def test_current_grades(result):
    facts = [
        make_fact("a", 5, grade="C"),
        make_fact("a", 5, grade="B"),
        make_fact("a", 0, grade="A"),
    ]
    facts += [make_fact("a", 7, grade="P"), make_fact("b", 10)]
    assert result("current_grades", facts) == to_multiset(
        [
            ("a", "Inn", "B", day(5), day(7), 3),
            ("b", "Inn", None, None, day(10), 0),
            ("c", "Idle", None, None, None, None),
        ]
    )


def test_inspection_visits(result):
    facts = [make_fact("a", 0, "Mice", score=3, grade="A", **CRITICAL)] * 2
    facts += [
        make_fact("a", 0, "Mice", grade="B"),
        make_fact("a", 0, "mice", score=9, grade="c"),
    ]
    facts += [make_fact("a", PLACEHOLDER_DATE, "No violation recorded", **CRITICAL)]
    assert result("inspection_visits", facts) == to_multiset(
        [("a", day(0), 4, 9, "B", 2, 1), ("a", PLACEHOLDER_DATE, 1, None, None, 0, 0)]
    )


def test_score_cube(result):
    facts = [make_fact("a", 0, score=1, **CRITICAL), *[make_fact("a", 0, score=0)] * 7]
    facts += [make_fact("b", 0), make_fact("unknown", 0, score=99)]
    by_category = [
        (0, "Grill", 8, 1, 1, 0.13),
        (0, None, 1, 0, 1, None),
        (2, None, 9, 1, 2, 0.13),
    ]
    by_borough_year = [
        (0, "North", 2023),
        (1, "North", None),
        (4, None, 2023),
        (5, None, None),
    ]
    assert result("score_cube", facts) == to_multiset(
        (category_bit + borough_year_bits, borough, category, year, *measures)
        for category_bit, category, *measures in by_category
        for borough_year_bits, borough, year in by_borough_year
    )


def test_rolling_borough_scores_look_back_89_days_but_not_90(result):
    facts = [
        make_fact("a", 0, score=10, **CRITICAL),
        make_fact("a", 89, score=20),
        make_fact("a", 90),
    ]
    facts += [make_fact("a", 179), make_fact("a", 89, score=99, location_id=7)]
    assert result("rolling_borough_scores", facts) == to_multiset(
        [
            ("North", day(0), 1, 10.0, 1.0),
            ("North", day(89), 2, 15.0, 0.5),
            ("North", day(90), 2, 20.0, 0.0),
            ("North", day(179), 2, None, 0.0),
        ]
    )


def test_chain_scorecard(result):
    names = {
        "10": "Inn",
        "9": "Inn",
        "x": "Inn",
        "p": "Pub",
        "q": "Pub",
        "m": "Nan",
        "n": "Nan",
    }
    facts = [
        make_fact("10", 0, score=2),
        make_fact("10", 0, score=6),
        make_fact("9", 0, score=4),
        make_fact("9", 0),
    ]
    facts += [make_fact(key, 0) for key in "pqmn"]
    restaurants = [(key, name, None) for key, name in names.items()]
    assert result("chain_scorecard", facts, dim_restaurant=restaurants) == to_multiset(
        [("Inn", 2, 4, 4.0, "10", 4.0), ("Pub", 2, 2, None, None, None)]
    )


def test_critical_year_over_year(result):
    facts = [
        make_fact("a", date(year, 3, 1), **CRITICAL)
        for year in (2020, 2020, 2021, 2023)
    ]
    assert result(
        "critical_year_over_year", [*facts, make_fact("a", date(2019, 3, 31))]
    ) == to_multiset(
        [
            (2019, 3, 0, None, None),
            (2020, 3, 2, 0, None),
            (2021, 3, 1, 2, -50.0),
            (2023, 3, 1, None, None),
        ]
    )


def test_fill_gaps_from_visit(result):
    batches = {
        1: [{"score": "NA", "grade": ""}, {"score": "9", "grade": None}],
        2: [
            {"score": "10", "grade": "N/A", "inspection_date": "03/04/2023"},
            {"inspection_date": "2023-03-05"},
            {"restaurant_id": "null", "score": ""},
        ],
    }
    assert result("fill_gaps_from_visit", batches=batches) == to_multiset(
        [(1, "score", "10", 1), *((row_id, "grade", None, 0) for row_id in (1, 2, 3))]
    )


def test_zero_fill_bias(result):
    rows = [{"score": text} for text in ("0", "12", "12", "-3", "soon")]
    assert result(
        "zero_fill_bias", batches={1: [*rows, {"category": "", "score": ""}]}
    ) == to_multiset([("Grill", 4, 2, 3.0, 6.0), ("Unknown", 1, 1, 0.0, None)])


def test_ambiguous_date_impact(result):
    raw_dates = [
        "04/03/2023",
        "04/03/2023",
        "25/03/2023",
        "03/25/2023",
        "04-03-2023",
        "31/02/2023",
    ]
    batches = {1: [{"inspection_date": text} for text in raw_dates]}
    assert result("ambiguous_date_impact", batches=batches) == to_multiset(
        [("2023-03", 2, 4, 0, 2), ("2023-04", 3, 1, 2, 0)]
    )


def test_raw_field_profile(result):
    rows = [
        {"name": name, "grade": "NA"} for name in ("b", "b", "B", "B", "😀é ", None)
    ]
    profile = result("raw_field_profile", batches={1: rows})
    assert profile.total() == 10
    assert profile >= to_multiset(
        [(1, "name", 6, 1, 3, 3, "B", 2), (1, "grade", 6, 6, 0, None, None, None)]
    )


def test_reconcile_source_with_star(result):
    source_rows = [("a", f"{day(offset)}T00:00:00.000") for offset in (0, 1, 2, 2, 3)]
    source_rows += [(None, str(day(0))), ("a", "2023-02-30")]
    records = [
        {"record_id": 1, "camis": key, "inspection_date": text}
        for key, text in source_rows
    ]
    facts = [make_fact("a", offset) for offset in (0, 2, 3, 3, 4)]
    assert result(
        "reconcile_source_with_star", facts, api_records=records
    ) == to_multiset(
        [
            ("a", day(1), 1, 0, "not_loaded"),
            ("a", day(2), 2, 1, "fewer_loaded"),
            ("a", day(3), 1, 2, "more_loaded"),
            ("a", day(4), 0, 1, "not_in_source"),
        ]
    )


def test_service_run_outcomes(result):
    responses = [
        (1, 0, 503, None),
        (1, 0, 200, "[{},{}]"),
        (1, 2, 200, "[]"),
        (1, 4, 200, "[{}]"),
    ]
    responses += [(2, 0, 200, "[{}]"), (2, 5, 200, "[{"), (3, 7, 200, "[{}]")]
    pages = [
        (i, run_id, offset, 2, NOON, *response)
        for i, (run_id, offset, *response) in enumerate(responses)
    ]
    assert result("service_run_outcomes", api_pages=pages) == to_multiset(
        [
            (1, 4, 1, 1, 2, "empty_page", 2),
            (2, 2, 0, 1, 1, "failed_page", 5),
            (3, 1, 0, 1, 1, "last_request", 7),
        ]
    )


def test_detects_duplicate_facts(result):
    facts = [
        make_fact("a", 0),
        make_fact("a", 0, score=0),
        make_fact("a", 0),
        make_fact("a", 1),
        make_fact("a", 0),
    ]
    assert result("doubled_facts", facts) == to_multiset([(1, 5, "a", day(0), 3)])


def test_infer_unknown_boroughs(result):
    locations = [(1, "West", "1"), (2, "East", "1"), (3, "Nan", "1")]
    locations += [(4, "0", "2"), (5, "0", "00000")]
    facts = [make_fact("a", 0, location_id=key) for key in (1, 2, 3, 3, 3, 5)]
    assert result(
        "infer_unknown_boroughs", facts, dim_location=locations
    ) == to_multiset([(3, "Nan", "1", 3, "East", 0.5), (4, "0", "2", 0, None, None)])


def test_batch_drift(result):
    batches = {1: [{"grade": "B"}], 2: [{"borough": "NORTH"}, {}, {}]}
    stable_fields = ("borough", "category", "critical_flag")
    assert result("batch_drift", batches=batches) == to_multiset(
        [
            (1, "grade", 0.75, "B"),
            (2, "grade", 0.25, "A"),
            *(
                (batch_id, field, 0.0, None)
                for batch_id in (1, 2)
                for field in stable_fields
            ),
        ]
    )


def test_arrival_delays(result):
    raw_dates = [
        "06/01/2025",
        "01/05/2025",
        "31/12/2024",
        "04/03/2024",
        "07/01/2025",
        "1900-01-01",
        "",
    ]
    batches = {1: [{"inspection_date": text} for text in raw_dates]}
    assert result("arrival_delays", batches=batches) == to_multiset(
        [(1, 0, 2, 0.5), (1, 1, 1, 0.75), (1, 10, 1, 1.0), (1, None, 1, None)]
    )


@pytest.fixture
def dirtied_visits(spark):
    """Return fault-injected raw rows with the true date in ``grade``. One restaurant is visited daily."""
    rng = random.Random(8)
    visits = [("daily", offset) for offset in range(365)]
    visits += [(str(key), rng.randrange(365)) for key in range(300) for _ in range(2)]
    rows = [
        {
            "restaurant_id": key,
            "inspection_date": str(day(offset)),
            "grade": str(day(offset)),
        }
        for key, offset in visits
        for _ in range(8)
    ]
    raw_df = make_raw_df(spark, {1: rows}).drop("landed_at")
    landed_df = raw_df.selectExpr(
        "*", f"timestamp_ntz '{datetime(2023, 12, 31)}' AS landed_at"
    )
    return with_field_faults(landed_df, ["row_id"], FaultConfig(blank_rates={}))


def test_arrival_delays_match_ground_truth_after_fault_injection(dirtied_visits):
    expected_delays = to_multiset(
        (12 - int(row.grade[5:7]),) for row in dirtied_visits.collect()
    )
    actual = arrival_delays(dirtied_visits).collect()
    assert {(row.months_late,): row.raw_rows for row in actual} == expected_delays


def test_resolved_dates_match_ground_truth(dirtied_visits):
    expected_dates = {
        (r.restaurant_id, r.inspection_date): r.grade for r in dirtied_visits.collect()
    }
    actual = resolve_slash_dates(dirtied_visits).collect()
    daily_dates = [row.resolved_date for row in actual if row.restaurant_id == "daily"]
    resolved_rows = [row for row in actual if row.resolved_date]
    assert len(daily_dates) > 50 and not any(daily_dates)
    assert len(resolved_rows) > 0.95 * (len(actual) - len(daily_dates))
    assert all(
        str(row.resolved_date) == expected_dates[row.restaurant_id, row.raw_text]
        for row in resolved_rows
    )


def test_cleaning_recovery(spark):
    fault_config = FaultConfig(0, 1, 0, {"score": 1, "grade": 1}, {"dd/MM/yyyy": 1})
    raw_df = make_raw_df(spark, {1: [{"grade": "NA"}]})
    assert to_multiset(
        evaluate_cleaning_recovery(raw_df, "row_id", fault_config).drop("row_id")
    ) == to_multiset(
        [
            ("name", "Inn", "inn", "Inn", "Inn", "restored"),
            ("category", "Grill", "Grill", "Grill", "Grill", "untouched"),
            ("zipcode", "10001", "10001", "10001", "10001", "untouched"),
            ("score", "5", "", "5", "0", "lost"),
            ("grade", "NA", "", "N/A", "N/A", "restored"),
            (
                "inspection_date",
                "2023-03-04",
                "04/03/2023",
                "2023-03-04",
                "2023-04-03",
                "wrong",
            ),
        ]
    )
