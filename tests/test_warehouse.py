"""Tests for warehouse loads, replays, rejected batches, deletes, summaries and drafts."""

from pathlib import Path

import pytest
from platemark.quality import checks
from platemark.sources.tables import read_draft, read_table
from platemark.warehouse import summary
from platemark.warehouse.drafts import publish_draft
from platemark.warehouse.removal import delete_with_cascade
from platemark.warehouse.tables import get_star
from tests.support import to_multiset, make_facts_df, make_raw_df, make_star_from_facts


def collect_star_rows(store):
    return [sorted(df.collect()) for df in get_star(store.current())]


def test_integrity_check_reports_all_violated_constraints(spark, awkward_dir):
    rules = "restaurant_key, location_key, unique_location, fact_key, fk_restaurant, fk_location"
    with pytest.raises(checks.IntegrityError, match=f"{rules}, required_value"):
        checks.validate_integrity(read_draft(spark, awkward_dir))


@pytest.mark.parametrize("repeated", [-(2**63), -65, 63, 2**63 - 1])
def test_integrity_check_detects_duplicate_fact_ids(spark, repeated):
    facts = [{"inspection_id": key} for key in {*range(-200, 200), -(2**63), 2**63 - 1}]
    max_ids = checks.validate_integrity(make_star_from_facts(spark, facts))
    assert max_ids == {"location_id": 1, "inspection_id": 2**63 - 1}
    with pytest.raises(checks.IntegrityError, match="rules: fact_key$"):
        checks.validate_integrity(
            make_star_from_facts(spark, [*facts, {"inspection_id": repeated}])
        )


def yearly_rows(*years):
    return [
        {"restaurant_id": str(year), "inspection_date": f"{year}-06-01"}
        for year in years
    ]


def test_summary_merge_is_order_independent_and_idempotent(spark, store):
    raw_df = make_raw_df(
        spark,
        {
            1: [{}, {"inspection_date": "1999-12-31"}],
            2: [{"score": "6", "critical_flag": None}],
            3: [{}, {"restaurant_id": None, "inspection_date": "2001-01-01"}],
        },
    )
    summary.initialize_summary(
        store, make_facts_df(spark, [{"score": 0}, {"score": None}])
    )
    summary.merge_batches(store, raw_df.filter("batch_id = 2"))
    summary.merge_batches(store, raw_df)
    assert sorted(summary.read_summary(store).collect()) == [
        ("1999-12", 1, 1, 5.0, 1),
        ("2023-03", 4, 1, 3.67, 2),
    ]


def test_publish_draft_enforces_constraints_and_quarantines_invalid_rows(
    spark, awkward_dir, store
):
    draft = read_draft(spark, awkward_dir)
    publish_draft(store, draft)
    snapshot = store.current()
    star = get_star(snapshot)
    assert snapshot.number == 1 and not star.facts.isEmpty()
    checks.validate_integrity(star)
    assert (
        checks.find_length_violations(star).isEmpty()
        and checks.find_negative_scores(star.facts).isEmpty()
    )
    assert all(result.passed for result in checks.count_required_nulls(star).collect())
    quarantined_df = snapshot.table("set_aside_fact_inspection").drop("outcome")
    assert to_multiset(star.facts) + to_multiset(quarantined_df) == to_multiset(
        draft.facts
    )
