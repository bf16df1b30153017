"""Test that the Bloom filter has no false negatives and a low false positive rate."""

import pytest

from platemark.operators import bloom
from tests.support import settings


def flagged_ids(df, keys):
    return {
        row.id
        for row in bloom.flag_possible_matches(df, keys, "hit").filter("hit").collect()
    }


@pytest.mark.parametrize(("most_words", "false_share"), [(2**21, 0.01), (125, 0.2)])
def test_no_false_negatives_and_few_false_positives(
    spark, monkeypatch, most_words, false_share
):
    monkeypatch.setattr(bloom, "_MOST_WORDS", most_words)
    keys = set(range(0, 100_000, 50))
    flagged = flagged_ids(spark.range(100_000), spark.range(0, 100_000, 50))
    assert keys <= flagged and len(flagged - keys) < false_share * 100_000


def test_empty_key_set_flags_no_rows(spark):
    assert not flagged_ids(spark.range(100), spark.range(0))


def test_flags_all_rows_when_filter_cannot_be_used(spark, monkeypatch):
    df = spark.range(100)
    keys = spark.range(17)
    all_ids = set(range(100))
    assert flagged_ids(df, keys.selectExpr("int(id) AS id")) == all_ids
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert flagged_ids(df, keys) == all_ids
    monkeypatch.setattr(bloom, "_MOST_WORDS", 1)
    assert flagged_ids(df, keys) == all_ids
