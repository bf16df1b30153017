"""Test that jobs on large tables keep shuffle size and memory usage low without losing rows."""

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from platemark.cleaning.queries import clean_inspections
from platemark.cleaning.records import deduplicate_records
from platemark.schemas import FIELDS
from platemark.sources import landing
from platemark.sources.tables import read_table
from platemark.streaming.queries import stream_clean_records
from platemark.warehouse.removal import delete_with_cascade
from tests.costs import (
    ALL_TEXT_BYTES,
    ROWS,
    long_text,
    measured,
    make_long_text_batch,
)
from tests.support import to_multiset, make_raw_df, settings

SINGLE_TASK_CONF = {
    "spark.sql.files.minPartitionNum": "1",
    "spark.sql.shuffle.partitions": "1",
}
# Every third record has a unique text; the rest share 211 distinct values.
HIGH_CARDINALITY_TEXTS = f"if(n % 3 = 0, {ROWS}, 211)"


def stored_bytes(directory):
    return sum(path.stat().st_size for path in directory.rglob("*.parquet"))


def test_streaming_compares_full_records_only_for_duplicate_candidates(spark, tmp_path):
    make_long_text_batch(spark, tmp_path)
    with measured(spark) as metrics:
        cleaned_df = stream_clean_records(spark, str(tmp_path))
    assert to_multiset(cleaned_df.select("score")) == to_multiset(
        (score,) for score in range(ROWS)
    )
    assert metrics.shuffled < 1.5 * ALL_TEXT_BYTES


@pytest.mark.parametrize("batches", [3, 50])
def test_landing_partitions_by_batch_without_sorting(spark, tmp_path, batches):
    batch_timestamp = F.format_string("20250106_1200%02d", F.col("row_id") % batches)
    records_df = (
        make_long_text_batch(spark, tmp_path)
        .withColumn("stamp", batch_timestamp)
        .filter("row_id < 500")
    )
    with measured(spark) as metrics:
        locations = landing.land_batches(records_df, str(tmp_path / "lake"))
    assert metrics.held == 0 and len(locations) == batches
    archived_df = landing.read_archive(spark, list(locations.values()))
    assert to_multiset(archived_df) == to_multiset(records_df.select("stamp", *FIELDS))


def test_cleaning_shuffles_only_duplicate_candidates(spark, tmp_path):
    make_long_text_batch(spark, tmp_path)
    with measured(spark) as metrics:
        cleaned_df = clean_inspections(spark, str(tmp_path))
    assert to_multiset(cleaned_df.select("row_id")) == to_multiset(
        (row_id,) for row_id in range(ROWS)
    )
    assert metrics.shuffled < ALL_TEXT_BYTES / 10


def test_deduplication_keeps_distinct_records_on_hash_collision(spark):
    # Spark's hash functions skip nulls, so these two records collide.
    colliding_rows = [{"name": "x", "borough": None}, {"name": None, "borough": "x"}]
    raw_df = make_raw_df(
        spark, {1: [*colliding_rows, colliding_rows[0], {}], 2: colliding_rows[:1]}
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}):
        deduplicated_df = deduplicate_records(raw_df).select("row_id", "copies")
        assert sorted(deduplicated_df.collect()) == [(1, 2), (2, 1), (4, 1), (5, 1)]


def test_cleaning_keeps_dictionary_encoding_with_high_cardinality_text(spark, tmp_path):
    raw_df = make_long_text_batch(spark, tmp_path, texts=HIGH_CARDINALITY_TEXTS)
    with settings(spark, SINGLE_TASK_CONF):
        cleaned_df = clean_inspections(spark, str(tmp_path), str(tmp_path / "home"))
    columns = "row_id", "violation_description"
    assert to_multiset(cleaned_df.select(*columns)) == to_multiset(
        raw_df.filter(raw_df.row_id < ROWS).select(*columns)
    )
    assert ALL_TEXT_BYTES / 10 < stored_bytes(tmp_path / "home") < ALL_TEXT_BYTES / 2
