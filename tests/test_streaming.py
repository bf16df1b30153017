"""Tests that streaming results are unaffected by arrival order and restarts."""

import random
import shutil
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from platemark.schemas import TABLE_SCHEMAS
from platemark.sources.store import Transaction
from platemark.streaming import queries
from platemark.warehouse.tables import load_log, get_or_create_warehouse
from tests.support import (
    NOON,
    DEFAULT_RECORD,
    arrow_table,
    assert_matches_sql,
    csv_text,
    write_tables,
)

STREAMED_TABLES = {
    "stream_star_load": "landed_files",
    "stream_clean_records": "raw_inspections",
    "stream_monthly_trend": "fact_inspection",
    "stream_cuisine_risk": "fact_inspection",
    "stream_restaurant_status": "fact_inspection",
    "stream_critical_alerts": "fact_inspection",
}


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_out_of_order_input_with_restarts(
    spark, awkward_dir, store, tmp_path, monkeypatch, name
):
    table = f"{STREAMED_TABLES[name]}.parquet"
    rows = pq.read_table(f"{awkward_dir}/{table}")
    order = random.Random(4).sample(range(len(rows)), len(rows))
    data_dir = shutil.copytree(
        awkward_dir, tmp_path / "data", ignore=shutil.ignore_patterns(table)
    )
    (data_dir / table).mkdir()

    get_or_create_warehouse(spark, awkward_dir, store.root)
    original_publish = Transaction.publish

    def ingest_batch(batch_index):
        pq.write_table(
            rows.take(order[batch_index::3]),
            data_dir / table / f"{batch_index}.parquet",
        )
        return getattr(queries, name)(spark, str(data_dir), home=store.root)

    def fail_before_publish(txn):
        raise InterruptedError

    def fail_after_publish(txn):
        original_publish(txn)
        raise InterruptedError

    for batch_index, failing_publish in enumerate(
        [fail_before_publish, fail_after_publish]
    ):
        with monkeypatch.context() as patch:
            patch.setattr(Transaction, "publish", failing_publish)
            with pytest.raises(StreamingQueryException, match="InterruptedError"):
                ingest_batch(batch_index)

    assert_matches_sql(ingest_batch(2), awkward_dir, name)
    assert store.current().marks["micro_batch"] > 0
    if name == "stream_star_load":
        status_counts = dict(
            load_log(store.current()).groupBy("status").count().collect()
        )
        assert status_counts == {"loaded": 6, "refused": 1, "empty": 3, "unreadable": 1}


def visit_rows(table, visit_ids):
    """Build three critical violation records per visit, with restaurant and month set by its ID."""
    records = [
        DEFAULT_RECORD
        | {"restaurant_id": str(visit_id), "violation_description": description}
        | {"inspection_date": date(2020 + visit_id // 12 % 3, visit_id % 12 + 1, 15)}
        for visit_id in visit_ids
        for description in "abc"
    ]
    if table == "landed_files":
        return [
            (
                visit_ids[0],
                1,
                NOON,
                "key",
                csv_text(record.values() for record in records),
            )
        ]
    if table == "fact_inspection":
        return [
            record | {"inspection_id": 1, "location_id": 1, "score": 1}
            for record in records
        ]
    return [
        r | {"row_id": 1, "inspection_date": str(r["inspection_date"])} for r in records
    ]


@pytest.mark.parametrize(
    "name, kept",
    [
        ("stream_star_load", "dim_restaurant"),
        ("stream_clean_records", "clean_records"),
        ("stream_restaurant_status", "restaurant_status"),
        ("stream_critical_alerts", "critical_alerts"),
    ],
)
def test_small_batch_reads_and_rewrites_few_existing_files(
    spark, store, tmp_path, monkeypatch, name, kept
):
    table = STREAMED_TABLES[name]
    get_or_create_warehouse(spark, write_tables(tmp_path, {}), store.root)
    source_dir = tmp_path / "arrivals" / f"{table}.parquet"
    source_dir.mkdir(parents=True)

    def ingest_batch(file_name, visit_ids):
        pq.write_table(
            arrow_table(TABLE_SCHEMAS[table], visit_rows(table, visit_ids)),
            source_dir / file_name,
        )
        getattr(queries, name)(spark, str(source_dir.parent), home=store.root)
        return set(store.current().folders(kept))

    initial_paths = ingest_batch("history.parquet", range(100))
    files_read = set()
    original_read = Transaction.table

    def read_and_track_files(txn, table_name, *args):
        df = original_read(txn, table_name, *args)
        files_read.update(df.inputFiles() if table_name == kept else ())
        return df

    monkeypatch.setattr(Transaction, "table", read_and_track_files, raising=False)
    updated_paths = ingest_batch("one.parquet", [100])
    assert (
        len(initial_paths) > 25
        and len(updated_paths - initial_paths) == 1
        and len(initial_paths - updated_paths) <= 1
    )
    assert 0 < len(files_read) <= 2 and spark.getActiveSession() is spark

    if name in ("stream_clean_records", "stream_critical_alerts"):
        paths_on_disk = set(Path(store.root, kept).iterdir())
        assert ingest_batch("repeat.parquet", [100]) == updated_paths
        assert set(Path(store.root, kept).iterdir()) == paths_on_disk
