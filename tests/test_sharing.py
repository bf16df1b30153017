"""Tests for the CLI commands that query, export, mirror and maintain a warehouse."""

import pytest

from platemark import cli
from platemark.schemas import FACT_SCHEMA, LOCATION, column_names
from platemark.sources.catalog import register_view
from platemark.sources.database import JDBC_URL_KEY, Database
from platemark.warehouse.tables import (
    FACT_LAYOUT,
    FACTS,
    load_log,
    get_star,
    get_or_create_warehouse,
)
from tests.support import DEFAULT_RECORD, to_multiset, csv_text, settings


@pytest.fixture(scope="module")
def warehouse(spark, small_dir, tmp_path_factory):
    """Seed a warehouse from the supplied star schema and ingest a one-record batch twice."""
    base_dir = tmp_path_factory.mktemp("sharing")
    store = get_or_create_warehouse(
        spark, small_dir, f"{base_dir}/the cook's warehouse"
    )
    (base_dir / "batch.csv").write_text(csv_text([DEFAULT_RECORD.values()]))
    for _ in range(2):
        run(
            store,
            "etl",
            f"{base_dir}/batch.csv",
            f"--staging={base_dir}/staging",
            "--only-unseen",
        )
    return store


def run(warehouse, *args):
    assert cli.main([*args, f"--warehouse={warehouse.root}"]) == 0


def test_reingesting_batch_adds_no_facts(warehouse):
    log_df = load_log(warehouse.current()).select(
        "batch_id", "rows_kept", "facts_loaded"
    )
    assert sorted(log_df.collect()) == [(1, 1, 1), (2, 1, 0)]


def test_sql_queries_existing_and_new_facts_by_table_name(spark, warehouse, tmp_path):
    query = """
        SELECT f.* FROM public_star.fact_inspection f
        JOIN public_star.dim_restaurant USING (restaurant_id)
        JOIN public_star.dim_location USING (location_id)
    """
    run(warehouse, "sql", query, "--namespace=public_star", f"--out={tmp_path}/answer")
    result = spark.read.parquet(f"{tmp_path}/answer").select(*column_names(FACT_SCHEMA))
    assert to_multiset(result) == to_multiset(get_star(warehouse.current()).facts)


def test_view_of_unwritten_table_is_empty_with_expected_schema(spark, store):
    register_view(store.current(), "vacant", "places", LOCATION)
    view_df = spark.table("vacant.places")
    assert view_df.isEmpty() and ", ".join(map(" ".join, view_df.dtypes)) == LOCATION


def test_export_writes_denormalized_parquet(spark, warehouse, tmp_path, capsys):
    run(warehouse, "export", str(tmp_path))
    exported_df = spark.read.parquet(capsys.readouterr().out.strip())
    assert exported_df.count() == get_star(warehouse.current()).facts.count()
    assert to_multiset(
        exported_df.filter("restaurant_id = '1'").select("name", "borough")
    ) == {("Inn", "North"): 1}


def test_mirror_matches_warehouse_and_is_idempotent(spark, warehouse):
    database = Database.embedded(spark)
    with settings(spark, {JDBC_URL_KEY: database.url}):
        run(warehouse, "mirror")
        run(warehouse, "mirror")
    mirrored_df = database.read(
        f"presentation.{FACTS}", column_names(FACT_SCHEMA), "inspection_id"
    )
    assert to_multiset(mirrored_df) == to_multiset(get_star(warehouse.current()).facts)


def test_compaction_preserves_rows_and_lists_only_warehouse_directories(
    warehouse, capsys
):
    before = warehouse.current()
    run(warehouse, "compact")
    after = warehouse.current()
    for name in before.tables:
        partitions = (
            FACT_LAYOUT.parts_of(after.table(name)) if name == FACTS else {None}
        )
        assert len(after.folders(name)) == len(partitions)
        assert to_multiset(after.table(name)) == to_multiset(before.table(name))
    unused_dirs = capsys.readouterr().out.splitlines()
    assert unused_dirs and all(path.startswith(warehouse.root) for path in unused_dirs)


def test_export_fails_when_warehouse_does_not_exist(spark, store, tmp_path):
    with pytest.raises(SystemExit, match="no warehouse"):
        run(store, "export", str(tmp_path))
