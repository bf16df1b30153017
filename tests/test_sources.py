"""Tests for CSV ingestion, the landing zone, JDBC tables, the catalog and file layouts."""

import bz2
import csv
import gzip
import io
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from platemark.functions.text import MISSING_TOKENS
from platemark.schemas import FIELDS
from platemark.sources import catalog, landing, layout
from platemark.sources.csv_text import ParsedFiles
from platemark.sources.database import JDBC_URL_KEY, Database
from platemark.sources.tables import read_table
from tests import awkward_tables
from tests.support import (
    DEFAULT_RECORD,
    to_multiset,
    csv_text,
    make_df,
    physical_plan,
    make_raw_df,
    settings,
)


def parse_csv_reference(content):
    """Parse data rows with Python's CSV reader, returning none if any has too many fields."""
    records = [
        record for record in csv.reader(io.StringIO(content, newline="")) if record
    ][1:]
    if any(len(record) > 10 for record in records):
        return []
    padded = (record + [""] * (10 - len(record)) for record in records)
    return [
        [None if cell in MISSING_TOKENS else cell for cell in record]
        for record in padded
    ]


def read_records_and_chunks(spark, location, chunk_bytes):
    """Return a batch's ordered records and its chunk count.

    Uses a maxPartitionBytes low enough that Spark would normally split the files.
    """
    with (
        settings(spark, {"spark.sql.files.maxPartitionBytes": 2000}),
        landing.landed_sections(spark, {3: str(location)}, chunk_bytes) as chunks_df,
    ):
        parsed = ParsedFiles.stored(chunks_df)
    rows = [list(row[2:]) for row in sorted(parsed.raw_rows().collect())]
    return rows, parsed.files().count()


def collect_batch_names(parsed):
    rows = parsed.raw_rows().orderBy("batch_id", "row_id").collect()
    return [(row.batch_id, row.name) for row in rows]


@pytest.mark.parametrize("section_bytes", [1, 20_000, 10**9])
def test_parsing_matches_python_csv_reader_at_any_chunk_size(
    spark, tmp_path, section_bytes
):
    contents = [row[-1] for row in awkward_tables.tables()["landed_files"]]
    contents = [
        content for content in contents if content and parse_csv_reference(content)
    ]
    batch_dir = tmp_path / "a batch é [1]"
    batch_dir.mkdir()
    for part_number, content in enumerate(contents, start=5):
        (batch_dir / f"part-{part_number}.csv").write_bytes(content.encode())
    rows, _ = read_records_and_chunks(spark, batch_dir, section_bytes)
    assert rows == [
        record for content in contents for record in parse_csv_reference(content)
    ]


def test_malformed_quoting_parses_consistently_at_any_chunk_size(spark, tmp_path):
    # The malformed CSV content is synthetic.
    tokens = [
        'Gap of 5" under door',
        '"',
        '""',
        ",",
        "\n",
        "\n",
        "\r\n",
        "\r",
        "\0",
        "é",
    ]
    content = (
        "\n\r\n"
        + "".join(random.Random(6).choices(tokens, k=6000))
        + '\n"never\nclosed\n'
    )
    (tmp_path / "broken.csv").write_bytes(content.encode())
    content_df = make_df(
        spark, "batch_id bigint, file_id bigint, content string", [(3, 1, content)]
    )
    unchunked_df = ParsedFiles.stored(content_df).raw_rows()
    expected = [list(row[2:]) for row in sorted(unchunked_df.collect())]
    rows, chunk_count = read_records_and_chunks(spark, tmp_path, 1)
    assert len(expected) > 500 and chunk_count > 500
    assert rows == expected == read_records_and_chunks(spark, tmp_path, 10**9)[0]


def test_reads_subdirectories_globs_and_compressed_files(spark, tmp_path):
    def make_csv_bytes(name):
        return csv_text([["1", name]]).encode()

    (tmp_path / "day=1" / "deep").mkdir(parents=True)
    (tmp_path / "a.csv").write_bytes(make_csv_bytes("plain"))
    (tmp_path / "_notes").write_bytes(make_csv_bytes("hidden"))
    (tmp_path / "day=1" / "b.csv.gz").write_bytes(gzip.compress(make_csv_bytes("gzip")))
    (tmp_path / "day=1" / "deep" / "c.csv.bz2").write_bytes(
        bz2.compress(make_csv_bytes("bzip2"))
    )
    locations = {1: str(tmp_path), 2: f"{tmp_path}/*/*.gz", 3: f"{tmp_path}/day=1"}
    assert collect_batch_names(landing.read_batches(spark, locations)) == [
        *[(1, "plain"), (1, "gzip"), (1, "bzip2")],
        *[(2, "gzip"), (3, "gzip"), (3, "bzip2")],
    ]
    for unmatched_pattern in ("absent.csv", "*.tsv", "_notes"):
        with pytest.raises(FileNotFoundError):
            landing.read_batches(spark, {1: f"{tmp_path}/{unmatched_pattern}"})


def test_unreadable_batch_is_rejected_with_reason(spark, tmp_path):
    text = csv_text([DEFAULT_RECORD.values()] * 200)
    (tmp_path / "packed.csv").write_bytes(gzip.compress(text.encode()))
    (tmp_path / "wide.csv").write_text(text + "," * 10)
    locations = {1: f"{tmp_path}/packed.csv", 2: f"{tmp_path}/wide.csv"}
    with landing.landed_sections(spark, locations, section_bytes=500) as chunks_df:
        skipped = ParsedFiles.stored(chunks_df).skipped_batches().collect()
    assert [(row.status, bool(row.reason)) for row in skipped] == [
        ("unreadable", True)
    ] * 2


def test_archive_round_trip_preserves_special_characters(spark, tmp_path):
    # These edge-case values are synthetic.
    values = [
        "a\n\0b",
        "\0",
        'Gap of 5" under door',
        '"',
        "ends\r",
        "a\r\nb\n",
        " NA",
        "NA",
        "\\",
    ]
    raw_df = make_raw_df(spark, {1: [dict.fromkeys(FIELDS, value) for value in values]})
    locations = landing.land_batches(
        landing.with_batch_timestamp(raw_df), str(tmp_path)
    )
    archived_df = landing.read_archive(spark, list(locations.values()))
    assert to_multiset(archived_df.drop("stamp")) == to_multiset(raw_df.select(*FIELDS))


def test_batch_location_can_be_file_or_empty_directory(spark, tmp_path):
    (tmp_path / "nothing").mkdir()
    # The unescaped quote and the bare carriage return are synthetic.
    (tmp_path / "one.csv").write_text(csv_text([], "\n") + '1,The 5" Pan,a\rb\n2,"x"\n')
    locations = {1: str(tmp_path / "one.csv"), 2: f"{tmp_path}/nothing/"}
    parsed = landing.read_batches(spark, locations)
    assert parsed.skipped_batches().collect() == [(2, "empty", None)]
    raw_df = parsed.raw_rows().select("row_id", "name", "borough")
    assert sorted(raw_df.collect()) == [(1, 'The 5" Pan', "a\rb"), (2, "x", None)]


def test_landing_does_not_overwrite_existing_batch(spark, tmp_path):
    def make_timestamped_df(*timestamps):
        return make_raw_df(spark, {1: [{}]}).withColumn(
            "stamp", F.explode(F.lit(list(timestamps)))
        )

    first = "20250101_000000"
    second = "20250102_000000"
    third = "20250103_000000"
    locations = landing.land_batches(make_timestamped_df(first, second), str(tmp_path))
    assert locations[first] == f"{tmp_path}/raw/raw_restaurant_data_{first}"
    with pytest.raises(FileExistsError):
        landing.land_batches(make_timestamped_df(second, second, third), str(tmp_path))

    (landed_file,) = Path(locations[second]).glob("*.csv")
    assert landed_file.read_text() == csv_text([DEFAULT_RECORD.values()], "\n")
    assert len(list(tmp_path.rglob("*.csv"))) == 2
    first_batch_df = landing.read_archive(spark, [locations[first]])
    assert first_batch_df.collect() == [(first, *DEFAULT_RECORD.values())]


def test_database_supports_replace_and_append(spark):
    df = make_df(
        spark, "id bigint, note string, other int", [(2**62, "a ", 1), (None, "", None)]
    )
    with settings(spark, {JDBC_URL_KEY: Database.from_settings(spark).url}):
        for write in (Database.append, Database.replace, Database.append):
            write(Database.from_settings(spark), "notes", df)
        actual_df = Database.from_settings(spark).read("notes", ["note", "id"], "id")
    assert to_multiset(actual_df) == {("a ", 2**62): 2, ("", None): 2}


def test_database_create_does_not_duplicate_rows_on_task_retry(spark, monkeypatch):
    database = Database.embedded(spark)
    original_append = Database.append

    def append_with_duplicates(self, table, df):
        original_append(self, table, df.union(df.limit(2)))

    monkeypatch.setattr(Database, "append", append_with_duplicates)
    database.create("numbers", spark.range(5))
    with pytest.raises(AnalysisException):
        database.create("numbers", spark.range(1))
    assert to_multiset(database.read("numbers", ["id"], "id")) == to_multiset(
        spark.range(5)
    )


def test_registered_tables_can_be_queried_and_replaced(spark, store):
    for row_count in (5, 2):
        catalog.register_tables(store, {"shelf.numbers": spark.range(row_count)})
        assert spark.sql("SELECT count(*) FROM shelf.numbers").first()[0] == row_count
    assert store.version(1).table("shelf.numbers").count() == 5


def test_fact_layout_enables_partition_pruning_and_data_skipping(
    spark, store, small_dir
):
    facts_df = read_table(spark, small_dir, "fact_inspection")
    layout.write_facts_by_year(store, facts_df.limit(5))
    partitioned_df = layout.write_facts_by_year(store, facts_df)
    assert to_multiset(partitioned_df.drop("inspection_year")) == to_multiset(facts_df)
    plan = physical_plan(partitioned_df.filter("inspection_year = 2021"))
    assert "PartitionFilters: [isnotnull(inspection_year" in plan

    (table_dir,) = store.current().folders("facts_by_year")
    (path,) = Path(table_dir).glob("inspection_year=2021/*.parquet")
    rows = pq.ParquetFile(path).read().to_pylist()
    sort_keys = [(row["location_id"], row["restaurant_id"]) for row in rows]
    assert sort_keys == sorted(sort_keys)
