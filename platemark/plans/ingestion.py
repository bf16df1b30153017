"""Ingestion of API pages into the data lake as one CSV batch per run."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from platemark.cleaning.faults import (
    DEFAULT_FAULTS,
    FaultConfig,
    expand_copies,
    with_copy_counts,
    with_field_faults,
)
from platemark.functions.dates import format_batch_timestamp
from platemark.operators.joins import lookup
from platemark.operators.sampling import sample_positions
from platemark.schemas import FIELDS, PAGE_SCHEMA
from platemark.sources.landing import (
    BATCH_PREFIX,
    batch_location,
    land_batches,
    list_batch_timestamps,
)
from platemark.sources.pages import scan_pages, to_landed_fields
from platemark.sources.service import HttpService, fetch_pages
from platemark.sources.store import Store
from platemark.workspace import materialize, report_findings, run_concurrently

_RECORD_KEY = ["run_id", "record_no"]
_RUN_KEY = ["run_id", "started_at"]
_LABELLED_RUN_SCHEMA = "run_id bigint, started_at timestamp_ntz, label string"
_LABEL_PATTERN = r"^(\d+_\d+)_?(\d*)$"


class IngestionResult(NamedTuple):
    """The status of each run, and the newly landed records with their ``copies`` counts.

    ``runs`` holds each ``run_id`` with its batch ``location`` and a ``status``: ``landed``,
    ``landed_before`` or ``no_records`` (which has a null location).
    """

    runs: DataFrame
    records: DataFrame

    def new_locations(self) -> Iterator[str]:
        """Return the locations of the newly landed batches, ordered by ``run_id``."""
        landed_runs = self.runs.filter(F.col("status") == "landed").orderBy("run_id")
        return (run.location for run in landed_runs.toLocalIterator())


def load_source_pages(
    spark: SparkSession,
    source: str,
    record_limit: int | None = None,
    page_size: int = 1000,
) -> DataFrame:
    """Fetch a page log as a single run if ``source`` is a URL; otherwise read it from that path."""
    if not source.startswith(("http://", "https://")):
        return spark.read.schema(PAGE_SCHEMA).parquet(source)
    run_df = spark.range(1, 2).toDF("run_id").withColumn("page_limit", F.lit(page_size))
    return fetch_pages(HttpService(source), run_df, record_limit)


def ingest(
    pages: DataFrame,
    lake: str,
    record_limit: int | None = None,
    faults: FaultConfig = DEFAULT_FAULTS,
    prefix: str = BATCH_PREFIX,
) -> IngestionResult:
    """Read each run in a page log, inject faults, and land its records in random order.

    Runs that have no records or are already in the lake are skipped and reported, so a log can
    safely be re-ingested after new runs are appended.
    """
    spark = pages.sparkSession
    existing_labels = list_batch_timestamps(spark, lake, prefix)

    def label_runs() -> DataFrame:
        return _assign_run_labels(
            pages, Store(spark, f"{lake}/runs"), prefix, existing_labels
        )

    def read_records(pending_pages: DataFrame) -> DataFrame:
        return _with_faults(
            to_landed_fields(scan_pages(pending_pages, record_limit)), faults
        )

    if existing_labels:
        runs = label_runs()
        ingested_runs = runs.join(
            _create_labels_df(spark, existing_labels), "label"
        ).select("run_id")
        dirty_df = read_records(
            lookup(
                pages,
                ingested_runs,
                ["run_id"],
                spread_by="request_id",
                how="left_anti",
            )
        )
    else:
        runs, dirty_df = run_concurrently(
            spark, label_runs, lambda: read_records(pages)
        )
    records = lookup(dirty_df, runs, ["run_id"], spread_by="record_no")
    expanded_df = expand_copies(records, _RECORD_KEY, faults.seed).withColumn(
        "stamp", F.col("label")
    )
    new_labels = land_batches(
        expanded_df.orderBy("stamp", "shuffle_key", "record_no"), lake, prefix
    )

    statuses = _create_labels_df(spark, new_labels, "landed").union(
        _create_labels_df(spark, existing_labels, "landed_before")
    )
    location = F.concat(F.lit(batch_location(lake, "", prefix)), "label")
    outcomes = runs.join(statuses, "label", "left").select(
        "run_id",
        F.coalesce("status", F.lit("no_records")).alias("status"),
        F.when(F.isnotnull("status"), location).alias("location"),
    )
    report_findings(outcomes.filter(F.col("status") != "landed"), "runs_not_landed")
    return IngestionResult(
        outcomes, records.select(*_RECORD_KEY, "stamp", *FIELDS, "copies")
    )


def _with_faults(records: DataFrame, faults: FaultConfig) -> DataFrame:
    """Inject field faults and add the number of ``copies`` to write for each record."""
    dirty_df = materialize(with_field_faults(records, _RECORD_KEY, faults))
    duplicate_positions = sample_positions(
        dirty_df, faults.duplicates, faults.seed, "record_no", ["run_id"]
    )
    return with_copy_counts(dirty_df, materialize(duplicate_positions), _RECORD_KEY)


def _create_labels_df(
    spark: SparkSession, labels: Iterable[str], status: str = ""
) -> DataFrame:
    table = pa.table({"label": pa.array(list(labels), pa.string())})
    return spark.createDataFrame(table).withColumn("status", F.lit(status))


def _assign_run_labels(
    pages: DataFrame, store: Store, prefix: str, existing_labels: list[str]
) -> DataFrame:
    """Assign each run a ``stamp`` and a directory ``label`` that is unique even within a second.

    Labels are persisted before the batches are written, so a rerun resolves the same directories.
    """
    transaction = store.begin()
    known_runs = transaction.table(prefix, _LABELLED_RUN_SCHEMA)
    used_labels = known_runs.select("label").union(
        _create_labels_df(store.spark, existing_labels).select("label")
    )
    timestamp, suffix = (
        F.regexp_extract("label", _LABEL_PATTERN, group) for group in (1, 2)
    )
    max_sequence_no = F.max(F.coalesce(suffix.try_cast("int"), F.lit(1))).alias(
        "last_turn"
    )
    label_window = Window.partitionBy("stamp", "label").orderBy("run_id")
    sequence_no = F.row_number().over(label_window) + F.coalesce("last_turn", F.lit(0))
    runs = materialize(
        pages.groupBy("run_id")
        .agg(F.min("fetched_at").alias("started_at"))
        .withColumn("stamp", format_batch_timestamp(F.col("started_at")))
        .join(known_runs, _RUN_KEY, "left")
        .join(
            used_labels.groupBy(timestamp.alias("stamp")).agg(max_sequence_no),
            "stamp",
            "left",
        )
        .withColumns(
            {"is_new": F.isnull("label"), "suffix": F.nullif(sequence_no, F.lit(1))}
        )
        .withColumn("label", F.coalesce("label", F.concat_ws("_", "stamp", "suffix")))
    )
    transaction.append(prefix, runs.filter("is_new").select(*_RUN_KEY, "label"))
    transaction.publish()
    return runs.select("run_id", "stamp", "label")
