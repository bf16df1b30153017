"""The ETL job and the end-to-end pipeline from the source API to the warehouse."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import SparkSession

from platemark.cleaning.faults import DEFAULT_FAULTS, FaultConfig
from platemark.cleaning.records import DEFAULT_RULES, CleaningRules
from platemark.plans.ingestion import ingest, load_source_pages
from platemark.sources.landing import BATCH_PREFIX, landed_sections
from platemark.sources.staging import Received, receive_files
from platemark.sources.store import Store
from platemark.warehouse.loading import Load
from platemark.warehouse.tables import (
    LANDED_BATCHES,
    LOCATED_BATCHES,
    get_max_key,
    load_log,
)
from platemark.workspace import run_concurrently

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Settings:
    """Input, output and processing settings for a pipeline run.

    ``source`` is the URL of the live API, or the path of a page log to replay; logged pages keep
    their original page size. A ``record_limit`` of None reads all source records. With
    ``only_unseen``, records loaded by an earlier run are skipped.
    """

    source: str
    lake: str
    staging: str
    warehouse: str
    record_limit: int | None = None
    page_size: int = 1000
    batch_prefix: str = BATCH_PREFIX
    faults: FaultConfig = DEFAULT_FAULTS
    rules: CleaningRules = DEFAULT_RULES
    only_unseen: bool = False


def load_files(
    received: Received,
    warehouse: Store,
    rules: CleaningRules = DEFAULT_RULES,
    only_unseen: bool = False,
    source: str = LANDED_BATCHES,
) -> Load:
    """Check, stage and clean parsed batches, and load them into the warehouse.

    Empty or unreadable batches are skipped before staging. All others are staged, even if the
    warehouse rejects them, so that they can be inspected. The load log records every batch.
    """
    spark, parsed = warehouse.spark, received.parsed
    skipped, raw_df = run_concurrently(
        spark, parsed.skipped_batches().toArrow, parsed.raw_rows
    )
    skipped_ids = skipped["batch_id"].to_pylist()
    loadable_df = raw_df.filter(~raw_df.batch_id.isin(skipped_ids))
    load = Load(warehouse.begin(), rules, source)
    run_concurrently(
        spark,
        lambda: received.stage(skipped_ids),
        lambda: load.add_batches(
            loadable_df, spark.createDataFrame(skipped), only_unseen
        ),
    )
    return load.publish()


def run_etl(
    locations: str | Sequence[str],
    staging: Store,
    warehouse: Store,
    rules: CleaningRules = DEFAULT_RULES,
    only_unseen: bool = False,
) -> Load:
    """Load one landed batch per location, assigning the next batch ids in the order given.

    A location is a CSV file, a directory or a glob pattern; see ``landed_sections``.
    """
    locations = [locations] if isinstance(locations, str) else locations
    next_batch_id = (
        get_max_key(load_log(warehouse.current(), LOCATED_BATCHES), "batch_id") + 1
    )
    with landed_sections(
        warehouse.spark, dict(enumerate(locations, next_batch_id))
    ) as sections:
        received = receive_files(staging, sections)
    return load_files(received, warehouse, rules, only_unseen, LOCATED_BATCHES)


def run(spark: SparkSession, settings: Settings) -> Load | None:
    """Ingest from the source and load only the new batches; return None if there are none."""
    pages = load_source_pages(
        spark, settings.source, settings.record_limit, settings.page_size
    )
    ingestion_result = ingest(
        pages,
        settings.lake,
        settings.record_limit,
        settings.faults,
        settings.batch_prefix,
    )
    locations = list(ingestion_result.new_locations())
    if not locations:
        log.warning("no batch was landed, so nothing is loaded")
        return None
    staging = Store(spark, settings.staging)
    warehouse = Store(spark, settings.warehouse)
    return run_etl(locations, staging, warehouse, settings.rules, settings.only_unseen)
