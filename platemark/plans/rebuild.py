"""Resumable warehouse rebuild from retained raw batches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platemark.sources.store import Store
from platemark.warehouse.loading import Load
from platemark.warehouse.tables import RAW_BATCHES, load_log
from platemark.workspace import materialize, scratch_scope


def rebuild(
    warehouse: Store,
    raw_df: DataFrame,
    batches_per_step: int = 100,
    source: str = RAW_BATCHES,
    batch_ids: DataFrame | None = None,
) -> int:
    """Load the batches missing from the source's load log, oldest first, and return their count.

    The log is committed together with the tables, so resuming after an interruption repeats at
    most the step that was in progress, and preserves every key that readers have seen.

    The raw rows are scanned once to list their batches. To skip that scan, pass ``batch_ids``, a
    materialized table with one row for each ``batch_id`` in ``raw_df``.
    """
    num_loaded = 0
    with scratch_scope(warehouse.spark):
        if batch_ids is None:
            batch_ids = materialize(raw_df.select("batch_id").distinct())
        while True:
            log_df = load_log(warehouse.current(), source)
            pending_df = batch_ids.select("batch_id").join(
                log_df, "batch_id", "left_anti"
            )
            step_batch_ids = [
                row.batch_id
                for row in pending_df.orderBy("batch_id").take(batches_per_step)
            ]
            if step_batch_ids:
                with scratch_scope(warehouse.spark):
                    batches = raw_df.filter(F.col("batch_id").isin(step_batch_ids))
                    Load(warehouse.begin(), source=source).add_batches(
                        batches
                    ).publish()
            num_loaded += len(step_batch_ids)
            if len(step_batch_ids) < batches_per_step:
                return num_loaded
