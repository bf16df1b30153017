"""Streaming jobs that clean raw records and load the warehouse."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platemark.cleaning.records import (
    DEFAULT_RULES,
    CleaningRules,
    deduplicate_records,
    has_date,
)
from platemark.functions.text import fingerprint
from platemark.operators.joins import prefilter_by_keys
from platemark.schemas import FIELDS
from platemark.sources.csv_text import ParsedFiles
from platemark.sources.parts import monthly_layout
from platemark.sources.store import Transaction, to_schema_ddl
from platemark.streaming.sink import StreamJob, append_if_not_empty
from platemark.warehouse.loading import Load
from platemark.warehouse.tables import RESTAURANT_BUCKETS, STREAMED_FILES
from platemark.workspace import materialize

CLEAN_RECORDS = "clean_records"

_CLEAN_LAYOUT = monthly_layout(
    "inspection_date", "fingerprint", long_text="violation_description"
)


def clean_records(raw: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> StreamJob:
    """Build a job that cleans each distinct raw record and appends it to ``clean_records`` once.

    Each row stores the ``fingerprint`` of its raw record, so duplicates are detected against the
    table itself, however late they arrive. A streaming ``dropDuplicates`` would need unbounded
    state and would send every copy of a heavily duplicated record to one task. Duplicates share
    their original's date, so only the month partitions present in the micro-batch are scanned.
    """

    def write_batch(txn: Transaction, batch_df: DataFrame) -> None:
        single_batch = batch_df.withColumn("batch_id", F.lit(0))
        records = deduplicate_records(single_batch).withColumn(
            "fingerprint", fingerprint(FIELDS)
        )
        dated_records = rules.apply(records).filter(has_date())
        cleaned = materialize(dated_records.select(*FIELDS, "fingerprint"))
        existing = txn.table(
            CLEAN_RECORDS, to_schema_ddl(cleaned), _CLEAN_LAYOUT.parts_of(cleaned)
        )
        candidate_matches = prefilter_by_keys(existing, cleaned, ["fingerprint"])
        new_records = cleaned.join(
            candidate_matches, "fingerprint", "left_anti"
        ).select(*cleaned.columns)
        append_if_not_empty(txn, CLEAN_RECORDS, new_records, _CLEAN_LAYOUT)

    return StreamJob(raw, write_batch)


def build_star_load_job(
    files: DataFrame, rules: CleaningRules = DEFAULT_RULES, buckets: int = 32
) -> StreamJob:
    """Build a job that loads each new CSV file as its own warehouse batch, keyed by ``file_id``.

    Files in a micro-batch are loaded together but accepted or rejected individually, with one load
    log row each. The first micro-batch splits the restaurant table into ``buckets`` buckets. Later
    loads rewrite only affected buckets, so use many more than a single micro-batch touches.
    """

    def write_batch(txn: Transaction, batch_df: DataFrame) -> Load:
        txn.marks.setdefault(RESTAURANT_BUCKETS, buckets)
        parsed = ParsedFiles.stored(batch_df.withColumn("batch_id", F.col("file_id")))
        raw = parsed.records().withColumnRenamed("record_no", "row_id")
        return Load(txn, rules, STREAMED_FILES).add_batches(
            raw, parsed.skipped_batches()
        )

    return StreamJob(files, write_batch, report=Load.report)
