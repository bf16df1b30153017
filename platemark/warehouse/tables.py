"""Warehouse tables. A warehouse is a store with the three star schema tables and a load log."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platemark.schemas import FACT_SCHEMA, RESTAURANT_SCHEMA, TABLE_SCHEMAS
from platemark.sources.parts import PartitionLayout, bucketed_layout
from platemark.sources.store import Transaction, Store, Version, get_output_store
from platemark.sources.tables import STAR_TABLES, Star, table_path

RESTAURANTS, LOCATIONS, FACTS = STAR_TABLES
LOAD_LOG = "load_log"
SURROGATE_KEYS = {LOCATIONS: "location_id", FACTS: "inspection_id"}

# Batch IDs are only unique within a source, so a batch is identified by (source, batch_id).
RAW_BATCHES = "raw_batches"
LANDED_BATCHES = "landed_batches"
LOCATED_BATCHES = "located_batches"
STREAMED_FILES = "streamed_files"

# Restaurant rows record the batch that last wrote them; null if they predate all loads.
VERSIONED_RESTAURANT_SCHEMA = f"{RESTAURANT_SCHEMA}, batch_id bigint, source string"
# Lineage columns identify each fact's raw source row; null if the fact predates all loads.
FACT_WITH_LINEAGE_SCHEMA = (
    f"{FACT_SCHEMA}, batch_id bigint, row_id bigint, source string"
)
LOAD_LOG_SCHEMA = (
    "batch_id bigint, status string, reason string, rows_read bigint, duplicates_removed bigint, "
    "dates_dropped bigint, rows_kept bigint, facts_loaded bigint, source string"
)

# A restaurant has few locations, so this sort order clusters its facts in a few row groups.
FACT_LAYOUT = PartitionLayout(
    "year(inspection_date)",
    ("location_id", "restaurant_id", "inspection_id"),
    bloom_filter=("restaurant_id",),
    long_text="violation_description",
)
# Metadata key (in ``marks``) for the bucket count of a store's restaurant tables.
RESTAURANT_BUCKETS = "restaurant_buckets"


def get_star(version: Version, years: Collection[int] | None = None) -> Star:
    """Return the star schema tables at a warehouse version; all are empty before the first load.

    If ``years`` is given, fact directories known to contain only other years are pruned.
    """
    partitions = {FACTS: years}
    return Star(
        *(
            version.table(name, TABLE_SCHEMAS[name], partitions.get(name))
            for name in STAR_TABLES
        )
    )


def load_log(version: Version, source: str | None = None) -> DataFrame:
    """Return the counts, status and reason of each submitted batch, optionally for one source."""
    entries = version.table(LOAD_LOG, LOAD_LOG_SCHEMA)
    return entries.filter(F.col("source") == source) if source else entries


def restaurant_layout(version: Version) -> PartitionLayout | None:
    """Return the bucketed restaurant layout, or None if no stream has set a bucket count."""
    buckets = version.marks.get(RESTAURANT_BUCKETS)
    return bucketed_layout("restaurant_id", buckets) if buckets else None


def compact(warehouse: Store) -> None:
    """Compact the data directories left by repeated loads, preserving each table's layout."""
    warehouse.compact(
        **{FACTS: FACT_LAYOUT, RESTAURANTS: restaurant_layout(warehouse.current())}
    )


def partition_linked_facts(warehouse: Store) -> None:
    """Copy externally linked facts, such as those of a new warehouse, into year partitions."""
    change = warehouse.begin()
    if linked_folders := change.folders(FACTS, parts=()):
        change.append(
            FACTS,
            change.table(FACTS, FACT_WITH_LINEAGE_SCHEMA, parts=()),
            FACT_LAYOUT,
            linked_folders,
        )
        change.publish()


def get_max_key(df: DataFrame, key: str) -> int:
    """Return the maximum value of an integer column, or 0 for an empty table."""
    return df.agg(F.coalesce(F.max(key), F.lit(0))).first()[0]


def last_key(change: Transaction, table: str) -> int:
    """Return a table's surrogate key high-water mark, which also covers deleted rows.

    The value is persisted in ``marks``, so only a warehouse's first transaction has to scan for it.
    """
    key = SURROGATE_KEYS[table]
    if key not in change.marks:
        change.marks[key] = get_max_key(change.table(table, TABLE_SCHEMAS[table]), key)
    return change.marks[key]


def update_key_high_water_mark(
    change: Transaction, table: str, new_rows: DataFrame
) -> None:
    """Advance the high-water mark so that newly written surrogate keys are never reused."""
    key = SURROGATE_KEYS[table]
    change.marks[key] = max(last_key(change, table), get_max_key(new_rows, key))


def get_or_create_warehouse(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> Store:
    """Open the warehouse at ``root``, or create it as a shallow clone of the source star schema."""
    store = get_output_store(spark, "warehouse", root)
    change = store.begin()
    if not change.tables:
        for name in STAR_TABLES:
            change.link(name, [table_path(data_dir, name)], TABLE_SCHEMAS[name])
        change.publish()
    return store
