"""The landing zone: one timestamped folder of CSV files per batch, retained indefinitely."""

from collections.abc import Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing, contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from platemark import files
from platemark.functions.dates import format_batch_timestamp
from platemark.operators.joins import lookup
from platemark.schemas import FIELDS
from platemark.sources.csv_text import (
    CHUNK_BYTES,
    ParsedFiles,
    split_into_chunks,
    parse_csv_files,
)
from platemark.workspace import materialize, session_settings, unsorted_writes

BATCH_PREFIX = "raw_restaurant_data"

# Escape quotes by doubling them and preserve whitespace. Cap the file size, since each file is
# read by a single task.
_WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "maxRecordsPerFile": 100_000,
}
_MAX_CONCURRENT_MOVES = 32
_CHUNK_BITS = 24


def with_batch_timestamp(raw: DataFrame) -> DataFrame:
    """Add a ``stamp`` column with the formatted earliest ``landed_at`` of each row's batch."""
    timestamps = raw.groupBy("batch_id").agg(
        format_batch_timestamp(F.min("landed_at")).alias("stamp")
    )
    return lookup(raw, materialize(timestamps), ["batch_id"], spread_by="row_id")


def batch_location(lake_root: str, timestamp: str, prefix: str = BATCH_PREFIX) -> str:
    """Return the folder path for the batch with the given timestamp."""
    return f"{lake_root}/raw/{prefix}_{timestamp}"


def list_batch_timestamps(
    spark: SparkSession, lake_root: str, prefix: str = BATCH_PREFIX
) -> list[str]:
    """List the timestamps of the batches in the data lake."""
    names = files.list_names(spark, f"{lake_root}/raw")
    return [
        name.removeprefix(f"{prefix}_")
        for name in names
        if name.startswith(f"{prefix}_")
    ]


def land_batches(
    records: DataFrame, lake_root: str, prefix: str = BATCH_PREFIX
) -> dict[str, str]:
    """Write records to the ``batch_location`` of their ``stamp`` and return the paths by timestamp.

    A single job writes all batches to a staging folder, and they are then moved into place
    concurrently. If any destination exists, raises ``FileExistsError`` without landing any batch.
    """
    spark = records.sparkSession
    with closing(
        files.TemporaryFolder(spark, f"{lake_root}/raw", "_incoming")
    ) as temp_dir:
        staging_dir = f"{temp_dir.path}/batches"
        writer = records.select("stamp", *FIELDS).write.options(**_WRITE_OPTIONS)
        with unsorted_writes(spark):
            writer.partitionBy("stamp").csv(staging_dir)

        timestamps = [
            name.removeprefix("stamp=") for name in files.list_names(spark, staging_dir)
        ]
        locations = {ts: batch_location(lake_root, ts, prefix) for ts in timestamps}
        if existing := locations.keys() & list_batch_timestamps(
            spark, lake_root, prefix
        ):
            raise FileExistsError(
                f"already landed in {lake_root}: {', '.join(sorted(existing))}"
            )

        def move_batch(timestamp: str) -> None:
            files.move(spark, f"{staging_dir}/stamp={timestamp}", locations[timestamp])

        with ThreadPoolExecutor(_MAX_CONCURRENT_MOVES) as pool:
            list(pool.map(move_batch, timestamps))
    return locations


def read_archive(spark: SparkSession, locations: Sequence[str]) -> DataFrame:
    """Read the ``stamp`` and raw fields of batches written by ``land_batches``.

    Blank values are read as null.
    """
    batches = dict(enumerate(locations))
    with landed_sections(spark, batches) as chunks:
        parsed = ParsedFiles(materialize(parse_csv_files(chunks, keep_tokens=True)))
    if not parsed.files().filter(~F.col("readable")).isEmpty():
        raise ValueError("an archived batch holds a file that is not landed CSV")
    timestamp = F.regexp_extract("root", r"_(\d{8}_\d{6})[^/]*/?$", 1).alias("stamp")
    timestamps = _create_roots_df(spark, list(batches.items())).select(
        "batch_id", timestamp
    )
    records = lookup(parsed.records(), timestamps, ["batch_id"], spread_by="record_no")
    return records.select("stamp", *FIELDS)


def read_batches(spark: SparkSession, locations: Mapping[int, str]) -> ParsedFiles:
    """Parse and materialize batches from locations keyed by batch ID. See ``landed_sections``."""
    with landed_sections(spark, locations) as chunks:
        return ParsedFiles.stored(chunks)


@contextmanager
def landed_sections(
    spark: SparkSession, locations: Mapping[int, str], section_bytes: int = CHUNK_BYTES
) -> Iterator[DataFrame]:
    """Yield a DataFrame of file chunks with ``batch_id``, ``file_id`` and ``content`` columns.

    The caller must materialize the result inside the ``with`` block.

    A location is a file, a folder (read recursively) or a glob pattern. ``FileNotFoundError`` is
    raised if it matches nothing. Within folders, names starting with ``_`` or ``.`` are ignored.
    Files are decompressed based on their extension and ordered by path length, then by path.

    Whether a newline is inside a quoted field depends on the preceding text. Each file is therefore
    streamed from the start by one task and split into consecutive chunks that any task can parse.
    """
    roots = [
        (batch_id, root)
        for batch_id, pattern in locations.items()
        for root in files.expand_glob(spark, pattern)
    ]
    paths = sorted({files.literal(root) for _, root in roots})
    source_files = spark.read.load(paths, "binaryFile", recursiveFileLookup=True)
    batches = _create_roots_df(spark, roots)
    listing = materialize(_list_batch_files(source_files, batches))
    max_file_bytes, total_bytes, unmatched_uri = (
        listing.dropDuplicates(["uri"]).agg(*_file_stats_aggregates()).first()
    )
    if unmatched_uri:
        raise ValueError(
            f"{unmatched_uri} was found, but belongs to none of the batches"
        )

    lines = spark.read.text(paths, lineSep="\n", recursiveFileLookup=True)
    is_first_split = F.col("_metadata.file_block_start") == 0
    uri = F.when(is_first_split, F.col("_metadata.file_path")).otherwise(
        F.raise_error("file was split")
    )
    chunks = split_into_chunks(lines.select(uri.alias("uri"), "value"), section_bytes)
    cores = spark.sparkContext.defaultParallelism
    read_parallelism = min(max(total_bytes // max_file_bytes, 1), cores)
    if 2 * read_parallelism < cores and max_file_bytes > 2 * section_bytes:
        chunks = chunks.repartition(cores, "uri", "section")

    file_id = F.shiftleft("file_no", _CHUNK_BITS) + F.col("section")
    numbered = chunks.join(listing, "uri").select(
        "batch_id", file_id.alias("file_id"), "content"
    )
    # Add an empty first chunk so that every batch appears, even if all of its files are empty.
    placeholders = (
        batches.select("batch_id").distinct().select("batch_id", F.lit(0), F.lit(""))
    )
    max_partition_bytes = (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    no_split_conf = {
        "spark.sql.files.maxPartitionBytes": max(max_file_bytes, max_partition_bytes),
        "spark.sql.files.minPartitionNum": read_parallelism,
    }
    with session_settings(spark, no_split_conf):
        yield numbered.union(placeholders)


def _create_roots_df(
    spark: SparkSession, roots: Sequence[tuple[int, str]]
) -> DataFrame:
    schema = pa.schema({"batch_id": pa.int64(), "root": pa.string()})
    rows = [dict(zip(schema.names, root)) for root in roots]
    return spark.createDataFrame(pa.Table.from_pylist(rows, schema))


def _file_stats_aggregates() -> list[Column]:
    """Return aggregates for the maximum file size, total size and first URI without a batch."""
    return [
        F.greatest(F.max("length"), F.lit(1)),
        F.coalesce(F.sum("length"), F.lit(0)),
        F.min(F.when(F.isnull("batch_id"), F.col("uri"))),
    ]


def _list_batch_files(source_files: DataFrame, roots: DataFrame) -> DataFrame:
    """Match files to batches and assign each a ``file_no`` within its batch.

    Shorter paths sort first to keep part files in numeric order. Files outside every root get a
    null ``batch_id``.
    """
    listing = source_files.select(
        F.col("_metadata.file_path").alias("uri"), "length", "path"
    )
    segments = F.split("path", "/")
    ancestors = F.transform(
        segments, lambda _, i: F.array_join(F.slice(segments, 1, i + 1), "/")
    )
    matched = listing.select("uri", F.explode(ancestors).alias("root")).join(
        roots, "root"
    )
    batch_window = Window.partitionBy("batch_id").orderBy(F.length("uri"), "uri")
    return (
        matched.select("uri", "batch_id")
        .distinct()
        .join(listing.drop("path"), "uri", "right")
        .withColumn("file_no", F.row_number().over(batch_window).cast("bigint"))
    )
