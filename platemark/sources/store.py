"""A versioned Parquet store with atomic multi-table commits.

Spark writes each output to a new folder that is not yet visible to readers. A commit writes a small
numbered manifest listing the folders of every table, and readers use the latest manifest. A job
that fails partway therefore has no visible effect, and overwriting a table never deletes files that
a reader may be using. A store supports one writer at a time.
"""

import json
from bisect import bisect_left
from collections.abc import Callable, Collection, Sequence
from copy import deepcopy
from dataclasses import dataclass, field
from itertools import chain, count
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from platemark import files
from platemark.sources.parts import (
    PARTITION_COLUMN,
    PartitionLayout,
    may_contain_partitions,
)
from platemark.workspace import output_folder, session_settings, unsorted_writes

# A very high file open cost prevents Spark from packing multiple files into one task.
_ONE_FILE_PER_TASK = {"spark.sql.files.openCostInBytes": "64g"}


@dataclass
class Version:
    """A snapshot of a store's tables and high-water marks, such as the last key or micro-batch."""

    store: "Store"
    number: int = 0
    tables: dict[str, dict] = field(default_factory=dict)
    marks: dict[str, int] = field(default_factory=dict)

    def folders(self, name: str, parts: Collection[int] | None = None) -> list[str]:
        """List a table's Parquet folders or files, optionally pruned to partitions in ``parts``."""
        paths = self.tables[name]["folders"] if name in self.tables else []
        selected = (
            path
            for path in paths
            if parts is None or may_contain_partitions(path, parts)
        )
        return [
            path if ":/" in path else f"{self.store.root}/{path}" for path in selected
        ]

    def table(
        self, name: str, schema: str | None = None, parts: Collection[int] | None = None
    ) -> DataFrame:
        """Read a table's ``folders``. If ``schema`` is given, a missing table reads as empty."""
        spark = self.store.spark
        schema = schema or self.tables[name]["schema"]
        if folders := self.folders(name, parts):
            return spark.read.schema(schema).parquet(*folders)
        return spark.sql(empty_table_sql(schema))


class Transaction(Version):
    """An uncommitted version. Its writes are visible only within the transaction."""

    def link(self, name: str, folders: Sequence[str], schema: str) -> None:
        """Register existing Parquet folders as a table's contents without copying them.

        Folders inside the store are recorded relative to its root so that it can be relocated.
        """
        spark = self.store.spark
        prefix = f"{self.store.root}/"
        manifest_paths = [
            (
                path.removeprefix(prefix)
                if path.startswith(prefix)
                else files.qualify_path(spark, path)
            )
            for path in folders
        ]
        self.tables[name] = {"schema": schema, "folders": manifest_paths}

    def replace(self, name: str, rows: DataFrame, **layout: Sequence[str]) -> DataFrame:
        """Overwrite a table and return a DataFrame that reads the written data."""
        self.link(name, [self.store.write(name, rows, **layout)], to_schema_ddl(rows))
        return self.table(name)

    def append(
        self,
        name: str,
        rows: DataFrame,
        layout: PartitionLayout | None = None,
        replace_folders: Collection[str] = (),
        probe: DataFrame | None = None,
    ) -> DataFrame:
        """Append rows to a table, removing any ``replace_folders`` from its manifest entry.

        Returns the appended rows as written. ``probe`` is passed to ``PartitionLayout.arrange``.
        """
        replaced = set(replace_folders)
        retained_folders = [
            folder for folder in self.folders(name) if folder not in replaced
        ]
        if layout:
            new_folders = self._write_parts(name, layout.arrange(rows, probe), layout)
        else:
            new_folders = [self.store.write(name, rows)]
        self.link(name, new_folders, to_schema_ddl(rows))
        appended_rows = self.table(name)
        self.link(name, retained_folders + new_folders, to_schema_ddl(rows))
        return appended_rows

    def thin_out(
        self,
        name: str,
        paths: Collection[str],
        layout: PartitionLayout,
        filter_fn: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Rewrite the given files, keeping only the rows returned by ``filter_fn``.

        ``paths`` must be fully qualified and the files must already follow ``layout``.
        ``filter_fn`` must not shuffle, so that each file keeps its key range and sort order.
        """
        spark = self.store.spark
        schema = self.tables[name]["schema"]
        rows = filter_fn(spark.read.schema(schema).parquet(*map(files.literal, paths)))
        with session_settings(spark, _ONE_FILE_PER_TASK), unsorted_writes(spark):
            new_folders = self._write_parts(name, layout.with_part(rows), layout)
        self.unlist(name, paths)
        self.link(name, self.folders(name) + new_folders, schema)

    def unlist(self, name: str, paths: Collection[str]) -> None:
        """Remove files, given as fully qualified paths, from a table's manifest entry.

        The remaining files in the affected folders are then listed individually.
        """
        spark, removed = self.store.spark, set(paths)
        ancestors = {
            path[:i] for path in removed for i, char in enumerate(path) if char == "/"
        }

        def list_remaining(entry: str, uri: str) -> list[str]:
            if uri not in ancestors:
                return [] if uri in removed else [entry]
            children = files.list_names(spark, entry)
            return [
                path
                for child in children
                for path in list_remaining(f"{entry}/{child}", f"{uri}/{child}")
            ]

        remaining = (
            list_remaining(folder, files.qualify_path(spark, folder))
            for folder in self.folders(name)
        )
        self.link(
            name, list(chain.from_iterable(remaining)), self.tables[name]["schema"]
        )

    def publish(self) -> None:
        """Commit atomically. Raises ``FileExistsError`` if another transaction committed first."""
        manifest = json.dumps({"tables": self.tables, "marks": self.marks}, indent=1)
        files.create_text_file(
            self.store.spark, self.store.listing_path(self.number), manifest
        )

    def _write_parts(
        self, name: str, sorted_rows: DataFrame, layout: PartitionLayout
    ) -> list[str]:
        folder = self.store.write(
            name, sorted_rows, [PARTITION_COLUMN], layout.bloom_filter
        )
        return [
            f"{folder}/{partition}"
            for partition in files.list_names(self.store.spark, folder)
        ]


@dataclass(frozen=True)
class Store:
    """A set of tables under one root folder that are versioned and committed together."""

    spark: SparkSession
    root: str

    def listing_path(self, number: int) -> str:
        """Return the manifest path for a version number."""
        return f"{self.root}/versions/{number:012d}.json"

    def version(self, number: int) -> Version:
        """Load a committed version, current or historical."""
        manifest = json.loads(files.read_text(self.spark, self.listing_path(number)))
        return Version(self, number, **manifest)

    def current(self) -> Version:
        """Return the latest committed version, or an empty version 0 if there is none."""

        def is_missing(number: int) -> bool:
            return not files.exists(self.spark, self.listing_path(number))

        # Version numbers are contiguous, so an exponential search finds the latest without listing
        # the thousands of manifests that a streaming job can produce.
        upper_bound = next(2**power for power in count() if is_missing(2**power))
        latest = bisect_left(
            range(1, upper_bound), True, lo=upper_bound // 2, key=is_missing
        )
        return self.version(latest) if latest else Version(self)

    def begin(self) -> Transaction:
        """Begin a transaction based on the current version."""
        base = self.current()
        return Transaction(
            self, base.number + 1, deepcopy(base.tables), dict(base.marks)
        )

    def write(
        self,
        name: str,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        bloom_filter: Sequence[str] = (),
    ) -> str:
        """Write rows to a new, uncommitted folder and return its path."""
        folder = f"{self.root}/{name}/{uuid4().hex}"
        bloom_options = {
            f"parquet.bloom.filter.enabled#{column}": True for column in bloom_filter
        }
        bloom_options["parquet.bloom.filter.adaptive.enabled"] = True
        rows.write.options(**bloom_options).partitionBy(*partition_by).parquet(folder)
        return folder

    def replace(self, name: str, rows: DataFrame, **layout: Sequence[str]) -> DataFrame:
        """Overwrite one table, commit, and return a DataFrame that reads the written data."""
        txn = self.begin()
        written_rows = txn.replace(name, rows, **layout)
        txn.publish()
        return written_rows

    def compact(self, **layouts: PartitionLayout | None) -> None:
        """Compact each table fragmented by appends into one folder, or one folder per partition."""
        txn = self.begin()
        fragmented_tables = [name for name in txn.tables if len(txn.folders(name)) > 1]
        for name in fragmented_tables:
            txn.append(name, txn.table(name), layouts.get(name), txn.folders(name))
        if fragmented_tables:
            txn.publish()

    def unused_folders(self) -> list[str]:
        """List the folders inside the store that the current version does not reference.

        They hold data from older versions and uncommitted transactions. The store never deletes
        them, leaving cleanup to a retention job.
        """
        current = self.current()
        referenced_paths = [
            folder for name in current.tables for folder in current.folders(name)
        ]
        referenced_names = {
            segment for folder in referenced_paths for segment in folder.split("/")
        }
        return [
            f"{self.root}/{name}/{folder}"
            for name in current.tables
            for folder in files.list_names(self.spark, f"{self.root}/{name}")
            if folder not in referenced_names
        ]


def get_output_store(spark: SparkSession, label: str, root: str | None = None) -> Store:
    """Return the store at ``root``, defaulting to a new store in the shared folder."""
    return Store(spark, root or output_folder(spark, label))


def empty_table_sql(schema: str) -> str:
    """Build a SQL query that returns an empty table with the given schema."""
    return f"SELECT inline(CAST(array() AS array<struct<{schema}>>)) LIMIT 0"


def to_schema_ddl(rows: DataFrame) -> str:
    """Return a DataFrame's schema as a DDL string."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in rows.dtypes)
