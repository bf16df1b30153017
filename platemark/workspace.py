"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import logging
import re
import tempfile
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, closing, contextmanager
from contextvars import ContextVar, copy_context
from functools import cache
from typing import Any
from uuid import uuid4

from pyspark import SparkConf, SparkContext, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from platemark.files import TemporaryFolder

log = logging.getLogger(__name__)

# Defaults for new sessions, unless overridden by spark-submit or the cluster. Tuned for jobs that
# read many small files and run many short query plans built from many column expressions.
SESSION_DEFAULTS = {
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

_MAX_LOGGED_FINDINGS = 5
_OPEN_FILES_PER_TASK = 32
_MAX_SCAN_BYTES = 64 * 2**20
_MAX_DICTIONARY_BYTES = 8 * 2**20

_application_scratch: dict[tuple[str, str], str] = {}
_scoped_scratch: ContextVar[str | None] = ContextVar("scoped_scratch", default=None)


def get_or_create_session(name: str) -> SparkSession:
    """Return the active session, or create one with ``SESSION_DEFAULTS``."""
    if active := SparkSession.getActiveSession():
        return active
    # Settings from spark-submit are only visible once the JVM has started.
    SparkContext._ensure_initialized()
    conf = SparkConf().setAppName(f"platemark {name}")
    for key, value in SESSION_DEFAULTS.items():
        conf.setIfMissing(key, value)
    return SparkSession.builder.config(conf=conf).getOrCreate()


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session is in local mode, where all tasks share the local filesystem."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    folder = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not folder:
        if not is_local_mode(spark):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = _local_mode_folder()
    return f"{folder.rstrip('/')}/platemark"


@cache
def _local_mode_folder() -> str:
    return f"file:{tempfile.mkdtemp(prefix='platemark-')}"


def output_folder(spark: SparkSession, label: str) -> str:
    """Return a unique, persistent output path for a job that was not given one."""
    folder = f"{shared_folder(spark)}/{label}-{uuid4().hex}"
    log.info("%s goes to %s", label, folder)
    return folder


def _new_scratch(spark: SparkSession) -> TemporaryFolder:
    return TemporaryFolder(spark, shared_folder(spark), "scratch")


def _scratch_folder(spark: SparkSession) -> str:
    if scoped_folder := _scoped_scratch.get():
        return scoped_folder
    cache_key = (spark.sparkContext.applicationId, shared_folder(spark))
    if cache_key not in _application_scratch:
        _application_scratch[cache_key] = _new_scratch(spark).path
    return _application_scratch[cache_key]


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch tables on exit, so they do not accumulate in long-running jobs."""
    with closing(_new_scratch(spark)) as folder:
        token = _scoped_scratch.set(folder.path)
        try:
            yield
        finally:
            _scoped_scratch.reset(token)


@contextmanager
def session_settings(
    spark: SparkSession, values: Mapping[str, str | int]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def unsorted_writes(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily enable concurrent output writers so that partitioned writes skip the sort.

    By default, each task buffers all its rows to sort them by partition. A task that exceeds the
    open file limit still falls back to sorting its remaining rows.
    """
    settings = {"spark.sql.maxConcurrentOutputFileWriters": _OPEN_FILES_PER_TASK}
    return session_settings(spark, settings)


def bounded_scans(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily cap the input partition size, and write row groups small enough to fit it.

    Aggregating or sorting rows takes many times their Parquet size in memory. Dictionary pages are
    sized to fit a row group's unique strings: once a dictionary overflows, Parquet falls back to
    plain encoding even for frequent values.
    """
    current_max_bytes = (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    settings = {
        "spark.sql.files.maxPartitionBytes": min(current_max_bytes, _MAX_SCAN_BYTES),
        "parquet.block.size": _MAX_SCAN_BYTES // 2,
        "parquet.dictionary.page.size": _MAX_DICTIONARY_BYTES,
    }
    return session_settings(spark, settings)


def materialize(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write a DataFrame to a scratch Parquet table and read it back, so it is computed only once.

    This truncates lineage in a way that survives executor loss. Downstream steps benefit from
    column pruning, and the planner sees the actual size when choosing a join strategy. Scratch
    tables last until the application or the enclosing ``scratch_scope`` ends.
    """
    spark = df.sparkSession
    folder = f"{_scratch_folder(spark)}/{uuid4().hex}"
    df.write.partitionBy(*partition_by).parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def report_findings(findings: DataFrame, label: str) -> None:
    """If there are findings, write them all as JSON Lines and log a warning with the first few."""
    if sample := [finding.asDict() for finding in findings.take(_MAX_LOGGED_FINDINGS)]:
        folder = output_folder(findings.sparkSession, label)
        findings.write.json(folder)
        log.warning("%s include %s; all are listed in %s", label, sample, folder)


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps as concurrent Spark jobs, and return their results in order.

    This lets a small step use executors that a large one leaves idle, instead of blocking it.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        inherit_session = inheritable_thread_target(spark)
        futures = [
            pool.submit(copy_context().run, inherit_session(step)) for step in steps
        ]
        return [future.result() for future in futures]
