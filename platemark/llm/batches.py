"""Arrow UDF helpers that process text columns in chunks to limit memory use."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

_CHUNK_BYTES = 2**20
_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the session's Arrow batches to 1 MB, unless a limit is already configured.

    The JVM and Python each hold several off-heap copies of a batch. The setting must remain in
    effect after this call because DataFrames are evaluated lazily.
    """
    if spark.conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_CONF, "1m")


def iter_chunks(
    columns: Sequence[pa.Array], chunk_bytes: int = _CHUNK_BYTES
) -> Iterator[list[list]]:
    """Yield the columns as lists, in chunks of whole rows with about ``chunk_bytes`` of text.

    Strings are converted to UTF-8 bytes, and null strings to empty bytes.
    """
    row_bytes = np.ones(len(columns[0]), np.int64)
    for column in filter(_is_text, columns):
        row_bytes += pc.binary_length(column).fill_null(0).to_numpy()
    starts = np.flatnonzero(np.diff(row_bytes.cumsum() // chunk_bytes, prepend=-1))
    for start, end in pairwise([*starts, len(row_bytes)]):
        yield [_to_list(column[start:end]) for column in columns]


def make_text_udf(
    func: Callable[..., Sequence], return_type: str, chunk_bytes: int = _CHUNK_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``func`` on each chunk, expecting one result per row."""
    limit_arrow_batch_size(SparkSession.active())
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def process_batch(*columns: pa.Array) -> pa.Array:
        results = (func(*chunk) for chunk in iter_chunks(columns, chunk_bytes))
        arrays = [pa.array(result, arrow_type) for result in results]
        _release_memory()
        return pa.chunked_array(arrays, arrow_type).combine_chunks()

    # Mark the UDF nondeterministic so the optimizer does not evaluate it again for a filter.
    return F.arrow_udf(process_batch, spark_type).asNondeterministic()


def _release_memory() -> None:
    """Release unused memory to the OS, so reused workers do not retain each stage's peak.

    The system pool is the allocator used by Python, NumPy and the tokenizer.
    """
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _is_text(column: pa.Array) -> bool:
    return pa.types.is_string(column.type) or pa.types.is_large_string(column.type)


def _to_list(column: pa.Array) -> list:
    if not _is_text(column):
        return column.to_pylist()
    return (
        column.cast(pa.large_binary())
        .fill_null(b"")
        .to_numpy(zero_copy_only=False)
        .tolist()
    )
