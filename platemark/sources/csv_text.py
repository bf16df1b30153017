"""Parse landed CSV files, stored in a string column, into numbered records.

Spark's CSV reader cannot read from a column, does not number records, and rewrites line breaks
inside the quoted fields of CRLF files. Parsing instead uses two regexes that run in the JVM.
Backslashes, and quotes that do not open a field, are treated as literal characters.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platemark.functions.text import null_if_missing
from platemark.operators.joins import lookup
from platemark.operators.numbering import with_prefix_sum
from platemark.operators.sizes import ensure_parallelism
from platemark.schemas import FIELDS
from platemark.workspace import materialize

# Possessive quantifiers give linear matching time and constant stack use for any field length.
_FIELD_PATTERN = r'(?:"[^"]*+")*+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD_PATTERN = r'(?:[^"\r\n]++|(?<![^,\n])(?:"[^"]*+")++|"|\r(?!\n))++'
# Matches a line that ends outside quotes, assuming it starts outside them.
_COMPLETE_LINE_PATTERN = re.compile(
    rb'(?:[^"]++|(?<![^,])(?:"[^"]*+")++(?!")|(?<=[^,])")*+'
)

CHUNK_BYTES = 2**20

_FILE_KEY = ["batch_id", "file_id"]
_UNREADABLE_MESSAGE = (
    "a file is not UTF-8 text, or has a record of more than ten fields"
)


def _split_fields(record: Column) -> Column:
    quote_aware_split = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),"), 1
    )
    return F.when(record.contains('"'), quote_aware_split).otherwise(
        F.split(record, ",")
    )


def _has_valid_field_count(cells: Column, record_no: Column) -> Column:
    """Check that a record has at most ten fields. The header may have any number."""
    return (record_no == 0) | (F.size(cells) <= len(FIELDS))


def _unquote(cell: Column) -> Column:
    unquoted = F.replace(
        cell.substr(F.lit(2), F.length(cell) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(cell.startswith('"') & cell.endswith('"'), unquoted).otherwise(cell)


def parse_csv_files(files: DataFrame, keep_tokens: bool = False) -> DataFrame:
    """Parse files (``batch_id``, ``file_id``, ``content``) into records numbered within each file.

    Short records are padded with nulls. Empty fields become null, as do other missing-value tokens
    unless ``keep_tokens`` is set. Every row includes its file's ``records`` count and ``readable``
    flag, which is true for valid UTF-8 with at most ten fields per record. Each file has a header
    row with ``record_no`` 0.
    """
    raw_records = F.regexp_extract_all("content", F.lit(_RECORD_PATTERN), 0)
    parsed = ensure_parallelism(files, "file_id").select(
        *_FILE_KEY,
        F.transform(raw_records, _split_fields).alias("all_cells"),
        F.coalesce(F.is_valid_utf8("content"), F.lit(True)).alias("is_text"),
    )
    validated = parsed.withColumns(
        {
            "records": F.greatest(F.size("all_cells") - 1, F.lit(0)).cast("bigint"),
            "readable": parsed.is_text
            & ~F.array_contains(
                F.transform("all_cells", _has_valid_field_count), False
            ),
        }
    )
    records = validated.select(
        "*", F.posexplode_outer("all_cells").alias("place", "cells")
    )
    record_no = F.coalesce("place", F.lit(0)).cast("bigint").alias("record_no")
    fields = (_unquote(F.get("cells", i)).alias(name) for i, name in enumerate(FIELDS))
    normalized_fields = {
        name: F.nullif(F.col(name), F.lit("")) if keep_tokens else null_if_missing(name)
        for name in FIELDS
    }
    return records.select(
        *_FILE_KEY, "records", "readable", record_no, *fields
    ).withColumns(normalized_fields)


def split_into_chunks(lines: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Group the lines of whole files (``uri``, ``value``) into chunks (``section``, ``content``).

    A chunk ends at the first record boundary after ``chunk_bytes``, and the next one starts with
    a placeholder header, so ``parse_csv_files`` finds the same records as in the whole file. Only
    one chunk, including its last record, needs to fit in memory.
    """

    def chunk_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def build_chunk(
            uri: str, chunk_index: int, buffer: list[bytes]
        ) -> pa.RecordBatch:
            content = b"\n".join([*buffer, b""])
            return pa.record_batch(
                {"uri": [uri], "section": [chunk_index], "content": [content]}
            )

        rows = (
            row
            for batch in batches
            for row in batch.to_pandas().itertuples(False, None)
        )
        for uri, file_rows in groupby(rows, itemgetter(0)):
            chunk_index, buffer, buffer_bytes, in_quotes = 0, [], 0, False
            for _, line in file_rows:
                if buffer_bytes >= chunk_bytes and not in_quotes:
                    yield build_chunk(uri, chunk_index, buffer)
                    chunk_index, buffer, buffer_bytes = chunk_index + 1, [b"header"], 0
                if in_quotes or line not in (b"", b"\r"):
                    buffer.append(line)
                    buffer_bytes += len(line) + 1
                if b'"' in line:
                    in_quotes = not _COMPLETE_LINE_PATTERN.fullmatch(
                        b'"' * in_quotes + line
                    )
            yield build_chunk(uri, chunk_index, buffer)

    binary_lines = lines.select("uri", F.col("value").cast("binary"))
    chunks = binary_lines.mapInArrow(
        chunk_partition, "uri string, section bigint, content binary"
    )
    return chunks.withColumn("content", F.col("content").cast("string"))


@dataclass(frozen=True)
class ParsedFiles:
    """Views over the output of ``parse_csv_files``. Materialize it when using multiple views."""

    split: DataFrame

    @classmethod
    def stored(cls, files: DataFrame) -> "ParsedFiles":
        """Parse and materialize files so validation, staging and loading use the same records."""
        return cls(materialize(parse_csv_files(files)))

    def files(self) -> DataFrame:
        """Return each file's ``records`` count and ``readable`` flag."""
        return self.split.where(F.col("record_no") == 0).select(
            *_FILE_KEY, "records", "readable"
        )

    def batches(self) -> DataFrame:
        """Return each batch's counts and ``status``: ``unreadable``, ``empty`` or ``ready``."""
        is_readable = F.col("readable")
        status = (
            F.when(F.col("unreadable_files") > 0, "unreadable")
            .when(F.col("records") == 0, "empty")
            .otherwise("ready")
        )
        return (
            self.files()
            .groupBy("batch_id")
            .agg(
                F.count("*").alias("files"),
                F.count_if(~is_readable).alias("unreadable_files"),
                F.count_if(F.col("records") == 0).alias("empty_files"),
                F.sum(F.when(is_readable, F.col("records")).otherwise(0)).alias(
                    "records"
                ),
            )
            .withColumn("status", status)
        )

    def skipped_batches(self) -> DataFrame:
        """Return the ``batch_id``, ``status`` and any ``reason`` for each non-``ready`` batch."""
        reason = F.when(F.col("status") == "unreadable", _UNREADABLE_MESSAGE).alias(
            "reason"
        )
        return (
            self.batches()
            .where(F.col("status") != "ready")
            .select("batch_id", "status", reason)
        )

    def records(self) -> DataFrame:
        """Return the records of all readable files, excluding headers."""
        records = self.split.where(F.col("readable") & (F.col("record_no") > 0))
        return records.select("file_id", "record_no", "batch_id", *FIELDS)

    def raw_rows(self) -> DataFrame:
        """Return the records with a sequential per-batch ``row_id``, in file and record order."""
        file_offsets = with_prefix_sum(
            self.files(), "before", F.col("records"), ["file_id"], ["batch_id"]
        )
        records_with_offset = lookup(
            self.records(), materialize(file_offsets), _FILE_KEY, spread_by="record_no"
        )
        row_id = (F.col("before") + F.col("record_no")).alias("row_id")
        return records_with_offset.select(row_id, "batch_id", *FIELDS)
