"""Corpus-wide deduplication of runs of lines, using winnowing.

A *window* is the shortest run starting or ending at a given line that meets the removal threshold.
The minimum line hash in each window is its fingerprint (Schleimer et al., 2003). Identical windows
select the same line, so every sufficiently long duplicate shares a fingerprint with its original.
Each occurrence is joined only to the first occurrence of its fingerprint, never pairwise, and the
match is extended in both directions. Matches from adjacent fingerprints overlap, so they merge into
runs of any length.
"""

from collections import defaultdict
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from platemark.llm.batches import make_text_udf
from platemark.llm.rows import nest_rows, document_key, stored, unnest_rows
from platemark.operators.joins import lookup

_FINGERPRINTS_SCHEMA = """array<struct<
    fingerprint: bigint, position: int, before: array<bigint>, after: array<bigint>,
    windows: array<struct<back: int, ahead: int>>>>"""
_EDIT_SCHEMA = """text string, removed_lines int,
    removed_runs array<struct<first_line: int, last_line: int>>"""


def remove_repeated_lines(
    docs: DataFrame, min_lines: int = 3, min_bytes: int = 100
) -> DataFrame:
    """Remove from ``text`` each run of lines that also starts earlier in this or another document.

    A run must have at least ``min_lines`` lines or ``min_bytes`` bytes, which preserves common
    short lines. The defaults cover every run of over 50 words; ``min_lines=1`` removes every
    duplicate line. Lines are stripped of surrounding whitespace and compared by 64-bit hash. Blank
    lines neither count towards a run nor end it. The first occurrence of a line is always kept.

    Adds ``removed_lines`` and ``removed_runs``, with zero-based line numbers. No rows are dropped:
    a fully duplicated text becomes empty, and a null text or one without duplicates is unchanged.
    """
    rows = nest_rows(docs, key=document_key(), text=F.col("text"))
    runs = _find_repeated_runs(rows, min_lines, min_bytes)
    remove_udf = make_text_udf(
        lambda texts, runs: list(map(_remove_runs, texts, runs)), _EDIT_SCHEMA
    )
    has_runs = F.isnotnull("runs")
    # Never broadcast the runs, which grow with the corpus. A hash join avoids sorting the texts.
    edited = rows.join(runs.hint("shuffle_hash"), "key", "left").select(
        "row", remove_udf(F.when(has_runs, F.col("row.text")), "runs").alias("edit")
    )
    return unnest_rows(
        edited,
        text=F.coalesce("edit.text", "row.text"),
        removed_lines=F.col("edit.removed_lines"),
        removed_runs=F.col("edit.removed_runs"),
    )


def _find_repeated_runs(rows: DataFrame, min_lines: int, min_bytes: int) -> DataFrame:
    """Return the duplicate ``runs`` of each ``key`` that has any, as non-blank line indices."""
    winnow_text = partial(_winnow, min_lines=min_lines, min_bytes=min_bytes)
    winnow_udf = make_text_udf(
        lambda texts: list(map(winnow_text, texts)), _FINGERPRINTS_SCHEMA
    )
    fingerprinted = rows.select("key", winnow_udf("text").alias("fingerprints"))
    matches = stored(
        _extend_matches(stored(fingerprinted.select("key", F.inline("fingerprints"))))
    )

    # A line's first occurrence may have different surrounding lines than its later duplicates.
    # Windows not covered by that first occurrence are matched again on a hash of all their lines.
    window_hash = F.xxhash64(
        F.slice("before", 1, "window.back"),
        "fingerprint",
        F.slice("after", 1, "window.ahead"),
    )
    unmatched_windows = (
        matches.withColumn("window", F.explode("windows"))
        .filter(~_covers_window(F.col("window")))
        .select(
            "key",
            F.xxhash64(window_hash, "window").alias("fingerprint"),
            "position",
            "before",
            "after",
            F.array("window").alias("windows"),
        )
    )
    run_bounds = F.array(
        F.col("position") - F.col("back"), F.col("position") + F.col("ahead")
    )
    return stored(
        matches.unionByName(_extend_matches(unmatched_windows))
        .filter(F.exists("windows", _covers_window))
        .groupBy("key")
        .agg(F.flatten(F.sort_array(F.collect_set(run_bounds))).alias("runs"))
    )


def _extend_matches(occurrences: DataFrame) -> DataFrame:
    """Match each later occurrence of a fingerprint against its first occurrence.

    Adds ``back`` and ``ahead``, the number of consecutive matching lines in each direction.
    """
    occurrence = F.struct("key", "position", "before", "after")
    first_occurrences = occurrences.groupBy("fingerprint").agg(
        F.min(occurrence).alias("first"), F.count("*").alias("occurrences")
    )
    duplicated = first_occurrences.filter(F.col("occurrences") > 1).drop("occurrences")

    def count_matches(side: str) -> Column:
        is_equal = F.zip_with(
            side, f"first.{side}", lambda left, right: left.eqNullSafe(right)
        )
        return (F.array_position(F.array_append(is_equal, False), False) - 1).cast(
            "int"
        )

    return (
        lookup(occurrences, duplicated, ["fingerprint"], spread_by="key")
        .filter(occurrence != F.col("first"))
        .withColumns({"back": count_matches("before"), "ahead": count_matches("after")})
        .drop("first")
    )


def _covers_window(window: Column) -> Column:
    return (F.col("back") >= window.back) & (F.col("ahead") >= window.ahead)


def _winnow(text: bytes, min_lines: int, min_bytes: int) -> list[tuple]:
    """Return each fingerprint with its position, context hashes and the windows that selected it.

    The context hashes are those of the other lines in these windows, ordered nearest first.
    """
    lines = [line for line in map(bytes.strip, text.split(b"\n")) if line]
    hashes = [xxh3_64_intdigest(line) - 2**63 for line in lines]
    windows = set()
    for anchor in range(len(lines)):
        for scan_range in (range(anchor, len(lines)), range(anchor, -1, -1)):
            window_bytes = 0
            for line_count, end in enumerate(scan_range, start=1):
                window_bytes += len(lines[end])
                if line_count >= min_lines or window_bytes >= min_bytes:
                    windows.add((anchor, end) if anchor < end else (end, anchor))
                    break
    extents_by_pos = defaultdict(list)
    for first, last in sorted(windows):
        pos = min(range(last, first - 1, -1), key=hashes.__getitem__)
        extents_by_pos[pos].append((pos - first, last - pos))
    fingerprints = []
    for pos, extents in extents_by_pos.items():
        back, ahead = map(max, zip(*extents))
        before = hashes[pos - back : pos][::-1]
        after = hashes[pos + 1 : pos + 1 + ahead]
        fingerprints.append((hashes[pos], pos, before, after, extents))
    return fingerprints


def _remove_runs(text: bytes, runs: list[int] | None) -> tuple:
    """Remove ``runs``, a flattened list of sorted (first, last) position pairs, from a text."""
    if not runs:
        return None, 0, []
    merged: list[list[int]] = []
    for first, last in zip(runs[::2], runs[1::2]):
        if merged and first <= merged[-1][1] + 1:
            merged[-1][1] = max(last, merged[-1][1])
        else:
            merged.append([first, last])
    lines = text.split(b"\n")
    nonblank_indices = [index for index, line in enumerate(lines) if line.strip()]
    spans = [
        (nonblank_indices[first], nonblank_indices[last]) for first, last in merged
    ]
    output_lines, start = [], 0
    for first, last in spans:
        output_lines += lines[start:first]
        start = last + 1
    output_lines += lines[start:]
    return (
        b"\n".join(output_lines).decode(errors="replace"),
        len(lines) - len(output_lines),
        spans,
    )
