"""Best-fit bin packing of token pieces into sequences, planned from a histogram of their lengths.

Pieces of equal length are interchangeable, so best-fit decreasing can assign them in bulk. The plan
size is bounded by the capacity, regardless of the number of pieces. Each piece is then mapped to a
slot by its rank among pieces of the same length.
"""

import math
from bisect import bisect_left, insort
from collections.abc import Mapping
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from platemark.llm.rows import nest_rows, stored, unnest_rows

_BLOCKS_PER_TASK = 2


class SlotRange(NamedTuple):
    """Slot assignment for the pieces of one length with ``first_rank <= rank < end_rank``.

    Consecutive sequences starting at ``first_sequence`` each hold ``per_sequence`` pieces, placed
    contiguously from ``first_offset``.
    """

    length: int
    first_rank: int
    end_rank: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def plan_slots(histogram: Mapping[int, int], capacity: int) -> list[SlotRange]:
    """Plan a best-fit decreasing packing of ``histogram[length]`` pieces of each length.

    Identically filled sequences are tracked as one run. Each length adds at most three runs, and
    filling a run at least halves its free space, so the plan has ``O(capacity * log(capacity))``
    entries.
    """
    plan: list[SlotRange] = []
    runs: list[tuple[int, int, int]] = []
    next_seq = 0
    for length, count in sorted(histogram.items(), reverse=True):
        placed = 0
        while remaining := count - placed:
            best_fit_index = bisect_left(runs, (length,))
            if best_fit_index < len(runs):
                free, first_seq, n_seqs = runs.pop(best_fit_index)
            else:
                free = capacity
                first_seq = next_seq
                n_seqs = -(-remaining // (capacity // length))
                next_seq += n_seqs
            per_seq = min(free // length, remaining)
            n_used = min(n_seqs, remaining // per_seq)
            plan.append(
                SlotRange(
                    length,
                    placed,
                    placed + n_used * per_seq,
                    first_seq,
                    per_seq,
                    capacity - free,
                )
            )
            placed += n_used * per_seq
            if free > per_seq * length:
                insort(runs, (free - per_seq * length, first_seq, n_used))
            if n_used < n_seqs:
                insort(runs, (free, first_seq + n_used, n_seqs - n_used))
    return plan


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Pack rows into sequences by ``length``, adding ``sequence_id`` and a contiguous ``offset``.

    Sequences are filled by best-fit decreasing and numbered from 0. Rows of equal length are ranked
    by a hash of all columns, so assignments are deterministic across task retries. Duplicate rows
    each get their own slot. Rows with a null or non-positive length are left unassigned. Raises
    ``ValueError`` if any length exceeds ``capacity``.
    """
    spark = pieces.sparkSession
    clamped_length = F.least(F.greatest("length", F.lit(0)), F.lit(capacity + 1)).cast(
        "bigint"
    )
    row_hash = F.xxhash64(F.col("row").cast("string"))
    rows = stored(nest_rows(pieces, length=clamped_length).withColumn("draw", row_hash))
    histogram = dict(rows.groupBy("length").count().collect())
    if capacity + 1 in histogram:
        raise ValueError(f"{histogram[capacity + 1]} pieces are longer than {capacity}")
    ranked = _with_rank(rows, histogram)
    histogram.pop(0, None)
    plan = _create_lookup_table(
        spark, SlotRange._fields, plan_slots(histogram, capacity)
    )

    join_cond = (ranked.length == plan.length) & F.expr(
        "rank >= first_rank AND rank < end_rank"
    )
    return unnest_rows(
        ranked.join(plan, join_cond, "left"),
        sequence_id=F.expr("first_sequence + (rank - first_rank) div per_sequence"),
        offset=F.col("first_offset")
        + F.expr("(rank - first_rank) % per_sequence") * plan.length,
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with concatenated ``ids``, ``doc_ids`` and ``offsets``."""
    sorted_parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    assigned = packed.filter(F.isnotnull("sequence_id"))
    return (
        assigned.groupBy("sequence_id")
        .agg(sorted_parts.alias("parts"))
        .select(
            "sequence_id",
            F.aggregate("parts.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)).alias(
                "ids"
            ),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )


def _create_lookup_table(
    spark: SparkSession, columns: tuple[str, ...], rows: list[tuple]
) -> DataFrame:
    """Create a broadcast lookup table of integers. Its size is bounded by the capacity."""
    schema = pa.schema({name: pa.int64() for name in columns})
    table = pa.Table.from_pylist([dict(zip(columns, row)) for row in rows], schema)
    return F.broadcast(spark.createDataFrame(table))


def _with_rank(rows: DataFrame, histogram: Mapping[int, int]) -> DataFrame:
    """Add a zero-based ``rank`` per length, salting frequent lengths into blocks to avoid skew."""
    spark = rows.sparkSession
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    block_size = sum(histogram.values()) / (num_partitions * _BLOCKS_PER_TASK)
    block_counts = [
        (length, math.ceil(count / block_size)) for length, count in histogram.items()
    ]
    salted = rows.join(
        _create_lookup_table(spark, ("length", "blocks"), block_counts), "length"
    )
    salted = salted.withColumn("block", F.pmod("draw", "blocks"))
    offset = F.sum("count").over(Window.partitionBy("length").orderBy("block")) - F.col(
        "count"
    )
    block_offsets = (
        salted.groupBy("length", "block").count().withColumn("earlier", offset)
    )
    rank_in_block = (
        F.row_number().over(Window.partitionBy("length", "block").orderBy("draw")) - 1
    )
    return (
        salted.withColumn("inside", rank_in_block)
        .join(block_offsets, ["length", "block"])
        .select("row", "length", (F.col("earlier") + F.col("inside")).alias("rank"))
    )
