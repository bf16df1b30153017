"""Count text units across a corpus and sum their scores per text.

A *unit* is a word or a byte in its context, encoded as a 64-bit integer. A corpus has too many
distinct units to broadcast and too many occurrences to shuffle, so the most frequent units are
scored map-side and only the long tail goes through a join. This split does not affect the results.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platemark.llm.batches import limit_arrow_batch_size, iter_chunks, make_text_udf
from platemark.llm.rows import nest_rows, stored
from platemark.operators.joins import lookup

Splitter = Callable[[bytes], np.ndarray]

_MAX_PENDING_COUNTS = 2_000_000


class UnitScorer(NamedTuple):
    """Defines how to split a text into one or more units and how to score them.

    ``counts`` holds the ``count`` of each known ``unit``. ``price`` takes a DataFrame of distinct
    units and returns those it can score, with the score in a ``price`` column.
    """

    split: Splitter
    counts: DataFrame
    price: Callable[[DataFrame], DataFrame]


def count_units(docs: DataFrame, split: Splitter) -> DataFrame:
    """Return the corpus-wide ``count`` of each ``unit``, pre-aggregating before the shuffle."""

    def merge_counts(batches: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        groups = pa.Table.from_batches(batches).group_by("values", use_threads=False)
        totals = groups.aggregate([("counts", "sum")]).select(["values", "counts_sum"])
        return totals.rename_columns(["unit", "count"]).to_batches()

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending: list[pa.RecordBatch] = []
        for batch in batches:
            for (texts,) in iter_chunks(batch.columns):
                counts = pc.value_counts(
                    np.concatenate([split(text) for text in texts])
                )
                pending.append(pa.RecordBatch.from_struct_array(counts))
                if sum(map(len, pending)) >= _MAX_PENDING_COUNTS:
                    yield from merge_counts(pending)
                    pending = []
        if pending:
            yield from merge_counts(pending)

    limit_arrow_batch_size(docs.sparkSession)
    partial_counts = docs.select("text").mapInArrow(
        count_partition, "unit bigint, count bigint"
    )
    return stored(partial_counts.groupBy("unit").agg(F.sum("count").alias("count")))


def sum_unit_scores(
    docs: DataFrame, broadcast_units: int, **scorers: UnitScorer
) -> DataFrame:
    """Return the nested rows with a struct of ``units``, ``priced`` and ``total`` per scorer.

    Rows are nested by ``nest_rows``, and each struct is named after its scorer.
    ``broadcast_units`` caps how many of each scorer's most frequent units are sent to every task.
    """
    top_scores = [
        (scorer.split, *_collect_top_unit_scores(scorer, broadcast_units))
        for scorer in scorers.values()
    ]

    def score_batch(texts: list[bytes]) -> list[tuple]:
        return list(zip(*(_sum_known_scores(texts, *args) for args in top_scores)))

    sums_schema = (
        "struct<units: bigint, priced: bigint, total: double, others: array<bigint>>"
    )
    score_udf = make_text_udf(
        score_batch, ", ".join(f"{name} {sums_schema}" for name in scorers)
    )
    numbered = nest_rows(
        docs, row_no=F.monotonically_increasing_id(), sums=score_udf("text")
    )
    partial_scores = result = stored(
        numbered.withColumn("row", F.col("row").dropFields("text"))
    )

    for name, scorer in scorers.items():
        tail_units = partial_scores.select(
            "row_no", F.explode(f"sums.{name}.others").alias("unit")
        )
        tail_scores = stored(scorer.price(tail_units.select("unit").distinct()))
        joined = lookup(tail_units, tail_scores, ["unit"], spread_by="row_no")
        tail_sums = joined.groupBy("row_no").agg(
            F.count("*").alias("n"), F.sum("price").alias("sum")
        )
        head_sums = F.col("sums")[name]
        totals = F.struct(
            head_sums.units.alias("units"),
            (head_sums.priced + F.coalesce("n", F.lit(0))).alias("priced"),
            (head_sums.total + F.coalesce("sum", F.lit(0.0))).alias("total"),
        )
        result = (
            result.join(stored(tail_sums), "row_no", "left")
            .withColumn(name, totals)
            .drop("n", "sum")
        )
    return result.select("row", *scorers)


def _collect_top_unit_scores(
    scorer: UnitScorer, max_units: int
) -> tuple[pd.Index, np.ndarray]:
    """Collect up to ``max_units`` units and scores, using a frequency cutoff to avoid ranking."""
    bucket = F.floor(4 * F.log2("count"))
    cumulative_units, min_bucket = 0, None
    for bucket_id, num_units in sorted(
        scorer.counts.groupBy(bucket).count().collect(), reverse=True
    ):
        cumulative_units += num_units
        if cumulative_units > max_units:
            break
        min_bucket = bucket_id
    top_units = scorer.counts.where(bucket >= F.lit(min_bucket).cast("bigint")).select(
        "unit"
    )
    scored = scorer.price(top_units).toArrow()
    return pd.Index(scored["unit"].to_numpy()), np.append(
        scored["price"].to_numpy(), 0.0
    )


def _sum_known_scores(
    texts: list[bytes], split: Splitter, known_units: pd.Index, scores: np.ndarray
) -> list[tuple]:
    """Return each text's unit count, matched count, total matched score and unmatched units."""
    units_by_text = [split(text) for text in texts]
    all_indices = known_units.get_indexer(np.concatenate(units_by_text))
    end_offsets = np.cumsum([len(units) for units in units_by_text])
    sums = []
    for units, indices in zip(units_by_text, np.split(all_indices, end_offsets[:-1])):
        unmatched = units[indices < 0]
        sums.append(
            (len(units), len(units) - len(unmatched), scores[indices].sum(), unmatched)
        )
    return sums
