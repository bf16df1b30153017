"""Join helpers that salt skewed keys and broadcast small tables."""

import math
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platemark.operators.sizes import fits_broadcast, is_plain_scan
from platemark.workspace import materialize

_SAMPLE_FRACTION = 0.01
# Key counts below this threshold may be sampling noise.
_MIN_SAMPLE_COUNT = 5
# Salts are hash-partitioned across tasks, so several per task are needed to balance the load.
_SALTS_PER_TASK = 8


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    *,
    spread_by: str,
    how: str = "inner",
    probe: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` to a lookup ``table`` that has at most one row per key.

    Equivalent to ``rows.join(table, keys, how)`` for an ``inner``, ``left``, ``left_semi`` or
    ``left_anti`` join. The table is broadcast if it passes the size check. Otherwise, hot keys
    (those with more than one partition's share of the rows) are salted by the ``spread_by``
    column, and their lookup rows are replicated for each salt. Adaptive query execution also
    splits skewed joins, but not those adjacent to an aggregation on the same key.

    Hot keys are detected in a sample of ``probe``, a materialized table with a key distribution
    similar to that of ``rows``. Without a probe, ``rows`` is materialized first to avoid
    recomputation, unless it is a plain scan.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a lookup cannot be a {how} join")
    keys = list(keys)
    if fits_broadcast(table):
        return rows.join(F.broadcast(table), keys, how)

    if probe is None:
        rows = probe = rows if is_plain_scan(rows) else materialize(rows)
    hot_hashes = _find_hot_key_hashes(probe, keys)
    if not hot_hashes:
        return rows.join(table, keys, how)
    cases = (
        f"WHEN {_key_hash(keys)} IN ({', '.join(map(str, hashes))}) THEN {salt_count}"
        for salt_count, hashes in hot_hashes.items()
    )
    num_salts = F.expr(f"CASE {' '.join(cases)} ELSE 1 END")
    salted = rows.withColumn("_salt", F.pmod(F.hash(spread_by), num_salts))
    replicated = table.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def prefilter_by_keys(
    history: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return a superset of the ``history`` rows whose non-null ``keys`` appear in ``batch``.

    If the batch keys are small enough to broadcast, unmatched rows are dropped during the scan.
    This avoids shuffling a large history when comparing it with a small batch.
    """
    batch_keys = batch.select(*keys)
    if not fits_broadcast(batch_keys):
        return history
    return history.join(F.broadcast(batch_keys.distinct()), list(keys), "left_semi")


def _key_hash(keys: Sequence[str]) -> str:
    """Return SQL that hashes the keys as strings, so equal int and bigint values hash the same."""
    return f"hash({', '.join(f'string(`{key}`)' for key in keys)})"


def _find_hot_key_hashes(rows: DataFrame, keys: Sequence[str]) -> dict[int, list[int]]:
    """Return the hashes of hot keys, grouped by the number of salts they need (a power of two).

    There are fewer hot keys than shuffle partitions. A hot key missed by the sample causes skew
    but does not affect correctness.
    """
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sample = rows.selectExpr(f"{_key_hash(keys)} AS key").sample(
        _SAMPLE_FRACTION, seed=0
    )
    top_keys = (
        sample.rollup("key")
        .count()
        .orderBy(F.desc("count"), "key")
        .limit(num_partitions + 1)
    )
    key_counts = dict(top_keys.collect())
    rows_per_partition = key_counts.pop(None, 0) / num_partitions
    hot_hashes = defaultdict(list)
    for key, count in key_counts.items():
        if count > rows_per_partition and count >= _MIN_SAMPLE_COUNT:
            hot_hashes[
                2 ** math.ceil(math.log2(_SALTS_PER_TASK * count / rows_per_partition))
            ].append(key)
    return hot_hashes
