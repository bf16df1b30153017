"""Deterministic random values derived from a seed, a namespace and a row key.

Unlike ``rand``, the values are stable across repartitioning and task retries.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def random_bits(seed: int, namespace: str, key_cols: Sequence[Column | str]) -> Column:
    """Return a uniform 64-bit integer. Each namespace gives a row an independent value."""
    return F.xxhash64(F.lit(f"{seed}:{namespace}"), *key_cols)


def uniform(seed: int, namespace: str, key_cols: Sequence[Column | str]) -> Column:
    """Return a uniformly distributed double in [0, 1)."""
    return F.shiftrightunsigned(random_bits(seed, namespace, key_cols), 11) / float(
        2**53
    )
