"""Dictionary-encode the most frequent strings in a column to reduce shuffle size."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platemark.operators.sizes import should_reduce_shuffle
from platemark.workspace import materialize

_SAMPLE_FRACTION = 0.01
# Together these cap the broadcast size. Other strings are shuffled unencoded.
_MAX_DICTIONARY_SIZE = 4096
_MAX_ENTRY_BYTES = 2000


def shuffle_with_dictionary_encoding(
    df: DataFrame,
    text_col: str,
    shuffle: Callable[[DataFrame], DataFrame],
    probe: DataFrame | None = None,
) -> DataFrame:
    """Return ``shuffle(df)``; ``shuffle`` must preserve all columns and not read ``text_col``.

    The dictionary is built from a sample of ``probe``, a materialized table with a similar string
    distribution, which defaults to ``df``. A string missed by the sample affects only the shuffle
    size, not correctness.
    """
    probe = df if probe is None else probe
    if not should_reduce_shuffle(probe):
        return shuffle(df)
    dictionary = F.broadcast(
        _build_dictionary(probe.select(F.col(text_col).alias("_text")))
    )
    encoded = df.join(dictionary, F.col(text_col) == F.col("_text"), "left").drop(
        "_text"
    )
    shuffled = shuffle(
        encoded.withColumn(text_col, F.when(F.isnull("_code"), F.col(text_col)))
    )
    decoded = shuffled.join(dictionary, "_code", "left").withColumn(
        text_col, F.coalesce("_text", text_col)
    )
    return decoded.drop("_code", "_text")


def _build_dictionary(texts: DataFrame) -> DataFrame:
    """Assign a unique ``_code`` to each frequent ``_text``."""
    sample = texts.sample(_SAMPLE_FRACTION, seed=0)
    grouped = sample.filter(F.octet_length("_text") <= _MAX_ENTRY_BYTES).groupBy(
        "_text"
    )
    frequent = grouped.count().filter("count > 1").orderBy(F.desc("count"), "_text")
    code = F.monotonically_increasing_id().alias("_code")
    return materialize(frequent.limit(_MAX_DICTIONARY_SIZE).select("_text", code))
