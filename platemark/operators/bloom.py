"""A blocked Bloom filter stored as a table, for key sets too large to broadcast directly.

Each key sets four bits in one 64-bit word (Putze et al., "Cache-, Hash- and Space-Efficient Bloom
Filters", 2007), so a membership test takes one lookup in a broadcast join.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platemark.operators.sizes import allows_broadcast
from platemark.workspace import materialize

# Caps the size of the broadcast table, which has two integers per row.
_MOST_WORDS = 2**21
# The false positive rate is about 0.5% at the usual load and 17% at the maximum.
_USUAL_KEYS_PER_WORD, _MOST_KEYS_PER_WORD = 4, 16
# The top 24 bits of a hash select the four bits to set; the remaining bits select the word.
_BIT_FIELDS = (40, 46, 52, 58)


def flag_possible_matches(rows: DataFrame, keys: DataFrame, flag_col: str) -> DataFrame:
    """Add ``flag_col``, true for every row that matches one of ``keys``, without shuffling rows.

    ``keys`` is a materialized table with only the columns to compare. False positives are uncommon
    up to about 33 million keys. Every row is flagged if there are more keys than that, the column
    types differ, or broadcasts are disabled in the session.
    """
    is_usable = (
        allows_broadcast(rows) and rows.select(keys.columns).dtypes == keys.dtypes
    )
    if not is_usable or (num_keys := keys.count()) > _MOST_WORDS * _MOST_KEYS_PER_WORD:
        return rows.withColumn(flag_col, F.lit(True))

    key_hash = F.xxhash64(*keys.columns)
    num_words = min(num_keys // _USUAL_KEYS_PER_WORD + 1, _MOST_WORDS)
    word_index = key_hash.bitwiseAND(2 ** _BIT_FIELDS[0] - 1) % num_words
    bit_masks = (_bit_mask(F.shiftright(key_hash, offset)) for offset in _BIT_FIELDS)
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bit_masks)
    bloom = materialize(
        keys.groupBy(word_index.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
    )
    return (
        rows.join(F.broadcast(bloom), word_index == F.col("_word"), "left")
        .withColumn(flag_col, F.col("_bits").bitwiseAND(mask).eqNullSafe(mask))
        .drop("_word", "_bits")
    )


def _bit_mask(number: Column) -> Column:
    """Return a mask with one bit set, at the index given by the lowest six bits of ``number``."""
    return F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), number.bitwiseAND(63).cast("int")
    )
