"""An exact similarity self-join for strings at edit distance one."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def find_one_edit_pairs(df: DataFrame, key: str, text: str, within: str) -> DataFrame:
    """Return pairs of rows with equal ``within`` whose ``text`` differs by one edit.

    An edit inserts, deletes or substitutes one code point, or transposes two adjacent ones. ``df``
    is a materialized table with one row per ``within`` and ``text``, and a unique ``key``. Each
    column is returned twice: ``<name>_a`` for the text that sorts first, ``<name>_b`` for the other.

    To avoid all-pairs comparison within a group, each string is indexed by itself and by each of
    its single-character deletions, and candidates are joined on these variants (the deletion
    neighbourhood of Bocek et al., "Fast Similarity Search in Large Dictionaries", 2007). The number
    of matches per variant depends on the alphabet and string length, not on the group size.
    """
    delete_pos = F.col("cut")
    original = F.col(text)
    variant = F.when(delete_pos == 0, original).otherwise(
        F.overlay(original, F.lit(""), delete_pos, F.lit(1))
    )
    index = df.withColumn(
        "cut", F.explode(F.sequence(F.lit(0), F.length(original)))
    ).select(
        F.xxhash64(within, variant).alias("remainder"),
        F.col(key).alias("key"),
        "cut",
        F.ascii(original.substr(delete_pos, F.lit(1))).alias("removed"),
    )

    x_pos, y_pos = F.col("x.cut"), F.col("y.cut")
    is_insertion = (x_pos == 0) & (y_pos > 0)
    is_substitution = (x_pos == y_pos) & (F.col("x.key") < F.col("y.key"))
    is_transposition = (x_pos + 1 == y_pos) & (F.col("x.removed") == F.col("y.removed"))
    candidates = (
        index.alias("x")
        .join(index.hint("merge").alias("y"), "remainder")
        .filter(
            (F.col("x.key") != F.col("y.key"))
            & (is_insertion | is_substitution | is_transposition)
        )
        .select(
            F.least("x.key", "y.key").alias("p"),
            F.greatest("x.key", "y.key").alias("q"),
        )
        .distinct()
    )

    # Hashes in the index can collide, so verify each candidate against the original strings.
    other_cols = [name for name in df.columns if name != text]
    packed = df.select(key, F.struct(text, *other_cols))
    joined = candidates.join(packed.toDF("p", "p_row"), "p").join(
        packed.toDF("q", "q_row"), "q"
    )
    a = F.least("p_row", "q_row")
    b = F.greatest("p_row", "q_row")
    pairs = joined.select(
        *(a[name].alias(f"{name}_a") for name in df.columns),
        *(b[name].alias(f"{name}_b") for name in df.columns),
    )
    same_group = F.col(f"{within}_a") == F.col(f"{within}_b")
    return pairs.filter(
        same_group & _is_one_edit_apart(F.col(f"{text}_a"), F.col(f"{text}_b"))
    )


def _is_one_edit_apart(a: Column, b: Column) -> Column:
    def is_transposition_at(pos: Column) -> Column:
        return F.overlay(a, F.reverse(a.substr(pos, F.lit(2))), pos) == b

    return (F.levenshtein(a, b, 1) == 1) | F.exists(
        F.sequence(F.lit(1), F.length(a)), is_transposition_at
    )
