"""Inject realistic data quality faults into valid records to test the cleaning rules.

Random values are derived from the seed and the row key, so faults are deterministic for a seed.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platemark.cleaning.records import DEFAULT_RULES, CleaningRules
from platemark.functions.dates import parse_service_date
from platemark.functions.draws import random_bits, uniform
from platemark.functions.text import null_if_missing
from platemark.operators.numbering import with_row_number_by_hash, with_row_number
from platemark.operators.sampling import sample_positions
from platemark.operators.sizes import estimated_bytes
from platemark.workspace import materialize

# Probability of blanking each field and of using each date format.
NULL_RATES = {"category": 0.05, "zipcode": 0.05, "score": 0.08, "grade": 0.1}
DATE_FORMAT_RATES = {"yyyy-MM-dd": 0.6, "dd/MM/yyyy": 0.2, "MM-dd-yyyy": 0.2}


@dataclass(frozen=True)
class FaultConfig:
    """Fault injection settings. Rates are per record; ``duplicates`` is a count per batch."""

    seed: int = 0
    lower_name_rate: float = 0.1
    upper_name_rate: float = 0.09
    blank_rates: Mapping[str, float] = field(default_factory=NULL_RATES.copy)
    date_format_rates: Mapping[str, float] = field(
        default_factory=DATE_FORMAT_RATES.copy
    )
    duplicates: int = 400


DEFAULT_FAULTS = FaultConfig()
NO_FAULTS = FaultConfig(
    lower_name_rate=0,
    upper_name_rate=0,
    blank_rates={},
    date_format_rates={},
    duplicates=0,
)


def with_field_faults(
    df: DataFrame, key_cols: Sequence[str], config: FaultConfig = DEFAULT_FAULTS
) -> DataFrame:
    """Randomly change name casing, blank values and reformat dates, independently per field."""
    parsed_date = parse_service_date(F.col("inspection_date"))
    variants: dict[str, list[tuple[float, Column]]] = {
        "name": [
            (config.lower_name_rate, F.lower("name")),
            (config.upper_name_rate, F.upper("name")),
        ],
        "inspection_date": [
            (rate, F.date_format(parsed_date, fmt))
            for fmt, rate in config.date_format_rates.items()
        ],
    }
    for name, rate in config.blank_rates.items():
        variants.setdefault(name, []).append((rate, F.lit("")))

    def inject_fault(name: str) -> Column:
        rand = uniform(config.seed, name, key_cols)
        bounds = accumulate(rate for rate, _ in variants[name])
        cases = (
            F.when(rand < bound, value)
            for bound, (_, value) in zip(bounds, variants[name])
        )
        return F.coalesce(*cases, F.col(name))

    return df.withColumns({name: inject_fault(name) for name in variants})


def evaluate_cleaning_recovery(
    df: DataFrame,
    key_col: str,
    config: FaultConfig = DEFAULT_FAULTS,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Report whether cleaning reverses injected faults, per record and eligible ``field``.

    ``expected_value`` is the cleaned ``source_text`` and ``clean_value`` is the cleaned
    ``dirty_text``. ``outcome`` is ``untouched``, ``restored``, ``lost`` (a blank was filled with a
    different value) or ``wrong`` (silent corruption that cannot be detected downstream).
    """
    fields = ("name", "category", "zipcode", "score", "grade", "inspection_date")
    dirty_df = with_field_faults(
        df.withColumn("source", F.struct(*fields)), [key_col], config
    )
    stack_args = ", ".join(f"'{name}', source.{name}, {name}" for name in fields)
    unpivoted_df = dirty_df.selectExpr(
        key_col, f"stack(6, {stack_args}) AS (field, source_text, dirty_text)"
    )

    def clean_column(column: str) -> Column:
        values = {name: rules.value(name, column).cast("string") for name in fields}
        return F.coalesce(
            *(F.when(F.col("field") == name, values[name]) for name in fields)
        )

    outcome = (
        F.when(F.col("dirty_text") == F.col("source_text"), "untouched")
        .when(F.col("clean_value").eqNullSafe(F.col("expected_value")), "restored")
        .when(F.col("dirty_text") == "", "lost")
        .otherwise("wrong")
    )
    column_map = {"expected_value": "source_text", "clean_value": "dirty_text"}
    return (
        unpivoted_df.withColumns(
            {dst: null_if_missing(src) for dst, src in column_map.items()}
        )
        .withColumns({dst: clean_column(dst) for dst in column_map})
        .withColumn("outcome", outcome)
    )


def with_copy_counts(
    df: DataFrame, sampled_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Add a ``copies`` column: 1 for the original plus its ``times_drawn`` in ``sampled_df``."""
    copies = F.coalesce("times_drawn", F.lit(0)) + 1
    return df.join(sampled_df, list(key_cols), "left").select(
        *df.columns, copies.alias("copies")
    )


def expand_copies(df: DataFrame, key_cols: Sequence[str], seed: int) -> DataFrame:
    """Explode each record into ``copies`` rows, each with a random ``shuffle_key``."""
    exploded_df = df.withColumn("copy_no", F.explode(F.sequence(F.lit(1), "copies")))
    return exploded_df.withColumn(
        "shuffle_key", random_bits(seed, "shuffle", [*key_cols, "copy_no"])
    )


def duplicate_and_shuffle(
    df: DataFrame, key_col: str, config: FaultConfig = DEFAULT_FAULTS
) -> DataFrame:
    """Add exactly ``config.duplicates`` random duplicates and a shuffled, contiguous ``line_no``.

    ``key_col`` must be a unique integer column. Only the keys are numbered for sampling.
    """
    positions_df = with_row_number(df.select(key_col), "position", [key_col])
    # Both broadcast DataFrames have at most one row per requested duplicate.
    sampled_positions_df = F.broadcast(
        sample_positions(df, config.duplicates, config.seed, "position")
    )
    sampled_keys_df = F.broadcast(
        materialize(
            positions_df.join(sampled_positions_df, "position").drop("position")
        )
    )
    expanded_df = expand_copies(
        with_copy_counts(df, sampled_keys_df, [key_col]), [key_col], config.seed
    )
    numbered_df = with_row_number_by_hash(
        expanded_df,
        "line_no",
        F.col("shuffle_key"),
        [key_col, "copy_no"],
        size_bytes=estimated_bytes(df),
    )
    return numbered_df.select("line_no", *df.columns)
