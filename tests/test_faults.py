"""Test fault injection rates, determinism and the cleaning of recoverable faults."""

import math
from collections import Counter
from datetime import date

import numpy as np
from pyspark.sql import functions as F

from platemark.cleaning import queries
from platemark.cleaning.faults import (
    NO_FAULTS,
    FaultConfig,
    duplicate_and_shuffle,
    with_field_faults,
)
from platemark.cleaning.records import CleaningRules
from platemark.functions.dates import DAY_FIRST_SLASHES
from platemark.sources.pages import to_landed_fields
from platemark.sources.tables import read_table
from tests.support import DEFAULT_RECORD, to_multiset

SIZE = 20_000


def make_default_records(spark, num_rows=SIZE, **overrides):
    api_values = {"name": "Étoile", "inspection_date": "2023-03-04T00:00:00.000"}
    values = DEFAULT_RECORD | api_values | overrides
    return spark.range(num_rows).withColumns(
        {name: F.lit(value) for name, value in values.items()}
    )


def is_within_tolerance(count, probability):
    return abs(count - SIZE * probability) <= 4 * math.sqrt(SIZE * probability)


def test_faults_occur_independently_at_configured_rates(spark):
    rows = with_field_faults(make_default_records(spark), ["id"]).drop("id").collect()
    value_counts = Counter(cell for row in rows for cell in row.asDict().items())
    expected_rates = {
        ("name", "étoile"): 0.1,
        ("name", "ÉTOILE"): 0.09,
        ("name", "Étoile"): 0.81,
        ("category", ""): 0.05,
        ("zipcode", ""): 0.05,
        ("score", ""): 0.08,
        ("grade", ""): 0.1,
        ("inspection_date", "2023-03-04"): 0.6,
        ("inspection_date", "04/03/2023"): 0.2,
        ("inspection_date", "03-04-2023"): 0.2,
    }
    assert [
        cell
        for cell, rate in expected_rates.items()
        if not is_within_tolerance(value_counts[cell], rate)
    ] == []
    assert set(value_counts) <= {*expected_rates, *DEFAULT_RECORD.items()}
    assert is_within_tolerance(
        sum(row.category == row.zipcode == "" for row in rows), 0.05 * 0.05
    )


def test_invalid_dates_are_preserved_and_no_faults_is_a_noop(spark):
    corrupted_df = with_field_faults(
        make_default_records(spark, 50, inspection_date="2023-02-30T"), ["id"]
    )
    assert corrupted_df.select("inspection_date").distinct().collect() == [
        ("2023-02-30T",)
    ]
    records_df = make_default_records(spark, 50)
    assert to_multiset(with_field_faults(records_df, ["id"], NO_FAULTS)) == to_multiset(
        records_df
    )


def test_day_first_cleaning_restores_every_date_and_name(spark):
    corrupted_df = with_field_faults(make_default_records(spark, 500), ["id"])
    cleaned_df = CleaningRules(date_spellings=DAY_FIRST_SLASHES).apply(corrupted_df)
    assert to_multiset(cleaned_df.select("name", "inspection_date")) == {
        ("Étoile", date(2023, 3, 4)): 500
    }


def test_field_faults_depend_on_seed_but_not_partitioning(spark, awkward_dir):
    records_df = to_landed_fields(
        read_table(spark, awkward_dir, "api_records")
    ).repartition(5)
    expected = to_multiset(queries.inject_field_faults(spark, awkward_dir))
    assert to_multiset(with_field_faults(records_df, ["record_id"])) == expected
    assert (
        to_multiset(with_field_faults(records_df, ["record_id"], FaultConfig(seed=1)))
        != expected
    )


def test_duplicates_are_exact_uniform_and_shuffled(spark, awkward_dir):
    source_df = read_table(spark, awkward_dir, "api_records")
    lines = (
        queries.inject_duplicates_and_shuffle(spark, awkward_dir)
        .orderBy("line_no")
        .collect()
    )
    rank_by_id = {
        key: rank
        for rank, key in enumerate(sorted(row[0] for row in source_df.collect()))
    }
    num_records = len(rank_by_id)

    assert [line.line_no for line in lines] == list(range(1, num_records + 401))
    assert {line[1:] for line in lines} == set(to_multiset(source_df))
    output_ranks = [rank_by_id[line.record_id] for line in lines]
    assert (
        150
        <= sum(rank < num_records / 2 for rank in output_ranks) - num_records / 2
        <= 250
    )
    assert abs(
        np.corrcoef(output_ranks, range(len(output_ranks)))[0, 1]
    ) < 3 / math.sqrt(len(output_ranks))
    assert to_multiset(
        duplicate_and_shuffle(source_df.repartition(5), "record_id")
    ) == to_multiset(lines)


def test_single_record_input_produces_all_duplicates(spark):
    assert to_multiset(duplicate_and_shuffle(spark.range(1), "id").select("id")) == {
        (0,): 401
    }
