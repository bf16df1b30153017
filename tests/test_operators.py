"""Tests comparing the generic operators with brute-force reference implementations."""

import math
import random
from collections import Counter
from itertools import combinations, product

import pytest
from pyspark.sql import functions as F

from platemark.functions.draws import uniform
from platemark.operators import numbering
from platemark.operators.components import find_component_roots
from platemark.operators.cooccurrence import find_frequent_pairs
from platemark.operators.edits import find_one_edit_pairs
from platemark.operators.joins import _find_hot_key_hashes, lookup
from platemark.operators.merging import repeat_rows, upsert
from platemark.operators.sampling import sample_positions, stratified_sample
from tests.support import to_multiset, make_df, physical_plan, settings


@pytest.fixture
def skewed(spark):
    key = F.when(F.col("id") % 3 == 0, 7).when(F.col("id") % 50 > 0, F.col("id") % 500)
    return spark.range(30_000).withColumn("key", key)


@pytest.fixture
def labels(spark):
    return make_df(
        spark, "key int, label string", [(key, str(key)) for key in [None, *range(400)]]
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.usefixtures("no_broadcasts")
def test_salted_lookup_matches_plain_join(skewed, labels, how):
    joined_df = lookup(skewed, labels, ["key"], spread_by="id", how=how)
    assert "Broadcast" not in physical_plan(joined_df)
    assert to_multiset(joined_df) == to_multiset(skewed.join(labels, ["key"], how))


@pytest.mark.usefixtures("no_broadcasts")
def test_lookup_distributes_hot_key_across_partitions(spark, skewed, labels):
    shuffle_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": 32,
    }
    with settings(spark, shuffle_conf):
        joined_df = lookup(skewed, labels, ["key"], spread_by="id")
        partition_counts = joined_df.groupBy(F.spark_partition_id()).count()
        assert partition_counts.agg(F.max("count")).first()[0] < 3000


@pytest.mark.usefixtures("no_broadcasts")
def test_salts_only_hot_keys_in_proportion_to_skew(spark):
    df = spark.range(3_000_000).selectExpr("if(id % 3 = 0, -1, id % 100000) AS key")
    for num_partitions, expected_salts in ((8, 32), (2000, 8192)):
        with settings(spark, {"spark.sql.shuffle.partitions": num_partitions}):
            hot_keys = _find_hot_key_hashes(df, ["key"])
        assert {num_salts: len(keys) for num_salts, keys in hot_keys.items()} == {
            expected_salts: 1
        }


@pytest.mark.usefixtures("no_broadcasts")
def test_lookup_evaluates_expensive_input_once(spark, skewed, labels):
    rows_processed = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_processed.add(len(batch))
            yield batch

    lookup(
        skewed.mapInArrow(count_rows, skewed.schema), labels, ["key"], spread_by="id"
    ).collect()
    assert rows_processed.value == 30_000


def test_lookup_broadcasts_a_small_table(skewed, labels):
    assert "BroadcastHashJoin" in physical_plan(
        lookup(skewed, labels, ["key"], spread_by="id")
    )
    with pytest.raises(ValueError):
        lookup(skewed, labels, ["key"], spread_by="id", how="full")


def make_sparse_key_rows():
    rng = random.Random(1)
    ids = {
        -(2**63),
        2**63 - 1,
        *range(65_500, 65_600),
        *rng.sample(range(-(2**45), 2**45), 200),
    }
    return [(rng.choice([-1, 2, 9]), key, rng.randrange(4)) for key in ids]


@pytest.fixture(params=["10MB", "-1"], ids=["few blocks", "many blocks"])
def any_size(spark, request):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": request.param}):
        yield


@pytest.mark.parametrize("partitions", [1, 7])
@pytest.mark.usefixtures("any_size")
def test_prefix_sums_and_row_numbers(spark, partitions):
    rows = make_sparse_key_rows()
    df = make_df(spark, "part bigint, id bigint, weight int", rows).repartition(
        partitions
    )
    prefix_sums_df = numbering.with_prefix_sum(
        df, "before", F.col("weight"), ["id"], ["part"]
    )
    assert to_multiset(prefix_sums_df) == to_multiset(
        (
            *row,
            sum(
                weight for part, key, weight in rows if part == row[0] and key < row[1]
            ),
        )
        for row in rows
    )
    numbered_df = numbering.with_row_number(df, "place", ["part", "id"])
    assert to_multiset(numbered_df) == to_multiset(
        (*row, i) for i, row in enumerate(sorted(rows), start=1)
    )


@pytest.mark.parametrize("size_bytes", [1, 10**6, 10**15])
def test_row_number_by_hash_is_independent_of_block_count(spark, size_bytes):
    df, hash_col = spark.range(500), F.xxhash64("id")
    numbered_df = numbering.with_row_number_by_hash(
        df, "place", hash_col, ["id"], size_bytes=size_bytes
    )
    expected_order = enumerate(df.orderBy(hash_col).collect(), start=1)
    assert to_multiset(numbered_df) == to_multiset(
        (row.id, i) for i, row in expected_order
    )


def test_row_number_by_hash_handles_collisions(spark):
    colliding_hash = F.hash(F.col("id") % 3)
    numbered_df = numbering.with_row_number_by_hash(
        spark.range(50), "place", colliding_hash, ["id"]
    )
    assert sorted(row.place for row in numbered_df.collect()) == list(range(1, 51))


@pytest.mark.usefixtures("any_size")
def test_ascending_keys(spark):
    df = make_df(spark, "part bigint, id bigint, weight int", make_sparse_key_rows())
    keyed_df = numbering.with_ascending_key(df, "key", ["part", "id"], above=40)
    keys = [row.key for row in sorted(keyed_df.collect())]
    assert len(keys) == df.count()
    assert keys == sorted(set(keys))
    assert keys[0] == 41 and keys[-1] < 2**32


def test_upsert(spark):
    schema = "id int, value string, version int"
    current = [(1, "a", None), (2, None, 1), (3, None, 1), (4, "d", 1), (5, "newer", 9)]
    incoming = [(1, None, 2), (2, None, 2), (3, "c", 1), (5, "stale", 2), (6, "f", 2)]
    merged_df = upsert(
        make_df(spark, schema, current),
        make_df(spark, schema, incoming),
        ["id"],
        "version",
    )
    assert sorted(merged_df.collect()) == [
        (1, None, 2, "updated"),
        (2, None, 2, "unchanged"),
        (3, "c", 1, "updated"),
        (4, "d", 1, "untouched"),
        (5, "newer", 9, "untouched"),
        (6, "f", 2, "inserted"),
    ]


def test_repeat_rows(spark):
    counts = [1, 3, 4, 6, 10]
    repeated_df = repeat_rows(
        make_df(spark, "n bigint", [(n,) for n in counts]), "n", run_length=3
    )
    assert to_multiset(repeated_df) == to_multiset(
        (n, i) for n in counts for i in range(1, n + 1)
    )


@pytest.mark.parametrize("one_in", [1, 100])
def test_stratified_sample_selects_rows_with_lowest_random_values(spark, one_in):
    sizes = {None: 1, "few": 7, "hundred": 100, "more": 101, "hot": 4000}
    strata = [name for name, size in sizes.items() for _ in range(size)]
    df = make_df(spark, "id bigint, stratum string", list(enumerate(strata)))
    ordered_rows = df.orderBy(uniform(5, "row", ["id"])).collect()
    expected = [
        (row.id, name, rank, size)
        for name, size in sizes.items()
        for rank, row in enumerate(
            (row for row in ordered_rows if row.stratum == name), start=1
        )
        if rank <= math.ceil(size / one_in)
    ]
    sample_df = stratified_sample(df.repartition(5), ["stratum"], "id", one_in, 5)
    assert to_multiset(sample_df) == to_multiset(expected)


def test_sampled_position_counts_sum_to_sample_size(spark):
    df = make_df(spark, "part int", [(1,)] + [(2,)] * 4)
    counts = {
        row[:2]: row[2]
        for row in sample_positions(df, 400, 0, "at", ["part"]).collect()
    }
    assert counts.pop((1, 1)) == 400 == sum(counts.values())
    assert set(counts) == {(2, 1), (2, 2), (2, 3), (2, 4)}
    assert sample_positions(df, 0, 0, "at").isEmpty()


def test_connected_components_of_long_chain_and_star_graph(spark):
    chain = random.Random(2).sample(range(100, 400), 300)
    edges = [*zip(chain, chain[1:]), *((50, leaf) for leaf in range(20, 90))]
    edges += [(5, 5), (2, 1), (1, 2)]
    expected = {node: 100 for node in range(101, 400)} | {
        node: 20 for node in range(21, 90)
    }
    assert dict(
        find_component_roots(make_df(spark, "a int, b int", edges)).collect()
    ) == expected | {2: 1}


def single_edits(word, alphabet):
    splits = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    return (
        {head + tail[1:] for head, tail in splits}
        | {head + tail[:2][::-1] + tail[2:] for head, tail in splits}
        | {
            head + ch + tail[skip:]
            for head, tail in splits
            for ch in alphabet
            for skip in (0, 1)
        }
    )


def test_finds_all_one_edit_pairs(spark):
    alphabet = "aé😀"
    words = [
        "".join(letters)
        for size in range(5)
        for letters in product(alphabet, repeat=size)
    ]
    words += ["a" * 700 + suffix for suffix in ("é😀", "😀é", "")]
    rows = [(key, word, "here") for key, word in enumerate(words)] + [
        (-1, "aaaaa", "elsewhere")
    ]
    df = make_df(spark, "id int, word string, area string", rows)
    result = find_one_edit_pairs(df, "id", "word", "area").select("word_a", "word_b")
    pairs = combinations(sorted(words), 2)
    assert to_multiset(result) == to_multiset(
        (a, b) for a, b in pairs if b in single_edits(a, alphabet)
    )


@pytest.mark.parametrize("min_groups", [1, 5])
def test_frequent_pairs_with_large_groups(spark, min_groups):
    rng = random.Random(3)
    groups = [rng.sample(range(25), rng.randrange(1, 12)) for _ in range(40)]
    groups += [range(120), range(0, 120, 2), range(10, 90)]
    rows = [(key, item) for key, items in enumerate(groups) for item in items]
    counts = Counter(item for _, item in rows)
    pair_counts = Counter(
        pair for items in groups for pair in combinations(sorted(items), 2)
    )
    members_df = make_df(spark, "g int, item bigint", rows)
    result = find_frequent_pairs(members_df, ["g"], min_groups, strip_size=4)
    assert to_multiset(result) == to_multiset(
        (a, b, n, counts[a], counts[b])
        for (a, b), n in pair_counts.items()
        if n >= min_groups
    )
