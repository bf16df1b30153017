"""Test the Jaccard join against a brute-force comparison. Inline texts are synthetic."""

import random
import re
from itertools import combinations

import pytest

from platemark.llm import jaccard, queries
from platemark.llm.jaccard import (
    JaccardJoin,
    drop_near_duplicates,
    with_similarity_groups,
)
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    documents,
    make_text,
    run_statement,
    with_conflicting_columns,
)
from tests.support import to_multiset


def shingles(text, width):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    return {
        tuple(words[i : i + width]) for i in range(max(len(words) - width, 0) + 1)
    } - {()}


def brute_force_similar_pairs(sets, percent):
    return {
        (a, b): len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        for a, b in combinations(range(len(sets)), 2)
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    }


def make_near_duplicate_chains(seed):
    """Generate clusters where each text is an edit of an earlier one, so matches form chains."""
    rng = random.Random(seed)
    texts = []
    for size in (3, 8, 20, 45, 90, 140):
        cluster = [[f"w{rng.randrange(40)}" for _ in range(size)]]
        for _ in range(55):
            words = list(rng.choice(cluster))
            for _ in range(rng.randrange(4)):
                pos = rng.randrange(len(words) + 1)
                words[pos : pos + rng.randrange(2)] = [
                    f"w{rng.randrange(40)}"
                ] * rng.randrange(2)
            cluster.append(words)
        texts += map(" ".join, cluster)
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("width, percent", [(5, 80), (2, 55)])
@pytest.mark.usefixtures("no_broadcasts")
def test_links_and_groups_match_brute_force(spark, monkeypatch, width, percent):
    monkeypatch.setattr(jaccard, "_TILE_ROWS", 4)
    texts = make_near_duplicate_chains(percent)
    sets = [shingles(text, width) for text in texts]
    links = brute_force_similar_pairs(sets, percent)
    roots = list(range(len(texts)))
    for _ in texts:
        for a, b in links:
            roots[a] = roots[b] = min(roots[a], roots[b])

    join = JaccardJoin(documents(spark, texts), width, percent)
    is_first = [sets.index(shingle_set) == i for i, shingle_set in enumerate(sets)]
    expected_links = [
        (a, b, similarity)
        for (a, b), similarity in links.items()
        if is_first[a] and is_first[b]
    ]
    assert len(expected_links) > 100 and to_multiset(join.links()) == to_multiset(
        expected_links
    )
    groups_df = (
        join.groups().filter("size > 0").select("key.doc_id", "size", "root.doc_id")
    )
    assert to_multiset(groups_df) == to_multiset(
        (i, len(shingle_set), roots[i])
        for i, shingle_set in enumerate(sets)
        if shingle_set
    )


def test_handles_threshold_boundaries_and_edge_case_rows(spark):
    long_text = make_text(60_000, stem="long")
    expected = {
        (1, make_text(14)): (10, 1),
        (2, make_text(12).upper()): (8, 1),
        (3, make_text(19, 100)): (15, 3),
        (4, make_text(23, 100)): (19, 4),
        (5, "Two\twords\n"): (1, 5),
        (6, " two words"): (1, 5),
        (7, "Été two"): (1, 7),
        (8, "été two"): (1, 8),
        (9, None): (0, 9),
        (10, ""): (0, 10),
        (11, " \x0b\n"): (0, 11),
        (12, "la " * 50): (1, 12),
        (13, long_text): (59_996, -4),
        (-4, long_text + " more"): (59_997, -4),
        (None, make_text(13)): (9, 1),
        (3, "another text under a used id"): (2, 3),
    }
    rows = [*expected, (1, make_text(14))]
    result = with_similarity_groups(
        with_conflicting_columns(documents(spark, rows), "n_shingles")
    )
    result = result.collect()
    assert to_multiset(
        (r.doc_id, r.text, r.n_shingles, r.component_id) for r in result
    ) == to_multiset((*row, *expected[row]) for row in rows)
    assert_conflicting_columns_preserved(result)


def test_large_near_duplicate_group_needs_few_comparisons(spark, monkeypatch):
    rng = random.Random(3)
    original = make_text(200).split()
    edits = enumerate(rng.randrange(200) for _ in range(1500))
    texts = [
        " ".join([*original[:pos], f"e{i}", *original[pos + 1 :]]) for i, pos in edits
    ]
    pair_counts = []
    original_verify = JaccardJoin._verify

    def verify_spy(join, pairs):
        pair_counts.append(pairs.count())
        return original_verify(join, pairs)

    monkeypatch.setattr(JaccardJoin, "_verify", verify_spy)
    result = with_similarity_groups(documents(spark, texts + texts[:1] * 1500))
    assert to_multiset(result.select("component_id")) == {(0,): 3000}
    assert sum(pair_counts) < 2 * len(texts)


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    rows = [
        (5, make_text(30)),
        (2, make_text(31)),
        (2, make_text(31)),
        (7, "alone"),
        (8, None),
        (8, None),
    ]
    deduplicated = drop_near_duplicates(
        with_conflicting_columns(documents(spark, rows))
    ).collect()
    assert sorted(row.doc_id for row in deduplicated) == [2, 7, 8, 8]
    assert_conflicting_columns_preserved(deduplicated)


def test_query_matches_reference_sql(spark, medium_dir):
    expected = run_statement(medium_dir, "near_duplicate_groups")
    assert to_multiset(queries.near_duplicate_groups(spark, medium_dir)) == to_multiset(
        expected
    )
