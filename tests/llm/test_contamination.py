"""Test the containment search against a brute-force comparison. Inline texts are synthetic."""

import random

import pytest

from platemark.llm import queries
from platemark.llm.contamination import (
    drop_contaminated,
    find_contamination,
    with_contamination,
)
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    documents,
    make_text,
    read_fixture_rows,
    with_conflicting_columns,
)
from tests.support import to_multiset


def items(spark, rows):
    return documents(spark, rows).withColumnRenamed("doc_id", "item_id")


def shingles(text):
    words = text.split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 5, 0) + 1)}


@pytest.mark.parametrize("percent", [80, 35])
@pytest.mark.usefixtures("no_broadcasts")
def test_find_contamination_matches_brute_force(spark, percent):
    rng = random.Random(percent)

    def make_words(count):
        return [f"w{rng.randrange(300)}" for _ in range(count)]

    benchmark = [
        make_words(size)
        for size in (5, 6, 9, 12, 20, 21, 36, 37, 70, 300)
        for _ in range(3)
    ]
    texts = []
    for _ in range(250):
        item_words = list(rng.choice(benchmark))
        for _ in range(rng.randrange(4)):
            item_words[rng.randrange(len(item_words))] = "changed"
        texts.append(
            " ".join(
                make_words(rng.choice([0, 30, 900]))
                + item_words
                + make_words(rng.randrange(3))
            )
        )
    benchmark = [" ".join(item) for item in benchmark]

    shingle_sets = list(map(shingles, benchmark))
    expected = [
        (doc_id, item_id, len(doc_shingles & item_shingles) / len(item_shingles))
        for doc_id, doc_shingles in enumerate(map(shingles, texts))
        for item_id, item_shingles in enumerate(shingle_sets)
        if 100 * len(doc_shingles & item_shingles) >= percent * len(item_shingles)
    ]
    result = find_contamination(
        documents(spark, texts), items(spark, benchmark), percent=percent
    )
    assert 50 < len(expected) < len(texts) and to_multiset(result) == to_multiset(
        expected
    )


def test_handles_edge_case_rows(spark):
    question = make_text(14)
    item_rows = [
        (7, question),
        (7, question),
        (3, question),
        (None, make_text(9, 50)),
        (1, "two words"),
    ]
    benchmark = with_conflicting_columns(
        items(spark, [*item_rows, (4, None), (5, "?!")]), "item"
    )
    expected = {
        (
            1,
            f"{make_text(50_000, stem='x')} “{question.upper().replace(' ', ', ')}”.",
        ): (2, 3, 1.0),
        (2, make_text(12)): (2, 3, 0.8),
        (3, make_text(11)): (0, None, None),
        (None, make_text(20, 45)): (1, None, 1.0),
        (4, "Two words"): (1, 1, 1.0),
        (5, "more than two words stand here"): (0, None, None),
        (6, None): (0, None, None),
        (7, ""): (0, None, None),
    }
    rows = [*expected, (2, make_text(12)), (3, make_text(11))]
    docs = with_conflicting_columns(documents(spark, rows), "item_id")
    result = with_contamination(docs, benchmark).collect()
    assert to_multiset(
        (r.doc_id, r.n_items, r.item_id, r.containment) for r in result
    ) == to_multiset((row[0], *expected[row]) for row in rows)
    assert all(row.contaminated == (row.n_items > 0) for row in result)
    clean_rows = drop_contaminated(docs, benchmark).collect()
    assert sorted(row.doc_id for row in clean_rows) == [3, 3, 5, 6, 7]
    assert_conflicting_columns_preserved(result + clean_rows)
    assert drop_contaminated(docs, items(spark, [])).count() == len(rows)


def test_flags_fixture_documents_containing_benchmark_items(spark, medium_dir):
    benchmark = [
        " ".join(row["text"].split())
        for row in read_fixture_rows(medium_dir, "benchmark")
    ]
    texts = {
        r["doc_id"]: " ".join(r["text"].split())
        for r in read_fixture_rows(medium_dir, "documents")
    }
    verbatim_ids = {
        doc_id
        for doc_id, text in texts.items()
        if any(item in text for item in benchmark)
    }
    result = queries.benchmark_contamination(spark, medium_dir).filter("contaminated")
    flagged_ids = {row.doc_id for row in result.collect()}
    assert (
        verbatim_ids
        and verbatim_ids <= flagged_ids
        and len(flagged_ids) < 1.5 * len(verbatim_ids)
    )
