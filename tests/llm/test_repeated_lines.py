"""Test winnowing-based line deduplication against a brute-force reference. Texts are synthetic."""

import random

import pytest

from platemark.llm import queries
from platemark.llm.repeated_lines import _winnow, remove_repeated_lines
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    documents,
    make_text,
    read_fixture_rows,
    with_conflicting_columns,
)
from tests.support import to_multiset


def remove_repeats_reference(texts, min_lines, min_bytes):
    """Return each text's non-blank lines, dropping repeated runs that meet either size threshold."""
    seen, deduplicated = set(), []
    for text in texts:
        lines = [line.strip() for line in text.split("\n") if line.strip()]
        duplicate_indices = set()
        for start in range(len(lines)):
            for end in range(start + 1, min(len(lines), start + 2 * min_lines) + 1):
                run = tuple(lines[start:end])
                meets_threshold = (
                    len(run) >= min_lines or len("".join(run).encode()) >= min_bytes
                )
                if meets_threshold and run in seen:
                    duplicate_indices.update(range(start, end))
                seen.add(run)
        deduplicated.append(
            [line for i, line in enumerate(lines) if i not in duplicate_indices]
        )
    return deduplicated


def collect_lines(df):
    texts = (row.text for row in sorted(df.select("doc_id", "text").collect()))
    return [
        [line.strip() for line in text.split("\n") if line.strip()] for text in texts
    ]


@pytest.mark.parametrize("min_lines, min_bytes", [(1, 200), (3, 200), (5, 14)])
@pytest.mark.usefixtures("no_broadcasts")
def test_matches_brute_force_reference(spark, min_lines, min_bytes):
    rng = random.Random(min_lines)
    choices = [
        "a",
        " a\r",
        "b",
        "c",
        "d",
        "ee",
        "fff",
        "gggggg",
        "a long line here",
        "é" * 5,
        "",
    ]
    texts = ["\n".join(rng.choices(choices, k=rng.randrange(25))) for _ in range(150)]
    result_df = remove_repeated_lines(
        documents(spark, texts).repartition(3), min_lines, min_bytes
    )
    assert collect_lines(result_df) == remove_repeats_reference(
        texts, min_lines, min_bytes
    )


def test_winnowing_covers_every_window_with_low_density():
    selected = sorted(
        pos
        for _, pos, *_ in _winnow(make_text(3000).replace(" ", "\n").encode(), 9, 999)
    )
    assert max(b - a for a, b in zip(selected, selected[1:])) <= 9
    assert len(selected) < 3000 / 4


def test_handles_edge_case_rows(spark):
    passage = make_text(51)
    long_text = make_text(40_000, stem="x").replace(" ", "\n")
    expected = {
        (1, f"menu\none\ntwo\nthree\n{passage}"): (
            f"menu\none\ntwo\nthree\n{passage}",
            0,
            (),
        ),
        (2, "new\n\none\n\n two \nthree\nmenu"): ("new\n\nmenu", 4, ((2, 5),)),
        (3, f"{passage}\nend\n"): ("end\n", 1, ((0, 0),)),
        (4, "again\n" * 6): ("again\n", 5, ((1, 5),)),
        (5, None): (None, 0, ()),
        (6, ""): ("", 0, ()),
        (7, long_text): (long_text, 0, ()),
        (8, long_text): ("", 40_000, ((0, 39_999),)),
        (None, passage): ("", 1, ((0, 0),)),
    }
    rows = [*expected, *list(expected)[:2]]
    actual = remove_repeated_lines(
        with_conflicting_columns(documents(spark, rows))
    ).collect()
    assert to_multiset(
        (r.doc_id, r.text, r.removed_lines, tuple(r.removed_runs)) for r in actual
    ) == to_multiset((row[0], *expected[row]) for row in rows)
    assert_conflicting_columns_preserved(actual)


def test_matches_reference_on_fixture_documents(spark, medium_dir):
    rows = sorted(
        read_fixture_rows(medium_dir, "documents"), key=lambda row: row["doc_id"]
    )
    texts = [row["text"] for row in rows]
    assert collect_lines(
        queries.deduplicated_lines(spark, medium_dir)
    ) == remove_repeats_reference(texts, 3, 100)
