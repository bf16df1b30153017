"""Test cross-parsing against a naive search, and check its accuracy on held-out documents."""

import random

import pytest

from platemark.llm import queries
from platemark.llm.language import (
    SuffixAutomaton,
    train_language_id_model,
    with_language,
)
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    documents,
    read_fixture_rows,
    with_conflicting_columns,
)
from tests.support import make_df

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"
# Synthetic training samples.
SAMPLES = [
    (1, "The weather is nice and the children are playing in the garden.", "en"),
    (2, "Das Wetter ist schön und die Kinder spielen im Garten.", "de"),
    (None, "Погода хорошая, и дети играют в саду.", "ru"),
    (4, "Le temps est beau.", None),
    (5, None, "fr"),
    (6, "12345", "xx"),
]


def greedy_starts(text, sample):
    start = 0
    while start < len(text):
        yield start
        end = start + 1
        while end < len(text) and text[start : end + 1] in sample:
            end += 1
        start = end


@pytest.mark.parametrize("seed", range(6))
def test_phrase_starts_match_naive_search(seed):
    rng = random.Random(seed)
    sample = bytes(rng.choices(b"abc ", k=rng.choice([1, 30, 400]))) + b"a" * seed
    texts = [
        bytes(rng.choices(b"aabbc z", k=size)) for size in (0, 1, 7, 1990, 0, 9000)
    ]
    texts += [b"a" * 7000, sample * 20, sample]
    result = SuffixAutomaton.of(sample).phrase_starts(texts)
    assert result.tolist() == list(greedy_starts(b"\n".join([*texts, b""]), sample))


def test_handles_edge_case_texts(spark):
    model = train_language_id_model(
        with_conflicting_columns(make_df(spark, LABELLED_SCHEMA, SAMPLES * 2), "line")
    )
    assert list(model.automata) == ["de", "en", "ru"]
    expected = {
        "THE GARDEN IS NICE": "en",
        "die Kinder spielen " * 30_000: "de",
        "ДЕТИ В САДУ": "ru",
        "the garden is nice " * 40 + "дети в саду " * 20: "en",
        None: "und",
        "": "und",
        "12 + 3 €": "und",
    }
    docs = with_conflicting_columns(
        documents(spark, [(None, text) for text in expected] * 2), "score"
    )
    result = with_language(docs, model).collect()
    assert len(result) == 14 and {row.text: row.lang_pred for row in result} == expected
    assert all(
        row.score == 0 if row.lang_pred == "und" else 0.9 < row.score <= 1
        for row in result
    )
    assert_conflicting_columns_preserved(result)


def test_handles_ties_and_empty_model(spark):
    tied_df = make_df(
        spark, LABELLED_SCHEMA, [(1, "same words", "b"), (2, "same words", "a")]
    )
    docs = documents(spark, ["same"])
    assert with_language(docs, train_language_id_model(tied_df)).first()[2:] == (
        "a",
        0.5,
    )
    assert with_language(docs, train_language_id_model(tied_df.limit(0))).first()[
        2:
    ] == ("und", 0.0)
    with pytest.raises(ValueError):
        train_language_id_model(tied_df, max_languages=1)


def test_accuracy_on_held_out_documents(spark, medium_dir):
    labels = {
        row["doc_id"]: row["lang"] for row in read_fixture_rows(medium_dir, "documents")
    }
    result = queries.document_languages(spark, medium_dir).collect()
    is_correct = [row.lang_pred == labels[row.doc_id] for row in result if row.held_out]
    assert (
        len(result) == len(labels)
        and len(is_correct) > 150
        and sum(is_correct) >= 0.98 * len(is_correct)
    )
