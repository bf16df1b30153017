"""Test the abuse grammar and toxicity model training. All abusive sentences are synthetic."""

import random
from itertools import product

import pytest

from platemark.llm import queries
from platemark.llm.abuse_grammar import (
    ABUSE,
    TOKEN_CLASSES,
    THREAT,
    TRANSDUCERS,
    compose,
)
from platemark.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    train_toxicity_model,
    with_toxicity,
)
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    documents,
    read_fixture_rows,
    with_conflicting_columns,
)
from tests.support import make_df

LABELS_SCHEMA = "doc_id bigint, toxic int"


def test_composed_transducer_matches_sequential_application():
    transitions = compose(*TRANSDUCERS)
    for classes in product(TOKEN_CLASSES, repeat=4):
        outputs, factors = list(classes), [1.0] * 4
        for transducer in TRANSDUCERS:
            state = transducer.start
            for i in range(4):
                state, outputs[i], factor = transducer.step(state, outputs[i])
                factors[i] *= factor
        state = 0
        for input_class, output_class, factor in zip(classes, outputs, factors):
            state, weight = transitions[state][input_class]
            assert weight == (factor if output_class in (ABUSE, THREAT) else 0)


@pytest.mark.parametrize(
    "text, weight",
    [
        ("The idiot is a novel.", 1),
        ("You're such an IDIOT!", 2.5),
        ("They are idiots", 2),
        ("You stupid idiot", 0.7 * 2.5 + 1.25 * 2.5),
        ("I am an idiot", 0.3),
        ("You aren't an idiot", 2.5 * 0.15),
        ("It is not raining, you idiot", 2.5),
        ("It is not. You idiot", 2.5),
        ("She said that you are an idiot", 2.5 * 0.3),
        ("I said you are an idiot", 2.5),
        ('The note read "you idiot" in red', 2.5 * 0.3),
        ("I will kill you", 3),
        ("Go kill yourself", 3),
        ("I will never hurt you", 3 * 0.15),
        ("These shoes hurt you", 0),
        ("I will kill the process", 0),
        ("Ich werde dich töten", 3),
        ("Te voy a matar", 3),
        ("Tu n'es pas un crétin", 2.5 * 0.15),
        ("An oxymoron in Scunthorpe", 0),
        ("idiot " * 100, 6),
    ],
)
def test_clause_weights_follow_grammar_rules(text, weight):
    ((actual_weight, clause_count, _),) = ToxicityModel().weigh([text.encode()])
    assert actual_weight == pytest.approx(weight) and clause_count == (weight > 0)


def test_handles_edge_case_rows(spark):
    expected = {
        (1, "Fine day, but you are an idiot."): (1, "you are an idiot"),
        (None, "I will kill you"): (1, "i will kill you"),
        (3, "You are not an idiot"): (0, "you are not an idiot"),
        (4, "calm words " * 100_000): (0, None),
        (5, None): (0, None),
        (6, ""): (0, None),
    }
    docs_df = with_conflicting_columns(
        documents(spark, [*expected] * 2), "predicted", "length"
    )
    model = train_toxicity_model(
        docs_df, make_df(spark, LABELS_SCHEMA, [(3, 0), (3, None), (None, 1), (99, 1)])
    )
    assert model == ToxicityModel()
    scored_rows = with_toxicity(docs_df, model).collect()
    assert {
        (r.doc_id, r.text): (r.predicted, r.worst_clause) for r in scored_rows
    } == expected
    assert all(
        0 < row.score < 1 and row.predicted == (row.score >= 0.5) for row in scored_rows
    )
    non_toxic_rows = drop_toxic(docs_df, model).collect()
    assert sorted(row.doc_id for row in non_toxic_rows) == [3, 3, 4, 4, 5, 5, 6, 6]
    assert {row.predicted for row in non_toxic_rows} == {"kept"}
    assert_conflicting_columns_preserved(scored_rows + non_toxic_rows)


def test_training_learns_toxic_stems_without_overfitting_to_duplicates(spark):
    rng = random.Random(2)

    def make_random_text(*extra_words):
        words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(40)]
        return " ".join([*words, *extra_words])

    def sample_insults():
        return [
            f"zorbl{suffix}"
            for suffix in rng.sample(["ak", "en", "is", "om", "ut", "y"], 4)
        ]

    duplicated_text = make_random_text("harmless", "neighbour", *sample_insults())
    toxic_texts = [make_random_text(*sample_insults()) for _ in range(30)] + [
        f"{duplicated_text} {i}" for i in range(30)
    ]
    texts = [
        *toxic_texts,
        *(make_random_text("jerk chicken" * (i < 5)) for i in range(300)),
        None,
    ]
    labels = [(doc_id, int(doc_id < len(toxic_texts))) for doc_id in range(len(texts))]
    model = train_toxicity_model(
        documents(spark, texts), make_df(spark, LABELS_SCHEMA, labels + labels[:9])
    )
    assert list(model.stems) == ["zorbl"] and model.harmless == {"jerk"}
    unseen_df = documents(
        spark,
        [
            make_random_text("zorblix", "zorblur", "zorblo"),
            make_random_text("harmless neighbour"),
        ],
    )
    assert [
        row.predicted for row in sorted(with_toxicity(unseen_df, model).collect())
    ] == [1, 0]


def test_predicts_held_out_labels(spark, large_dir):
    labels = {
        row["doc_id"]: row["toxic"] for row in read_fixture_rows(large_dir, "labels")
    }
    predictions = (
        queries.document_toxicity(spark, large_dir).filter("held_out").collect()
    )
    pairs = [
        (row.predicted, labels[row.doc_id])
        for row in predictions
        if row.doc_id in labels
    ]
    true_positives = pairs.count((1, 1))
    assert (
        true_positives > 50
        and pairs.count((1, 0)) < 0.05 * true_positives
        and pairs.count((0, 1)) < 0.15 * true_positives
    )
