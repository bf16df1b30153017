"""Test the distributed PPM model against a sequential reference. Inline texts are synthetic."""

import math
import random
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from platemark.llm import ppm, queries
from platemark.llm.ppm import train_language_model, score_texts
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    documents,
    read_fixture_rows,
    with_conflicting_columns,
)


def tokens(text):
    return [*(text or "").encode().lower().split(), None]


class ReferenceModel:
    """Sequentially trained PPM method C with full and update exclusion, plus a unigram model."""

    def __init__(self, texts, order):
        self.order = order
        self.trie = defaultdict(Counter)
        self.words = Counter(token for text in texts for token in tokens(text))
        for text in texts:
            for contexts, byte in self.steps(text):
                for context in contexts:
                    self.trie[context][byte] += 1
                    if self.trie[context][byte] > 1:
                        break

    def steps(self, text):
        stream = b"\n" * self.order + b" ".join(tokens(text)[:-1]) + b"\n"
        for pos in range(self.order, len(stream)):
            yield [
                stream[pos - size : pos] for size in range(self.order, -1, -1)
            ], stream[pos]

    def chance(self, contexts, byte):
        probability, excluded = 1.0, set()
        for context in contexts:
            counts = {s: n for s, n in self.trie[context].items() if s not in excluded}
            if counts:
                probability *= counts.get(byte, len(counts)) / (
                    sum(counts.values()) + len(counts)
                )
            if byte in counts:
                return probability
            excluded.update(counts)
        return probability / (256 - len(excluded))

    def scores(self, text):
        counts = [self.words[token] for token in tokens(text)]
        total = self.words.total()
        base_score = sum(
            math.log10((c + 0.5) / (total + 0.5 * (len(self.words) + 1)))
            for c in counts
        )
        score = sum(math.log10(self.chance(*step)) for step in self.steps(text))
        return len(counts), sum(map(bool, counts)), total, base_score, score


def get_scores(row):
    return row.n_tokens, row.n_known, row.train_tokens, row.base_score, row.score


def random_texts(seed, count):
    rng = random.Random(seed)
    return [
        "".join(rng.choices("aaabbAcé \n", k=rng.randrange(60))) for _ in range(count)
    ]


@pytest.mark.parametrize("order, broadcast_units", [(2, 0), (4, 100), (6, 10**6)])
@pytest.mark.usefixtures("no_broadcasts")
def test_scores_are_independent_of_broadcast_size(spark, order, broadcast_units):
    train_texts = [*random_texts(1, 60), None, "same", "same"]
    eval_texts = [
        *random_texts(2, 40),
        *train_texts[:5],
        None,
        "",
        "new\0😀 bytes",
        "ab ba " * 3000,
    ]
    model = train_language_model(documents(spark, train_texts), order)
    reference = ReferenceModel(train_texts, order)
    result = sorted(
        score_texts(documents(spark, eval_texts), model, broadcast_units).collect()
    )
    assert [get_scores(row) for row in result] == [
        pytest.approx(reference.scores(t)) for t in eval_texts
    ]


def test_next_byte_probabilities_sum_to_one(spark):
    model = train_language_model(documents(spark, random_texts(3, 40)))
    contexts = [
        int.from_bytes(context) << 8 for context in (b"aaab", b"zzab", b"azza", b"zzzz")
    ]
    ngrams_df = (
        spark.range(256)
        .select("id", F.explode(F.lit(contexts)))
        .selectExpr("col + id AS unit")
    )
    log_probs_df = ppm._score_ngrams(
        ngrams_df, model, ppm._build_low_order_levels(model.grams)
    )
    totals_df = log_probs_df.groupBy(F.shiftright("unit", 8)).agg(
        F.sum(F.pow(10.0, "price"))
    )
    assert [total for _, total in totals_df.collect()] == pytest.approx([1] * 4)


def test_empty_model_scores_edge_case_rows(spark):
    docs = with_conflicting_columns(
        documents(spark, [(None, "A b"), (None, "A b")]), "score", "sums"
    )
    result = score_texts(docs, train_language_model(docs.limit(0))).collect()
    expected = pytest.approx((3, 0, 0, 0, -4 * math.log10(256)))
    assert [get_scores(row) for row in result] == [expected] * 2
    assert result[0].bits_per_byte == pytest.approx(8)
    assert_conflicting_columns_preserved(result)


def test_held_out_documents_are_scored_by_model_trained_on_other_folds(
    spark, small_dir
):
    texts = {
        row["doc_id"]: row["text"] for row in read_fixture_rows(small_dir, "documents")
    }
    held_out = {doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 5 == 1}
    reference = ReferenceModel(
        [text for doc_id, text in texts.items() if doc_id not in held_out], 4
    )
    result = queries.language_model_scores(spark, small_dir).collect()
    assert len(result) == len(texts)
    assert {row.doc_id: get_scores(row) for row in result if row.held_out} == {
        doc_id: pytest.approx(reference.scores(texts[doc_id])) for doc_id in held_out
    }
