"""Test joins whose key sets are too large to broadcast. Texts are synthetic."""

import pytest

from platemark.llm.contamination import drop_contaminated
from platemark.llm.jaccard import drop_near_duplicates
from platemark.llm.rows import sparse_join
from tests.llm.support import documents, make_text
from tests.support import to_multiset, settings


@pytest.fixture(autouse=True)
def many_keys(spark, monkeypatch):
    monkeypatch.setattr("platemark.llm.rows._MOST_BROADCAST_ROWS", 0)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}):
        yield


@pytest.mark.parametrize("how", ["inner", "left_semi", "left_anti"])
def test_sparse_join_matches_regular_join(spark, how):
    df = spark.range(9000).selectExpr("nullif(id % 6000, 14) AS key", "id")
    keys_df = spark.range(900).selectExpr(
        "nullif(id % 800 * 7, 21) AS key", "id AS other"
    )
    assert to_multiset(sparse_join(df, keys_df, "key", how)) == to_multiset(
        df.join(keys_df, "key", how)
    )


def test_drops_near_duplicate_and_contaminated_documents(spark):
    question = make_text(14, stem="q")
    texts = [
        make_text(80),
        make_text(80),
        make_text(79),
        f"{make_text(40, 500)} {question}",
        make_text(9, 900),
        None,
    ]
    docs_df = documents(spark, texts)
    benchmark_df = documents(spark, [question]).withColumnRenamed("doc_id", "item_id")
    assert sorted(row.doc_id for row in drop_near_duplicates(docs_df).collect()) == [
        0,
        3,
        4,
        5,
    ]
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert sorted(row.doc_id for row in clean_df.collect()) == [0, 1, 2, 4, 5]
