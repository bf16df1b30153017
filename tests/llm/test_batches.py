"""Test that Python workers receive all of the text in batches of bounded size."""

from pyspark.sql import functions as F

from platemark.llm.batches import make_text_udf
from platemark.llm.tokens import tokenize_pieces
from tests.llm.test_packing import tokenize_into_pieces
from tests.support import to_multiset, make_df, settings


def test_udf_batches_are_limited_to_about_one_megabyte(spark):
    def get_batch_bytes(texts):
        return [sum(map(len, texts))] * len(texts)

    docs = spark.range(6000, numPartitions=1).selectExpr(
        "rpad(string(id), 1000, 'x') AS text"
    )
    sizes_df = docs.select(
        make_text_udf(get_batch_bytes, "bigint", 2**30)("text").alias("bytes")
    )
    row_count, max_bytes = sizes_df.agg(F.count("bytes"), F.max("bytes")).first()
    assert row_count == 6000 and max_bytes < 1.5 * 2**20


def test_cached_words_keep_token_ids_across_batches(spark):
    texts = list(
        enumerate(["pear plum fig", "Fig, lime pear!", None, "lime quince plum fig"])
    )
    docs = make_df(spark, "doc_id bigint, text string", texts).coalesce(1)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}):
        pieces = to_multiset(tokenize_pieces(docs))
    assert pieces == to_multiset(tokenize_into_pieces(texts, "word_bpe_49k.json", 2048))
