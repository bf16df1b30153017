"""Test the pipeline stages in order and every job on empty tables. Inline texts are synthetic."""

import pytest

import corpus_pipeline
from platemark.llm.__main__ import JOBS, main
from platemark.llm.rows import stored
from platemark.llm.tables import read_text_table
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    make_text,
    with_conflicting_columns,
    write_text_tables,
)


def test_each_stage_drops_expected_documents(spark, tmp_path):
    passage = make_text(60, stem="p")
    question = make_text(20, stem="q")
    texts = [
        (1, f"{make_text(30, stem='a')}\n{passage}"),
        (2, "You are a worthless idiot."),
        (3, f"{make_text(30, stem='a')}\n{passage}"),
        (4, f"{passage}\nwhat is left"),
        (5, make_text(100, stem="n")),
        (6, make_text(101, stem="n")),
        (7, f"{make_text(200, stem='b')} {question}"),
        (8, None),
        (9, ""),
        (10, "a row that comes twice"),
        (10, "a row that comes twice"),
        (None, make_text(3000, stem="long")),
    ]
    rows = [
        (doc_id, text, None, None, text and len(text) or None) for doc_id, text in texts
    ]
    data_dir = write_text_tables(tmp_path, documents=rows, benchmark=[(0, question)])
    docs = with_conflicting_columns(
        read_text_table(spark, data_dir, "documents"), "removed_lines"
    )
    expected_dtypes = docs.dtypes
    expected_ids = [doc_id for doc_id, _ in texts]

    *filters, (_, pack) = corpus_pipeline.STAGES
    for (_, stage), dropped_ids in zip(filters, [[2], [3], [6, 10], [7]], strict=True):
        docs = stored(stage(spark, docs, data_dir))
        result = docs.collect()
        for doc_id in dropped_ids:
            expected_ids.remove(doc_id)
        assert docs.dtypes == expected_dtypes
        assert sorted((row.doc_id for row in result), key=str) == sorted(
            expected_ids, key=str
        )
        assert_conflicting_columns_preserved(result)
    assert [(row.text, row.n_chars) for row in result if row.doc_id == 4] == [
        ("what is left", 12)
    ]

    pieces = pack(spark, docs, data_dir).collect()
    assert {piece.doc_id for piece in pieces} == set(expected_ids) and len(
        pieces
    ) > len(expected_ids)
    assert [piece.ids for piece in pieces if piece.doc_id in (8, 9)] == [bytes(4)] * 2


def test_pipeline_retains_most_fixture_documents(spark, small_dir):
    total = read_text_table(spark, small_dir, "documents").count()
    pieces = corpus_pipeline.run(spark, small_dir).collect()
    assert 0.7 * total < len({piece.doc_id for piece in pieces}) < 0.95 * total
    assert max(piece.offset + piece.length for piece in pieces) == 2048


def test_job_runs_from_cli(spark, small_dir, tmp_path):
    main(["page_verdicts", small_dir, f"{tmp_path}/out"])
    pages_df = read_text_table(spark, small_dir, "pages")
    assert spark.read.parquet(f"{tmp_path}/out").count() == pages_df.count()


@pytest.mark.parametrize(
    "job", [*JOBS.values(), corpus_pipeline.run], ids=[*JOBS, "pipeline"]
)
def test_empty_tables_produce_no_rows(spark, tmp_path, job):
    assert job(spark, write_text_tables(tmp_path)).collect() == []
