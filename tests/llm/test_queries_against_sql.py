"""Tests that corpus queries with exact results match their SQL definitions."""

import pyarrow.parquet as pq

from scoutline.llm.queries import ngram_jaccard_join
from scoutline.llm.queries_sql import NGRAM_JACCARD_JOIN
from tests.llm.samples import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    write_input_table,
    read_sample_rows,
)
from tests.support import assert_same_rows, make_df, run_sql


def test_jaccard_join_matches_sql_on_sample_and_edge_case_documents(spark, tmp_path):
    edge_case_rows = [(-i, text) for i, text in enumerate(EDGE_CASE_TEXTS * 2, start=1)]
    edge_case_rows += [
        (None, None),
        (None, "a b c d e f"),
        (-99, "one"),
        (-99, "one"),
        (-99, "another"),
    ]
    input_dir = write_input_table(
        make_df(spark, [*read_sample_rows(), *edge_case_rows], DOCUMENTS_SCHEMA),
        tmp_path,
    )
    documents = pq.read_table(tmp_path / "documents.parquet")
    expected = run_sql(NGRAM_JACCARD_JOIN, input_dir, documents=documents)
    assert_same_rows(ngram_jaccard_join(spark, input_dir), expected)
