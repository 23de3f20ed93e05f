"""End-to-end pipeline tests, plus tests of every query on empty and edge-case tables."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from scoutline.llm.__main__ import QUERIES, main
from scoutline.llm.piece_vocabulary import PieceVocabulary
from scoutline.llm.pieces import decode_documents
from scoutline.sources.scratch import materialize
from tests.llm.samples import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    write_input_table,
    read_sample_rows,
)
from tests.support import data_dir, make_df, run_queries_concurrently, values

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = """row found counts limits kept spans candidates findings digest node leads epoch block
    n_tokens token_ids doc_key weight component_id n_links score n_chars a.b""".split()


def with_conflicting_columns(df):
    return df.withColumns(
        {name: F.lit("x") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


@pytest.fixture
def awkward_docs(spark):
    rows = [
        (i, text, "en", "web")
        for i, text in enumerate([*EDGE_CASE_TEXTS, "long text " * 100_000])
    ]
    rows += [(None, None), (None, "no id", "en"), (20, "no lang", None, "web")]
    return with_conflicting_columns(
        make_df(spark, rows + [(21, "twice", "de", "book")] * 2, DOCUMENTS_SCHEMA)
    )


@pytest.mark.parametrize("n_rows", [0, 16])
def test_all_queries_handle_edge_case_and_empty_tables(
    spark, tmp_path, awkward_docs, n_rows
):
    docs_df = awkward_docs.limit(n_rows)
    pages_df = docs_df.withColumns(
        {"page_id": docs_df.doc_id, "url": docs_df.source, "html": docs_df.text}
    )
    embedding = F.array(F.length("text").cast("float"), F.lit(1).cast("float"))
    write_input_table(pages_df, tmp_path, "pages")
    write_input_table(
        docs_df.withColumns({"vec_id": docs_df.doc_id, "embedding": embedding}),
        tmp_path,
        "embeddings",
    )
    futures = run_queries_concurrently(
        spark, [*QUERIES, corpus_pipeline.run], write_input_table(docs_df, tmp_path)
    )
    row_counts = {
        query.__name__: future.result().num_rows for query, future in futures.items()
    }
    assert (
        bool(row_counts.pop("run"))
        == bool(row_counts.pop("temperature_mixture"))
        == bool(n_rows)
    )
    assert row_counts.pop("ngram_jaccard_join") == max(n_rows - 1, 0)
    assert set(row_counts.values()) == {n_rows}


def test_all_stages_except_last_preserve_input_columns(spark, awkward_docs):
    for name, stage in corpus_pipeline.STAGES[:-1]:
        output_df = materialize(stage(spark, awkward_docs, ""), name)
        assert output_df.dtypes == awkward_docs.dtypes
        assert set(values(output_df, "row", "epoch", "leads")) == {("x", "x", "x")}


def test_tokenized_output_reflects_every_stage(spark, tmp_path):
    rows = read_sample_rows(scale="sf0.001")
    original = max(rows, key=lambda row: len(set(row["text"].split())))
    rows = [row | {"source": "large"} for row in rows if row is not original]
    # The password is synthetic test data.
    texts = [original["text"] + " password=hunter2222", original["text"], "12345 67890"]
    rows += [(i - 3, text, original["lang"], "small") for i, text in enumerate(texts)]

    tokens_df = corpus_pipeline.run(
        spark, write_input_table(make_df(spark, rows, DOCUMENTS_SCHEMA), tmp_path)
    )
    small_source_df = decode_documents(
        tokens_df.where("source = 'small'"), PieceVocabulary.load()
    )
    assert (
        values(small_source_df, "doc_id", "text")
        == [(-3, original["text"] + " password=[REDACTED]")] * 4
    )
    large_source_ids = values(tokens_df.where("source = 'large'"), "doc_id")
    assert 100 < len(large_source_ids) == len(set(large_source_ids)) < 180
    assert all(values(tokens_df, "round_trip"))


def test_cli_writes_query_result(spark, tmp_path):
    main(
        [
            "license-scan",
            "--tables",
            data_dir("sf0.001"),
            "--output",
            str(tmp_path / "found"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "found")).count() == len(
        read_sample_rows(scale="sf0.001")
    )
