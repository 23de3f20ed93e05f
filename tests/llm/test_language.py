"""Tests for language identification on held-out documents."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from scoutline.llm import queries
from scoutline.llm.byte_network import WINDOW, ByteNetwork
from scoutline.llm.language import (
    TrainingSettings,
    fit_language_model,
    filter_by_language_score,
)
from tests.llm.samples import (
    DOCUMENTS_SCHEMA,
    write_input_table,
    collect_sorted_by_id,
    read_sample_rows,
)
from tests.support import data_dir, make_df, values


@pytest.fixture(scope="module")
def model(spark):
    docs_df = queries.read_corpus_table(spark, data_dir("sf0.01"))
    return fit_language_model(docs_df, TrainingSettings(max_documents=200))


def get_sample_text(lang):
    return " ".join(row["text"] for row in read_sample_rows() if row["lang"] == lang)


def test_identifies_held_out_documents_without_label_leakage(spark, tmp_path):
    true_labels = {row["doc_id"]: row["lang"] for row in read_sample_rows()}
    rows = collect_sorted_by_id(queries.language_id(spark, data_dir("sf0.01")))
    assert [row.held_out for row in rows] == [
        zlib.crc32(b"%d" % i) % 3 == 1 for i in sorted(true_labels)
    ]
    assert (
        np.mean(
            [row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out]
        )
        > 0.97
    )
    assert all(0 <= row.score <= 1 for row in rows)

    is_held_out = F.col("doc_id").isin([row.doc_id for row in rows if row.held_out])
    docs_df = queries.read_corpus_table(spark, data_dir("sf0.01"))
    mislabelled_df = docs_df.withColumn(
        "lang", F.when(is_held_out, "xx").otherwise(F.col("lang"))
    )
    assert (
        collect_sorted_by_id(
            queries.language_id(spark, write_input_table(mislabelled_df, tmp_path))
        )
        == rows
    )


def test_prediction_uses_full_text_not_just_prefix(model):
    (prediction,) = model.identify_batch(
        pa.array([get_sample_text("en")[:20_000] + get_sample_text("de")])
    ).to_pylist()
    assert prediction["lang"] == "de" and 0.8 < prediction["score"] < 0.97


def test_filters_out_non_alphabetic_and_ambiguous_texts(spark, model):
    multilingual_text = "".join(
        get_sample_text(lang)[:5000] for lang in ("en", "de", "fr", "es")
    )
    texts = [None, "", "12 + 34 😀", multilingual_text, get_sample_text("fr")[:400]]
    docs_df = make_df(
        spark, [*enumerate(texts), (4, texts[4], "kept")], DOCUMENTS_SCHEMA
    )
    assert values(filter_by_language_score(docs_df, model), "doc_id", "lang") == [
        (4, "fr"),
        (4, "kept"),
    ]
    predictions = collect_sorted_by_id(
        docs_df.select("doc_id", model.identify(F.col("text")))
    )
    assert [row[1] for row in predictions[:3]] == [("und", 0)] * 3


def test_model_without_labels_predicts_undetermined_and_keeps_prose(spark):
    docs_df = make_df(spark, [(1, "some text"), (2, "42", "en")], DOCUMENTS_SCHEMA)
    untrained_model = fit_language_model(docs_df)
    assert values(filter_by_language_score(docs_df, untrained_model), "doc_id") == [1]
    predictions = untrained_model.identify_batch(pa.array(["text"]))
    assert predictions.to_pylist() == [{"lang": "und", "score": 0}]


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    network = ByteNetwork(3, rng)
    classes = np.array([0, 1, 2])
    windows = rng.integers(97, 123, (3, WINDOW), np.uint8)

    def compute_loss():
        return -np.log(network.chances(windows)[np.arange(3), classes]).mean()

    for weights, gradient in zip(network.weights, network.gradients(windows, classes)):
        max_index = np.abs(gradient).argmax()
        base_loss = compute_loss()
        weights.flat[max_index] += 1e-3
        assert (compute_loss() - base_loss) / 1e-3 == pytest.approx(
            gradient.flat[max_index], rel=0.05
        )
