"""Tests that temperature-based mixing meets its target entropy, epoch limit and token budgets."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from scoutline.llm.mixing import (
    Mixture,
    find_exponent,
    mix_sources,
    build_sampling_schedule,
)
from tests.llm.samples import DOCUMENTS_SCHEMA
from tests.support import assert_same_rows, make_df, get_physical_plan, values

SIZES = np.array([9000.0, 900.0, 100.0])
ONE_EACH = np.ones(3)


def weights(exponent, sizes=SIZES):
    return sizes**exponent / (sizes**exponent).sum()


@pytest.fixture
def docs(spark):
    sources = ["hot"] * 1500 + ["warm"] * 300 + [None] * 60
    rows = [(i, "w " * (i % 20), "en", source) for i, source in enumerate(sources)]
    return make_df(spark, [*rows, (9000, None, "en", "silent")], DOCUMENTS_SCHEMA)


def test_exponent_meets_target_entropy():
    source_weights = weights(
        find_exponent(SIZES, ONE_EACH, 100, Mixture(target_entropy=0.8))
    )
    assert -source_weights @ np.log(source_weights) == pytest.approx(0.8)


def test_max_epochs_takes_precedence_over_target_entropy():
    exponent = find_exponent(
        SIZES, ONE_EACH, 10_000, Mixture(flattening=1, max_epochs=3)
    )
    assert (10_000 * weights(exponent) / SIZES).max() == pytest.approx(3)
    with pytest.raises(ValueError, match="more than 3 times"):
        find_exponent(SIZES, ONE_EACH, 30_001, Mixture(max_epochs=3))


def test_schedule_fills_source_budgets_by_epoch_and_block(docs, as_if_large):
    mixture = Mixture(block_tokens=200)
    schedule = build_sampling_schedule(docs, mixture).toArrow()
    assert_same_rows(build_sampling_schedule(docs.repartition(5), mixture), schedule)

    corpus_pdf = docs.toPandas().fillna("")
    schedule_pdf = schedule.to_pandas().fillna("")
    sizes = (
        corpus_pdf.text.str.count("w").groupby(corpus_pdf.source).sum().drop("silent")
    )
    budgets = weights(schedule_pdf.exponent[0], sizes) * sizes.sum()
    assert schedule_pdf.groupby("source").n_tokens.sum().to_dict() == pytest.approx(
        dict(budgets), abs=10
    )
    assert budgets["hot"] < sizes["hot"] and budgets[""] == pytest.approx(4 * sizes[""])
    assert not schedule_pdf.duplicated(["doc_id", "epoch"]).any()

    warm_pdf = schedule_pdf[schedule_pdf.source == "warm"].sort_values(
        ["block_order", "order_in_block"]
    )
    assert (
        warm_pdf.epoch.is_monotonic_increasing
        and warm_pdf.block_order.between(0, 1).all()
    )
    full_epoch, partial_epoch = (
        group.groupby("block", sort=False).size()
        for _, group in warm_pdf.groupby("epoch")
    )
    assert full_epoch.sum() == 300 and list(partial_epoch.index) != list(
        full_epoch.index[: len(partial_epoch)]
    )
    assert (partial_epoch.iloc[:-1] == full_epoch[partial_epoch.index[:-1]]).all()


def test_mixing_balanced_sources_preserves_rows_without_shuffle(spark):
    rows = [(i // 2, "same text", "en", f"source{i % 3}", i % 2) for i in range(30)]
    docs_df = make_df(spark, rows * 2, DOCUMENTS_SCHEMA)
    mixed_df = mix_sources(docs_df, tokens=F.col("n_chars"))
    assert values(mixed_df, *docs_df.columns) == values(docs_df, *docs_df.columns)
    assert ") Exchange" not in get_physical_plan(mixed_df)
