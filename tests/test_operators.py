"""Tests for the generic operators against brute-force results, including on skewed keys."""

import math
import statistics
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from scoutline.operators import fingerprints, lookup
from scoutline.operators.percentiles import exact_percentiles
from scoutline.operators.ranking import top_n_per_group, with_rank
from tests.support import assert_same_rows, make_df, get_physical_plan, values


@pytest.fixture
def skewed(spark):
    """Return a DataFrame with key 0 on a third of the rows, some null keys and many tied values."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 10 != 1 THEN id % 97 END AS key"
    return spark.range(0, 6000, 1, 5).selectExpr(
        "id", key_expr, "double(hash(id) % 40) AS value"
    )


def test_percentiles_match_exact_arithmetic(spark):
    rng = np.random.default_rng(3)
    groups = {
        -1: [3.3] * 500,
        -2: rng.normal(0, 12, 5000).tolist(),
        -3: rng.normal(90, 12, 5000).round(0).tolist(),
        -4: (100 + rng.random(300) * 1e-2).tolist(),
        -5: [-1e100, -0.0, 0.0, 1e-200, 1e100],
        **{n: rng.normal(90, 9, n).round(1).tolist() for n in range(1, 62)},
    }
    rows = [(key, x) for key, xs in groups.items() for x in [*xs, None]] + [
        (99, None),
        (None, 5.0),
    ]
    df = make_df(spark, rows, "key int, x double").repartition(6)
    actual = {
        r.key: r for r in exact_percentiles(df, ["key"], ["x"], (90, 95), "x").collect()
    }

    assert actual.keys() == groups.keys()
    for key, xs in groups.items():
        threshold = sorted(xs)[math.ceil(Fraction(9, 10) * (len(xs) - 1))]
        top_values = [x for x in xs if x >= threshold]
        row = actual[key]
        assert [row.x_p90, row.x_p95] == pytest.approx(
            np.percentile(xs, [90, 95]), rel=1e-12
        )
        assert (row.x_max, row.x_top_from, row.x_top_n) == (
            max(xs),
            threshold,
            len(top_values),
        )
        if len(top_values) > 1:
            assert row.x_top_sd == pytest.approx(
                statistics.stdev(top_values), rel=1e-9, abs=1e-7
            )
        else:
            assert row.x_top_sd is None


def test_percentiles_ignore_nulls_per_column(spark):
    df = make_df(
        spark,
        [(1, 90.0 + i, None if i else 4.0) for i in range(11)],
        "k int, a double, b double",
    )
    actual = exact_percentiles(df, ["k"], ["a", "b"], (90, 95, 0, 100)).first()
    assert (actual.a_p0, actual.a_p90, actual.a_p95, actual.a_p100) == (
        90,
        99,
        99.5,
        100,
    )
    assert (actual.a_top_n, actual.b_p95, actual.b_top_n) == (2, 4, 1)


@pytest.mark.parametrize("limit", ["1000000", "0"], ids=["broadcast", "shuffled"])
def test_lookup_join_does_not_drop_or_duplicate_rows(
    spark, skewed, set_conf, monkeypatch, limit
):
    set_conf(lookup.BROADCAST_THRESHOLD_KEY, limit)
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(lookup, "HOT_KEYS", 3)
    lookup_df = make_df(
        spark,
        [(key, f"<{key}>") for key in [None, *range(1, 50)]],
        "key long, name string",
    )
    joined_df = lookup.join_lookup(skewed, lookup_df, ["key"])
    expected_name = (
        "if(key IS NULL, '<None>', if(key BETWEEN 1 AND 49, '<' || key || '>', NULL))"
    )
    assert_same_rows(joined_df, skewed.withColumn("name", F.expr(expected_name)))
    assert ("SortMergeJoin" in get_physical_plan(joined_df)) == (limit == "0")


@pytest.mark.parametrize("by", [[], ["key"]])
def test_with_rank_matches_row_number(skewed, as_if_large, by):
    order_by = [F.desc("value"), "id"]
    row_number = (
        F.row_number().over(Window.partitionBy(*by).orderBy(*order_by)).cast("long")
    )
    assert_same_rows(
        with_rank(skewed, order_by, by), skewed.withColumn("place", row_number)
    )


@pytest.mark.parametrize("places", [3, 1500])
def test_top_n_per_group_matches_window_rank_for_small_and_large_n(skewed, places):
    order_by = [F.desc("value"), "id"]
    ranked = skewed.withColumn(
        "place", F.rank().over(Window.partitionBy("key").orderBy(*order_by))
    )
    expected = ranked.where(F.col("place") <= places)
    assert_same_rows(top_n_per_group(skewed, order_by, ["key"], places), expected)


def test_fingerprints_sum_full_hashes_without_decimal_arithmetic(skewed):
    df = skewed.select("key", "id")
    hash_sum = "sum(CAST(xxhash64(key, key IS NULL, id, id IS NULL) AS DECIMAL(28)))"
    digest = F.expr(f"concat_ws(':', count(*), {hash_sum})")
    expected_by_key = dict(df.groupBy("key").agg(digest).collect())
    assert fingerprints.compute_fingerprints_by_key(df, "key") == expected_by_key
    for input_df in (df, df.limit(0)):
        assert (
            fingerprints.compute_fingerprint(input_df)
            == input_df.agg(digest).first()[0]
        )
    assert "decimal" not in get_physical_plan(fingerprints._aggregate_hashes(df, "key"))
