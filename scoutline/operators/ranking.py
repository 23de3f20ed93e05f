"""Distributed ranking for groups that are too large to sort in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scoutline.operators.lookup import join_lookup
from scoutline.sources.scratch import materialize

_PROBABILITY_BINS = 4096


def with_rank(
    df: DataFrame, order_by: Sequence[Column | str], by: Sequence[str] = ()
) -> DataFrame:
    """Add ``place``, the 1-based rank within each group. The ordering must have no ties.

    ``row_number`` would sort each group in a single task. Instead, rows are range partitioned and
    numbered per partition, then offset using the partition row counts. The sorted rows are
    materialized first, because Spark resamples the range boundaries on every evaluation.
    """
    numbered = df.orderBy(*by, *order_by).withColumns(
        {"_range": F.spark_partition_id(), "_number": F.monotonically_increasing_id()}
    )
    materialized = materialize(numbered, "sorted")

    partition_stats = materialized.groupBy(*by, "_range").agg(
        F.count("*").alias("size"), F.min("_number").alias("first_number")
    )
    # This window processes only one row per range partition, even if all rows are in one group.
    preceding_count = F.sum("size").over(
        Window.partitionBy(*by).orderBy("_range")
    ) - F.col("size")
    offsets = partition_stats.select(
        *by, "_range", (preceding_count + 1 - F.col("first_number")).alias("_shift")
    )
    return (
        join_lookup(materialized, offsets, [*by, "_range"])
        .withColumn("place", F.col("_number") + F.col("_shift"))
        .drop("_range", "_number", "_shift")
    )


def top_n_per_group(
    df: DataFrame, order_by: Sequence[Column | str], by: Sequence[str], n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group, with their rank in ``place``.

    Up to ``windowGroupLimitThreshold``, Spark applies the limit in each task before the shuffle, so
    large groups are safe. Larger limits are not pushed down, so they fall back to ``with_rank``.
    """
    group_limit_threshold = int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    if n <= group_limit_threshold:
        window = Window.partitionBy(*by).orderBy(*order_by)
        ranked = df.withColumn("place", F.row_number().over(window))
    else:
        ranked = with_rank(df, order_by, by)
    return ranked.where(F.col("place") <= n).withColumn(
        "place", F.col("place").cast("int")
    )


def compute_ranking_metrics(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the exact ``roc_auc`` and ``average_precision`` of ``chance`` for a 0/1 ``label``.

    Rows are weighted by ``weight``, ties count half towards the AUC, and both metrics are null
    unless both classes are present. Probabilities are sorted in parallel within narrow bins, and
    only the bin totals are combined in a single task.
    """
    class_weights = {
        "hits": F.expr("weight * label"),
        "misses": F.expr("weight * (1 - label)"),
    }
    counts = df.groupBy(*by, "chance").agg(
        *(F.sum(expr).alias(name) for name, expr in class_weights.items())
    )
    counts = materialize(
        counts.withColumn("bin", F.floor(F.col("chance") * _PROBABILITY_BINS)), "tally"
    )

    group_window = Window.partitionBy(*by).orderBy(F.desc("bin"))
    bin_window = Window.partitionBy(*by, "bin").orderBy(F.desc("chance"))
    bin_offsets = counts.groupBy(*by, "bin").agg(
        *(
            (F.sum(F.sum(name)).over(group_window) - F.sum(name)).alias(f"top_{name}")
            for name in class_weights
        )
    )
    cumulative_counts = join_lookup(counts, bin_offsets, [*by, "bin"]).withColumns(
        {
            f"top_{name}": F.col(f"top_{name}") + F.sum(name).over(bin_window)
            for name in class_weights
        }
    )
    n_positives = "if(sum(misses) > 0, double(sum(hits)), NULL)"
    concordant_pairs = "sum(misses * (top_hits - hits / 2))"
    precision_sum = "sum(hits * (top_hits / (top_hits + top_misses)))"
    return cumulative_counts.groupBy(*by).agg(
        F.expr(
            f"try_divide({concordant_pairs}, {n_positives} * sum(misses)) AS roc_auc"
        ),
        F.expr(f"try_divide({precision_sum}, {n_positives}) AS average_precision"),
    )
