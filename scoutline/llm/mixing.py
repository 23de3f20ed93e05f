"""Temperature mixing: upsample or downsample each source to its share of a token budget.

A source's weight is its share of the tokens raised to an exponent, then normalised. An exponent of
1 preserves the corpus distribution, and 0 weights all sources equally.

A source's documents are hashed into blocks, and every epoch is a new permutation of those blocks.
Each source is repeated for as many full epochs as fit in its budget. The final, partial epoch
follows its permutation until the budget is reached, to the nearest document. The sampling plan has
just one row per source, so texts are never shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scoutline.llm.batches import text_or_empty
from scoutline.operators.lookup import join_lookup
from scoutline.sources.scratch import materialize

# The exponent search buckets source sizes at this relative precision, so it collects at most
# 44,000 rows to the driver regardless of the number of sources.
SIZE_PRECISION = 1e-3

# The partial epoch's cutoff is found by counting tokens in 2**12 block ranges, then in the blocks
# of one range, then in the documents of one block.
RANGE_BITS = 12


@dataclass(frozen=True)
class Mixture:
    """Configuration for the target source mixture.

    The exponent is lowered from 1 until the weights reach ``target_entropy`` (in nats) or a source
    would exceed ``max_epochs``. The default target closes a ``flattening`` fraction of the entropy
    gap between the corpus distribution and uniform weights. The budget defaults to the corpus size.
    """

    budget_tokens: int | None = None
    target_entropy: float | None = None
    flattening: float = 0.75
    max_epochs: float = 4.0
    block_tokens: int = 100_000
    seed: int = 0


def word_count(text: Column) -> Column:
    """Count words separated by ASCII whitespace, as a proxy for the token count."""
    return F.regexp_count(text_or_empty(text), F.lit(r"\S+")).cast("long")


def mix_sources(
    docs: DataFrame, mixture: Mixture = Mixture(), tokens: Column | None = None
) -> DataFrame:
    """Resample rows to match the mixture, emitting each zero or more times with all its columns.

    ``tokens`` is a row's token count and defaults to its word count; null counts as zero. A null
    source is treated as its own source. Sources with no tokens have no weight and are dropped;
    other empty texts are sampled with their block. Rows with the same id and text each count toward
    the budget and are kept or dropped together. Empty input gives empty output.
    """
    return _sample_documents(docs, mixture, tokens).select("row.*")


def build_sampling_schedule(
    docs: DataFrame, mixture: Mixture = Mixture(), tokens: Column | None = None
) -> DataFrame:
    """Return the ``doc_id``, schedule position and source statistics of each ``mix_sources`` row.

    Sorting by ``block_order`` and ``order_in_block`` interleaves the sources' blocks evenly while
    keeping each source's epochs in order.
    """
    fractional_epoch = (F.col("block_key") / 2.0**64 + 0.5) + F.col("epoch")
    progress = F.try_divide(
        fractional_epoch, F.col("whole_epochs") + F.col("partial_share")
    )
    return _sample_documents(docs, mixture, tokens).select(
        "row.doc_id",
        "source",
        "epoch",
        "n_tokens",
        "block",
        F.coalesce(progress, F.lit(0.0)).alias("block_order"),
        F.col("doc_key").alias("order_in_block"),
        "weight",
        "budget_tokens",
        "exponent",
    )


def source_budgets(sizes: DataFrame, mixture: Mixture = Mixture()) -> DataFrame:
    """Add ``exponent``, ``weight`` and ``budget_tokens``. Requires positive ``source_tokens``."""
    size = F.col("source_tokens")
    size_buckets = sizes.groupBy(F.round(F.log(size) / SIZE_PRECISION))
    histogram = size_buckets.agg(
        F.count("*").alias("n"), F.sum(size).alias("tokens")
    ).toArrow()
    histogram = histogram.sort_by([("tokens", "ascending"), ("n", "ascending")])
    n_sources = histogram["n"].to_numpy()
    tokens = histogram["tokens"].to_numpy()
    budget = (
        int(tokens.sum()) if mixture.budget_tokens is None else mixture.budget_tokens
    )
    exponent = (
        find_exponent(tokens / n_sources, n_sources, budget, mixture)
        if len(tokens)
        else 1.0
    )
    total_weight = float(n_sources @ (tokens / n_sources) ** exponent)
    weight = F.try_divide(size**exponent, F.lit(total_weight))
    return sizes.withColumns(
        {
            "exponent": F.lit(exponent),
            "weight": weight,
            "budget_tokens": F.round(weight * budget).cast("long"),
        }
    )


def find_exponent(
    sizes: np.ndarray, n_sources: np.ndarray, budget: int, mixture: Mixture
) -> float:
    """Binary search for the lowest exponent within the entropy target and the epoch limit."""
    if budget > mixture.max_epochs * round(n_sources @ sizes):
        raise ValueError(
            f"{budget} tokens are more than {mixture.max_epochs} times the corpus"
        )

    def compute_weights(exponent: float) -> np.ndarray:
        return sizes**exponent / (n_sources @ sizes**exponent)

    def compute_entropy(exponent: float) -> float:
        return -n_sources @ (
            compute_weights(exponent) * np.log(compute_weights(exponent))
        )

    target = mixture.target_entropy
    if target is None:
        target = compute_entropy(1) + mixture.flattening * (
            compute_entropy(0) - compute_entropy(1)
        )
    low, high = 0.0, 1.0
    for _ in range(40):
        middle = (low + high) / 2
        epochs = (budget * compute_weights(middle) / sizes).max()
        if compute_entropy(middle) > target or epochs > mixture.max_epochs:
            low = middle
        else:
            high = middle
    return high


def _block_key(epoch: Column, seed: int) -> Column:
    """Return a block's sort key in the given epoch's permutation."""
    return F.xxhash64(F.lit(seed), "source", F.pmod("doc_key", "n_blocks"), epoch)


def _sample_documents(
    docs: DataFrame, mixture: Mixture, tokens: Column | None
) -> DataFrame:
    tokens = (
        word_count(F.col("text")) if tokens is None else F.greatest(tokens, F.lit(0))
    )
    keyed_docs = docs.select(
        F.struct("*").alias("row"),
        F.col("source").cast("string").alias("source"),
        F.xxhash64(F.lit(mixture.seed), "doc_id", "text").alias("doc_key"),
        tokens.cast("long").alias("n_tokens"),
    )
    plan = _build_sampling_plan(
        materialize(keyed_docs.drop("row"), "token-counts"), mixture
    )

    partial_epoch_key = _block_key(F.col("whole_epochs"), mixture.seed)
    in_partial_epoch = F.array(partial_epoch_key, "doc_key") <= F.array(
        "last_block_key", "last_doc_key"
    )
    n_epochs = F.col("whole_epochs") + (
        F.col("last_block_key").isNotNull() & in_partial_epoch
    ).cast("long")
    epochs = F.when(n_epochs > 0, F.sequence(F.lit(0).cast("long"), n_epochs - 1))
    return (
        join_lookup(keyed_docs, plan, ["source"])
        .withColumn("epoch", F.explode(epochs))
        .withColumn("block", F.pmod("doc_key", "n_blocks"))
        .withColumn("block_key", _block_key(F.col("epoch"), mixture.seed))
    )


def _build_sampling_plan(token_counts: DataFrame, mixture: Mixture) -> DataFrame:
    """Compute each source's budget, number of full epochs and cutoff keys for its partial epoch."""
    sizes = token_counts.groupBy("source").agg(F.sum("n_tokens").alias("source_tokens"))
    sizes = materialize(sizes.where("source_tokens > 0"), "source-sizes")
    budgets = source_budgets(sizes, mixture).withColumns(
        {
            "n_blocks": F.ceil(F.col("source_tokens") / mixture.block_tokens),
            "whole_epochs": F.expr("budget_tokens div source_tokens"),
            "unspent": F.col("budget_tokens") % F.col("source_tokens"),
        }
    )

    block_key = _block_key(F.col("whole_epochs"), mixture.seed)
    keyed_counts = join_lookup(token_counts, budgets, ["source"]).withColumns(
        {
            "block_key": block_key,
            "block_range": F.shiftright(block_key, 64 - RANGE_BITS),
        }
    )
    candidates = keyed_counts
    for level in ("block_range", "block_key"):
        level_cutoffs = _find_budget_cutoff(candidates, level).drop("n_tokens")
        candidates = join_lookup(
            keyed_counts.drop("unspent"), level_cutoffs, ["source", level]
        )
    include_cutoff_doc = 2 * F.col("unspent") >= F.col("n_tokens")
    cutoffs = _find_budget_cutoff(candidates, "block_key", "doc_key").select(
        "source",
        F.col("block_key").alias("last_block_key"),
        F.try_subtract("doc_key", (~include_cutoff_doc).cast("long")).alias(
            "last_doc_key"
        ),
    )
    partial_share = F.coalesce(F.col("last_block_key") / 2.0**64 + 0.5, F.lit(0.0))
    return join_lookup(budgets, cutoffs, ["source"]).withColumn(
        "partial_share", partial_share
    )


def _find_budget_cutoff(df: DataFrame, *keys: str) -> DataFrame:
    """Find the group, in key order, whose running token total exhausts each source's budget.

    In the result, ``unspent`` is the budget remaining before that group.
    """
    groups = df.where("unspent > 0").groupBy("source", "unspent", *keys)
    preceding_tokens = F.sum("n_tokens").over(
        Window.partitionBy("source").orderBy(*keys)
    ) - F.col("n_tokens")
    return (
        groups.agg(F.sum("n_tokens").alias("n_tokens"))
        .withColumn("unspent", F.col("unspent") - preceding_tokens)
        .where("unspent > 0 AND unspent <= n_tokens")
    )
