"""Quality rules with limits fitted to the corpus, per language and source.

Typical word lengths and symbol ratios vary by language and source, so no rule has a fixed cutoff.
Each metric is sketched per group, and a document fails a rule if it falls far outside its group's
quartiles. The allowed distance is derived from the tails of the group's inliers, because the
interquartile range is zero for anything that most documents lack, such as digits.

A sketch is a histogram with logarithmic bins (DDSketch; Masson, Rim and Lee, 2019). Sketches merge
by adding their counts, so the limits do not depend on how the rows were partitioned.
"""

from __future__ import annotations

import math
import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scoutline.llm.batches import (
    NOT_SPACE,
    Words,
    to_binary_array,
    parent_indices,
    raw_bytes,
    split_words,
    is_run_start,
    to_struct_array,
    make_text_udf,
)
from scoutline.operators.lookup import join_lookup
from scoutline.sources.scratch import materialize

GROUP_KEYS = ["lang", "source"]
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

# Sketch quantiles are accurate to about 1% relative error, or to the sketch's resolution.
BIN_GROWTH = math.log(1.02)
RESOLUTION = 1e-3

# Fraction of a group's inliers that lies beyond each tail quantile.
TAIL_FRACTION = 0.01


@dataclass(frozen=True)
class Rule:
    """An outlier check on a ratio of two counts. Flags high values, and low ones if two-sided."""

    name: str
    count: str
    per: str
    two_sided: bool = False

    def value(self) -> Column:
        return F.try_divide(self.count, self.per)


RULES = (
    Rule("word_length", "word_chars", "n_words", two_sided=True),
    Rule("symbols", "n_symbols", "n_words"),
    Rule("duplicate_lines", "n_dup_lines", "n_lines"),
    Rule("repeated_words", "n_repeat_words", "n_words"),
    Rule("capitals", "n_capitals", "word_chars"),
    Rule("punctuation", "n_punctuation", "word_chars"),
    Rule("digits", "n_digits", "word_chars"),
)

# Byte masks for each character count. UTF-8 continuation bytes are skipped to count code points.
_BYTES = np.arange(256)
BYTE_CLASSES = {
    "word_chars": NOT_SPACE & (_BYTES >> 6 != 0b10),
    "n_symbols": np.isin(_BYTES, list(b"#*$%&|<>")),
    "n_capitals": np.isin(_BYTES, list(string.ascii_uppercase.encode())),
    "n_punctuation": np.isin(_BYTES, list(string.punctuation.encode())),
    "n_digits": np.isin(_BYTES, list(string.digits.encode())),
}
COUNT_COLUMNS = ("n_words", *BYTE_CLASSES, "n_lines", "n_dup_lines", "n_repeat_words")


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    multiplier: float = 3.0,
    min_group_size: int = 30,
) -> DataFrame:
    """Check the metrics of each row's full text against the limits for its language and source.

    Returns ``doc_id``, ``lang``, ``source``, the ``COUNT_COLUMNS``, ``base_failed`` (too short or
    mostly repeated, regardless of group), ``failed_rules`` and ``kept``; other columns are ignored.
    Null text is treated as empty and fails as too short. A null language or source forms its own
    group, and values exactly on a limit pass. Duplicate rows each count towards the limits and
    each get a result. Empty input returns an empty result.
    """
    metrics_df = materialize(_compute_metrics(docs, F.col("doc_id")), "text-measures")
    return _apply_rules(
        metrics_df,
        _fit_limits(metrics_df, rules, multiplier, min_group_size),
        rules,
        multiplier,
    )


def filter_by_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    multiplier: float = 3.0,
    min_group_size: int = 30,
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, with all their original columns."""
    limits = _fit_limits(
        materialize(_compute_metrics(docs), "text-measures"),
        rules,
        multiplier,
        min_group_size,
    )
    metrics_df = _compute_metrics(docs, F.struct("*").alias("row"))
    return (
        _apply_rules(metrics_df, limits, rules, multiplier)
        .where("kept")
        .select("row.*")
    )


def build_metric_sketches(
    metrics_df: DataFrame,
    rules: Sequence[Rule] = RULES,
    condition: Column | None = None,
) -> DataFrame:
    """Build a sketch per group and rule from the documents that pass the base rules.

    Rows that fail ``condition`` get a null bin, so they affect the group size but not quantiles.
    """
    bins = [
        F.round(F.log1p(rule.value() / RESOLUTION) / BIN_GROWTH).cast("int")
        for rule in rules
    ]
    if condition is not None:
        bins = [F.when(condition, bin_col) for bin_col in bins]
    bins_by_rule = F.map_from_arrays(
        F.lit([rule.name for rule in rules]), F.array(*bins)
    )
    binned_df = metrics_df.where("NOT base_failed").select(
        *GROUP_KEYS, F.explode(bins_by_rule).alias("rule", "bin")
    )
    return binned_df.groupBy(*GROUP_KEYS, "rule", "bin").agg(F.count("*").alias("n"))


def merge_sketches(sketches: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Merge sketches with the same ``group_keys``, whether across groups or input batches."""
    return sketches.groupBy(*group_keys, "rule", "bin").agg(F.sum("n").alias("n"))


def sketch_quartiles(
    sketches: DataFrame, group_keys: Sequence[str], tail_fraction: float = TAIL_FRACTION
) -> DataFrame:
    """Compute ``n``, ``q1`` and ``q3`` for each merged sketch (at most a few hundred bins each).

    ``bottom`` and ``top`` are the quantiles at ``tail_fraction`` and ``1 - tail_fraction``.
    """
    window = Window.partitionBy(*group_keys, "rule")
    n_binned = F.sum(F.when(F.col("bin").isNotNull(), F.col("n")))
    cdf = n_binned.over(window.orderBy("bin")) / n_binned.over(window)
    value = F.expm1(F.col("bin") * BIN_GROWTH) * RESOLUTION
    return (
        merge_sketches(sketches, group_keys)
        .withColumn("reached", cdf)
        .groupBy(*group_keys, "rule")
        .agg(
            F.sum("n").alias("n"),
            F.min(F.when(F.col("reached") >= 0.25, value)).alias("q1"),
            F.min(F.when(F.col("reached") >= 0.75, value)).alias("q3"),
            F.min(F.when(F.col("reached") >= tail_fraction, value)).alias("bottom"),
            F.min(F.when(F.col("reached") >= 1 - tail_fraction, value)).alias("top"),
        )
    )


def adaptive_limits(
    sketches: DataFrame,
    multiplier: float = 3.0,
    min_group_size: int = 30,
    tail_fraction: float = 0.25,
) -> DataFrame:
    """Compute each group's ``limits``: a map from rule to quartiles and outlier fences.

    Each fence lies ``multiplier`` times the spread beyond its quartile. The spread is the larger
    of the interquartile range and the tail length on that side. Groups with fewer than
    ``min_group_size`` documents fall back to the limits of their language's merged sketches, or to
    the corpus-wide limits if the language is also too small.
    """
    level = F.col("level")
    exploded_df = sketches.withColumn(
        "level", F.explode(F.lit(["corpus", "lang", "source"]))
    )
    rollup_df = exploded_df.withColumns(
        {
            "lang": F.when(level != "corpus", F.col("lang")),
            "source": F.when(level == "source", F.col("source")),
        }
    )
    q1, q3 = F.col("q1"), F.col("q3")
    # A merged sketch's tail may be an entire dissimilar group, so use it only if the IQR is zero.
    use_tail = (level == "source") | (q1 == q3)
    low = q1 - multiplier * F.greatest(q3 - q1, F.when(use_tail, q1 - F.col("bottom")))
    high = q3 + multiplier * F.greatest(q3 - q1, F.when(use_tail, F.col("top") - q3))
    fence = F.struct(low.alias("low"), q1, q3, high.alias("high"))
    fences = materialize(
        sketch_quartiles(rollup_df, ["level", *GROUP_KEYS], tail_fraction)
        .groupBy("level", *GROUP_KEYS, "n")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("rule", fence))).alias("limits")
        ),
        "quality-limits",
    )

    reliable_limits = F.when(F.col("n") >= min_group_size, F.col("limits"))
    group_limits = fences.where(level == "source").select(
        *GROUP_KEYS, reliable_limits.alias("own")
    )
    language_limits = fences.where(level == "lang").select(
        "lang", reliable_limits.alias("wider")
    )
    corpus_limits = fences.where(level == "corpus").select("limits").scalar()
    return join_lookup(group_limits, language_limits, ["lang"]).select(
        *GROUP_KEYS, F.coalesce("own", "wider", corpus_limits).alias("limits")
    )


def _fit_limits(
    metrics_df: DataFrame, rules: Sequence[Rule], multiplier: float, min_group_size: int
) -> DataFrame:
    """Exclude outliers using the quartiles, then fit limits from each group's remaining tails."""
    initial_limits = adaptive_limits(
        build_metric_sketches(metrics_df, rules), multiplier, min_group_size
    )
    screened_df = _apply_rules(
        metrics_df, initial_limits, rules, multiplier, _sampling_error
    )
    return adaptive_limits(
        build_metric_sketches(screened_df, rules, F.col("kept")),
        multiplier,
        min_group_size,
        TAIL_FRACTION,
    )


def _sampling_error(n: Column) -> Column:
    """Return the maximum standard error of a proportion over ``n`` items."""
    return F.try_divide(F.lit(0.5), F.sqrt(n))


def _ratio_resolution(n: Column) -> Column:
    """Return the smallest step of a ratio over ``n`` items, so one symbol is not an outlier."""
    return F.try_divide(F.lit(1.0), n)


def _apply_rules(
    metrics_df: DataFrame,
    limits: DataFrame,
    rules: Sequence[Rule],
    multiplier: float,
    min_spread: Callable[[Column], Column] = _ratio_resolution,
) -> DataFrame:
    def name_if_failed(rule: Rule) -> Column:
        fence = F.col("limits")[rule.name]
        margin = multiplier * min_spread(F.col(rule.per))
        too_low = rule.value() < F.least(fence["low"], fence["q1"] - margin)
        too_high = rule.value() > F.greatest(fence["high"], fence["q3"] + margin)
        return F.when(too_high | too_low & F.lit(rule.two_sided), rule.name)

    return (
        join_lookup(metrics_df, limits, GROUP_KEYS)
        .withColumn(
            "failed_rules", F.array_compact(F.array(*map(name_if_failed, rules)))
        )
        .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))
        .drop("limits")
    )


def _compute_metrics(docs: DataFrame, *passthrough_cols: Column) -> DataFrame:
    count_udf = make_text_udf(
        count_in_texts, ", ".join(f"{name} long" for name in COUNT_COLUMNS)
    )
    group_cols = (F.col(name).cast("string").alias(name) for name in GROUP_KEYS)
    counts_df = docs.select(
        *passthrough_cols, *group_cols, count_udf(F.col("text")).alias("counts")
    )
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col(
        "n_words"
    )
    return (
        counts_df.select("*", "counts.*")
        .drop("counts")
        .withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | is_repetitive)
    )


def count_in_texts(texts: pa.Array) -> pa.StructArray:
    """Compute ``COUNT_COLUMNS`` per text. Words and lines are compared exactly, not by hash."""
    data, text_offsets = raw_bytes(texts)
    words = split_words(texts)
    bin_idx = np.repeat(np.arange(len(texts)) * 256, np.diff(text_offsets)) + data
    histograms = np.bincount(bin_idx, minlength=256 * len(texts)).reshape(-1, 256)
    n_lines, n_distinct_lines = _count_lines(data, text_offsets, words)
    return to_struct_array(
        n_words=words.counts,
        **{
            name: histograms[:, mask].sum(axis=1) for name, mask in BYTE_CLASSES.items()
        },
        n_lines=n_lines,
        n_dup_lines=n_lines - n_distinct_lines,
        n_repeat_words=_count_repeated_words(words),
    )


def _dictionary_encode(values: pa.Array) -> np.ndarray:
    return values.dictionary_encode().indices.to_numpy().astype(np.int64)


def _count_lines(
    data: np.ndarray, text_offsets: np.ndarray, words: Words
) -> list[np.ndarray]:
    """Count the total and distinct non-blank lines in each text."""
    newlines = np.flatnonzero(data == ord("\n"))
    line_offsets = np.unique(np.concatenate((text_offsets, newlines, newlines + 1)))
    lines = np.flatnonzero(np.diff(np.searchsorted(words.first_bytes, line_offsets)))
    text_idx = np.searchsorted(text_offsets, line_offsets[lines], side="right") - 1
    keys = np.sort(
        text_idx << 32
        | _dictionary_encode(to_binary_array(data, line_offsets).take(lines))
    )
    deduped_text_idx = keys[is_run_start(keys)] >> 32
    return [
        np.bincount(idx, minlength=len(text_offsets) - 1)
        for idx in (text_idx, deduped_text_idx)
    ]


def _count_repeated_words(words: Words, ngram_size: int = 3) -> np.ndarray:
    """Count the words in each text that are covered by an n-gram repeated within that text."""
    codes = _dictionary_encode(words.values)
    text_idx = parent_indices(words.counts)
    starts = np.flatnonzero(text_idx[: 1 - ngram_size] == text_idx[ngram_size - 1 :])
    # Refine the n-gram groups one word at a time, dropping singleton groups at each step.
    group_ids = text_idx[starts]
    for position in range(ngram_size):
        group_ids = _dictionary_encode(
            pa.array(group_ids << 32 | codes[starts + position])
        )
        is_repeated = np.bincount(group_ids)[group_ids] > 1
        starts = starts[is_repeated]
        group_ids = group_ids[is_repeated]
    covered = np.zeros(len(codes), bool)
    covered[starts[:, None] + np.arange(ngram_size)] = True
    return np.bincount(text_idx[covered], minlength=len(words.counts))
