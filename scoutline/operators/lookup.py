"""Many-to-one lookup joins that handle skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoutline.sources import files
from scoutline.sources.scratch import materialize, scratch_path, write_and_read_parquet

BROADCAST_THRESHOLD_KEY = "spark.scoutline.maxBroadcastBytes"
DEFAULT_BROADCAST_BYTES = 16 * 1024 * 1024

# After removing this many of the most frequent keys, no remaining key has over 1/4096 of the rows.
HOT_KEYS = 4096

# Maximum number of 64-bit words in a sparse lookup's Bloom filter. With four bits set per key,
# the false positive rate is about 1% at 20 million keys.
_BLOOM_WORDS = 1 << 22
_BLOOM_BITS = 4


def join_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], sparse: bool = False
) -> DataFrame:
    """Left join ``rows`` to ``lookup``, which must have one row per join key.

    Every row is kept exactly once. The join is null-safe, and unmatched rows get nulls. If
    ``keys`` is empty, the lookup is a single row whose values are added as literals.

    The lookup is materialized first to measure its size. Up to ``spark.scoutline.maxBroadcastBytes``
    it is broadcast, avoiding a shuffle. Above that, only the entries for hot keys are broadcast,
    and the remaining rows, now free of skew, go through a shuffle join. This reads ``rows`` three
    times, so it should be a scan rather than the result of an expensive transformation.

    Set ``sparse`` when most rows have no match, to prefilter them with a Bloom filter of the
    lookup keys. Only the rows that pass are checked for hot keys and shuffled.
    """
    if not keys:
        return _with_constants(rows, lookup)

    spark = rows.sparkSession
    path = scratch_path(spark, "lookup")
    materialized = write_and_read_parquet(lookup, path)
    broadcast_threshold = int(
        spark.conf.get(BROADCAST_THRESHOLD_KEY, str(DEFAULT_BROADCAST_BYTES))
    )
    if files.size_in_bytes(spark, path) <= broadcast_threshold:
        return join_null_safe(rows, F.broadcast(materialized), keys, "left")
    if rows.isStreaming:
        return join_null_safe(rows, materialized, keys, "left")
    return (_join_with_bloom_filter if sparse else _join_with_hot_keys)(
        rows, materialized, keys
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform a null-safe equi-join, keeping only the left side's copy of the join keys."""
    right_keys = {key: f"_right_{key}" for key in keys}
    # Plain equality is equivalent for non-nullable keys and lets Spark use a faster hash table.
    predicates = (
        f"{key} {'<=>' if left.schema[key].nullable else '='} {right_keys[key]}"
        for key in keys
    )
    condition = F.expr(" AND ".join(predicates))
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def _join_with_hot_keys(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    key_counts = rows.groupBy(*keys).agg(F.count("*").alias("_rows"))
    hot_keys = key_counts.orderBy(F.desc("_rows"), *keys).limit(HOT_KEYS).drop("_rows")
    hot_lookup = materialize(join_null_safe(hot_keys, lookup, keys, "left"), "hot-keys")
    hot_rows = join_null_safe(rows, F.broadcast(hot_lookup), keys, "inner")
    other_rows = join_null_safe(
        rows, F.broadcast(hot_lookup.select(*keys)), keys, "left_anti"
    )
    return join_null_safe(other_rows, lookup, keys, "left").unionByName(hot_rows)


def _join_with_bloom_filter(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    key_hash = f"xxhash64({', '.join(keys)})"
    bits = (
        f"shiftleft(1L, int(shiftright({key_hash}, {6 * i}) & 63))"
        for i in range(_BLOOM_BITS)
    )
    mask = F.expr(" | ".join(bits))
    word_index = F.expr(f"pmod(shiftright({key_hash}, 32), {_BLOOM_WORDS}) AS _word")
    bloom_filter = materialize(
        lookup.groupBy(word_index).agg(F.bit_or(mask).alias("_bits")), "bloom-filter"
    )

    probed = rows.select("*", word_index).join(
        F.broadcast(bloom_filter), "_word", "left"
    )
    may_match = F.col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    candidates, unmatched = (
        probed.where(cond).drop("_word", "_bits") for cond in (may_match, ~may_match)
    )
    joined = _join_with_hot_keys(materialize(candidates, "screened"), lookup, keys)
    return joined.unionByName(unmatched, allowMissingColumns=True)


def _with_constants(rows: DataFrame, single_row: DataFrame) -> DataFrame:
    values = single_row.first()

    def to_literal(name: str, dtype: str) -> Column:
        return F.lit(None if values is None else values[name]).cast(dtype)

    return rows.withColumns(
        {name: to_literal(name, dtype) for name, dtype in single_row.dtypes}
    )
