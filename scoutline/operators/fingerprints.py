"""Content fingerprints that jobs use to detect changes in their input tables."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoutline.sources.schemas import quoted

# Hashes are summed in three chunks so each sum fits in a long, avoiding a per-row decimal cast.
_HASH_CHUNK_BITS = 22


def compute_fingerprint(df: DataFrame) -> str:
    """Return a content fingerprint that is independent of row order and file layout."""
    return _format_digest(*_aggregate_hashes(df).first())


def compute_fingerprints_by_key(df: DataFrame, key: str) -> dict[Any, str]:
    """Return a fingerprint for each value of a low-cardinality key, such as the season."""
    return {
        value: _format_digest(*totals)
        for value, *totals in _aggregate_hashes(df, key).collect()
    }


def _aggregate_hashes(df: DataFrame, *keys: str) -> DataFrame:
    # xxhash64 skips nulls, so include a null indicator for each column.
    hash_args = ", ".join(f"{name}, {name} IS NULL" for name in map(quoted, df.columns))
    low, middle, high = (F.shiftright("_hash", i * _HASH_CHUNK_BITS) for i in range(3))
    chunks = (
        *(chunk.bitwiseAND(2**_HASH_CHUNK_BITS - 1) for chunk in (low, middle)),
        high,
    )
    hashed = df.select(*keys, F.expr(f"xxhash64({hash_args}) AS _hash"))
    return hashed.groupBy(*keys).agg(F.count("*"), *map(F.sum, chunks))


def _format_digest(n_rows: int, *chunk_sums: int | None) -> str:
    if not n_rows:
        return "0"
    return f"{n_rows}:{sum(chunk_sum << i * _HASH_CHUNK_BITS for i, chunk_sum in enumerate(chunk_sums))}"
