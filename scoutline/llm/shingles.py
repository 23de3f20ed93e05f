"""Build each document's set of word n-grams (shingles), ordered by ascending document frequency.

A shingle is a 56-bit hash. Its *token* stores the log of its document frequency in the high bits,
so sorting tokens puts rare shingles first. A shingle unique to one document cannot match anything,
so it only counts towards the set size.

There is one posting per word in the corpus, so postings are packed into one row per text chunk and
bucket. They are shuffled by shingle for counting, then the shared ones are shuffled by document.

Most documents have no near-duplicate, and a subset of their shingles is enough to prove it. A
prefilter therefore counts a slice of the hash range first, and only the remaining candidate
documents emit all their postings.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from scoutline.llm.batches import (
    MEGABYTE,
    to_binary_array,
    find_sorted,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    raw_bytes,
    split_words,
    is_run_start,
    text_chunks,
    make_text_udf,
    text_or_empty,
)
from scoutline.operators.lookup import join_lookup
from scoutline.session import get_shuffle_partitions
from scoutline.sources.scratch import materialize

HASH_BITS = 56
CHUNK_BYTES = 4 * MEGABYTE
POSTINGS_PER_BUCKET = 1_250_000
MAX_TASKS = 200_000

# To limit skew, hot shingles are counted up front, from the chunks where they are frequent, and
# broadcast. No other shingle can then account for more than about 1/40,000 of the postings.
HOT_SHINGLES = 65_536
HOT_CHUNK_THRESHOLD = 6

# Ratio of the slice width to the fraction of a set that may be unmatched. This margin and the
# estimated word length only affect how the work is divided, never the result.
SLICE_MARGIN = 1.5
WORD_BYTES = 6

_COUNT_BITS = 31

PACKED_SCHEMA = "bucket int, doc_ids binary, tokens binary"
SETS_SCHEMA = "doc_id long, n_rows long, n_shingles long, digest binary, n_prefix long, shared array<long>"


def shingle_hashes(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes as one flat array, and the count per text.

    Words are split on ASCII whitespace and ASCII-lowercased. A text with fewer than ``width``
    words yields one shingle, and a text with no words yields none.
    """
    words = split_words(pc.ascii_lower(texts))
    encoded = words.values.dictionary_encode()
    vocab = encoded.dictionary.to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocab), np.uint64, len(vocab)
    )

    # Zero padding after each text keeps shingles from crossing into the next, and pads short texts.
    offsets = lengths_to_offsets(words.counts + width)
    padded = np.zeros(offsets[-1] + width, np.uint64)
    padded[concat_ranges(offsets[:-1], words.counts)] = word_hashes[
        encoded.indices.to_numpy()
    ]
    windows = np.zeros(offsets[-1], np.uint64)
    for position in range(width):
        multiplier = np.uint64(xxhash.xxh3_64_intdigest(b"place", position) | 1)
        windows += padded[position : position + len(windows)] * multiplier

    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    hashes = (
        windows[concat_ranges(offsets[:-1], counts)] >> np.uint64(64 - HASH_BITS)
    ).view(np.int64)
    for doc_hashes in np.split(hashes, np.cumsum(counts)):
        doc_hashes.sort()
    doc_idx = parent_indices(counts)
    is_distinct = is_run_start(hashes) | is_run_start(doc_idx)
    return hashes[is_distinct], np.bincount(doc_idx[is_distinct], minlength=len(texts))


def shingle_count(text: Column, width: int) -> Column:
    """Return the number of distinct shingles in a text."""
    return make_text_udf(
        lambda texts: pa.array(shingle_hashes(texts, width)[1]), "long"
    )(text)


def build_ordered_sets(docs: DataFrame, width: int, threshold: Fraction) -> DataFrame:
    """Return one ``SETS_SCHEMA`` row per non-null ``doc_id``.

    ``shared`` holds the sorted tokens that also occur in another candidate document; the first
    ``n_prefix`` fall in the prefix for the threshold. It is empty if the prefix has no shared
    token, since the document then cannot match any other. Equal non-empty sets have the same
    ``digest``.
    """
    texts = docs.where(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long").alias("doc_id"),
        text_or_empty(F.col("text")).alias("text"),
    )
    flagged = materialize(flag_isolated_docs(texts, width, threshold), "screened")
    isolated = flagged.where("is_loner").selectExpr(
        *("doc_id", "1L AS n_rows", "n_shingles", "binary(NULL) AS digest"),
        *("0L AS n_prefix", "CAST(array() AS array<long>) AS shared"),
    )
    candidates = flagged.where("NOT is_loner").select("doc_id", "is_loner")
    texts = (
        join_lookup(texts, candidates, ["doc_id"])
        .where("NOT is_loner")
        .drop("is_loner")
    )

    stats = _collect_shingle_stats(texts, width)
    buckets = _bucket_count(texts, stats.postings)
    postings = texts.mapInArrow(
        lambda batches: _emit_postings(batches, width, stats, buckets), PACKED_SCHEMA
    )
    by_shingle = _group_by_bucket(postings, buckets)
    shared = by_shingle.applyInArrow(
        lambda group: _emit_shared_shingles(group, buckets), PACKED_SCHEMA
    )
    sets = _group_by_bucket(shared, buckets).applyInArrow(
        lambda group: _assemble_sets(group, threshold), SETS_SCHEMA
    )
    return sets.unionByName(isolated)


def flag_isolated_docs(texts: DataFrame, width: int, threshold: Fraction) -> DataFrame:
    """Return each ``doc_id`` with an ``is_loner`` flag and, if isolated, its ``n_shingles``.

    A document is isolated if it has so many unique shingles in the hash slice that the rest of its
    set cannot reach the similarity threshold with any other. Unflagged documents may or may not
    have a match. The input must not contain nulls.
    """
    share = min(SLICE_MARGIN * float(1 - threshold) + 0.01, 1)
    (n_bytes,) = texts.agg(F.sum(F.octet_length("text"))).first()
    buckets = _bucket_count(texts, (n_bytes or 0) / WORD_BYTES * share)
    postings = texts.mapInArrow(
        lambda batches: _emit_slice_postings(batches, width, share, buckets),
        PACKED_SCHEMA,
    )
    matches = _group_by_bucket(postings, buckets).applyInArrow(
        lambda group: _emit_cross_chunk_matches(group, buckets), PACKED_SCHEMA
    )
    schema = "doc_id long, n_shingles long, is_loner boolean"
    return _group_by_bucket(matches, buckets).applyInArrow(
        lambda group: _flag_isolated_in_bucket(group, threshold), schema
    )


def _bucket_count(texts: DataFrame, n_postings: float) -> int:
    return max(
        math.ceil(n_postings / POSTINGS_PER_BUCKET),
        get_shuffle_partitions(texts.sparkSession),
    )


def _group_by_bucket(packed: DataFrame, buckets: int) -> GroupedData:
    # Hash partitioning on so few keys would give some tasks several buckets and others none.
    return packed.repartitionById(min(buckets, MAX_TASKS), "bucket").groupBy("bucket")


@dataclass(frozen=True)
class _ShingleStats:
    postings: int
    hot_hashes: np.ndarray
    hot_tokens: np.ndarray


def _encode_tokens(hashes: np.ndarray, frequencies: np.ndarray) -> np.ndarray:
    log_frequency = np.minimum(np.ceil(3 * np.log2(frequencies)), 127).astype(np.int64)
    return log_frequency << HASH_BITS | hashes


def _collect_shingle_stats(texts: DataFrame, width: int) -> _ShingleStats:
    """Count the postings and the hot shingles. The total is keyed by the sentinel hash -1."""

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_chunks(batch["text"], CHUNK_BYTES):
                hashes, _ = shingle_hashes(batch["text"][chunk], width)
                distinct, counts = np.unique(hashes, return_counts=True)
                is_hot = counts >= HOT_CHUNK_THRESHOLD
                columns = [
                    np.append(distinct[is_hot], -1),
                    np.append(counts[is_hot], len(hashes)),
                ]
                yield pa.record_batch(columns, ["hash", "n"])

    by_hash = texts.mapInArrow(count_shingles, "hash long, n long").groupBy("hash")
    top = (
        by_hash.agg(F.sum("n").alias("n"))
        .orderBy(F.desc("n"), "hash")
        .limit(HOT_SHINGLES + 1)
    )
    hashes, counts = (
        column.to_numpy() for column in top.toArrow().sort_by("hash").columns
    )
    return _ShingleStats(
        int(counts[:1].sum()), hashes[1:], _encode_tokens(hashes[1:], counts[1:])
    )


def _assign_buckets(keys: np.ndarray, buckets: int) -> np.ndarray:
    hashed = keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)
    return (hashed * np.uint64(buckets) >> np.uint64(32)).astype(
        np.min_scalar_type(buckets)
    )


def _pack_postings(
    bucket: np.ndarray, doc_ids: np.ndarray, tokens: np.ndarray
) -> pa.RecordBatch:
    order = np.argsort(bucket, kind="stable")
    offsets = np.append(np.flatnonzero(is_run_start(bucket[order])), len(order))
    return pa.record_batch(
        {
            "bucket": bucket[order[offsets[:-1]]].astype(np.int32),
            "doc_ids": to_binary_array(doc_ids[order], offsets),
            "tokens": to_binary_array(tokens[order], offsets),
        }
    )


def _unpack_column(column: pa.ChunkedArray) -> np.ndarray:
    return np.concatenate([raw_bytes(chunk)[0] for chunk in column.chunks]).view(
        np.int64
    )


def _is_uncounted(tokens: np.ndarray) -> np.ndarray:
    return tokens >> HASH_BITS == 0


def _emit_slice_postings(
    batches: Iterator[pa.RecordBatch], width: int, share: float, buckets: int
) -> Iterator[pa.RecordBatch]:
    """Emit each shingle in the hash slice once per chunk, setting the low bit if it repeats there.

    Each text's set size and its count of non-repeated shingles are packed into one negative token.
    """
    for batch in batches:
        for chunk in text_chunks(batch["text"], CHUNK_BYTES):
            ids = batch["doc_id"][chunk].to_numpy()
            hashes, sizes = shingle_hashes(batch["text"][chunk], width)
            slice_idx = np.flatnonzero(hashes < int(share * 2**HASH_BITS))
            slice_idx = slice_idx[np.argsort(hashes[slice_idx])]
            starts = np.flatnonzero(is_run_start(hashes[slice_idx]))
            is_repeated = np.diff(starts, append=len(slice_idx)) > 1
            hashes = hashes[slice_idx[starts]]
            doc_idx = parent_indices(sizes)[slice_idx[starts]]
            n_chunk_unique = np.bincount(doc_idx[~is_repeated], minlength=len(ids))
            tokens = np.append(
                hashes << 1 | is_repeated, ~(sizes << _COUNT_BITS | n_chunk_unique)
            )
            bucket = _assign_buckets(np.append(hashes, ids), buckets)
            yield _pack_postings(bucket, np.append(ids[doc_idx], ids), tokens)


def _emit_cross_chunk_matches(packed: pa.Table, buckets: int) -> pa.Table:
    """Forward count tokens, and emit a 0 per shingle unique in its chunk but found in another."""
    tokens = _unpack_column(packed["tokens"])
    hashes = np.sort(tokens[tokens >= 0] >> 1)
    is_match = pc.is_in(tokens, pa.array(hashes[~is_run_start(hashes)] << 1))
    keep = (tokens < 0) | np.asarray(is_match)
    doc_ids = _unpack_column(packed["doc_ids"])[keep]
    return pa.table(
        _pack_postings(
            _assign_buckets(doc_ids, buckets), doc_ids, np.minimum(tokens[keep], 0)
        )
    )


def _flag_isolated_in_bucket(packed: pa.Table, threshold: Fraction) -> pa.Table:
    """Flag the isolated documents in a bucket. A ``doc_id`` with multiple rows is never flagged."""
    ids, doc_idx = np.unique(_unpack_column(packed["doc_ids"]), return_inverse=True)
    tokens = _unpack_column(packed["tokens"])
    is_match = tokens == 0
    counts = np.zeros(len(ids), np.int64)
    counts[doc_idx[~is_match]] = ~tokens[~is_match]
    sizes, n_chunk_unique = np.divmod(counts, 1 << _COUNT_BITS)
    n_unshared = n_chunk_unique - np.bincount(doc_idx[is_match], minlength=len(ids))
    below_threshold = (
        sizes - n_unshared
    ) * threshold.denominator < sizes * threshold.numerator
    is_isolated = below_threshold & (
        np.bincount(doc_idx[~is_match], minlength=len(ids)) == 1
    )
    return pa.table({"doc_id": ids, "n_shingles": sizes, "is_loner": is_isolated})


def _emit_postings(
    batches: Iterator[pa.RecordBatch], width: int, stats: _ShingleStats, buckets: int
) -> Iterator[pa.RecordBatch]:
    """Emit postings for counting. Hot shingles and set sizes (``~size``) are keyed by document."""
    for batch in batches:
        for chunk in text_chunks(batch["text"], CHUNK_BYTES):
            ids = batch["doc_id"][chunk].to_numpy()
            hashes, sizes = shingle_hashes(batch["text"][chunk], width)
            hot, positions = find_sorted(stats.hot_hashes, hashes)
            hashes[hot] = stats.hot_tokens[positions]
            doc_ids = np.append(np.repeat(ids, sizes), ids)
            tokens = np.append(hashes, ~sizes)
            partition_keys = np.where(_is_uncounted(tokens), tokens, doc_ids)
            yield _pack_postings(
                _assign_buckets(partition_keys, buckets), doc_ids, tokens
            )


def _emit_shared_shingles(packed: pa.Table, buckets: int) -> pa.Table:
    """Count a bucket's shingles, drop the singletons and rebucket the rest by document."""
    tokens = _unpack_column(packed["tokens"])
    keep = ~_is_uncounted(tokens)
    distinct, counts = np.unique(tokens[~keep], return_counts=True)
    distinct = distinct[counts > 1]
    counts = counts[counts > 1]
    positions = pc.index_in(tokens, pa.array(distinct))
    is_shared = np.asarray(positions.is_valid())
    tokens[is_shared] = _encode_tokens(distinct, counts)[
        positions.drop_null().to_numpy()
    ]
    keep |= is_shared
    doc_ids = _unpack_column(packed["doc_ids"])[keep]
    return pa.table(
        _pack_postings(_assign_buckets(doc_ids, buckets), doc_ids, tokens[keep])
    )


def _assemble_sets(packed: pa.Table, threshold: Fraction) -> pa.Table:
    """Build the ordered shingle set of each document in a bucket."""
    ids, doc_idx = np.unique(_unpack_column(packed["doc_ids"]), return_inverse=True)
    tokens = _unpack_column(packed["tokens"])
    is_size = tokens < 0
    n_rows = np.bincount(doc_idx[is_size], minlength=len(ids))
    n_postings = np.bincount(doc_idx[is_size], ~tokens[is_size], len(ids)).astype(
        np.int64
    )
    doc_idx = doc_idx[~is_size]
    tokens = tokens[~is_size]
    n_shared = np.bincount(doc_idx, minlength=len(ids))
    n_unshared = n_postings - n_shared

    by_doc = np.split(
        tokens[np.argsort(doc_idx, kind="stable")], np.cumsum(n_shared)[:-1]
    )
    shared = [
        doc_tokens[is_run_start(doc_tokens)] for doc_tokens in map(np.sort, by_doc)
    ]
    sizes = n_unshared + [len(doc_tokens) for doc_tokens in shared]
    min_overlap = -(-sizes * threshold.numerator // threshold.denominator)
    n_prefix = np.clip(sizes - min_overlap + 1 - n_unshared, 0, sizes)
    may_have_duplicates = (n_unshared == 0) & (sizes > 0)
    digests = [
        xxhash.xxh3_128_digest(doc_tokens) if use_content_hash else doc_id.tobytes()
        for doc_id, doc_tokens, use_content_hash in zip(
            ids, shared, may_have_duplicates
        )
    ]
    pruned = [
        doc_tokens if length else doc_tokens[:0]
        for doc_tokens, length in zip(shared, n_prefix)
    ]
    return pa.table(
        {
            "doc_id": ids,
            "n_rows": n_rows,
            "n_shingles": sizes,
            "digest": pa.array(digests, pa.binary()),
            "n_prefix": n_prefix,
            "shared": pa.array(pruned, pa.list_(pa.int64())),
        }
    )
