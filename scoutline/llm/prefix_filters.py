"""Per-task candidate filtering and verification for two size-bounded blocks of sets.

Implements the PPJoin+ filters (Xiao, Wang, Lin and Yu, 2008), vectorised over arrays of pairs. Each
is an upper bound on the overlap, so there are no false negatives.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa

from scoutline.llm.batches import (
    flatten_lists,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)

SUFFIX_DEPTH = 2
PAIR_BATCH_SIZE = 1 << 16
TOKEN_BATCH_SIZE = 1 << 11
BITSET_WORD_BATCH_SIZE = 1 << 17


class Tile:
    """Token sets, rarest token first, from one block (self-join) or from a pair of blocks."""

    def __init__(self, rows: pa.Table):
        rows = rows.sort_by("node")
        self.nodes, self.copies, self.sizes, self.n_prefix, self.is_guest = (
            rows[name].to_numpy()
            for name in ("node", "copies", "n_shingles", "n_prefix", "guest")
        )
        tokens, lengths = flatten_lists(rows["shared"])
        _, self.ranks, self.frequencies = np.unique(
            tokens, return_inverse=True, return_counts=True
        )
        self.borders = lengths_to_offsets(lengths)
        self.owners = parent_indices(lengths)
        self.keys = self.owners * len(self.frequencies) + self.ranks

    def links(self, threshold: Fraction) -> np.ndarray:
        """Return pairs meeting the Jaccard threshold as a 3 x N array: set indices and overlap."""
        numerator = threshold.numerator
        denominator = threshold.denominator
        candidates = self.join_prefixes()
        bitsets = self._bitsets()
        matches = [np.empty((3, 0), np.int64)]
        for start in range(0, candidates.shape[1], PAIR_BATCH_SIZE):
            x, y, prefix_overlap = candidates[:, start : start + PAIR_BATCH_SIZE]
            min_overlap = -(
                -(self.sizes[x] + self.sizes[y])
                * numerator
                // (numerator + denominator)
            )
            for bound in (self.length_bound, self.positional_bound, self.suffix_bound):
                keep = bound(x, y, prefix_overlap) >= min_overlap
                x = x[keep]
                y = y[keep]
                prefix_overlap = prefix_overlap[keep]
                min_overlap = min_overlap[keep]
            overlap = _common_bits(bitsets, x, y)
            matches.append(np.stack((x, y, overlap))[:, overlap >= min_overlap])
        return np.concatenate(matches, axis=1)

    def join_prefixes(self) -> np.ndarray:
        """Return the distinct pairs whose prefixes share a token.

        The result is a 3 x N array of both set indices and the number of shared prefix tokens.
        """
        set_idx = parent_indices(self.n_prefix)
        ranks = self.ranks[concat_ranges(self.borders[:-1], self.n_prefix)]
        is_shared = np.bincount(ranks) > 1
        set_idx = set_idx[is_shared[ranks]]
        columns = (np.cumsum(is_shared) - 1)[ranks[is_shared[ranks]]]
        left = np.flatnonzero(~self.is_guest)
        other_block = np.flatnonzero(self.is_guest)
        right = other_block if len(other_block) else left

        prefix_overlap = np.zeros((len(left), len(right)), np.int32)
        n_columns = int(is_shared.sum())
        for start in range(0, n_columns, TOKEN_BATCH_SIZE):
            incidence = np.zeros(
                (len(self.nodes), min(TOKEN_BATCH_SIZE, n_columns - start)), np.float32
            )
            in_batch = (columns >= start) & (columns < start + TOKEN_BATCH_SIZE)
            incidence[set_idx[in_batch], columns[in_batch] - start] = 1
            prefix_overlap += (incidence[left] @ incidence[right].T).astype(np.int32)
        x, y = np.nonzero(
            prefix_overlap if len(other_block) else np.triu(prefix_overlap, 1)
        )
        return np.stack((left[x], right[y], prefix_overlap[x, y]))

    def length_bound(
        self, x: np.ndarray, y: np.ndarray, prefix_overlap: np.ndarray
    ) -> np.ndarray:
        """Bound the overlap by the size of the smaller set."""
        return np.minimum(self.sizes[x], self.sizes[y])

    def positional_bound(
        self, x: np.ndarray, y: np.ndarray, prefix_overlap: np.ndarray
    ) -> np.ndarray:
        """Bound the overlap by the prefix overlap plus the shorter remaining suffix's length."""
        return prefix_overlap + self._bound_of_rests(x, y, 0)

    def suffix_bound(
        self, x: np.ndarray, y: np.ndarray, prefix_overlap: np.ndarray
    ) -> np.ndarray:
        """Tighten the positional bound by partitioning both suffixes at the same pivot tokens."""
        return prefix_overlap + self._bound_of_rests(x, y, SUFFIX_DEPTH)

    def _bound_of_rests(self, x: np.ndarray, y: np.ndarray, depth: int) -> np.ndarray:
        last_prefix_rank = self.ranks[self.borders[:-1] + self.n_prefix - 1]
        first_suffix_rank = np.minimum(last_prefix_rank[x], last_prefix_rank[y]) + 1
        x_start = self._position(x, first_suffix_rank)
        x_stop = self.borders[x + 1]
        y_start = self._position(y, first_suffix_rank)
        y_stop = self.borders[y + 1]
        x_splits = x_start + (
            (x_stop - x_start) * np.arange(1, 2**depth)[:, None] >> depth
        )
        y_splits = np.clip(
            self._position(y, self.ranks.take(x_splits, mode="clip")), y_start, y_stop
        )
        x_lengths = np.diff(np.vstack((x_start, x_splits, x_stop)), axis=0)
        y_lengths = np.diff(np.vstack((y_start, y_splits, y_stop)), axis=0)
        return np.minimum(x_lengths, y_lengths).sum(axis=0)

    def _position(self, set_idx: np.ndarray, ranks: np.ndarray) -> np.ndarray:
        """Return the offset of each set's first token with at least the given rank."""
        return np.searchsorted(self.keys, set_idx * len(self.frequencies) + ranks)

    def _bitsets(self) -> np.ndarray:
        """Encode each set as a bitset over the tokens that occur more than once in the tile."""
        is_repeated = self.frequencies > 1
        keep = is_repeated[self.ranks]
        columns = (np.cumsum(is_repeated) - 1)[self.ranks[keep]]
        n_words = int(is_repeated.sum()) // 64 + 1
        bits = np.zeros(len(self.nodes) * n_words, np.int64)
        np.add.at(
            bits, self.owners[keep] * n_words + (columns >> 6), 1 << (columns & 63)
        )
        return bits.view(np.uint64).reshape(-1, n_words)


def _common_bits(bitsets: np.ndarray, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    overlap = np.empty(len(x), np.int64)
    batch_size = BITSET_WORD_BATCH_SIZE // bitsets.shape[1] + 1
    for start in range(0, len(x), batch_size):
        pairs = slice(start, start + batch_size)
        overlap[pairs] = np.bitwise_count(bitsets[x[pairs]] & bitsets[y[pairs]]).sum(
            axis=1
        )
    return overlap
