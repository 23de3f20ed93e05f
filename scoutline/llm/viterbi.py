"""Vectorised Viterbi segmentation of a batch of words.

Words are concatenated longest first, so words of equal length are adjacent and step ``j`` advances
every word that has a ``j``-th character in a few array operations.

For a unigram model, the best path maximises the sum of scores. For a merge-based (BPE) model, the
scores are ranks and their sum is meaningless. Instead, a transition between two pieces is allowed
only if merging their characters reproduces the same two pieces. Exactly one path satisfies this at
every transition, and it matches the result of merging the whole word.
"""

from __future__ import annotations

from array import array
from itertools import pairwise

import numpy as np
import pyarrow as pa

from scoutline.llm.batches import lengths_to_offsets
from scoutline.llm.piece_vocabulary import (
    IMPOSSIBLE_SCORE,
    NO_PIECE,
    PieceVocabulary,
    extend_hashes,
)

LATTICE_ROWS = 1 << 14


def segment(
    vocabulary: PieceVocabulary, characters: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Segment the words and return each piece's last character position and its ID, in order.

    Out-of-vocabulary characters map to ``NO_PIECE``. ``lengths`` must be non-increasing.
    """
    starts = lengths_to_offsets(lengths)[:-1]
    lattice = _build_lattice(
        vocabulary, characters, np.repeat(starts + lengths, lengths)
    )
    max_piece_len = np.flatnonzero(lattice.max(axis=0) != NO_PIECE).max(initial=0) + 1
    best_score = np.zeros(len(characters))
    last_piece = np.full(len(characters), NO_PIECE, np.int32)
    piece_len = np.zeros(len(characters), np.int64)

    for step, n_words in enumerate(np.searchsorted(-lengths, -np.arange(lengths[0]))):
        ends = starts[:n_words] + step
        candidates = lattice.take(ends, axis=0)[
            :, : min(step + 1, max_piece_len)
        ].copy()
        is_candidate = candidates != NO_PIECE
        is_candidate[:, 0] = True
        cells = np.flatnonzero(is_candidate)
        rows = cells // candidates.shape[1]
        columns = cells - rows * candidates.shape[1]
        pieces = candidates.take(cells)
        prev_ends = ends[rows] - columns - 1
        has_prev = columns < step

        if vocabulary.by_merges:
            allowed = vocabulary.is_reachable[pieces]
            boundaries = prev_ends[has_prev]
            right = pieces[has_prev].astype(np.int64)
            left = last_piece[boundaries].astype(np.int64)
            unique_idx, inverse = _unique_indices(left * len(vocabulary.scores) + right)
            compatible = _is_compatible_pair(
                vocabulary,
                lattice,
                boundaries[unique_idx],
                left[unique_idx],
                right[unique_idx],
            )
            allowed[has_prev] &= compatible[inverse]
            scores = np.where(allowed, 0.0, IMPOSSIBLE_SCORE)
        else:
            scores = np.maximum(vocabulary.scores[pieces], vocabulary.unknown_score)
        totals = np.full(candidates.shape, -np.inf)
        totals.ravel()[cells] = np.where(has_prev, best_score[prev_ends], 0.0) + scores
        best = np.arange(n_words), totals.argmax(axis=1)
        best_score[ends], last_piece[ends], piece_len[ends] = (
            totals[best],
            candidates[best],
            best[1] + 1,
        )

    on_path = np.zeros(len(characters), bool)
    ends = starts + lengths - 1
    while len(ends):
        on_path[ends] = True
        ends = ends - piece_len[ends]
        ends, starts = ends[ends >= starts], starts[ends >= starts]
    return np.flatnonzero(on_path), last_piece[on_path]


def segment_singly(
    vocabulary: PieceVocabulary, characters: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Like ``segment``, but one word at a time, for words too long to batch efficiently."""
    score_cache: dict[tuple, float] = {}
    ends, pieces = [], []
    for start, stop in pairwise(lengths_to_offsets(lengths).tolist()):
        last_piece, piece_len = _viterbi_forward(
            vocabulary, characters[start:stop], score_cache
        )
        on_path = np.zeros(stop - start, bool)
        end = stop - start - 1
        while end >= 0:
            on_path[end] = True
            end -= piece_len[end]
        ends.append(start + np.flatnonzero(on_path))
        pieces.append(np.asarray(last_piece)[on_path])
    return np.concatenate(ends), np.concatenate(pieces)


def _viterbi_forward(
    vocabulary: PieceVocabulary, word: np.ndarray, score_cache: dict[tuple, float]
) -> tuple[array, array]:
    """Return the last piece on the best path to each character of a word, and that piece's length.

    The lattice is built in chunks to limit memory use, and paths continue across chunk boundaries.
    ``score_cache`` caches the transition score of each pair of pieces.
    """
    best_score = array("d")
    last_piece = array("i")
    piece_len = array("H")
    for start in range(0, len(word), LATTICE_ROWS):
        # A transition looks back at most two pieces.
        offset = max(0, start - 2 * vocabulary.longest)
        chunk = word[offset : start + LATTICE_ROWS]
        lattice = _build_lattice(vocabulary, chunk, np.full(len(chunk), len(chunk)))
        for end, candidates in enumerate(lattice[start - offset :].tolist(), start):
            best_total, best_column = -np.inf, 0
            for column, piece in enumerate(candidates):
                if piece == NO_PIECE and column:
                    continue
                prev_end = end - column - 1
                left = last_piece[prev_end] if prev_end >= 0 else None
                if (score := score_cache.get((left, piece))) is None:
                    score = _transition_score(
                        vocabulary, lattice, prev_end - offset, left, piece
                    )
                    score_cache[left, piece] = score
                total = score if left is None else best_score[prev_end] + score
                if total > best_total:
                    best_total, best_column = total, column
            best_score.append(best_total)
            last_piece.append(candidates[best_column])
            piece_len.append(best_column + 1)
    return last_piece, piece_len


def _transition_score(
    vocabulary: PieceVocabulary,
    lattice: np.ndarray,
    boundary: int,
    left: int | None,
    piece: int,
) -> float:
    """Score appending ``piece`` to a path ending in ``left`` at ``boundary``, or an empty path."""
    if not vocabulary.by_merges:
        return float(np.maximum(vocabulary.scores[piece], vocabulary.unknown_score))
    allowed = vocabulary.is_reachable[piece] and (
        left is None
        or _is_compatible_pair(
            vocabulary, lattice, *np.array([[boundary], [left], [piece]])
        )[0]
    )
    return 0.0 if allowed else -np.inf


def _unique_indices(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return one representative index per distinct value, and the inverse mapping."""
    encoded = pa.array(values).dictionary_encode()
    unique_idx = np.empty(len(encoded.dictionary), np.int64)
    inverse = np.asarray(encoded.indices, np.int64)
    unique_idx[inverse] = np.arange(len(values))
    return unique_idx, inverse


def _build_lattice(
    vocabulary: PieceVocabulary, characters: np.ndarray, word_ends: np.ndarray
) -> np.ndarray:
    """Build the lattice: ``[i, k]`` is the within-word piece of length ``k + 1`` ending at ``i``."""
    lattice = np.full((len(characters), vocabulary.longest), NO_PIECE, np.int32)
    ends = np.arange(len(characters))
    hashes = np.zeros(len(characters), np.uint64)
    for column in range(vocabulary.longest):
        hashes = extend_hashes(hashes, characters[ends])
        unique_idx, inverse = _unique_indices(hashes)
        key_idx = np.searchsorted(vocabulary.keys[:-1], hashes[unique_idx])[inverse]
        matched = np.flatnonzero(vocabulary.keys[key_idx] == hashes)
        ends, hashes = ends[matched], hashes[matched]
        lattice[ends, column] = vocabulary.key_pieces[key_idx[matched]]
        has_next = ends + 1 < word_ends[ends]
        ends = ends[has_next] + 1
        hashes = hashes[has_next]
    return lattice


def _is_compatible_pair(
    vocabulary: PieceVocabulary,
    lattice: np.ndarray,
    boundaries: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
) -> np.ndarray:
    """Check whether two adjacent pieces both form before any merge crosses their boundary.

    ``boundaries`` holds the position of each left piece's last character. The merges of both pieces
    are replayed in score order, with ties broken left to right.
    """
    width = vocabulary.longest
    next_merge = vocabulary.next_merge
    compatible = np.ones(len(boundaries), bool)
    pairs, left, right = np.arange(len(boundaries)), left * width, right * width
    while len(pairs):
        right_len = vocabulary.first_part.take(right)
        column = vocabulary.last_part.take(left) + right_len - 1
        cross_piece = lattice.take(
            (boundaries + right_len) * width + column, mode="clip"
        )
        cross_score = vocabulary.scores.take(
            np.where(column < width, cross_piece, NO_PIECE)
        )
        left_score = next_merge.take(left)
        right_score = next_merge.take(right)
        crosses = (cross_score > left_score) & (cross_score >= right_score)
        compatible[pairs[crosses]] = False
        active = np.flatnonzero(
            ~crosses & (np.maximum(left_score, right_score) > IMPOSSIBLE_SCORE)
        )
        left, right = left + (left_score >= right_score), right + (
            left_score < right_score
        )
        pairs, boundaries, left, right = (
            arr.take(active) for arr in (pairs, boundaries, left, right)
        )
    return compatible
