"""A SentencePiece vocabulary stored as flat lookup tables for batched segmentation."""

from __future__ import annotations

import os
from collections.abc import Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import sentencepiece

from scoutline.llm.batches import find_sorted, lengths_to_offsets

MODEL_FILE = "piece_bpe_32k.model"
SPACE_MARK = "▁"
NO_PIECE = -1
IMPOSSIBLE_SCORE = np.float32("-inf")

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def code_points(text: str) -> np.ndarray:
    """Convert a string to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def extend_hashes(hashes: np.ndarray, characters: np.ndarray) -> np.ndarray:
    """Extend each rolling hash by one character. The empty string hashes to 0."""
    return (hashes + characters + np.uint64(1)) * _HASH_MULTIPLIER


class PieceVocabulary:
    """The vocabulary of a model with byte fallback and no input normalisation.

    ``pieces`` maps the regular pieces, written with plain spaces, to their ids. ``scores`` are
    log probabilities for a unigram model, or merge priorities for a BPE model (``is_bpe``).
    Each table indexed by piece id ends with a sentinel row, which ``NO_PIECE`` selects.
    """

    def __init__(
        self,
        pieces: Mapping[str, int],
        scores: Sequence[float],
        byte_ids: Sequence[int],
        is_bpe: bool,
    ):
        if any(" " in piece.lstrip(" ") for piece in pieces):
            raise ValueError(
                "Pieces that reach from one word into the next are not supported"
            )
        self.by_merges = is_bpe
        self.longest = max(map(len, pieces))
        self.byte_ids = np.array(byte_ids, np.int32)
        self.scores = np.array([*scores, IMPOSSIBLE_SCORE], np.float32)
        self.unknown_score = min(scores) - 10

        piece_bytes = [b""] * len(self.scores)
        for piece, piece_id in pieces.items():
            piece_bytes[piece_id] = piece.encode()
        for byte, piece_id in enumerate(byte_ids):
            piece_bytes[piece_id] = bytes([byte])
        self.spellings = pa.array(piece_bytes, pa.large_binary())

        bigrams = {
            ord(a) << 32 | ord(b) for piece in pieces for a, b in pairwise(piece)
        }
        self._neighbours = np.array(sorted(bigrams), np.int64)
        self._index_prefixes(pieces)
        if is_bpe:
            self._record_merges(pieces, scores)

    @classmethod
    def load(cls, path: str | None = None) -> PieceVocabulary:
        """Load a model file, defaulting to ``MODEL_FILE`` in ``$TOKENIZER_DIR``."""
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        byte_ids = [i for i in ids if model.is_byte(i)]
        if len(byte_ids) != 256 or model.normalize("ﬁ  A") != "▁ﬁ▁▁A":
            raise ValueError(f"{path} has no byte fallback, or normalises its input")
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        regular_ids = (
            i for i in ids if not any(is_special(i) for is_special in special_checks)
        )
        pieces = {model.id_to_piece(i).replace(SPACE_MARK, " "): i for i in regular_ids}
        scores = [model.get_score(i) for i in ids]
        # Infer the model type: BPE scores are integer ranks, unlike unigram log probabilities.
        return cls(
            pieces, scores, byte_ids, all(score.is_integer() for score in scores)
        )

    def seams(self, characters: np.ndarray) -> np.ndarray:
        """Return a mask of the characters that start a piece in every possible segmentation.

        A boundary is guaranteed if no piece contains the bigram ending at that character.
        """
        bigrams = characters[:-1].astype(np.int64) << 32 | characters[1:]
        is_boundary = np.ones(len(characters), bool)
        is_boundary[find_sorted(self._neighbours, bigrams)[0] + 1] = False
        return is_boundary

    def _index_prefixes(self, pieces: Mapping[str, int]) -> None:
        """Build the sorted prefix hashes (``keys``) and their piece ids (``key_pieces``)."""
        prefixes = sorted(
            {piece[: end + 1] for piece in pieces for end in range(len(piece))}
        )
        lengths = np.array([len(prefix) for prefix in prefixes])
        characters = code_points("".join(prefixes))
        starts = lengths_to_offsets(lengths)[:-1]
        hashes = np.zeros(len(prefixes), np.uint64)
        for position in range(self.longest):
            active = lengths > position
            hashes[active] = extend_hashes(
                hashes[active], characters[starts[active] + position]
            )
        order = np.argsort(hashes)
        self.keys = hashes[order]
        self.key_pieces = np.array(
            [pieces.get(prefix, NO_PIECE) for prefix in prefixes], np.int32
        )[order]

    def _record_merges(
        self, pieces: Mapping[str, int], scores: Sequence[float]
    ) -> None:
        """Record each piece's BPE merge sequence and whether it is reachable from its characters.

        For each number of merges applied so far, the tables hold the score of the next merge and
        the lengths of the first and last parts.
        """
        shape = (len(self.scores), self.longest)
        self.next_merge = np.full(shape, IMPOSSIBLE_SCORE)
        self.first_part, self.last_part = np.ones(shape, np.int16), np.ones(
            shape, np.int16
        )
        self.is_reachable = np.ones(len(self.scores), bool)
        for piece, piece_id in pieces.items():
            parts = list(piece)
            for step in range(len(piece) - 1):
                pairs = (left + right for left, right in pairwise(parts))
                merges = [
                    (-scores[pieces[pair]], i)
                    for i, pair in enumerate(pairs)
                    if pair in pieces
                ]
                if not merges:
                    self.is_reachable[piece_id] = False
                    break
                cost, position = min(merges)
                parts[position : position + 2] = [parts[position] + parts[position + 1]]
                self.next_merge[piece_id, step] = -cost
                self.first_part[piece_id, step + 1] = len(parts[0])
                self.last_part[piece_id, step + 1] = len(parts[-1])
