"""Batch SentencePiece encoding and decoding, without a shuffle.

Pieces never cross word boundaries, so each task segments every distinct word in a chunk once and
reuses the result for all of its occurrences.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoutline.llm.batches import (
    MEGABYTE,
    to_binary_array,
    chunks,
    flatten_lists,
    lengths_to_offsets,
    concat_ranges,
    raw_bytes,
    is_run_start,
    to_struct_array,
    make_text_udf,
)
from scoutline.llm.piece_vocabulary import (
    NO_PIECE,
    SPACE_MARK,
    PieceVocabulary,
    code_points,
)
from scoutline.llm.viterbi import segment, segment_singly

CHUNK_BYTES = 6 * MEGABYTE
CHARACTER_BATCH_SIZE = 1 << 17

# Longer runs that cannot be split are segmented individually instead of in a vectorised batch.
MAX_WORD_BYTES = 4096

# Segmentation takes one step per character, so longer words are split at points no piece can span.
SHORT_WORD_BYTES = 128


def encode_documents(
    docs: DataFrame, vocabulary: PieceVocabulary, max_word_bytes: int = MAX_WORD_BYTES
) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and ``round_trip`` (whether the ids decode to the text).

    The ids match the SentencePiece library's, without BOS and EOS tokens, even for scripts and
    encodings that have no spaces. A run longer than ``max_word_bytes`` with no safe split point,
    such as "aaaa...", is segmented whole and individually, so that setting never affects the ids.
    As in the library, a literal U+2581 decodes to a space, which is the only way the round trip
    can fail. Null and empty texts have no tokens. Each row is encoded independently, including
    duplicates. Other columns are preserved unless they share a name with an output column. Empty
    input returns an empty result.
    """

    def encode_and_check(texts: pa.Array) -> pa.StructArray:
        ids = encode(vocabulary, texts, max_word_bytes)
        return to_struct_array(
            ids=ids, round_trip=pc.equal(decode(vocabulary, ids), texts)
        )

    encode_udf = make_text_udf(
        encode_and_check, "ids array<int>, round_trip boolean", CHUNK_BYTES
    )
    return docs.withColumn("token_ids", encode_udf(F.col("text"))).withColumns(
        {
            "token_ids": F.col("token_ids.ids"),
            "n_tokens": F.size("token_ids.ids").cast("long"),
            "round_trip": F.col("token_ids.round_trip"),
        }
    )


def decode_documents(df: DataFrame, vocabulary: PieceVocabulary) -> DataFrame:
    """Decode each row's ``token_ids`` into ``text``.

    Null lists and null, special or out-of-vocabulary ids decode to an empty string. Byte pieces
    that are not valid UTF-8 become U+FFFD.
    """

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in batches:
            yield decode(vocabulary, ids)

    return df.withColumn(
        "text", F.arrow_udf(decode_batches, "string")(F.array_compact("token_ids"))
    )


def encode(
    vocabulary: PieceVocabulary, texts: pa.Array, max_word_bytes: int = MAX_WORD_BYTES
) -> pa.ListArray:
    """Encode each text as a list of token ids."""
    prefix = pc.if_else(pc.equal(texts, ""), "", " ")
    normalized = pc.replace_substring(texts.cast(pa.string()), SPACE_MARK, " ")
    data, text_offsets = raw_bytes(pc.binary_join_element_wise(prefix, normalized, ""))
    word_offsets = _find_word_boundaries(vocabulary, data, text_offsets)
    words = to_binary_array(data, word_offsets).dictionary_encode()
    distinct_words = words.dictionary.cast(pa.string())
    ids_by_word = _encode_words(vocabulary, distinct_words, max_word_bytes).take(
        words.indices
    )
    offsets = ids_by_word.offsets.take(np.searchsorted(word_offsets, text_offsets))
    return pa.ListArray.from_arrays(offsets, ids_by_word.values)


def decode(vocabulary: PieceVocabulary, id_lists: pa.Array) -> pa.Array:
    """Decode each list of token ids to text."""
    texts = []
    for chunk in chunks(flatten_lists(id_lists)[1], CHARACTER_BATCH_SIZE):
        ids, counts = flatten_lists(id_lists[chunk])
        blank_id = len(vocabulary.spellings) - 1
        pieces = vocabulary.spellings.take(
            np.where((ids < 0) | (ids > blank_id), blank_id, ids)
        )
        data, piece_offsets = raw_bytes(pieces)
        joined = to_binary_array(
            data, piece_offsets[lengths_to_offsets(counts)]
        ).to_pylist()
        texts += [text.removeprefix(b" ").decode(errors="replace") for text in joined]
    return pa.array(texts, pa.string())


def _find_word_boundaries(
    vocabulary: PieceVocabulary, data: np.ndarray, text_offsets: np.ndarray
) -> np.ndarray:
    """Return word offsets: starts of texts and of space runs, plus split points in long words."""
    is_space = data == ord(" ")
    is_boundary = np.append(is_space & is_run_start(is_space), True)
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    long_idx = np.flatnonzero(np.diff(boundaries) > SHORT_WORD_BYTES)
    if not len(long_idx):
        return boundaries

    starts = boundaries[long_idx]
    lengths = boundaries[long_idx + 1] - boundaries[long_idx]
    for chunk in chunks(lengths, CHARACTER_BATCH_SIZE):
        positions = concat_ranges(starts[chunk], lengths[chunk])
        is_split_point = vocabulary.seams(
            code_points(data[positions].tobytes().decode())
        )
        is_boundary[positions[data[positions] >> 6 != 0b10][is_split_point]] = True
    return np.flatnonzero(is_boundary)


def _encode_words(
    vocabulary: PieceVocabulary, words: pa.Array, max_word_bytes: int
) -> pa.ListArray:
    lengths = pc.utf8_length(words).to_numpy().astype(np.int64)
    is_long = pc.binary_length(words).to_numpy() > max_word_bytes
    order = np.lexsort((-lengths, is_long))
    short_idx, long_idx = np.split(order, [np.count_nonzero(~is_long)])
    parts = [
        _encode_by_length(
            vocabulary, words.take(group[chunk]), lengths[group[chunk]], segmenter
        )
        for group, segmenter in ((short_idx, segment), (long_idx, segment_singly))
        for chunk in chunks(lengths[group], CHARACTER_BATCH_SIZE)
    ]
    return pa.concat_arrays([pa.array([], pa.list_(pa.int32())), *parts]).take(
        np.argsort(order)
    )


def _encode_by_length(
    vocabulary: PieceVocabulary,
    words: pa.Array,
    lengths: np.ndarray,
    segmenter: Callable,
) -> pa.ListArray:
    """Segment words sorted by descending length, using byte fallback for unknown characters."""
    data, _ = raw_bytes(words)
    ends, pieces = segmenter(vocabulary, code_points(data.tobytes().decode()), lengths)

    is_unknown = pieces == NO_PIECE
    char_offsets = np.append(np.flatnonzero(data >> 6 != 0b10), len(data))
    token_counts = np.where(is_unknown, np.diff(char_offsets)[ends], 1)
    ids = np.repeat(pieces, token_counts)
    unknown_bytes = data[
        concat_ranges(char_offsets[ends[is_unknown]], token_counts[is_unknown])
    ]
    ids[ids == NO_PIECE] = vocabulary.byte_ids[unknown_bytes]
    offsets = lengths_to_offsets(token_counts)[
        np.searchsorted(ends, lengths_to_offsets(lengths))
    ]
    return pa.ListArray.from_arrays(offsets.astype(np.int32), ids)
