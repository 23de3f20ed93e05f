"""Tests for batched Viterbi encoding using SentencePiece, brute-force and round-trip checks."""

import base64
import os
import random

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from scoutline.llm import pieces
from scoutline.llm.piece_vocabulary import MODEL_FILE, PieceVocabulary
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents,
    collect_sorted_by_id,
    read_sample_texts,
)
from tests.support import make_df


@pytest.fixture(scope="module")
def vocabulary():
    return PieceVocabulary.load()


@pytest.fixture(scope="module")
def library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
    return sentencepiece.SentencePieceProcessor(model_file=path)


def test_token_ids_match_sentencepiece_and_round_trip(spark, vocabulary, library):
    texts = [
        *EDGE_CASE_TEXTS,
        " " * 37 + "x",
        "a" * 999,
        "=" * 77,
        "<s><0x41>",
        "数据𒀱" * 90,
    ]
    texts += [*read_sample_texts(), "many words, " * 700_000]
    encoded_df = pieces.encode_documents(make_documents(spark, texts), vocabulary).drop(
        "text"
    )
    actual = (
        pieces.decode_documents(encoded_df, vocabulary)
        .toArrow()
        .sort_by("doc_id")
        .to_pydict()
    )
    texts = [text or "" for text in texts]
    assert actual["token_ids"] == library.encode(texts)
    assert actual["n_tokens"] == list(map(len, actual["token_ids"]))
    assert actual["text"] == texts and all(actual["round_trip"])


@settings(deadline=None, database=None)
@given(st.lists(st.text() | st.text(" ▁\n\rtheinga.-*=é", max_size=60), max_size=8))
def test_arbitrary_text_matches_sentencepiece(vocabulary, library, texts):
    token_ids = pieces.encode(vocabulary, pa.array(texts, pa.string()))
    assert token_ids.to_pylist() == [library.encode(text) for text in texts]
    assert pieces.decode(vocabulary, token_ids).to_pylist() == [
        text.replace("▁", " ") for text in texts
    ]


def test_very_long_words_round_trip(vocabulary):
    texts = pa.array(["aé😀" * 60_000, "a" * 50_000, "éta" * 5000])
    assert pieces.decode(vocabulary, pieces.encode(vocabulary, texts)).equals(texts)


def test_long_texts_without_spaces_match_sentencepiece(vocabulary, library):
    rng = random.Random(2)
    texts = [
        base64.b64encode(rng.randbytes(150_000)).decode(),
        rng.randbytes(50_000).hex(),
        "".join(rng.choices("数据处理引擎，很快。ですเมือง", k=40_000)),
        "".join("".join(text.split()) for text in read_sample_texts() if text)[
            :300_000
        ],
    ]
    assert pieces.encode(vocabulary, pa.array(texts)).to_pylist() == library.encode(
        texts
    )


def test_long_runs_without_split_points_match_sentencepiece(vocabulary, library):
    rng = random.Random(3)
    texts = [
        "a" * 4097,
        "a" * 140_001,
        "=" * 9001,
        " " * 9003 + "x",
        "the" * 3000,
        "éta" * 5000,
    ]
    texts += [
        "".join(rng.choices(alphabet, k=20_000)) for alphabet in ("acgt", "аенот")
    ]
    texts += [f"short words, {'ab' * 5000} and {'-' * 5000} more"]
    assert pieces.encode(vocabulary, pa.array(texts)).to_pylist() == library.encode(
        texts
    )


def test_unigram_model_segments_long_run_without_chunking():
    piece_to_id = {" ": 256, "a": 257, "aaa": 258}
    unigram = PieceVocabulary(piece_to_id, [0.0] * 256 + [-1.5] * 3, range(256), False)
    assert pieces.encode(unigram, pa.array(["a" * 9000])).to_pylist() == [
        [256] + [258] * 3000
    ]


def test_unigram_model_selects_highest_scoring_path():
    rng = random.Random(1)
    multi_char_pieces = ("".join(rng.choices("abc", k=n % 3 + 2)) for n in range(40))
    vocab_pieces = sorted({*" abc", *multi_char_pieces})
    scores = [0.0] * 256 + [-rng.uniform(1, 9) for _ in vocab_pieces]
    piece_to_id = {piece: 256 + i for i, piece in enumerate(vocab_pieces)}

    def get_best_score(word):
        prefixes = (piece for piece in vocab_pieces if word.startswith(piece))
        return max(
            (
                scores[piece_to_id[piece]] + get_best_score(word[len(piece) :])
                for piece in prefixes
            ),
            default=0,
        )

    words = ["".join(rng.choices("abc", k=rng.randint(1, 11))) for _ in range(200)]
    token_ids = pieces.encode(
        PieceVocabulary(piece_to_id, scores, range(256), False), pa.array(words)
    )
    path_scores = [
        sum(scores[token_id] for token_id in path) for path in token_ids.to_pylist()
    ]
    assert path_scores == pytest.approx([get_best_score(" " + word) for word in words])


def test_decode_skips_special_and_invalid_token_ids(spark, vocabulary, library):
    invalid_utf8_id = library.piece_to_id("<0xFF>")
    rows = [
        (0, None),
        (1, [1, None, -5, 10**6, *library.encode("hi"), invalid_utf8_id, 2]),
    ]
    encoded_df = make_df(spark, rows, "id int, token_ids array<int>")
    decoded_df = pieces.decode_documents(encoded_df, vocabulary)
    assert [row.text for row in collect_sorted_by_id(decoded_df)] == ["", "hi\ufffd"]
