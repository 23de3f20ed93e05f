"""Language identification with a byte-level convolutional network trained on the corpus itself.

The network is trained on a bounded sample of labelled documents, then applied to every window of
every text. A text's probabilities are the mean over its windows, weighted by letter count.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoutline.functions.sampling import seeded_uniform
from scoutline.llm.batches import (
    parent_indices,
    concat_ranges,
    raw_bytes,
    is_run_start,
    to_struct_array,
    make_text_udf,
)
from scoutline.llm.byte_network import (
    PADDING,
    STRIDE,
    WINDOW,
    ByteNetwork,
    train_network,
)

UNDETERMINED = "und"
LETTER = r"\p{L}"
MAX_LANGUAGES = 256

# Byte lookup table. ASCII digits and punctuation carry no language signal, so they map to spaces.
_SPACE = ord(" ")
_BYTE_NORMALIZATION_TABLE = np.uint8(
    [byte if byte > 127 or chr(byte).isalpha() else _SPACE for byte in range(256)]
)


@dataclass(frozen=True)
class TrainingSettings:
    """Training limits: one excerpt each from up to ``max_documents``, balanced by language."""

    max_documents: int = 12_000
    excerpt_chars: int = 512
    steps_per_language: int = 150
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    network: ByteNetwork | None

    def identify(self, text: Column) -> Column:
        """Return a struct of the full text's most likely ``lang`` and its ``score``, from 0 to 1.

        Null texts and texts without letters get ``und`` with score 0, as does every text if the
        model had no training data. Ties are broken alphabetically by language.
        """
        return make_text_udf(self.identify_batch, "lang string, score double")(text)

    def identify_batch(self, texts: pa.Array) -> pa.StructArray:
        """Return ``lang`` and ``score`` for each text in an Arrow array. See ``identify``."""
        scores = np.zeros((len(texts), len(self.languages) + 1))
        if self.network is not None:
            windows, text_indices, letter_counts = text_windows(texts)
            np.add.at(
                scores[:, 1:],
                text_indices,
                self.network.chances(windows) * letter_counts[:, None],
            )
            scores /= scores.sum(axis=1, keepdims=True).clip(min=0.5)
            scores[~np.asarray(pc.match_substring_regex(texts, LETTER))] = 0
        labels = pa.array([UNDETERMINED, *self.languages])
        return to_struct_array(
            lang=labels.take(scores.argmax(axis=1)), score=scores.max(axis=1).round(5)
        )


def text_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return padded windows of the lowercased texts, their text indices and letter byte counts."""
    padded_texts = pc.binary_join_element_wise(
        " ", pc.utf8_lower(texts.cast(pa.string())), " ", ""
    )
    data, offsets = raw_bytes(padded_texts)
    window_counts = -(-np.diff(offsets) // STRIDE)
    text_indices = parent_indices(window_counts)
    starts = offsets[text_indices] + STRIDE * concat_ranges(
        np.zeros_like(window_counts), window_counts
    )
    remaining = offsets[text_indices + 1] - starts
    windows = sliding_window_view(
        np.pad(_BYTE_NORMALIZATION_TABLE.take(data), (0, WINDOW)), WINDOW
    )[starts]
    partial = np.flatnonzero(remaining < WINDOW)
    windows[partial] = np.where(
        np.arange(WINDOW) < remaining[partial, None], windows[partial], PADDING
    )
    return windows, text_indices, np.count_nonzero(windows[:, :STRIDE] > _SPACE, axis=1)


def fit_language_model(
    labelled_docs: DataFrame, settings: TrainingSettings = TrainingSettings()
) -> LanguageModel:
    """Train a model on rows with a non-null ``lang`` and at least one letter in ``text``.

    Sampling is based on a hash of the text, so it does not depend on the partitioning. Duplicate
    texts appear in the sample only once.
    """
    docs = labelled_docs.select(
        *(F.col(name).cast("string").alias(name) for name in ("lang", "text"))
    )
    docs = docs.where(F.col("lang").isNotNull())
    lang_counts = docs.groupBy("lang").agg(F.approx_count_distinct("text").alias("n"))
    lang_counts = lang_counts.limit(MAX_LANGUAGES + 1).collect()
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"There are more than {MAX_LANGUAGES} languages to learn")
    if not lang_counts:
        return LanguageModel((), None)

    # Scale the hash to an approximate rank within each language: about one text per unit interval.
    count_by_lang = F.create_map(
        *(F.lit(value) for row in lang_counts for value in row)
    )
    approx_rank = seeded_uniform(settings.seed, "text") * count_by_lang[F.col("lang")]
    max_offset = F.greatest(F.length("text") - settings.excerpt_chars, F.lit(0))
    start = (seeded_uniform(settings.seed + 1, "text") * max_offset).cast("int") + 1
    excerpt = F.substring("text", start, F.lit(settings.excerpt_chars))
    sample = (
        docs.where(approx_rank < settings.max_documents / len(lang_counts))
        .select(approx_rank.alias("place"), "lang", excerpt.alias("text"))
        .where(F.col("text").rlike(LETTER))
        .distinct()
        .orderBy("place", "lang")
        .limit(settings.max_documents)
        .toArrow()
    )
    if not sample.num_rows:
        return LanguageModel((), None)
    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    windows, text_indices, letter_counts = text_windows(sample["text"].combine_chunks())
    # Drop windows with few letters, such as an excerpt's tail, unless the excerpt has none better.
    max_letters = np.maximum.reduceat(
        letter_counts, np.flatnonzero(is_run_start(text_indices))
    )
    is_usable = letter_counts >= np.minimum(max_letters[text_indices], STRIDE // 4)
    steps = settings.steps_per_language * len(languages)
    network = train_network(
        windows[is_usable], labels[text_indices[is_usable]], steps, settings.seed
    )
    return LanguageModel(tuple(languages), network)


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep rows whose predicted language scores at least ``min_score``, preserving all columns.

    A null ``lang`` is filled with the prediction. Duplicate rows get the same result, and empty
    input gives empty output. An untrained model drops only texts without letters.
    """
    if not model.languages:
        return docs.where(F.col("text").rlike(LETTER))
    scored_docs = docs.select(
        F.struct("*").alias("row"), model.identify(F.col("text")).alias("found")
    )
    filtered_docs = scored_docs.where(
        (F.col("found.lang") != UNDETERMINED) & (F.col("found.score") >= min_score)
    )
    filled_row = F.col("row").withField("lang", F.coalesce("row.lang", "found.lang"))
    return filtered_docs.select(filled_row.alias("row")).select("row.*")
