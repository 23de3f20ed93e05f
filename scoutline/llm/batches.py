"""Vectorized text batches as flat NumPy arrays, avoiding Python loops over bytes or words."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

MEGABYTE = 1 << 20
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

# Lookup table indexed by byte value: True for everything except ASCII whitespace.
NOT_SPACE = ~np.isin(np.arange(256), list(b" \t\n\v\f\r"))


def limit_batch_bytes(spark: SparkSession, max_bytes: int = 4 * MEGABYTE) -> None:
    """Cap the size of Arrow batches sent to Python, unless the session already sets a limit.

    By default a text batch can reach 64 MB, and both the JVM and Python buffer several batches.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, str(max_bytes))


def make_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, chunk_bytes: int = MEGABYTE
) -> Callable[[Column], Column]:
    """Build an Arrow UDF from ``func``, which maps an array of texts to one value per text.

    ``func`` receives about ``chunk_bytes`` of whole texts per call, with nulls as empty strings.
    """

    def apply_in_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in text_chunks(texts, chunk_bytes):
                yield func(texts[chunk])

    # Marked nondeterministic only so the optimizer won't inline it into filters and run it twice.
    udf = F.arrow_udf(apply_in_chunks, return_type).asNondeterministic()
    return lambda text: udf(text_or_empty(text))


def text_or_empty(text: Column) -> Column:
    """Cast a column to string, replacing nulls with empty strings."""
    return F.coalesce(text.cast("string"), F.lit(""))


def chunks(sizes: np.ndarray, target_size: int) -> list[slice]:
    """Split items into consecutive slices, each exceeding ``target_size`` by at most one item."""
    starts = np.flatnonzero(is_run_start(lengths_to_offsets(sizes)[:-1] // target_size))
    return [
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(sizes)])
    ]


def text_chunks(texts: pa.Array, chunk_bytes: int) -> list[slice]:
    """Split an array of non-null texts into slices of about ``chunk_bytes`` bytes."""
    return chunks(pc.binary_length(texts).to_numpy(), chunk_bytes)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to cumulative offsets, starting at 0."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the parent list index of each element in a flattened list array."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    values = np.repeat(starts - offsets[:-1], lengths)
    values += np.arange(offsets[-1])
    return values


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def find_sorted(keys: np.ndarray, probes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Look up probes in sorted keys and return the probe and key indices of the matches."""
    if not len(keys):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    positions = np.searchsorted(keys, probes)
    matches = np.flatnonzero(keys.take(positions, mode="clip") == probes)
    return matches, positions[matches]


def raw_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a string or binary array's bytes, and the value offsets."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split ``values`` at ``offsets`` into an Arrow binary array without copying the data."""
    offsets_buffer = pa.py_buffer(offsets.astype(np.int64) * values.itemsize)
    buffers = [None, offsets_buffer, pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values of an Arrow list array and the length of each list."""
    lengths = pc.list_value_length(lists).fill_null(0)
    return np.asarray(pc.list_flatten(lists)), np.asarray(lengths, np.int64)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine equal-length arrays into a struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


@dataclass(frozen=True)
class Words:
    """Flattened words of a text batch. Text ``i`` spans ``values[borders[i] : borders[i + 1]]``."""

    values: pa.Array
    first_bytes: np.ndarray
    borders: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.borders)


def split_words(texts: pa.Array, is_word_byte: np.ndarray = NOT_SPACE) -> Words:
    """Split each text into words, defined as maximal runs of word bytes."""
    data, text_offsets = raw_bytes(texts)
    in_word = is_word_byte.take(data)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-1] = is_run_start(in_word)
    is_boundary[text_offsets] = True
    run_offsets = np.flatnonzero(is_boundary)
    word_runs = np.flatnonzero(in_word[run_offsets[:-1]])
    starts = run_offsets[word_runs]
    return Words(
        to_binary_array(data, run_offsets).take(word_runs),
        starts,
        np.searchsorted(starts, text_offsets),
    )
