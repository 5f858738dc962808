"""Helpers for processing full texts as bytes and words, in slices that bound per-task memory."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, col, lit

from kerbside.llm.arrays import (
    expand_ranges,
    lengths_to_offsets,
    lengths_to_segment_ids,
)

# Separator bytes for the two word tokenization schemes in use.
WHITESPACE = b" \t\n\v\f\r"
ASCII_NON_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())

# Spark regex that matches a whitespace-delimited word.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

SLICE_BYTES = 4 * 2**20

Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class Words:
    """A batch of texts tokenized into words.

    Attributes:
        data: Concatenated bytes of all texts.
        offsets: Start offset of each text in `data`, followed by the end offset of the last text.
        inside: Boolean mask of the bytes that belong to a word.
        starts: Start offset of each word in `data`.
        ends: Exclusive end offset of each word in `data`.
        bounds: Index of each text's first word, followed by the total word count.
    """

    data: np.ndarray
    offsets: np.ndarray
    inside: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return lengths_to_segment_ids(self.counts)

    def spelled(self) -> pa.LargeBinaryArray:
        """Return the words as an Arrow binary array."""
        return from_byte_buffer(
            self.data[self.inside], lengths_to_offsets(self.ends - self.starts)
        )

    def encode(self) -> tuple[np.ndarray, pa.LargeBinaryArray]:
        """Dictionary-encode the words and return the word ids and the vocabulary."""
        encoded = self.spelled().dictionary_encode()
        return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, first word index and length of each sliding window of `size` words.

        A shorter text produces a single window, or none if it has no words.
        """
        lengths = np.minimum(self.counts, size)
        window_counts = np.where(lengths > 0, self.counts - lengths + 1, 0)
        text_indices = lengths_to_segment_ids(window_counts)
        return (
            text_indices,
            expand_ranges(self.bounds[:-1], window_counts),
            lengths[text_indices],
        )


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of a string or binary array. Nulls are treated as empty."""
    values = values.cast(pa.large_binary())
    if values.null_count:
        values = values.fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = (
        np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
        if len(values)
        else lengths_to_offsets([])
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Build a binary array from bytes and offsets without copying. Inverse of `to_byte_buffer`."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def split_words(
    texts: pa.Array, separators: bytes = WHITESPACE, lower: bool = False
) -> Words:
    """Tokenize texts into words, optionally lowercasing ASCII letters first."""
    data, offsets = to_byte_buffer(texts)
    raw = data.tobytes().lower() if lower else data.tobytes()
    in_word = np.frombuffer(
        raw.translate(bytes(byte not in separators for byte in range(256))), bool
    )
    continues_word = np.zeros(len(raw) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    return Words(
        np.frombuffer(raw, np.uint8),
        offsets,
        in_word,
        starts,
        ends,
        np.searchsorted(starts, offsets),
    )


def iter_slices(values: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield row slices that each cover at most `max_bytes`. An oversized value gets its own slice."""
    _, offsets = to_byte_buffer(values)
    start = 0
    while start < len(values):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = SLICE_BYTES
) -> Batches:
    """Split a task's record batches by the byte size of `column`."""
    return (
        batch[rows]
        for batch in batches
        for rows in iter_slices(batch[column], max_bytes)
    )


def to_utf8_bytes(text: Column | str = "text") -> Column:
    """Cast a text column to UTF-8 bytes. Nulls are treated as empty."""
    return coalesce(
        (col(text) if isinstance(text, str) else text).cast("binary"), lit(b"")
    )


def make_text_udf(
    func: Callable[..., pa.Array], return_type: str, max_bytes: int = SLICE_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies `func` to size-bounded slices of a text column and any extra columns."""

    @arrow_udf(return_type)
    def apply_in_slices(*columns: pa.Array) -> pa.Array:
        slices = list(iter_slices(columns[0], max_bytes)) or [slice(0)]
        return pa.concat_arrays(
            [func(*(column[rows] for column in columns)) for rows in slices]
        )

    return lambda text, *extra_cols: apply_in_slices(to_utf8_bytes(text), *extra_cols)
