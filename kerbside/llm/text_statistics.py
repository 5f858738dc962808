"""Per-document text statistics used by the basic quality rules."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from kerbside.llm.arrays import expand_ranges, merge_spans, make_struct_array
from kerbside.llm.frames import with_struct_fields
from kerbside.llm.suffix_array import sort_suffixes
from kerbside.llm.texts import WHITESPACE, Words, make_text_udf, split_words

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8

_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
_STATISTICS_SCHEMA = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def with_text_statistics(docs: DataFrame) -> DataFrame:
    """Add or replace five count columns computed over each row's full `text`. All are 0 for null text.

    The columns are `n_words` (split on ASCII whitespace), `word_chars` (code points in words), `n_symbols`,
    `n_dup_lines` (non-blank lines that duplicate an earlier line) and `n_repeat_words` (words covered by
    an 8-gram that occurs more than once in the text).
    """
    return with_struct_fields(
        docs, make_text_udf(_compute_statistics, _STATISTICS_SCHEMA)("text")
    )


def is_short_or_repetitive(min_words: int = 20, max_repeat_percent: int = 30) -> Column:
    """Flag texts that fail the length or repetition rule, using the columns from `with_text_statistics`."""
    n_words = col("n_words")
    return (n_words < min_words) | (
        100 * col("n_repeat_words") > max_repeat_percent * n_words
    )


def _compute_statistics(texts: pa.Array) -> pa.StructArray:
    words = split_words(texts)
    counts = np.array(
        [_count_characters_and_lines(text) for text in texts.to_pylist()], np.int64
    ).reshape(-1, 3)
    return make_struct_array(
        n_words=words.counts,
        word_chars=counts[:, 0],
        n_symbols=counts[:, 1],
        n_dup_lines=counts[:, 2],
        n_repeat_words=_count_repeated_words(words),
    )


def _count_characters_and_lines(text: bytes) -> tuple[int, int, int]:
    lines = [line for line in text.split(b"\n") if line.strip(WHITESPACE)]
    word_chars = len(text.translate(None, WHITESPACE + _CONTINUATION_BYTES))
    return (
        word_chars,
        len(text) - len(text.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
    )


def _count_repeated_words(words: Words) -> np.ndarray:
    """Count each text's words in repeated n-grams. Word ids are offset per text to prevent matches across texts."""
    (word_ids, vocabulary), text_indices = words.encode(), words.owners
    _, ranks = sort_suffixes(text_indices * len(vocabulary) + word_ids, REPEAT_WINDOW)
    repeat_starts = np.flatnonzero(np.bincount(ranks)[ranks] > 1)
    starts, ends = merge_spans(repeat_starts, repeat_starts + REPEAT_WINDOW)
    return np.bincount(
        text_indices[expand_ranges(starts, ends - starts)], minlength=len(words.counts)
    )
