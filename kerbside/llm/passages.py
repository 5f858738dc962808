"""Split texts into passages and extract a feature vector for each passage."""

import string

import numpy as np
import pyarrow as pa
from xxhash import xxh64_intdigest

from kerbside.llm.arrays import expand_ranges, lengths_to_segment_ids, run_starts
from kerbside.llm.suffix_array import sort_suffixes
from kerbside.llm.texts import Words, split_words

# Each entry defines one byte class. All remaining bytes, such as those of other scripts, share an extra class.
_BYTE_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " ",
    "\n",
    *string.punctuation,
)
_MAX_WORD_LENGTH = 16
_REPEAT_NGRAM_SIZES = (1, 3)
_WORD_BUCKETS = 64

# A feature vector holds the surface features first, followed by the hashed bag-of-words features.
NUM_SURFACE_FEATURES = (
    len(_BYTE_CLASSES) + 1 + _MAX_WORD_LENGTH + len(_REPEAT_NGRAM_SIZES) + 2
)
NUM_FEATURES = NUM_SURFACE_FEATURES + _WORD_BUCKETS


def extract_passage_features(
    texts: pa.Array, passage_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split each text evenly into passages of at most `passage_words` words and extract their features.

    Returns one feature row per passage and the passage count per text. A text with no words has one passage.
    """
    words = split_words(texts)
    passage_counts = np.maximum(-(-words.counts // passage_words), 1)
    text_ids = lengths_to_segment_ids(passage_counts)
    positions = expand_ranges(np.zeros_like(passage_counts), passage_counts)
    word_offsets = (
        words.bounds[text_ids]
        + positions * words.counts[text_ids] // passage_counts[text_ids]
    )
    sizes = np.diff(word_offsets, append=len(words.starts))
    byte_offsets = np.where(
        positions == 0,
        words.offsets[text_ids],
        np.append(words.starts, 0)[word_offsets],
    )

    word_ids, vocabulary = words.encode()
    lowercase_words = map(bytes.lower, vocabulary.to_numpy(zero_copy_only=False))
    buckets = (
        np.fromiter(map(xxh64_intdigest, lowercase_words), np.uint64) % _WORD_BUCKETS
    ).astype(np.uint8)
    is_consecutive_repeat = ~(
        run_starts(word_ids) | run_starts(lengths_to_segment_ids(sizes))
    )
    features = [
        _sqrt_frequencies(
            _classify_bytes(words),
            len(_BYTE_CLASSES) + 1,
            np.diff(byte_offsets, append=len(words.data)),
        ),
        _sqrt_frequencies(
            np.minimum(words.ends - words.starts, _MAX_WORD_LENGTH) - 1,
            _MAX_WORD_LENGTH,
            sizes,
        ),
        *(
            _repeated_ngram_ratios(word_ids, sizes, ngram_size)
            for ngram_size in _REPEAT_NGRAM_SIZES
        ),
        _sqrt_frequencies(is_consecutive_repeat, 2, sizes)[:, 1],
        np.sqrt(sizes / passage_words),
        _sqrt_frequencies(buckets[word_ids], _WORD_BUCKETS, sizes),
    ]
    return np.column_stack(features).astype(np.float32), passage_counts


def _classify_bytes(words: Words) -> np.ndarray:
    lookup_table = np.full(256, len(_BYTE_CLASSES), np.uint8)
    for class_id, chars in enumerate(_BYTE_CLASSES):
        lookup_table[list(chars.encode())] = class_id
    return np.frombuffer(
        words.data.tobytes().translate(lookup_table.tobytes()), np.uint8
    )


def _sqrt_frequencies(
    class_ids: np.ndarray, num_classes: int, sizes: np.ndarray
) -> np.ndarray:
    """Return per-passage relative frequencies, square-rooted to stabilise variance across rare and common classes."""
    flat_indices = np.repeat(np.arange(len(sizes)) * num_classes, sizes) + class_ids
    counts = np.bincount(flat_indices, minlength=len(sizes) * num_classes).reshape(
        len(sizes), num_classes
    )
    return np.sqrt(counts / np.maximum(sizes, 1)[:, None])


def _repeated_ngram_ratios(
    word_ids: np.ndarray, sizes: np.ndarray, ngram_size: int
) -> np.ndarray:
    """Return the fraction of each passage's n-grams that duplicate an earlier n-gram in the same passage."""
    passage_ids = lengths_to_segment_ids(sizes)
    order, ranks = sort_suffixes(
        passage_ids * (word_ids.max(initial=0) + 1) + word_ids, ngram_size
    )
    repeat_positions = order[~run_starts(ranks[order])]
    return np.bincount(
        passage_ids[repeat_positions], minlength=len(sizes)
    ) / np.maximum(sizes, 1)
