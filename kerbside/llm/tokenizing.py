"""Encode text as token ids using the `tokenizers` library."""

from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from kerbside.llm.arrays import flatten, make_list_array, lengths_to_offsets
from kerbside.llm.texts import to_byte_buffer, from_byte_buffer, iter_slices

# Each task clears its cache of encoded segments once it exceeds this size.
CACHE_BYTES = 32 * 2**20

_BYTES_PER_CALL = 2**13
_PIECES_PER_STRING = 16

# Split before these characters so that a word is encoded once regardless of trailing punctuation.
_PUNCTUATION = ".,;:!?"

# Per-byte flags. A token boundary falls where one byte's end flags overlap the next byte's start flags.
_AT_SPACE, _AT_PUNCTUATION = 1, 2
_END_BOUNDARY_FLAGS = bytes(
    (0x20 < code < 0x7F) * _AT_SPACE | bytes([code]).isalpha() * _AT_PUNCTUATION
    for code in range(256)
)
_START_BOUNDARY_FLAGS = bytes(
    (char in " \n") * _AT_SPACE | (char in _PUNCTUATION) * _AT_PUNCTUATION
    for char in map(chr, range(256))
)


class Encoder:
    """Encodes texts without truncation, caching token ids per distinct word when the tokenizer allows it."""

    def __init__(self, definition: str, special_tokens_as_text: bool = False):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = special_tokens_as_text
        vocabulary = self._tokenizer.get_vocab()
        # Byte-level tokens use one character per byte, so string length equals byte length.
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode valid UTF-8 texts, returning the concatenated token ids and each text's end offset."""
        if not self._ends_tokens_with_words():
            ids = self._call(texts)
            return flatten(ids), ids.offsets.to_numpy()[1:]
        data, offsets = to_byte_buffer(texts)
        is_boundary = _find_token_boundaries(data)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = from_byte_buffer(data, boundaries).dictionary_encode()
        ids = self._recall(segments.dictionary).take(segments.indices)
        return (
            flatten(ids),
            lengths_to_offsets(ids.value_lengths().to_numpy())[
                np.searchsorted(boundaries, offsets[1:])
            ],
        )

    def _ends_tokens_with_words(self) -> bool:
        """Check whether words can be encoded independently.

        The byte-level regex never merges a visible character with trailing whitespace, or a letter with punctuation.
        """
        pre_tokenizer = self._tokenizer.pre_tokenizer
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        return (
            isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and self._tokenizer.normalizer is None
            and not any(
                token.rstrip or token.content.split() != [token.content]
                for token in added_tokens
            )
            and not any(
                char in token.content for token in added_tokens for char in _PUNCTUATION
            )
        )

    def _recall(self, segments: pa.Array) -> pa.ListArray:
        if self._pieces.nbytes + self._ids.nbytes > CACHE_BYTES:
            self._forget()
        cache_indices = np.full(len(segments), -1)
        input_indices = pc.index_in(self._pieces, segments).fill_null(-1).to_numpy()
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        cache_misses = segments.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._pieces) + np.arange(
            len(cache_misses)
        )
        self._pieces = pa.concat_arrays([self._pieces, cache_misses])
        self._ids = pa.concat_arrays([self._ids, self._call_joined(cache_misses)])
        return self._ids.take(cache_indices)

    def _call_joined(self, segments: pa.Array) -> pa.ListArray:
        """Concatenate segments for much faster encoding, then split the token ids by byte offset."""
        data, offsets = to_byte_buffer(segments)
        split_mask = ~_find_token_boundaries(data)[offsets]
        split_mask[::_PIECES_PER_STRING] = True
        ids = flatten(self._call(from_byte_buffer(data, offsets[split_mask])))
        token_offsets = lengths_to_offsets(self._token_bytes[ids])
        if token_offsets[-1] != len(data):
            # This fallback is only needed if the vocabulary is missing a byte or has unusual added tokens.
            return self._call(segments)
        return make_list_array(np.diff(np.searchsorted(token_offsets, offsets)), ids)

    def _call(self, texts: pa.Array) -> pa.ListArray:
        chunks = [pa.array([], pa.list_(pa.int32()))]
        for row_slice in iter_slices(texts, _BYTES_PER_CALL):
            strings = (
                texts[row_slice]
                .cast(pa.large_string())
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            ids = [
                encoding.ids
                for encoding in self._tokenizer.encode_batch_fast(
                    strings, add_special_tokens=False
                )
            ]
            chunks.append(
                make_list_array(
                    np.fromiter(map(len, ids), int),
                    np.fromiter(chain.from_iterable(ids), np.int32),
                )
            )
        return pa.concat_arrays(chunks)

    def _forget(self) -> None:
        self._pieces, self._ids = pa.array([], pa.large_binary()), pa.array(
            [], pa.list_(pa.int32())
        )


def _find_token_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of offsets where punctuation follows an ASCII letter, or a space or newline follows visible text.

    Only visible ASCII characters and U+00C0 to U+07FF are treated as guaranteed non-whitespace.
    """
    raw = bytearray(data)
    end_flags, start_flags = (
        np.frombuffer(raw.translate(flags), np.uint8)
        for flags in (_END_BOUNDARY_FLAGS, _START_BOUNDARY_FLAGS)
    )
    end_flags[1:] |= ((data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)) * np.uint8(_AT_SPACE)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = end_flags[:-1] & start_flags[1:]
    return is_boundary
