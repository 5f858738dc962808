"""Static rANS (range asymmetric numeral system) codec for frames of token ids (Duda, 2013).

A frame is little-endian and has three sections:

    header      the magic bytes "rANS", the id count, and the CRC-32 of the frequency table
    directory   one checkpoint per block of `BLOCK_IDS` ids: its word offset, the CRC-32 of
                its ids, and the states of its `LANES` coders
    words       32-bit words, in decoding order

The coders in a block are interleaved: they take ids round-robin and share one word stream. Decoding
a block depends only on the table and its checkpoint, so any blocks can be decoded in parallel. This
implementation processes them in lockstep.
"""

import zlib

import numpy as np

from kerbside.llm.arrays import lengths_to_offsets

PRECISION = 20
LANES = 32
BLOCK_IDS = 16_384

_MAGIC = b"rANS"
_HEADER_DTYPE = np.dtype([("magic", "S4"), ("ids", "<u4"), ("table", "<u4")])
_CHECKPOINT_DTYPE = np.dtype(
    [("offset", "<u4"), ("checksum", "<u4"), ("states", "<u8", LANES)]
)
_TOTAL_FREQUENCY = 1 << PRECISION
_STATE_LOWER_BOUND = 1 << 31


class CorruptFrameError(ValueError):
    """Raised when a frame is corrupt or was encoded with a different frequency table."""


def scale_counts(counts: np.ndarray) -> np.ndarray:
    """Normalize counts to frequencies that sum to 2^PRECISION, keeping nonzero counts nonzero."""
    nonzero = counts > 0
    if nonzero.sum() > _TOTAL_FREQUENCY:
        raise ValueError(f"At most {_TOTAL_FREQUENCY} different ids can be coded.")
    frequencies = (
        counts / max(counts.sum(), 1) * (_TOTAL_FREQUENCY - nonzero.sum())
    ).astype(np.int64) + nonzero
    frequencies[counts.argmax()] += _TOTAL_FREQUENCY - frequencies.sum()
    return frequencies


def checksum(values: np.ndarray) -> int:
    """Return the CRC-32 of the values serialized as little-endian uint32."""
    return zlib.crc32(np.ascontiguousarray(values, "<u4"))


class RansCodec:
    """Encodes and decodes frames using a frequency table from `scale_counts`."""

    def __init__(self, frequencies: np.ndarray):
        # Pad the last block with a symbol of probability 1, which leaves the coder state unchanged.
        self._filler = len(frequencies)
        self._frequencies = np.append(frequencies, _TOTAL_FREQUENCY).astype(np.uint64)
        self._lows = np.append(lengths_to_offsets(frequencies)[:-1], 0).astype(
            np.uint64
        )
        self._ids_by_slot = np.repeat(
            np.arange(len(frequencies), dtype=np.uint32), frequencies
        )
        self._table_checksum = checksum(frequencies)

    def encode(self, ids: np.ndarray) -> bytes:
        """Encode token ids as a frame."""
        if ids.max(initial=0) >= self._filler or not self._frequencies[ids].all():
            raise ValueError("The frequency table lacks one of the ids.")
        n_blocks, n_steps = _block_layout(len(ids))
        symbols = np.full(n_blocks * n_steps * LANES, self._filler, np.uint32)
        symbols[: len(ids)] = ids
        symbols = symbols.reshape(n_blocks, n_steps, LANES)

        states = np.full((n_blocks, LANES), _STATE_LOWER_BOUND, np.uint64)
        words = np.empty(symbols.shape, "<u4")
        emitted = np.empty(symbols.shape, bool)
        for step in reversed(range(n_steps)):
            frequencies = self._frequencies.take(symbols[:, step])
            cum_freqs = self._lows.take(symbols[:, step])
            needs_renorm = states >> (63 - PRECISION) >= frequencies
            words[:, step], emitted[:, step] = states, needs_renorm
            quotients, remainders = np.divmod(
                np.where(needs_renorm, states >> 32, states), frequencies
            )
            states = (quotients << PRECISION) + remainders + cum_freqs

        directory = np.empty(n_blocks, _CHECKPOINT_DTYPE)
        directory["offset"], directory["states"] = (
            lengths_to_offsets(emitted.sum(axis=(1, 2)))[:-1],
            states,
        )
        directory["checksum"] = [
            checksum(ids[start : start + BLOCK_IDS])
            for start in range(0, len(ids), BLOCK_IDS)
        ]
        header = np.array((_MAGIC, len(ids), self._table_checksum), _HEADER_DTYPE)
        return header.tobytes() + directory.tobytes() + words[emitted].tobytes()

    def decode(self, frame: bytes, blocks: slice = slice(None)) -> np.ndarray:
        """Decode the ids in the selected blocks (all by default), or raise `CorruptFrameError`."""
        n_ids, directory, words = self._open(frame)
        block_sizes = np.minimum(
            n_ids - BLOCK_IDS * np.arange(len(directory)), BLOCK_IDS
        )[blocks]
        directory, (_, n_steps) = directory[blocks], _block_layout(n_ids)
        valid_mask = (np.arange(n_steps * LANES) < block_sizes[:, None]).reshape(
            len(block_sizes), n_steps, LANES
        )

        states = directory["states"].astype(np.uint64)
        last_read = directory["offset"].astype(np.int64)[:, None] - 1
        symbols = np.empty(valid_mask.shape, np.uint32)
        for step in range(n_steps):
            slots = states & (_TOTAL_FREQUENCY - 1)
            ids = symbols[:, step] = np.where(
                valid_mask[:, step], self._ids_by_slot[slots], self._filler
            )
            states = (
                self._frequencies.take(ids) * (states >> PRECISION)
                + slots
                - self._lows.take(ids)
            )
            needs_renorm = states < _STATE_LOWER_BOUND
            read_offsets = last_read + needs_renorm.cumsum(axis=1)
            states = np.where(
                needs_renorm,
                states << 32 | words.take(read_offsets, mode="clip"),
                states,
            )
            last_read = read_offsets[:, -1:]

        checksums = [
            checksum(block.ravel()[:size]) for block, size in zip(symbols, block_sizes)
        ]
        if (
            checksums != directory["checksum"].tolist()
            or (states != _STATE_LOWER_BOUND).any()
        ):
            raise CorruptFrameError("A block doesn't match its checksum.")
        return symbols[valid_mask]

    def _open(self, frame: bytes) -> tuple[int, np.ndarray, np.ndarray]:
        try:
            magic, n_ids, table_checksum = np.frombuffer(frame, _HEADER_DTYPE, 1).item()
            directory = np.frombuffer(
                frame,
                _CHECKPOINT_DTYPE,
                _block_layout(n_ids)[0],
                _HEADER_DTYPE.itemsize,
            )
            words = np.frombuffer(
                frame + bytes(4),
                "<u4",
                offset=_HEADER_DTYPE.itemsize + directory.nbytes,
            )
        except ValueError as error:
            raise CorruptFrameError("A frame is cut off.") from error
        if (magic, table_checksum) != (_MAGIC, self._table_checksum):
            raise CorruptFrameError("A frame wasn't coded with this frequency table.")
        return n_ids, directory, words


def _block_layout(n_ids: int) -> tuple[int, int]:
    """Return the number of blocks needed for `n_ids` ids and the number of steps in the largest block."""
    return -(-n_ids // BLOCK_IDS), -(-min(n_ids, BLOCK_IDS) // LANES)
