"""Content-defined chunking that always assigns identical byte windows to chunks with the same key.

A window's anchor is its minimizer: the fixed-length substring with the smallest hash (Roberts et al.,
2004). Adjacent windows usually share an anchor, and each run of windows with the same anchor forms a chunk.
"""

import numpy as np
import pyarrow as pa

from kerbside.llm.arrays import HASH_MULTIPLIER, lengths_to_segment_ids, run_starts

# Number of windows processed at a time, which also bounds the chunk length.
_STRIDE = 4096


class Cutter:
    """Splits texts into content-defined chunks using fixed window and anchor lengths."""

    def __init__(self, window: int, anchor: int):
        self.window, self.anchor = window, anchor
        size = _STRIDE + window
        self._place_bits = size.bit_length()
        self._places = np.arange(size, dtype=np.uint64)
        self._powers = np.cumprod(np.full(size, HASH_MULTIPLIER))
        self._inverse_powers = (
            np.cumprod(np.full(size, pow(int(HASH_MULTIPLIER), -1, 2**64), np.uint64))
            * HASH_MULTIPLIER
        )

    def finer(self) -> "Cutter":
        """Return a `Cutter` with longer anchors, so windows need a longer common substring to share a key."""
        return Cutter(self.window, self.window - (self.window - self.anchor) // 4)

    def cut(self, texts: list[bytes]) -> pa.RecordBatch:
        """Return each chunk's text index (`row`), `start` and `end` byte offsets, and `key`.

        `sites` counts the distinct anchor positions among the chunk's windows. Two windows can be
        identical only if their key has at least two sites, within one chunk or across several.
        """
        strides = [
            (row, offset)
            for row, text in enumerate(texts)
            for offset in range(0, len(text) - self.window + 1, _STRIDE)
        ]
        stride_chunks = [
            self._cut_stride(texts[row][offset : offset + _STRIDE + self.window - 1])
            for row, offset in strides
        ]
        rows, offsets = (
            np.array(strides, np.int64)
            .reshape(-1, 2)[
                lengths_to_segment_ids([len(chunks[0]) for chunks in stride_chunks])
            ]
            .T
        )
        starts, ends, keys, site_counts = np.concatenate(
            [np.empty((4, 0), np.int64), *stride_chunks], axis=1
        )
        starts, ends = starts + offsets, ends + offsets
        return pa.record_batch(
            {
                "row": rows,
                "start": starts,
                "end": ends,
                "key": keys,
                "sites": site_counts,
            }
        )

    def _cut_stride(self, text: bytes) -> np.ndarray:
        prefix_sums = np.zeros(len(text) + 1, np.uint64)
        np.cumsum(
            np.frombuffer(text, np.uint8) * self._powers[: len(text)],
            out=prefix_sums[1:],
        )
        num_hashes = len(text) - self.anchor + 1
        hashes = (
            prefix_sums[self.anchor :] - prefix_sums[:num_hashes]
        ) * self._inverse_powers[:num_hashes]

        # Pack the position into the low bits so a window's minimum hash also locates its anchor.
        minimizers = (
            hashes >> self._place_bits << self._place_bits | self._places[:num_hashes]
        )
        span = 1
        num_candidates = self.window - self.anchor + 1
        while step := min(span, num_candidates - span):
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            span = span + step

        anchor_changes = np.flatnonzero(run_starts(minimizers))
        keys = (minimizers[anchor_changes] >> self._place_bits).view(np.int64)
        key_starts = np.flatnonzero(run_starts(keys))
        chunks = np.empty((4, len(key_starts)), np.int64)
        chunks[0], chunks[2] = anchor_changes[key_starts], keys[key_starts]
        chunks[1, :-1], chunks[1, -1] = chunks[0, 1:] + self.window - 1, len(text)
        chunks[3, :-1], chunks[3, -1] = (
            key_starts[1:] - key_starts[:-1],
            len(anchor_changes) - key_starts[-1],
        )
        return chunks
