"""An FM-index over the word ids of one shard (Ferragina and Manzini, 2000). All queries are vectorized."""

import numpy as np

from kerbside.llm.arrays import lengths_to_offsets
from kerbside.llm.suffix_array import sort_suffixes


class BitVector:
    """A packed bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 + -len(packed) % 8)).view("<u8")
        self._before = lengths_to_offsets(np.bitwise_count(self._words))
        self.zeros = len(bits) - int(self._before[-1])

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64) & 1
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        low_mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - np.uint64(1)
        return self._before[positions >> 6] + np.bitwise_count(
            self._words[positions >> 6] & low_mask
        )


class WaveletTree:
    """A symbol sequence that supports rank and access queries.

    Each level of the tree is one bit vector, with all left children before all right children. This wavelet
    matrix layout needs no pointers, which suits a large word alphabet (Claude, Navarro and Ordóñez, 2015).
    """

    def __init__(self, symbols: np.ndarray):
        alphabet_size = int(symbols.max()) + 1
        self._levels = {}
        for bit in reversed(range(alphabet_size.bit_length())):
            is_right = symbols & (1 << bit) != 0
            self._levels[bit] = BitVector(is_right)
            symbols = np.concatenate(
                [symbols.compress(~is_right), symbols.compress(is_right)]
            )
        self._leaf_starts = self._descend(
            np.arange(alphabet_size), np.zeros(alphabet_size, np.int64)
        )

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of each symbol before the corresponding position."""
        return self._descend(symbols, positions) - self._leaf_starts[symbols]

    def read(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbol at each position and its rank (the number of earlier occurrences)."""
        symbols = np.zeros(len(positions), np.int64)
        for level in self._levels.values():
            is_right = level[positions]
            symbols = symbols << 1 | is_right
            positions = self._step(level, is_right, positions)
        return symbols, positions - self._leaf_starts[symbols]

    def _descend(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        for bit, level in self._levels.items():
            positions = self._step(level, symbols >> bit & 1, positions)
        return positions

    @staticmethod
    def _step(
        level: BitVector, is_right: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        ranks = level.rank(positions)
        return np.where(is_right, level.zeros + ranks, positions - ranks)


class FMIndex:
    """A phrase search index over a sequence of positive integers. Stores one in every `sample_rate` suffix positions."""

    def __init__(self, symbols: np.ndarray, sample_rate: int = 16):
        symbols = np.append(symbols, 0).astype(np.int32)
        suffixes, _ = sort_suffixes(symbols)
        is_sampled = suffixes % sample_rate == 0
        self._smaller = lengths_to_offsets(np.bincount(symbols))
        self._preceding = WaveletTree(symbols[suffixes - 1])
        self._sampled = BitVector(is_sampled)
        self._samples = suffixes[is_sampled]

    def search(
        self, symbols: np.ndarray, ends: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the suffix array interval matching each phrase, as its first row and row count.

        Each phrase is the slice of `symbols` with the given end and length. It is matched by backward
        search, from its last symbol to its first. Negative symbols never match.
        """
        rows = np.stack(
            [np.zeros(len(ends), np.int64), np.full(len(ends), self._smaller[-1])]
        )
        active, matched_length = np.arange(len(ends)), 0
        while len(
            active := active[
                (lengths[active] > matched_length) & (rows[0, active] < rows[1, active])
            ]
        ):
            matched_length += 1
            query_symbols = symbols[ends[active] - matched_length]
            rows[:, active[query_symbols < 0]] = 0
            query_symbols = np.maximum(query_symbols, 0)
            rows[:, active] = self._smaller[query_symbols] + self._preceding.rank(
                query_symbols, rows[:, active]
            )
        return rows[0], rows[1] - rows[0]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the position of each row's suffix by following the LF mapping back to a sampled suffix."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        steps = 0
        while len(rows):
            is_sampled = self._sampled[rows]
            positions[pending[is_sampled]] = (
                self._samples[self._sampled.rank(rows[is_sampled])] + steps
            )
            symbols, ranks = self._preceding.read(rows[~is_sampled])
            rows = self._smaller[symbols] + ranks
            pending = pending[~is_sampled]
            steps = steps + 1
        return positions
