"""Suffix sorting within a shard, using prefix doubling or blockwise sorting with a difference cover."""

from collections.abc import Iterator

import numpy as np

from kerbside.llm.arrays import duplicate_run_mask, run_starts, stable_argsort

# Every residue modulo PERIOD is the difference of two elements of the cover.
PERIOD = 32
DIFFERENCE_COVER = (0, 1, 2, 3, 7, 11, 19)


def sort_suffixes(
    symbols: np.ndarray, depth: int | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes of an integer sequence, either fully or by their first `depth` symbols.

    Returns the suffix array and the rank of each position, where tied suffixes share their lowest
    suffix array index. Each iteration doubles the prefix length and re-sorts only the suffixes that
    are still tied (Larsson and Sadakane, 2007).
    """
    size = len(symbols)
    depth = depth or size
    order = stable_argsort(symbols)
    ranks = np.full(size + 1, -1)
    unresolved = np.arange(size)
    keys, prefix_len = symbols[order], 1
    while True:
        is_run_start = run_starts(keys)
        ranks[order[unresolved]] = np.maximum.accumulate(unresolved * is_run_start)
        unresolved = unresolved[duplicate_run_mask(is_run_start)]
        if not len(unresolved) or prefix_len >= depth:
            return order, ranks[:size]
        step = min(prefix_len, depth - prefix_len)
        tied = order[unresolved]
        keys = ranks[tied] * (size + 1) + ranks[np.minimum(tied + step, size)] + 1
        key_order = stable_argsort(keys)
        order[unresolved], keys, prefix_len = (
            tied[key_order],
            keys[key_order],
            prefix_len + step,
        )


class BlockwiseSuffixSorter:
    """Sorts the suffixes of a byte string one bounded bucket at a time (Kärkkäinen, 2007).

    Only the suffixes sampled by the difference cover are ranked up front. Any two suffixes reach
    sampled positions at a common offset below `PERIOD`, so a comparison needs at most `PERIOD` bytes
    and two rank lookups, regardless of the length of their common prefix.
    """

    def __init__(self, text: bytes):
        self._size = len(text)
        self._heads = substrings(text + bytes(PERIOD), PERIOD)
        self._random = np.random.default_rng(0)
        in_cover = np.isin(
            (np.arange(PERIOD)[:, None] + np.arange(PERIOD)) % PERIOD, DIFFERENCE_COVER
        )
        self._shifts = np.argmax(in_cover[:, None] & in_cover[None], axis=2)
        self._sample_slots = np.cumsum(in_cover[0]) - 1
        self._sample_ranks = self._rank_sample()

    def buckets(self, suffixes: np.ndarray, bucket_size: int) -> Iterator[np.ndarray]:
        """Yield the suffix array of the given positions in consecutive buckets of at most `bucket_size`."""
        stack = [suffixes]
        while stack:
            bucket = stack.pop()
            if len(bucket) <= bucket_size:
                yield self._sort(bucket)
                continue
            candidates = self._sort(np.unique(self._random.choice(bucket, 31)))
            splitter = candidates[len(candidates) // 2 :][:1]
            blocks = np.array_split(bucket, len(bucket) // bucket_size + 1)
            is_less = np.concatenate(
                [self._precede(block, splitter) for block in blocks]
            )
            stack += [bucket[~is_less], bucket[is_less]]

    def _rank_sample(self) -> np.ndarray:
        """Rank the sampled suffixes by lexicographically naming their prefixes and sorting the reduced string.

        Positions are grouped by residue, so each suffix of the reduced string represents a sampled suffix.
        """
        positions = np.concatenate(
            [
                np.arange(residue, self._size + PERIOD, PERIOD)
                for residue in DIFFERENCE_COVER
            ]
        )
        in_bounds = positions < self._size
        # Each residue class ends with a unique sentinel, which is smaller the further it lies past the end of the text.
        lex_names = self._size + PERIOD - 1 - positions
        lex_names[in_bounds] = (
            PERIOD
            + np.unique(self._heads[positions[in_bounds]], return_inverse=True)[1]
        )
        ranks = np.empty(len(positions), np.int32)
        ranks[self._slots(positions)] = sort_suffixes(lex_names)[1]
        return ranks

    def _slots(self, positions: np.ndarray) -> np.ndarray:
        return (
            positions // PERIOD * len(DIFFERENCE_COVER)
            + self._sample_slots[positions % PERIOD]
        )

    def _precede_when_tied(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        shifts = self._shifts[left % PERIOD, right % PERIOD]
        return (
            self._sample_ranks[self._slots(left + shifts)]
            < self._sample_ranks[self._slots(right + shifts)]
        )

    def _precede(self, suffixes: np.ndarray, splitter: np.ndarray) -> np.ndarray:
        prefixes = self._heads[suffixes]
        splitter_prefix = self._heads[splitter]
        is_less = prefixes < splitter_prefix
        is_tied = prefixes == splitter_prefix
        is_less[is_tied] = self._precede_when_tied(suffixes[is_tied], splitter)
        return is_less

    def _sort(self, bucket: np.ndarray) -> np.ndarray:
        """Sort suffixes by prefix, then quicksort all tied groups at once using the sample ranks."""
        prefixes = self._heads[bucket]
        order = np.argsort(prefixes)
        bucket = bucket[order]
        is_run_start = run_starts(prefixes[order])
        while len(unresolved := np.flatnonzero(duplicate_run_mask(is_run_start))):
            starts = np.flatnonzero(is_run_start[unresolved])
            group_ids = np.cumsum(is_run_start[unresolved]) - 1
            tied = bucket[unresolved]
            pivots = tied[
                self._random.integers(starts, np.append(starts[1:], len(unresolved)))
            ][group_ids]
            keys = 3 * group_ids + np.where(
                tied == pivots, 1, np.where(self._precede_when_tied(tied, pivots), 0, 2)
            )
            order = stable_argsort(keys)
            bucket[unresolved], is_run_start[unresolved] = tied[order], run_starts(
                keys[order]
            )
        return bucket


def substrings(text: bytes, length: int) -> np.ndarray:
    """Return a zero-copy sliding window view of all substrings of the given length."""
    return np.ndarray(max(len(text) - length + 1, 0), f"S{length}", text, strides=(1,))
