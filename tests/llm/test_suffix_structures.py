"""Test suffix sorting, the FM-index and content-defined chunking against brute-force results."""

import random

import numpy as np
import pyarrow as pa
from hypothesis import example, given, settings
from hypothesis import strategies as st

from kerbside.llm.anchors import Cutter
from kerbside.llm.fm_index import FMIndex, WaveletTree
from kerbside.llm.suffix_array import (
    DIFFERENCE_COVER,
    PERIOD,
    BlockwiseSuffixSorter,
    sort_suffixes,
)
from kerbside.llm.texts import iter_slices, split_words
from tests.llm.corpora import EDGE_CASE_TEXTS

property_settings = settings(max_examples=60, deadline=None, database=None)

_BYTE_RUNS = st.lists(
    st.tuples(
        st.sampled_from([b"\x00", b"a", b"ab", b"\xff\x00a"]), st.integers(1, 50)
    ),
    max_size=6,
)
REPETITIVE_BYTES = _BYTE_RUNS.map(
    lambda runs: b"".join(pattern * count for pattern, count in runs)
)


def test_difference_cover_generates_all_residues():
    assert {
        (a - b) % PERIOD for a in DIFFERENCE_COVER for b in DIFFERENCE_COVER
    } == set(range(PERIOD))


@property_settings
@given(REPETITIVE_BYTES, st.sampled_from([None, 1, 3, 8]))
def test_prefix_doubling_sorts_and_groups_suffixes(text, depth):
    order, ranks = sort_suffixes(np.frombuffer(text, np.uint8), depth)
    prefixes = [text[i:][:depth] for i in range(len(text))]
    assert [prefixes[i] for i in order] == sorted(prefixes)
    assert ranks.tolist() == [sorted(prefixes).index(prefix) for prefix in prefixes]


@property_settings
@given(REPETITIVE_BYTES, st.sampled_from([1, 7, 1000]))
@example(b"\x00" * 150, 7)
def test_buckets_respect_size_limit_and_concatenate_to_suffix_array(text, bucket_size):
    buckets = list(
        BlockwiseSuffixSorter(text).buckets(np.arange(len(text)), bucket_size)
    )
    assert max(map(len, buckets)) <= bucket_size
    assert np.concatenate(buckets).tolist() == sorted(
        range(len(text)), key=lambda i: text[i:]
    )


def test_wavelet_ranks_count_earlier_occurrences():
    symbols = np.random.default_rng(0).integers(0, 37, 320)
    tree = WaveletTree(symbols)
    positions = np.arange(len(symbols))
    decoded, ranks = tree.read(positions)
    assert decoded.tolist() == symbols.tolist()
    assert ranks.tolist() == [np.sum(symbols[:i] == symbols[i]) for i in positions]
    assert (
        tree.rank(np.arange(37), np.full(37, 320)).tolist()
        == np.bincount(symbols).tolist()
    )


@property_settings
@given(
    st.lists(st.integers(1, 3), max_size=150),
    st.lists(st.sampled_from([-1, 1, 2, 3]), min_size=1, max_size=4),
)
def test_fm_index_locates_all_occurrences(sequence, pattern):
    sequence = [*sequence, 3]
    index = FMIndex(np.array(sequence), sample_rate=8)
    lengths = np.array([len(pattern)])
    (first,), (count,) = index.search(np.array(pattern), lengths, lengths)
    expected = [
        i for i in range(len(sequence)) if sequence[i : i + len(pattern)] == pattern
    ]
    assert sorted(index.locate(np.arange(first, first + count))) == expected


def test_chunks_cover_each_window_once_and_equal_windows_share_key():
    rng = random.Random(0)
    passage = rng.randbytes(3000)
    texts = [
        passage + b"a" * 2000 + passage,
        rng.randbytes(77) + passage,
        b"short",
        b"xy" * 40,
    ]
    for chunker in (Cutter(50, 10), Cutter(50, 10).finer(), Cutter(50, 50)):
        keys, starts = {}, []
        for chunk in chunker.cut(texts).to_pylist():
            for offset in range(chunk["start"], chunk["end"] - 49):
                assert (
                    keys.setdefault(
                        texts[chunk["row"]][offset : offset + 50], chunk["key"]
                    )
                    == chunk["key"]
                )
                starts.append((chunk["row"], offset))
        assert starts == [
            (row, offset)
            for row, text in enumerate(texts)
            for offset in range(len(text) - 49)
        ]


def test_split_words_respects_text_boundaries_and_lowercases_only_ascii():
    texts = pa.array(["skipped", "end", "Start", *EDGE_CASE_TEXTS])[1:]
    words = split_words(texts, lower=True)
    expected = [(text or "").encode().lower().split() for text in texts.to_pylist()]
    assert words.spelled().to_pylist() == sum(
        expected, []
    ) and words.counts.tolist() == list(map(len, expected))


def test_iter_slices_isolates_oversized_text():
    assert list(iter_slices(pa.array(["ab", "c", "x" * 9, "de"]), 3)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 4),
    ]
