"""Tests for SimHash fingerprints, similarity edges and near-duplicate groups against a brute-force reference."""

import random

import numpy as np
import pyarrow.parquet as pq
import pytest
from xxhash import xxh64_intdigest

from kerbside.llm.components import label_components
from kerbside.llm.hamming import (
    TILE_SIZE,
    bucket_masks,
    link_fingerprints,
    find_near_pairs,
)
from kerbside.llm.queries import near_duplicate_groups
from kerbside.llm.simhash import drop_near_duplicates, group_near_duplicates
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.llm.corpora import (
    documents,
    generate_text,
    with_conflicting_columns,
    with_edge_case_rows,
)
from tests.samples import frame


def reference_fingerprint(text) -> int:
    words = (text or "").encode().lower().split()
    shingles = (
        [words[i : i + 4] for i in range(max(len(words) - 3, 1))] if words else []
    )
    hashes = [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_components(fingerprints) -> list[set[int]]:
    components = []
    for fingerprint in set(fingerprints):
        connected = [
            group
            for group in components
            if any(((fingerprint ^ other) % 2**64).bit_count() <= 4 for other in group)
        ]
        components = [group for group in components if group not in connected] + [
            {fingerprint}.union(*connected)
        ]
    return components


def reference_groups(rows) -> list[tuple]:
    doc_fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    group_ids = {}
    for group in reference_components(
        fingerprint for _, fingerprint in doc_fingerprints
    ):
        doc_ids = [
            doc_id
            for doc_id, fingerprint in doc_fingerprints
            if fingerprint in group and doc_id is not None
        ]
        group_ids |= dict.fromkeys(group, min(doc_ids, default=None))
    return [
        (doc_id, f"{fingerprint:016x}", group_ids[fingerprint])
        for doc_id, fingerprint in doc_fingerprints
    ]


@pytest.fixture(scope="module")
def rows():
    long_text = generate_text(1, 1500)
    return with_edge_case_rows(
        [
            generate_text(0, 50),
            "a b",
            long_text,
            long_text.upper(),
            f"{long_text} more",
            "A\n\tB",
            generate_text(2, 40_000),
        ]
    )


def test_groups_match_reference_on_edge_case_rows(spark, rows):
    groups = group_near_duplicates(
        with_conflicting_columns(documents(spark, rows))
    ).collect()
    expected = reference_groups(rows)
    assert [row[2] for row in expected[:7]] == [0, 1, 2, 2, 2, 1, 6]
    assert_same_rows(
        [
            (doc_id, f"{fingerprint % 2**64:016x}", group_id)
            for doc_id, fingerprint, group_id in groups
        ],
        expected,
    )


def test_deduplication_keeps_one_row_per_group(spark, rows):
    docs = with_conflicting_columns(documents(spark, rows))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert [row[0] for row in collect_sorted_rows(deduplicated_df)] == [
        0,
        1,
        1,
        2,
        6,
        7,
        10,
        11,
        12,
        14,
        None,
        None,
    ]


def test_components_match_reference_with_skewed_buckets_and_long_chains(spark):
    rng, fingerprints = random.Random(0), {-1, 0}
    for chain_length in (150, 150, 3, 1, 1):
        value = rng.getrandbits(64)
        for _ in range(chain_length):
            value ^= sum(
                1 << bit
                for bit in rng.sample(range(0, 64, 5), rng.choice([4] * 9 + [5]))
            )
            fingerprints.add(value - 2**63)
    edges_df = link_fingerprints(
        frame(spark, [(value,) for value in fingerprints], "fingerprint LONG"),
        4,
        slab_size=8,
    )
    labels = dict(label_components(edges_df, edges_per_task=20).collect())
    components = [
        {value for value in fingerprints if labels.get(value, value) == label}
        for label in fingerprints
    ]
    assert sorted(map(sorted, filter(None, components))) == sorted(
        map(sorted, reference_components(fingerprints))
    )


@pytest.mark.parametrize("buckets, count", [(0, 5), (10**5, 15), (10**8, 35)])
def test_four_bit_flips_leave_at_least_one_mask_unaffected(buckets, count):
    masks = bucket_masks(4, buckets)
    rng = random.Random(0)
    bit_flips = [sum(1 << bit for bit in rng.sample(range(64), 4)) for _ in range(2000)]
    assert len(masks) == count and all(
        any(mask & flipped_bits == 0 for mask in masks) for flipped_bits in bit_flips
    )


def test_prunes_tile_pairs_by_popcount_difference():
    low_popcount_values = np.arange(TILE_SIZE)
    assert (
        len(
            list(
                find_near_pairs(
                    np.concatenate([low_popcount_values, ~low_popcount_values]), None, 4
                )
            )
        )
        == 2
    )
    assert not list(find_near_pairs(np.array([0]), np.array([31]), 4))
    assert np.array_equal(
        list(find_near_pairs(np.array([0]), np.array([15]), 4)), [([0], [15])]
    )


def test_report_matches_reference_on_sample_corpus(spark, data_dir):
    rows = zip(
        *pq.read_table(f"{data_dir}/documents.parquet", columns=["doc_id", "text"])
        .to_pydict()
        .values()
    )
    assert_same_rows(
        collect_sorted_rows(near_duplicate_groups(spark, data_dir)),
        reference_groups(rows),
    )
