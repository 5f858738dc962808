"""Tests for byte-level substring deduplication against a brute-force reference."""

import hashlib
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from kerbside.llm import substring_dedup
from kerbside.llm.anchors import Cutter
from kerbside.llm.queries import repeated_substrings
from kerbside.llm.substring_dedup import remove_repeated_bytes
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.llm.corpora import (
    documents,
    generate_text,
    with_conflicting_columns,
    with_edge_case_rows,
)


def deduplicate_brute_force(rows, window):
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        hash(text[offset : offset + window])
        for text in texts
        for offset in range(len(text) - window + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        duplicate_mask = bytearray(len(text))
        for offset in range(len(text) - window + 1):
            if counts[hash(text[offset : offset + window])] > 1:
                duplicate_mask[offset : offset + window] = b"\x01" * window
        spans = [match.span() for match in re.finditer(b"\x01+", duplicate_mask)]
        yield doc_id, spans, bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )


def check(docs, rows, window, **kwargs):
    result = remove_repeated_bytes(docs, window, **kwargs).collect()
    actual = [
        (row.doc_id, list(map(tuple, row.removed_spans)), row.kept_bytes)
        for row in result
    ]
    assert_same_rows(actual, list(deduplicate_brute_force(rows, window)))


def test_handles_duplicates_overlaps_boundaries_and_edge_case_rows(spark):
    passage = generate_text(1, 200)
    other_passage = generate_text(2, 200)
    texts = [
        generate_text(3, 100),
        *(f"{delimiter}{passage[:200]}{delimiter}" for delimiter in "12"),
        *(f"{delimiter}{other_passage[:199]}{delimiter}" for delimiter in "34"),
        passage[300:400],
        passage[400:500],
        passage[300:500],
        "a" * 200,
        "b" * 201,
        "é😀" * 3000,
        f"{other_passage[400:700]} {generate_text(4, 30_000)} {other_passage[400:700]}",
    ]
    rows = with_edge_case_rows(texts)
    check(with_conflicting_columns(documents(spark, rows)), rows, 200)


@pytest.mark.parametrize("window", [1, 24])
def test_frequent_passage_is_split_across_bounded_shards(spark, monkeypatch, window):
    original_search = substring_dedup._search_shard

    def search_with_size_limit(window, shard):
        if shard["text"].nbytes > 12_000:
            raise MemoryError("This shard is far larger than asked for.")
        return original_search(window, shard)

    monkeypatch.setattr(substring_dedup, "_search_shard", search_with_size_limit)
    monkeypatch.setattr(substring_dedup, "BUCKET_SUFFIXES", 64)
    rows = [
        (n, f"{generate_text(n, 6)} a line that is common {generate_text(n + 5000, 6)}")
        for n in range(1200)
    ]
    check(documents(spark, rows), rows, window, shard_bytes=2000)


def test_duplicate_chunks_of_hot_key_receive_only_merged_spans(spark, monkeypatch):
    original_stage = substring_dedup.stage
    span_counts = []

    def stage_and_count_spans(df):
        staged_df = original_stage(df)
        if staged_df.columns == ["key_id", "key_text", "start", "end"]:
            span_counts.append(staged_df.count())
        return staged_df

    monkeypatch.setattr(substring_dedup, "stage", stage_and_count_spans)
    text = generate_text(1, 200)[:600]
    rows = list(
        enumerate(
            [text] * 40
            + [f"{text[:offset]}#{text[offset:]}" for offset in range(0, 600, 15)]
        )
    )
    check(documents(spark, rows), rows, 200, shard_bytes=2000)
    chunks = Cutter(200, substring_dedup.ANCHOR_BYTES).cut(
        [text.encode() for _, text in rows]
    )
    assert 0 < sum(span_counts) <= len(chunks)


def test_replaces_partial_utf8_character_in_clean_text(spark):
    result_df = remove_repeated_bytes(
        documents(spark, [(1, "x same é"), (2, "y same è")]), window=4
    )
    assert collect_sorted_rows(result_df.select("kept_bytes", "clean_text")) == [
        (b"x\xa9", "x�"),
        (b"y\xa8", "y�"),
    ]


def test_report_matches_reference_on_sample_corpus(spark, data_dir):
    rows = list(
        zip(
            *pq.read_table(f"{data_dir}/documents.parquet", columns=["doc_id", "text"])
            .to_pydict()
            .values()
        )
    )
    expected = []
    for doc_id, spans, kept_bytes in deduplicate_brute_force(rows, 200):
        num_removed_bytes = sum(end - start for start, end in spans)
        expected.append(
            (
                doc_id,
                len(kept_bytes) + num_removed_bytes,
                num_removed_bytes,
                len(spans),
                hashlib.sha256(kept_bytes).hexdigest(),
            )
        )
    assert_same_rows(
        collect_sorted_rows(repeated_substrings(spark, data_dir)), expected
    )
