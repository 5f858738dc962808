"""Tests for benchmark contamination detection against brute-force and SQL reference implementations."""

import re

import pytest

from kerbside.llm.decontamination import drop_contaminated, find_contamination
from kerbside.llm.queries import benchmark_overlap
from tests.comparison import assert_matches_sql, assert_same_rows, collect_sorted_rows
from tests.llm.corpora import (
    documents,
    generate_text,
    with_conflicting_columns,
    with_edge_case_rows,
)
from tests.samples import frame


def benchmark(spark, items):
    return frame(spark, items, "item_id LONG, text STRING")


def tokenize(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_contamination(text, items, window):
    tokens = tokenize(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item_tokens in (
        (item_id, tokenize(item_text))
        for item_id, item_text in items
        if tokenize(item_text)
    ):
        ngram_size = min(window, len(item_tokens))
        ngrams = {
            tuple(item_tokens[i : i + ngram_size])
            for i in range(len(item_tokens) - ngram_size + 1)
        }
        for start in (
            i for i in range(len(tokens)) if tuple(tokens[i : i + ngram_size]) in ngrams
        ):
            matched_positions.update(range(start, start + ngram_size))
            matched_item_ids.add(item_id)
    return (
        len(tokens),
        len(matched_positions),
        sorted(map(str, matched_item_ids - {None})),
    )


@pytest.mark.parametrize("sizes", [{}, {"shard_bytes": 500, "block_bytes": 150}])
def test_finds_all_matches_regardless_of_shard_and_block_size(spark, sizes):
    items = [
        (item_id, generate_text(100 + item_id, 14, vocabulary=12))
        for item_id in range(7, 13)
    ]
    items += [
        items[0],
        (8, "ONE"),
        (None, "😀, 日本語"),
        (20, None),
        (21, "?!"),
        (22, "never seen words"),
    ]
    rows = with_edge_case_rows(
        [
            *(generate_text(seed, 60, vocabulary=12) for seed in range(30)),
            generate_text(50, 20_000, 12),
        ]
    )
    contamination_df = find_contamination(
        with_conflicting_columns(documents(spark, rows)),
        benchmark(spark, items),
        4,
        **sizes,
    )
    expected = [
        (doc_id, *brute_force_contamination(text, items, 4)) for doc_id, text in rows
    ]
    assert_same_rows(
        collect_sorted_rows(
            contamination_df.select("doc_id", "n_words", "n_hit", "item_ids")
        ),
        expected,
    )


def test_merges_adjacent_spans_and_respects_document_boundaries(spark):
    docs = frame(
        spark,
        [(1, "Keep: A b, c-d é. Keep; c d"), (2, "x a"), (3, "b x")],
        "doc_id LONG, text STRING",
    )
    contamination_df = find_contamination(
        docs.coalesce(1), benchmark(spark, [(1, "a b"), (2, "c d é")]), 2
    ).sort("doc_id")
    assert [
        (list(map(tuple, row.hit_spans)), row.clean_text)
        for row in contamination_df.collect()
    ] == [
        ([(1, 6), (7, 9)], "Keep: . Keep; "),
        ([], "x a"),
        ([], "b x"),
    ]


def test_preserves_uncontaminated_rows_without_shuffle(spark):
    docs = with_conflicting_columns(
        frame(spark, [(1, "a b"), (2, None), (2, None)], "doc_id LONG, text STRING")
    )
    assert collect_sorted_rows(
        drop_contaminated(docs, benchmark(spark, []))
    ) == collect_sorted_rows(docs)
    clean_df = drop_contaminated(docs, benchmark(spark, [(1, "B")]))
    plan = clean_df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1
    assert (
        clean_df.columns == docs.columns
        and collect_sorted_rows(clean_df) == collect_sorted_rows(docs)[1:]
    )


def test_report_matches_sql_on_sample_corpus(spark, data_dir):
    assert_matches_sql(benchmark_overlap, benchmark_overlap(spark, data_dir), data_dir)
