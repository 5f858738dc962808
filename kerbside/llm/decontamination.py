"""Benchmark decontamination: detect and remove benchmark passages using one FM-index per training shard.

A shard is a few megabytes of whole documents, indexed in the task that reads them. The corpus is
never shuffled: the benchmark is sent to the shards in blocks of bounded size.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_sort,
    array_union,
    coalesce,
    col,
    length,
    lit,
    pmod,
    struct,
    xxhash64,
)

from kerbside.llm.arrays import (
    distinct_pairs,
    expand_ranges,
    make_list_array,
    merge_spans,
    lengths_to_offsets,
    lengths_to_segment_ids,
    make_struct_array,
)
from kerbside.llm.fm_index import FMIndex
from kerbside.llm.frames import limit_arrow_batch_size, stage, with_struct_fields
from kerbside.llm.texts import (
    ASCII_NON_ALPHANUMERIC,
    SLICE_BYTES,
    Words,
    to_byte_buffer,
    make_text_udf,
    split_words,
    to_utf8_bytes,
)
from kerbside.storage.scratch import release

_SPANS_TYPE = "array<struct<start: long, end: long>>"
_CONTAMINATION_SCHEMA = f"n_words long, n_hit long, hit_spans {_SPANS_TYPE}, item_ids array<string>, clean_text binary"

# Symbol that terminates each document in a shard's index. Word symbols start at the next value.
_BOUNDARY = 1


@dataclass(frozen=True)
class _BenchmarkWindows:
    """The word windows (n-grams) of one benchmark block, each stored as an end offset and a length in `words`."""

    vocabulary: pa.Array
    words: np.ndarray
    ends: np.ndarray
    lengths: np.ndarray
    items: np.ndarray
    item_ids: pa.Array


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    shard_bytes: int = SLICE_BYTES,
    block_bytes: int = 16 * 2**20,
) -> DataFrame:
    """Flag the words in each document that are covered by a matching window (n-gram) of any benchmark item.

    Words are runs of ASCII alphanumeric or non-ASCII characters, with A to Z lowercased. An item shorter
    than `window` forms a single window. Null and empty texts have no words. Rows are evaluated
    independently, so duplicate rows and rows with null ids get the result for their own text. Items that
    share an id are reported once, and an item with a null id flags words but is omitted from `item_ids`.
    An empty benchmark flags nothing.

    Args:
        docs: Documents with a `text` column. A document larger than `shard_bytes` gets its own shard.
        benchmark: Benchmark items with `item_id` and `text` columns.
        window: Number of consecutive words that must match.
        shard_bytes: Bytes of text per index.
        block_bytes: Approximate size of each benchmark block. Each block requires one pass over the corpus.

    Returns:
        The documents with these columns added, replacing any of the same name: `n_words`, `n_hit`,
        `hit_spans` (merged half-open ranges of word indexes), `item_ids` (sorted, as strings), and
        `clean_text` (the text with those ranges removed).
    """
    limit_arrow_batch_size(docs.sparkSession)
    empty_columns = {
        "hit_spans": array().cast(_SPANS_TYPE),
        "item_ids": array().cast("array<string>"),
    }
    annotated = staged = docs.withColumns(empty_columns)
    for block_index, phrases in enumerate(
        _iter_benchmark_blocks(benchmark, window, block_bytes)
    ):
        if block_index:
            previous = staged
            staged = stage(annotated.drop("clean_text"))
            release(previous)
        result = make_text_udf(
            partial(_search_shard, phrases), _CONTAMINATION_SCHEMA, shard_bytes
        )("text", "hit_spans")
        item_ids = array_sort(
            array_compact(array_union("item_ids", result["item_ids"]))
        )
        annotated = with_struct_fields(staged, result.withField("item_ids", item_ids))
    return annotated.withColumn(
        "clean_text", coalesce(col("clean_text").cast("string"), "text")
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Return the rows in which `find_contamination` flags no words, unchanged."""
    annotated = find_contamination(
        docs.select("text", struct("*").alias("row")), benchmark, window
    )
    return annotated.filter("n_hit = 0").select("row.*")


def _iter_benchmark_blocks(
    benchmark: DataFrame, window: int, block_bytes: int
) -> Iterator[_BenchmarkWindows]:
    items = benchmark.select(
        col("item_id").cast("string"), to_utf8_bytes().alias("text")
    ).distinct()
    total_bytes = (
        items.agg(F.sum(length(to_utf8_bytes("item_id")) + length("text"))).first()[0]
        or 0
    )
    num_blocks = total_bytes // block_bytes + 1
    for block_index in range(num_blocks):
        block = items.filter(
            pmod(xxhash64("item_id", "text"), lit(num_blocks)) == block_index
        ).toArrow()
        words = split_words(
            block["text"].combine_chunks(), ASCII_NON_ALPHANUMERIC, lower=True
        )
        (word_ids, vocabulary), (item_indices, starts, lengths) = (
            words.encode(),
            words.windows(window),
        )
        yield _BenchmarkWindows(
            vocabulary,
            word_ids,
            starts + lengths,
            lengths,
            item_indices,
            block["item_id"].combine_chunks(),
        )


def _search_shard(
    phrases: _BenchmarkWindows, texts: pa.Array, earlier_spans: pa.ListArray
) -> pa.StructArray:
    """Index a shard, locate every benchmark window in it, and merge the hits with the spans from earlier blocks."""
    words = split_words(texts, ASCII_NON_ALPHANUMERIC, lower=True)
    word_ids, vocabulary = words.encode()
    index = FMIndex(np.insert(word_ids + _BOUNDARY + 1, words.bounds[1:], _BOUNDARY))
    doc_starts = words.bounds[:-1] + np.arange(len(texts))

    symbols = (
        pc.add(pc.index_in(phrases.vocabulary, vocabulary), _BOUNDARY + 1)
        .fill_null(-1)
        .to_numpy()
    )
    rows, counts = index.search(symbols[phrases.words], phrases.ends, phrases.lengths)
    matched_windows = np.flatnonzero(counts)
    # Deduplicate identical windows so that each match is located only once.
    rows, lengths, match_ids = distinct_pairs(
        rows[matched_windows], phrases.lengths[matched_windows]
    )
    hit_counts = np.zeros(len(rows), np.int64)
    hit_counts[match_ids] = counts[matched_windows]
    starts = index.locate(expand_ranges(rows, hit_counts))
    hit_match_ids = lengths_to_segment_ids(hit_counts)
    item_docs, item_indices = _join_matched_items(
        _find_segment_ids(doc_starts, starts),
        hit_match_ids,
        match_ids,
        phrases.items[matched_windows],
    )

    span_offsets = doc_starts[earlier_spans.value_parent_indices().to_numpy()]
    earlier_starts, earlier_ends = (
        field.to_numpy() + span_offsets for field in earlier_spans.flatten().flatten()
    )
    starts, ends = merge_spans(
        np.append(starts, earlier_starts),
        np.append(starts + lengths[hit_match_ids], earlier_ends),
    )
    span_docs = _find_segment_ids(doc_starts, starts)
    spans = make_struct_array(
        start=starts - doc_starts[span_docs], end=ends - doc_starts[span_docs]
    )
    span_counts = np.bincount(span_docs, minlength=len(texts))
    return make_struct_array(
        n_words=words.counts,
        n_hit=np.bincount(span_docs, ends - starts, len(texts)).astype(np.int64),
        hit_spans=make_list_array(span_counts, spans),
        item_ids=make_list_array(
            np.bincount(item_docs, minlength=len(texts)),
            phrases.item_ids.take(item_indices),
        ),
        clean_text=_remove_word_spans(
            texts, words, span_counts, starts - span_docs, ends - span_docs
        ),
    )


def _find_segment_ids(segment_starts: np.ndarray, positions: np.ndarray) -> np.ndarray:
    return np.searchsorted(segment_starts, positions, "right") - 1


def _join_matched_items(
    doc_indices: np.ndarray,
    doc_match_ids: np.ndarray,
    item_match_ids: np.ndarray,
    item_indices: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Join (document, match) pairs to (match, item) pairs and return the distinct (document, item) pairs."""
    doc_indices, doc_match_ids, _ = distinct_pairs(doc_indices, doc_match_ids)
    item_match_ids, item_indices, _ = distinct_pairs(item_match_ids, item_indices)
    starts = np.searchsorted(item_match_ids, doc_match_ids)
    counts = np.searchsorted(item_match_ids, doc_match_ids, "right") - starts
    return distinct_pairs(
        np.repeat(doc_indices, counts), item_indices[expand_ranges(starts, counts)]
    )[:2]


def _remove_word_spans(
    texts: pa.Array,
    words: Words,
    span_counts: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
) -> pa.Array:
    """Return each text with its spans removed, or null if it has none. Spans use shard-level word indexes."""
    (data, offsets), span_offsets = to_byte_buffer(texts), lengths_to_offsets(
        span_counts
    )
    cleaned = [None] * len(texts)
    for row in np.flatnonzero(span_counts):
        row_spans = slice(span_offsets[row], span_offsets[row + 1])
        clean_ranges = zip(
            [offsets[row], *words.ends[ends[row_spans] - 1]],
            [*words.starts[starts[row_spans]], offsets[row + 1]],
        )
        cleaned[row] = b"".join(
            data[start:end].tobytes() for start, end in clean_ranges
        )
    return pa.array(cleaned, pa.binary())
