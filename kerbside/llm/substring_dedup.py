"""Exact substring deduplication across a corpus using suffix arrays (Lee et al., 2022).

A suffix array of the whole corpus would not fit on one machine, so the work is sharded:

1. Split texts into chunks so that identical windows get the same key. The first pass shuffles only keys.
   A chunk whose key occurs once contains no duplicates and is filtered out.
2. Aggregate the remaining chunks into distinct chunks with counts, so each is processed only once,
   and hash-partition them by key. Chunks of a skewed key that exceeds the shard size are split more finely.
3. Sort each shard's suffixes bucket by bucket with a difference cover, making identical windows adjacent.
4. Join the repeated windows back to every occurrence of their chunk and merge them into spans.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    arrow_udf,
    col,
    collect_list,
    collect_set,
    count,
    first,
    inline,
    length,
    lit,
    make_valid_utf8,
    pmod,
    sha2,
    struct,
    substring,
    transform,
    unhex,
    xxhash64,
    zip_with,
)

from kerbside.llm.anchors import Cutter
from kerbside.llm.arrays import (
    expand_ranges,
    flatten,
    make_list_array,
    merge_spans,
    make_struct_array,
)
from kerbside.llm.frames import (
    DOCUMENT_KEY,
    document_key,
    apply_per_group,
    stage,
    stage_with_metrics,
    with_list_column,
)
from kerbside.llm.suffix_array import BlockwiseSuffixSorter, substrings
from kerbside.llm.texts import Batches, to_byte_buffer, split_batches, to_utf8_bytes
from kerbside.operators.joins import broadcast_if_small
from kerbside.storage.scratch import release

ANCHOR_BYTES = 40
BUCKET_SUFFIXES = 2**16

_PIECE_SCHEMA = "start long, key long, text binary, copies long"
_SPANS_TYPE = "array<struct<start: long, end: long>>"


def remove_repeated_bytes(
    docs: DataFrame, window: int = 200, shard_bytes: int = 2**21
) -> DataFrame:
    """Remove every `window`-byte substring of UTF-8 text that occurs more than once in the corpus.

    All occurrences are removed, including the first, within or across documents, and they may overlap.
    Matches are found on the original input and never cross document boundaries. Each row is a separate
    document regardless of its id, so duplicate rows match each other. Null text is treated as empty,
    and empty input produces empty output.

    Args:
        docs: Documents with a `doc_id` and a `text` of any length.
        window: Minimum length of a repeated substring, in bytes.
        shard_bytes: Approximate bytes of text per suffix array. Does not affect the result.

    Returns:
        The documents with these columns added or replaced: `removed_spans` (maximal half-open
        byte ranges), `kept_bytes`, and `clean_text`, in which partially removed characters are
        replaced with U+FFFD.
    """
    cutter = Cutter(window, min(ANCHOR_BYTES, (window + 1) // 2))
    texts = docs.select(
        *document_key(docs),
        to_utf8_bytes().alias("text"),
        lit(1).cast("long").alias("copies"),
    )
    texts = texts.filter(length("text") >= window)
    unique_starts = stage(_find_unique_pieces(texts, cutter))
    chunks = stage(
        _pieces(texts.join(unique_starts, DOCUMENT_KEY, "left"), DOCUMENT_KEY, cutter)
    )
    release(unique_starts)

    repeated_spans = _find_repeated_spans(chunks, DOCUMENT_KEY, cutter, shard_bytes)
    removed_spans = stage(_collect_removed_spans(repeated_spans, DOCUMENT_KEY))
    release(repeated_spans)

    segments = _slice_between_spans(to_utf8_bytes(), col("removed_spans"))
    utf8_segments = transform(segments, lambda segment: make_valid_utf8(segment))
    output_cols = {
        "kept_bytes": array_join(segments, "").cast("binary"),
        "clean_text": array_join(utf8_segments, ""),
    }
    return with_list_column(docs, removed_spans, "removed_spans").withColumns(
        output_cols
    )


def _find_unique_pieces(texts: DataFrame, cutter: Cutter) -> DataFrame:
    """Collect, per document, the start offsets of chunks whose anchor occurs only once in the corpus."""
    keys = texts.mapInArrow(
        partial(_emit_anchor_keys, cutter),
        "key_id long, key_text long, start long, key long, sites long",
    )
    location_aggs = (first(name).alias(name) for name in (*DOCUMENT_KEY, "start"))
    unique_keys = (
        keys.groupBy("key")
        .agg(F.sum("sites").alias("sites"), *location_aggs)
        .filter("sites = 1")
    )
    return unique_keys.groupBy(*DOCUMENT_KEY).agg(collect_list("start").alias("lone"))


def _pieces(texts: DataFrame, owner: Sequence[str], cutter: Cutter) -> DataFrame:
    """Split texts into chunks, skipping those whose start offsets are listed in the `lone` column."""
    schema = f"{texts.select(*owner).schema.toNullable().toDDL()}, {_PIECE_SCHEMA}"
    return texts.mapInArrow(partial(_extract_pieces, owner, cutter), schema)


def _find_repeated_spans(
    chunks: DataFrame, owner: Sequence[str], cutter: Cutter, shard_bytes: int
) -> DataFrame:
    """Return the staged `start` and `end` offsets of repeated spans in each source text.

    The `owner` columns identify the source text. Releases the staged `chunks`.
    """
    digest = unhex(sha2("text", 256)).alias("digest")
    distinct_chunks = chunks.groupBy("key", "text").agg(F.sum("copies").alias("copies"))
    distinct_chunks, metrics = stage_with_metrics(
        distinct_chunks, size=F.sum(length("text"))
    )
    key_sizes = distinct_chunks.groupBy("key").agg(F.sum(length("text")).alias("size"))
    skewed_keys, skew_metrics = stage_with_metrics(
        key_sizes.filter(col("size") > shard_bytes), count=count("*")
    )
    # Once anchors reach the window length, a key identifies one window and has only a few distinct chunks.
    needs_split = skew_metrics["count"] and cutter.anchor < cutter.window

    unskewed = (
        distinct_chunks.join(broadcast_if_small(skewed_keys), "key", "anti")
        if needs_split
        else distinct_chunks
    )
    shards = unskewed.withColumn(
        "shard", pmod(xxhash64("key"), lit(metrics["size"] // shard_bytes + 1))
    )
    search = partial(_search_shard, cutter.window)
    matches = apply_per_group(
        shards.groupBy("shard"), search, "text binary, first long, last long"
    )
    matches = matches.select(digest, "first", "last")
    to_release = [chunks, distinct_chunks, skewed_keys]
    if needs_split:
        skewed = distinct_chunks.join(broadcast_if_small(skewed_keys), "key", "semi")
        finer_cutter = cutter.finer()
        skewed = skewed.select(
            digest.alias("parent"),
            "text",
            "copies",
            array().cast("array<long>").alias("lone"),
        )
        to_release.append(
            _find_repeated_spans(
                stage(_pieces(skewed, ["parent"], finer_cutter)),
                ["parent"],
                finer_cutter,
                shard_bytes,
            )
        )
        # Sub-chunks produce overlapping spans. Merge them first to limit fan-out in the join to every copy of the parent.
        matches = matches.union(
            _collect_removed_spans(to_release[-1], ["parent"]).select(
                "parent", inline("removed_spans")
            )
        )

    matches = stage(matches)
    occurrences = chunks.select(*owner, "start", digest).join(
        broadcast_if_small(matches), "digest"
    )
    repeated_spans = stage(
        occurrences.selectExpr(*owner, "start + first AS start", "start + last AS end")
    )
    release(matches, *to_release)
    return repeated_spans


def _collect_removed_spans(
    repeated_spans: DataFrame, owner: Sequence[str]
) -> DataFrame:
    """Group spans by the `owner` columns and merge them into a `removed_spans` array of maximal ranges."""
    spans = repeated_spans.groupBy(*owner).agg(
        collect_set(struct("start", "end")).alias("spans")
    )
    return spans.select(
        *owner,
        arrow_udf(_merge_span_lists, _SPANS_TYPE)("spans").alias("removed_spans"),
    )


def _emit_anchor_keys(cutter: Cutter, batches: Batches) -> Batches:
    for batch in split_batches(batches, "text"):
        chunks = cutter.cut(batch["text"].to_pylist())
        doc_keys = {name: batch[name].take(chunks["row"]) for name in DOCUMENT_KEY}
        yield pa.record_batch(
            {**doc_keys, **{name: chunks[name] for name in ("start", "key", "sites")}}
        )


def _extract_pieces(owner: Sequence[str], cutter: Cutter, batches: Batches) -> Batches:
    for batch in split_batches(batches, "text", 2**20):
        texts = batch["text"].to_pylist()
        chunks = cutter.cut(texts)
        unique_positions = batch[
            "lone"
        ].value_parent_indices().to_numpy() << 32 | flatten(batch["lone"])
        chunks = chunks.filter(
            ~np.isin(
                chunks["row"].to_numpy() << 32 | chunks["start"].to_numpy(),
                unique_positions,
            )
        )
        # Limit the batch size: chunks overlap, so their total size can be many times that of the input.
        for chunk_batch in pa.table(chunks).to_batches(max_chunksize=8192):
            locations = zip(
                *(
                    chunk_batch[name].to_numpy().tolist()
                    for name in ("row", "start", "end")
                )
            )
            yield pa.record_batch(
                {
                    **{name: batch[name].take(chunk_batch["row"]) for name in owner},
                    "start": chunk_batch["start"],
                    "key": chunk_batch["key"],
                    "text": pa.array(
                        [texts[row][start:end] for row, start, end in locations],
                        pa.binary(),
                    ),
                    "copies": batch["copies"].take(chunk_batch["row"]),
                }
            )


def _search_shard(window: int, shard: pa.Table) -> pa.Table:
    """Return the byte ranges covered by repeated windows in a shard's chunks.

    The window at the start of a suffix is repeated if its chunk has more than one copy, or if an
    adjacent suffix in the suffix array starts with the same window.
    """
    data, offsets = to_byte_buffer(shard["text"].combine_chunks())
    text, lengths = data.tobytes(), np.diff(offsets)
    windows = substrings(text, window)
    has_copies = np.repeat(shard["copies"].to_numpy() > 1, lengths)
    suffixes = expand_ranges(offsets[:-1], lengths - window + 1)

    is_repeated = np.zeros(len(text), bool)
    prev_suffix = suffixes[:0]
    for bucket in BlockwiseSuffixSorter(text).buckets(suffixes, BUCKET_SUFFIXES):
        bucket = np.append(prev_suffix, bucket)
        prefixes = windows[bucket]
        is_match = prefixes[1:] == prefixes[:-1]
        is_repeated[
            np.concatenate(
                [
                    bucket[1:][is_match],
                    bucket[:-1][is_match],
                    bucket[has_copies[bucket]],
                ]
            )
        ] = True
        prev_suffix = bucket[-1:]

    starts = np.flatnonzero(is_repeated)
    rows = np.searchsorted(offsets, starts, "right") - 1
    rows, span_starts, span_ends = _merge_spans_by_group(
        rows, starts - offsets[rows], starts - offsets[rows] + window
    )
    return pa.table(
        {"text": shard["text"].take(rows), "first": span_starts, "last": span_ends}
    )


def _merge_span_lists(spans: pa.Array) -> pa.Array:
    starts, ends = (field.to_numpy() for field in spans.flatten().flatten())
    rows, starts, ends = _merge_spans_by_group(
        spans.value_parent_indices().to_numpy(), starts, ends
    )
    return make_list_array(
        np.bincount(rows, minlength=len(spans)),
        make_struct_array(start=starts, end=ends),
    )


def _merge_spans_by_group(
    group_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, ...]:
    starts, ends = merge_spans(group_ids << 32 | starts, group_ids << 32 | ends)
    return starts >> 32, starts & 0xFFFFFFFF, ends & 0xFFFFFFFF


def _slice_between_spans(text: Column, spans: Column) -> Column:
    """Return the segments outside the spans, as strings that may start or end mid-character."""

    def extract_segments(text_bytes: Column) -> Column:
        starts = array_prepend(spans["end"], lit(0).cast("long"))
        ends = array_append(spans["start"], length(text_bytes).cast("long"))
        return zip_with(
            starts,
            ends,
            lambda start, end: substring(text_bytes, start + 1, end - start).cast(
                "string"
            ),
        )

    # Bind the text to a lambda variable so it is cast to binary once rather than once per span.
    return transform(array(text), extract_segments)[0]
