"""Mine the frequent n-grams of a corpus and map each token to the longest one ending at its position.

The corpus is stored in chunks of a few megabytes, one row per chunk with one state per token. A state is a
node: a unigram, or a longer n-gram identified by its `context` (all but the last word) and `parent` (all but
the first). For each length, chunks shuffle their distinct candidates and partial counts to buckets, which
sum the counts, assign node IDs to the frequent ones and return the IDs. A candidate is only shuffled if its
context and parent are both frequent. Bucketing hashes the whole n-gram, so common words don't cause skew.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit
from xxhash import xxh3_128_digest

from kerbside.llm.arrays import (
    HASH_MULTIPLIER,
    dense_ranks,
    distinct_pairs,
    find_sorted,
    flatten,
    make_list_array,
    lengths_to_offsets,
    stable_argsort,
)
from kerbside.llm.frames import apply_per_group, stage, stage_with_metrics
from kerbside.llm.texts import Batches, split_batches, split_words
from kerbside.storage.scratch import release

CHUNK_BYTES = 6 * 2**20
BUCKET_ENTRIES = 2**20

# State assigned to out-of-vocabulary words.
UNKNOWN_STATE = 0

# Additive smoothing applied to a word's count before taking the logarithm.
PSEUDO_COUNT = 0.5

# A node ID modulo this value is the n-gram's length if it is frequent enough to extend, and 0 otherwise.
_TAGS = 16
MAX_SEQUENCE_LENGTH = _TAGS - 1

_CHUNK_SCHEMA = """chunk long, doc_ids array<long>, trains array<boolean>, lengths array<long>, words binary, states binary,
    candidates long, known array<long>, log_counts array<double>"""
_NODE_REQUEST_SCHEMA = "chunk long, bucket long, contexts array<long>, parents array<long>, counts array<long>"
_NODE_RESPONSE_SCHEMA = f"{_NODE_REQUEST_SCHEMA}, nodes array<long>"
_GAIN_RESPONSE_SCHEMA = "chunk long, bucket long, gains array<double>"
_DOCUMENT_SUMS_SCHEMA = "doc_id long, trains boolean, n_tokens long, n_known long, log_counts double, gain double"


@dataclass(frozen=True)
class NgramCorpus:
    """A corpus with each token mapped to its longest matching n-gram state.

    Attributes:
        chunks: Document chunks with their per-token states.
        levels: One table per n-gram length, from 1, of each `node` with its `context`, `parent` and training `count`.
        tokens: Total number of tokens.
        train_tokens: Number of tokens in training documents.
    """

    chunks: DataFrame
    levels: list[DataFrame]
    tokens: int
    train_tokens: int


def build_ngram_states(
    texts: DataFrame, max_length: int, min_count: int
) -> NgramCorpus:
    """Find all training unigrams, and all n-grams up to `max_length` seen at least `min_count` times in training.

    `texts` has a `doc_id`, a binary `text` and a `trains` flag. A document's tokens are its words followed by
    an end token, which also acts as the start token before its first word. N-grams never extend further back.
    """
    train_tokens = expr(
        "aggregate(zip_with(lengths, trains, (n, own) -> IF(own, n, 0L)), 0L, (a, b) -> a + b)"
    )
    chunks, corpus_metrics = stage_with_metrics(
        texts.mapInArrow(_make_chunks, _CHUNK_SCHEMA),
        candidates=F.sum("candidates"),
        tokens=F.sum(expr("aggregate(lengths, 0L, (a, b) -> a + b)")),
        train_tokens=F.sum(train_tokens),
    )
    levels, level_metrics = [], corpus_metrics
    for length in range(1, max_length + 1):
        buckets = _bucket_count(texts, level_metrics["candidates"])
        requests = chunks.mapInArrow(
            partial(_build_node_requests, length, buckets), _NODE_REQUEST_SCHEMA
        ).groupBy("bucket")
        responses = stage(
            apply_per_group(
                requests,
                partial(_assign_node_ids, length, buckets, min_count),
                _NODE_RESPONSE_SCHEMA,
            )
        )
        nodes_expr = "inline(arrays_zip(nodes, contexts, parents, counts)) AS (node, context, parent, count)"
        levels.append(stage(responses.filter("chunk IS NULL").selectExpr(nodes_expr)))

        chunk_responses = (
            responses.filter("chunk IS NOT NULL")
            .select("chunk", "bucket", "nodes", "counts")
            .groupBy("chunk")
        )
        cogrouped = (
            chunks.withColumn("words", lit(b""))
            .groupBy("chunk")
            .cogroup(chunk_responses)
        )
        updated_chunks = cogrouped.applyInArrow(
            partial(_advance, length, buckets), _CHUNK_SCHEMA
        )
        updated_chunks, level_metrics = stage_with_metrics(
            updated_chunks, candidates=F.sum("candidates")
        )
        release(chunks, responses)
        chunks = updated_chunks
        if not level_metrics["candidates"]:
            break
    return NgramCorpus(
        chunks, levels, corpus_metrics["tokens"], corpus_metrics["train_tokens"]
    )


def sum_over_states(corpus: NgramCorpus, gains: DataFrame) -> DataFrame:
    """Return each document's `doc_id`, its `trains` flag and four sums over its tokens.

    The sums are `n_tokens`, `n_known`, `log_counts` (smoothed log training counts of its words) and the state
    `gain`. `gains` may supply a gain for any frequent `node`. All other nodes contribute 0.
    """
    buckets = _bucket_count(gains, corpus.tokens)
    requests = corpus.chunks.mapInArrow(
        partial(_build_gain_requests, buckets),
        "chunk long, bucket long, nodes array<long>",
    )
    bucketed_gains = gains.withColumn(
        "bucket", expr(f"node DIV {_TAGS} % {buckets}")
    ).groupBy("bucket")
    responses = (
        requests.groupBy("bucket")
        .cogroup(bucketed_gains)
        .applyInArrow(_look_up_gains, _GAIN_RESPONSE_SCHEMA)
    )
    cogrouped = corpus.chunks.groupBy("chunk").cogroup(responses.groupBy("chunk"))
    return cogrouped.applyInArrow(
        partial(_aggregate_chunk, buckets), _DOCUMENT_SUMS_SCHEMA
    )


def _bucket_count(df: DataFrame, entries: int) -> int:
    return max(
        entries // BUCKET_ENTRIES + 1, df.sparkSession.sparkContext.defaultParallelism
    )


def _compress_states(states: np.ndarray) -> bytes:
    """Byte-shuffle and compress the states. Grouping bytes by position helps because most of them are zero."""
    return zstandard.compress(
        states.astype("<i8").view(np.uint8).reshape(-1, 8).T.tobytes(), 1
    )


def _decompress_states(chunk: pa.RecordBatch | pa.Table) -> np.ndarray:
    byte_planes = np.frombuffer(
        zstandard.decompress(chunk["states"][0].as_py()), np.uint8
    ).reshape(8, -1)
    return np.stack(byte_planes, axis=1).view("<i8").ravel()


def _make_chunks(batches: Batches) -> Batches:
    """Tokenise texts into chunks. Initial states index the chunk's `words`: 128-bit digests sorted by bucket."""
    for chunk_index, batch in enumerate(split_batches(batches, "text", CHUNK_BYTES)):
        words = split_words(batch["text"], lower=True)
        word_ids, vocabulary = words.encode()
        digests = b"".join(
            map(xxh3_128_digest, [*vocabulary.to_numpy(zero_copy_only=False), b""])
        )
        digests = np.frombuffer(digests, "<i8").reshape(-1, 2)
        order = stable_argsort(_assign_buckets(*digests.T, 2**32))
        states = stable_argsort(order)[
            np.insert(word_ids, words.bounds[1:], len(vocabulary))
        ]
        yield pa.record_batch(
            {
                "chunk": [TaskContext.get().partitionId() << 32 | chunk_index],
                "doc_ids": make_list_array([len(batch)], batch["doc_id"]),
                "trains": make_list_array([len(batch)], batch["trains"]),
                "lengths": [words.counts + 1],
                "words": [digests[order].tobytes()],
                "states": [_compress_states(states)],
                "candidates": [len(digests)],
                "known": [np.empty(0, np.int64)],
                "log_counts": [np.empty(0)],
            }
        )


def _find_extendable_positions(
    chunk: pa.RecordBatch | pa.Table, states: np.ndarray, length: int
) -> np.ndarray:
    """Return positions where a frequent n-gram of `length` may end. Position 0 looks back to the final end token."""
    is_extendable = states % _TAGS == length - 1
    is_extendable &= np.roll(is_extendable, 1)
    if length > 2:
        is_extendable[lengths_to_offsets(flatten(chunk["lengths"]))[:-1]] = False
    return np.flatnonzero(is_extendable)


class _NgramCandidates:
    """A chunk's distinct candidate n-grams of one length, their end positions, and the candidate index per position."""

    def __init__(self, chunk: pa.RecordBatch | pa.Table, length: int, buckets: int):
        self.states = _decompress_states(chunk)
        if length == 1:
            self.contexts, self.parents = (
                np.frombuffer(chunk["words"][0].as_py(), "<i8").reshape(-1, 2).T
            )
            self.tokens, self.which = np.arange(len(self.states)), self.states
        else:
            self.tokens = _find_extendable_positions(chunk, self.states, length)
            pairs = distinct_pairs(
                self.states[self.tokens - 1], self.states[self.tokens]
            )
            self.contexts, self.parents, self.which = pairs
        self.buckets = _assign_buckets(self.contexts, self.parents, buckets)


def _assign_buckets(
    contexts: np.ndarray, parents: np.ndarray, buckets: int
) -> np.ndarray:
    """Assign buckets by hash range, so candidate order does not depend on the number of buckets."""
    hashes = (
        contexts.astype(np.uint64) * HASH_MULTIPLIER + parents.astype(np.uint64)
    ) * HASH_MULTIPLIER
    return ((hashes >> 32) * np.uint64(buckets) >> 32).astype(np.int64)


def _partition_by_bucket(
    chunk: pa.RecordBatch, buckets: np.ndarray, **columns: np.ndarray
) -> pa.RecordBatch:
    """Group a chunk's entries into one row of list columns per non-empty bucket."""
    order, (bucket_ids, sizes) = stable_argsort(buckets), np.unique(
        buckets, return_counts=True
    )
    list_columns = {
        name: make_list_array(sizes, values[order]) for name, values in columns.items()
    }
    return pa.record_batch(
        {
            "chunk": np.full(len(bucket_ids), chunk["chunk"][0].as_py()),
            "bucket": bucket_ids,
            **list_columns,
        }
    )


def _flatten_in_bucket_order(replies: pa.Table, column: str) -> np.ndarray:
    return flatten(replies.select(["bucket", column]).sort_by("bucket")[column])


def _gather_responses(
    replies: pa.Table, buckets: np.ndarray, column: str
) -> np.ndarray:
    """Restore response values to the order the chunk's entries had before `_partition_by_bucket`."""
    values = _flatten_in_bucket_order(replies, column)
    reordered = np.empty_like(values)
    reordered[stable_argsort(buckets)] = values
    return reordered


def _build_node_requests(length: int, buckets: int, batches: Batches) -> Batches:
    for chunk in split_batches(batches, "states", max_bytes=0):
        candidates = _NgramCandidates(chunk, length, buckets)
        is_train = np.repeat(flatten(chunk["trains"]), flatten(chunk["lengths"]))[
            candidates.tokens
        ]
        counts = np.bincount(
            candidates.which[is_train], minlength=len(candidates.buckets)
        )
        yield _partition_by_bucket(
            chunk,
            candidates.buckets,
            contexts=candidates.contexts,
            parents=candidates.parents,
            counts=counts,
        )


def _assign_node_ids(
    length: int, buckets: int, min_count: int, questions: pa.Table
) -> pa.Table:
    """Return one row of candidate node IDs per chunk, plus a row with a null `chunk` that lists the new nodes."""
    bucket = questions["bucket"][0].as_py()
    contexts, parents, inverse = distinct_pairs(
        flatten(questions["contexts"]), flatten(questions["parents"])
    )
    counts = np.bincount(inverse, flatten(questions["counts"])).astype(np.int64)
    keep_mask = counts >= (1 if length == 1 else min_count)
    nodes = np.where(
        keep_mask,
        (np.cumsum(keep_mask) * buckets + bucket) * _TAGS
        + length * (counts >= min_count),
        UNKNOWN_STATE,
    )

    sizes = questions["counts"].combine_chunks().value_lengths().to_numpy()
    responses = questions.select(["chunk", "bucket"]).append_column(
        "nodes", make_list_array(sizes, nodes[inverse])
    )
    if length == 1:
        responses = responses.append_column(
            "counts", make_list_array(sizes, counts[inverse])
        )
        contexts = parents = np.full(len(keep_mask), UNKNOWN_STATE)
    node_columns = {
        "contexts": contexts,
        "parents": parents,
        "counts": counts,
        "nodes": nodes,
    }
    new_nodes = pa.table(
        {name: [values[keep_mask]] for name, values in node_columns.items()}
    )
    return pa.concat_tables([responses, new_nodes], promote_options="default").select(
        ["chunk", "bucket", *node_columns]
    )


def _advance(length: int, buckets: int, chunk: pa.Table, replies: pa.Table) -> pa.Table:
    columns = {name: chunk[name] for name in chunk.column_names}
    if length == 1:
        word_ids = _decompress_states(chunk)
        counts = _flatten_in_bucket_order(replies, "counts")
        states = _flatten_in_bucket_order(replies, "nodes")[word_ids]
        columns["known"] = [_sum_per_document(chunk, np.sign(counts)[word_ids])]
        columns["log_counts"] = [
            _sum_per_document(chunk, np.log(counts + PSEUDO_COUNT)[word_ids])
        ]
    else:
        candidates = _NgramCandidates(chunk, length, buckets)
        nodes = _gather_responses(replies, candidates.buckets, "nodes")[
            candidates.which
        ]
        states = candidates.states
        states[candidates.tokens] = np.where(
            nodes == UNKNOWN_STATE, states[candidates.tokens], nodes
        )
    columns |= {
        "states": [_compress_states(states)],
        "candidates": [len(_find_extendable_positions(chunk, states, length + 1))],
    }
    return pa.table(columns)


def _build_gain_requests(buckets: int, batches: Batches) -> Batches:
    for chunk in split_batches(batches, "states", max_bytes=0):
        nodes, _ = dense_ranks(_decompress_states(chunk))
        nodes = nodes[nodes % _TAGS > 0]
        yield _partition_by_bucket(chunk, nodes // _TAGS % buckets, nodes=nodes)


def _look_up_gains(questions: pa.Table, known: pa.Table) -> pa.Table:
    requested = questions["nodes"].combine_chunks()
    known = known.sort_by("node")
    found, row_indices = find_sorted(known["node"].to_numpy(), flatten(requested))
    gains = np.zeros(len(requested.flatten()))
    gains[found] = known["gain"].to_numpy()[row_indices]
    return questions.drop_columns("nodes").append_column(
        "gains", make_list_array(requested.value_lengths().to_numpy(), gains)
    )


def _aggregate_chunk(buckets: int, chunk: pa.Table, replies: pa.Table) -> pa.Table:
    nodes, inverse = dense_ranks(_decompress_states(chunk))
    is_frequent = nodes % _TAGS > 0
    gains = np.zeros(len(nodes))
    gains[is_frequent] = _gather_responses(
        replies, nodes[is_frequent] // _TAGS % buckets, "gains"
    )
    doc_columns = (
        chunk[name].combine_chunks().flatten()
        for name in ("doc_ids", "trains", "lengths", "known", "log_counts")
    )
    names = ["doc_id", "trains", "n_tokens", "n_known", "log_counts", "gain"]
    return pa.table([*doc_columns, _sum_per_document(chunk, gains[inverse])], names)


def _sum_per_document(chunk: pa.Table, values: np.ndarray) -> np.ndarray:
    return np.add.reduceat(values, lengths_to_offsets(flatten(chunk["lengths"]))[:-1])
