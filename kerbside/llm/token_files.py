"""Store a corpus as compressed token ids, sorted by document id.

A token directory contains three Parquet tables, so Spark commits each one as a unit on any file system:

    frequencies   the frequency table shared by all frames, scaled from corpus-wide token counts
    frames        token ids of consecutive documents, encoded as binary `kerbside.llm.rans` frames, each with
                  its `shard`, its `offset` in that shard, and its document ids and lengths
    shards        the global token offset of each shard; written last
"""

import os
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, make_valid_utf8, xxhash64
from tokenizers import Tokenizer

from kerbside.llm.arrays import flatten, make_list_array, lengths_to_offsets
from kerbside.llm.frames import frugal_writes, stage
from kerbside.llm.rans import RansCodec, checksum, scale_counts
from kerbside.llm.texts import (
    Batches,
    to_byte_buffer,
    from_byte_buffer,
    split_batches,
    to_utf8_bytes,
)
from kerbside.llm.tokenizing import Encoder
from kerbside.operators.joins import broadcast_if_small
from kerbside.storage.scratch import release

_FRAME_SCHEMA = "shard int, offset long, n_tokens long, doc_ids array<long>, lengths array<long>, frame binary"
_DOCUMENT_SCHEMA = "shard int, doc_id long, start long, n_tokens long, ids_crc32 long"


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    special_tokens_as_text: bool = False,
    frame_ids: int = 2**20,
) -> None:
    """Tokenize each document, append `end_id`, and write the token ids in ascending `doc_id` order.

    Null or empty text produces only `end_id`. All rows are written, including duplicates. Null document ids
    sort first, and ties are broken by content hash. Empty input produces a directory with no frames.

    Args:
        docs: Documents with `doc_id` and `text` columns. Other columns are ignored.
        path: Output directory. Must be accessible to all executors and not already contain token data.
        tokenizer_file: Path to a `tokenizers` definition file. Only needed on the submitting machine.
        end_id: End-of-document token id.
        special_tokens_as_text: Whether to encode special token strings in the input as ordinary text.
        frame_ids: Maximum number of token ids per frame. A longer document gets its own frame.
    """
    spark = docs.sparkSession
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    id_count = max(end_id, *Tokenizer.from_str(definition).get_vocab().values()) + 1
    id_type = np.dtype("<u2" if id_count <= 2**16 else "<u4")

    texts = docs.select(
        col("doc_id").cast("long"), to_utf8_bytes(make_valid_utf8("text")).alias("text")
    )
    tokenize = partial(_tokenize, definition, special_tokens_as_text, end_id, id_type)
    tokens = stage(texts.mapInArrow(tokenize, "doc_id long, ids binary"))

    token_counts = tokens.select("ids").mapInArrow(
        partial(_count_ids, id_type, id_count), "id long, count long"
    )
    token_counts = (
        token_counts.groupBy("id").agg(F.sum("count").alias("count")).toArrow()
    )
    counts = np.zeros(id_count, np.int64)
    counts[token_counts["id"].to_numpy()] = token_counts["count"].to_numpy()
    frequencies = scale_counts(counts)
    spark.createDataFrame(pa.table({"frequencies": [frequencies]})).write.parquet(
        f"{path}/frequencies"
    )

    sorted_df = tokens.repartitionByRange(
        "doc_id", xxhash64("ids")
    ).sortWithinPartitions("doc_id", xxhash64("ids"))
    frames = sorted_df.mapInArrow(
        partial(_encode_shard, frequencies, id_type, frame_ids), _FRAME_SCHEMA
    )
    with frugal_writes(spark):
        frames.write.parquet(f"{path}/frames")
    release(tokens)

    shard_sizes = (
        spark.read.schema(_FRAME_SCHEMA)
        .parquet(f"{path}/frames")
        .groupBy("shard")
        .agg(F.sum("n_tokens").alias("size"))
    )
    shard_start = F.sum("size").over(Window.orderBy("shard")) - col("size")
    shard_sizes.select("shard", shard_start.alias("shard_start")).write.parquet(
        f"{path}/shards"
    )


def read_tokens(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """Read and decode a token directory. Reading a corrupt frame raises `CorruptFrameError`.

    Returns one row per stored document with `doc_id`, `start` (global token offset), `n_tokens`, `ids_crc32`
    (computed over the token ids as little-endian uint32) and, if `with_ids` is true, `ids`.
    """
    frequencies = flatten(
        spark.read.parquet(f"{path}/frequencies").toArrow()["frequencies"]
    )
    frames = spark.read.schema(_FRAME_SCHEMA).parquet(f"{path}/frames")
    schema = f"{_DOCUMENT_SCHEMA}, ids array<int>" if with_ids else _DOCUMENT_SCHEMA
    documents = frames.mapInArrow(
        partial(_decode_frames, frequencies, with_ids), schema
    )
    with_offsets = documents.join(
        broadcast_if_small(spark.read.parquet(f"{path}/shards")), "shard"
    )
    return with_offsets.withColumn("start", expr("shard_start + start")).drop(
        "shard", "shard_start"
    )


def _tokenize(
    definition: str,
    specials_as_text: bool,
    end_id: int,
    id_type: np.dtype,
    batches: Batches,
) -> Batches:
    # Disable tokenizer parallelism by default, since Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    encoder = None
    for batch in split_batches(batches, "text"):
        encoder = encoder or Encoder(definition, specials_as_text)
        ids, end_offsets = encoder.encode(batch["text"])
        byte_offsets = (
            np.append(0, end_offsets + np.arange(1, len(end_offsets) + 1))
            * id_type.itemsize
        )
        packed = from_byte_buffer(
            np.insert(ids, end_offsets, end_id).astype(id_type), byte_offsets
        )
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "ids": packed.cast(pa.binary())}
        )


def _count_ids(id_type: np.dtype, id_count: int, batches: Batches) -> Batches:
    counts = np.zeros(id_count, np.int64)
    for batch in split_batches(batches, "ids"):
        counts += np.bincount(
            to_byte_buffer(batch["ids"])[0].view(id_type), minlength=id_count
        )
    yield pa.record_batch({"id": np.flatnonzero(counts), "count": counts[counts > 0]})


def _encode_shard(
    frequencies: np.ndarray, id_type: np.dtype, frame_ids: int, batches: Batches
) -> Batches:
    codec = RansCodec(frequencies)
    shard = TaskContext.get().partitionId()
    offset = 0
    for batch in split_batches(batches, "ids", frame_ids * id_type.itemsize):
        data, byte_offsets = to_byte_buffer(batch["ids"])
        ids = data.view(id_type)
        yield pa.record_batch(
            {
                "shard": pa.array([shard], pa.int32()),
                "offset": [offset],
                "n_tokens": [len(ids)],
                "doc_ids": make_list_array([len(batch)], batch["doc_id"]),
                "lengths": [np.diff(byte_offsets) // id_type.itemsize],
                "frame": [codec.encode(ids)],
            }
        )
        offset += len(ids)


def _decode_frames(
    frequencies: np.ndarray, with_ids: bool, batches: Batches
) -> Batches:
    codec = RansCodec(frequencies)
    for row in (
        row for batch in split_batches(batches, "frame") for row in batch.to_pylist()
    ):
        ids, offsets = codec.decode(row["frame"]), lengths_to_offsets(row["lengths"])
        documents = pa.record_batch(
            {
                "shard": np.full(len(row["lengths"]), row["shard"], np.int32),
                "doc_id": pa.array(row["doc_ids"], pa.int64()),
                "start": row["offset"] + offsets[:-1],
                "n_tokens": row["lengths"],
                "ids_crc32": [
                    checksum(doc_tokens) for doc_tokens in np.split(ids, offsets[1:-1])
                ],
            }
        )
        yield (
            documents.append_column(
                "ids", make_list_array(row["lengths"], ids.view(np.int32))
            )
            if with_ids
            else documents
        )
