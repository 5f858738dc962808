"""Lossless round-trip tests for the entropy codec, tokenizer and token files."""

import os
import struct
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from kerbside.llm.queries import token_index
from kerbside.llm.rans import BLOCK_IDS, RansCodec, CorruptFrameError, scale_counts
from kerbside.llm.token_files import read_tokens, write_tokens
from kerbside.llm.tokenizing import Encoder
from kerbside.session import derive_session
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.llm.corpora import (
    documents,
    generate_text,
    with_conflicting_columns,
    with_edge_case_rows,
)


@pytest.fixture(scope="module")
def vocabulary() -> Path:
    return Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.json"


@pytest.fixture(scope="module")
def plain_ids(vocabulary):
    tokenizer = Tokenizer.from_file(str(vocabulary))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(request, vocabulary):
    tokenizer_json = vocabulary.with_name(request.param).read_text(encoding="utf-8")
    return Encoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


def make_skewed_ids_and_coder(count):
    ids = np.minimum(np.random.default_rng(count).zipf(1.3, count), 70_000)
    return ids, RansCodec(scale_counts(np.bincount(ids, minlength=70_001)))


@pytest.mark.parametrize(
    "count", [0, 1, 31, 33, BLOCK_IDS, BLOCK_IDS + 1, 5 * BLOCK_IDS - 7]
)
def test_frames_of_any_length_round_trip(count):
    ids, codec = make_skewed_ids_and_coder(count)
    assert np.array_equal(codec.decode(codec.encode(ids)), ids)


def test_frame_size_is_near_entropy_and_blocks_decode_independently():
    ids, codec = make_skewed_ids_and_coder(10 * BLOCK_IDS)
    frame = codec.encode(ids)
    counts = np.unique(ids, return_counts=True)[1]
    assert 8 * len(frame) < 1.03 * -np.sum(counts * np.log2(counts / len(ids)))
    assert np.array_equal(
        codec.decode(frame, slice(7, 8)), ids[7 * BLOCK_IDS : 8 * BLOCK_IDS]
    )


def test_detects_corruption_and_frequency_table_mismatch():
    # The corruption is synthetic.
    ids, codec = make_skewed_ids_and_coder(2 * BLOCK_IDS)
    frame = codec.encode(ids)
    bit_flipped = frame[:-50] + bytes([frame[-50] ^ 1]) + frame[-49:]
    for corrupt_frame in (bit_flipped, frame[:-4], frame[:100], b""):
        with pytest.raises(CorruptFrameError):
            codec.decode(corrupt_frame)
    assert np.array_equal(codec.decode(bit_flipped, slice(1)), ids[:BLOCK_IDS])
    with pytest.raises(CorruptFrameError, match="table"):
        make_skewed_ids_and_coder(50)[1].decode(frame)
    with pytest.raises(ValueError, match="lacks"):
        codec.encode(np.array([0]))


_TEXT_FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0 　aB7é日😀'.",
    " ",
    "'s",
    "'ll",
    "word",
    "<|endoftext|>",
]
_TEXT_FRAGMENTS += [*",;:!?×<", "word.", "...", "?!"]


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(_TEXT_FRAGMENTS), max_size=25).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoders, texts):
    encoder, tokenizer = encoders
    ids, end_offsets = encoder.encode(pa.array(texts))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        token_ids.tolist() for token_ids in np.split(ids, end_offsets[:-1])
    ] == expected


@pytest.mark.parametrize("added", ["e.g.", "user:", "two words"])
def test_added_tokens_are_not_split(vocabulary, added):
    tokenizer = Tokenizer.from_file(str(vocabulary))
    text = f"Say {added} and stop."
    tokenizer.add_tokens([added])
    ids, _ = Encoder(tokenizer.to_str()).encode(pa.array([text]))
    assert (
        tokenizer.token_to_id(added) in ids
        and ids.tolist() == tokenizer.encode(text).ids
    )


@pytest.mark.parametrize("end_id", [2, 100_000])
def test_edge_case_rows_round_trip_in_id_order_across_shards(
    spark, tmp_path, vocabulary, plain_ids, end_id
):
    spark = derive_session(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
    rows = with_edge_case_rows(
        [*(generate_text(i, 80) for i in range(40)), generate_text(50, 30_000)]
    )
    docs_df = with_conflicting_columns(documents(spark, rows))
    path = str(tmp_path / "tokens")
    write_tokens(docs_df, path, str(vocabulary), end_id, frame_ids=500)
    actual = sorted(read_tokens(spark, path).collect(), key=lambda row: row.start)
    expected = [(doc_id, [*plain_ids(text), end_id]) for doc_id, text in rows]
    assert_same_rows([(row.doc_id, row.ids) for row in actual], expected)
    assert [row.doc_id for row in actual] == [
        None,
        None,
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
    ]
    assert [row.start for row in actual] == [
        0,
        *accumulate(len(row.ids) for row in actual[:-1]),
    ]
    assert pq.read_table(f"{path}/shards").num_rows > 4
    with pytest.raises(AnalysisException, match="already exists"):
        write_tokens(docs_df.limit(0), path, str(vocabulary), end_id)


def test_token_index_matches_reference_on_sample_corpus(spark, data_dir, plain_ids):
    expected, start = [], 0
    for row in (
        pq.read_table(f"{data_dir}/documents.parquet").sort_by("doc_id").to_pylist()
    ):
        ids = [*plain_ids(row["text"]), 2]
        expected.append(
            (
                row["doc_id"],
                start,
                len(ids),
                zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)),
            )
        )
        start += len(ids)
    assert collect_sorted_rows(token_index(spark, data_dir)) == expected
