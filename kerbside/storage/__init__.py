"""Table storage and scratch space on any file system accessible to Spark."""

# Target Parquet input size per merge task. Row groups can't be split, so this is also the row group size limit.
SPLIT_BYTES = 32 * 2**20

# Even at its fastest level, Zstandard compresses IDs and JSON payloads far better than Spark's default, Snappy.
WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.block.size": SPLIT_BYTES,
}
