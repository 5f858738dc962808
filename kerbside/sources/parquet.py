"""Batch and streaming readers for Parquet tables stored as a single file or a directory."""

import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.streaming import DataStreamReader

from kerbside.storage.folder import Folder

# Maximum micro-batch size when processing a backlog. Limits how much data is cached or shuffled at once,
# and how much work is lost if the application fails.
MAX_BATCH_BYTES = 2 * 2**40

# Pass as `files_per_batch` to process the entire backlog in one micro-batch.
ALL_FILES = 2**31 - 1


def read_parquet(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read a snapshot of a Parquet table. Pass `schema` to skip the schema inference job."""
    return (spark.read if schema is None else spark.read.schema(schema)).parquet(path)


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a Parquet table as a stream, processing each file once."""
    schema = read_parquet(spark, path, schema).schema
    if Folder(spark, path).is_file():
        # The streaming file source rejects a single-file path, but accepts a glob matching only that file.
        parent, separator, file_name = path.rpartition("/")
        path = parent + separator + build_glob([file_name])
    return file_stream_reader(spark, schema, files_per_batch).parquet(path)


def file_stream_reader(
    spark: SparkSession, schema: StructType | str, files_per_batch: int | None = None
) -> DataStreamReader:
    """Build a recursive file stream reader that fails if a file is deleted before it is read."""
    # By default Spark stops tracking files after a week. It would then skip new files with an old
    # modification time, and reprocess overwritten ones.
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, maxFileAge="3650000d", ignoreMissingFiles=False
    )
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.option("maxBytesPerTrigger", MAX_BATCH_BYTES)


def build_glob(names: Iterable[str]) -> str:
    """Build a glob pattern that matches exactly the given file names."""
    return (
        "{"
        + ",".join(re.sub(r"[\\*?\[\]{},^]", r"\\\g<0>", name) for name in names)
        + "}"
    )
