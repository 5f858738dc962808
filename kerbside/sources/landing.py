"""Landing zone source. Dataset X arrives as files named exactly X.json, at any directory depth."""

from collections.abc import Sequence
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    left,
    length,
    substring_index,
    timestamp_micros,
    when,
)

from kerbside.storage.folder import Folder

# (file count, total size in bytes)
FileTotals = tuple[int, int]

_BYTES_PER_TASK = 128 * 2**20


def dataset_from_path(path: Column | str, datasets: Sequence[str]) -> Column:
    """Extract the dataset name from a file path, or return null if it is not in `datasets`."""
    file_name = substring_index(path, "/", -1)
    return when(
        file_name.isin([f"{dataset}.json" for dataset in datasets]),
        left(file_name, length(file_name) - 5),
    )


class LandingFolder:
    """Lists and reads landing files. Reads return one row per file: `dataset`, `source_file`, `landed_at`, `text`.

    Files are listed and read on the executors using Arrow file systems. Spark's built-in file sources
    would skip empty files and hidden directories, truncate modification times to milliseconds, and
    list the whole tree again for every dataset.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._tasks = spark.sparkContext.defaultParallelism
        self._root = Folder(spark, path).qualified()

    def listing(self) -> DataFrame:
        """List all files with their relative `file_path`, `size_bytes` and `modified_at`."""
        filesystem, root = self._file_system()
        selectors = _split_tree(filesystem, root, 4 * self._tasks)

        def list_files(batches):
            for index in (
                index for batch in batches for index in batch["id"].to_pylist()
            ):
                directory, recursive = selectors[index]
                entries = filesystem.get_file_info(
                    fs.FileSelector(directory, recursive=recursive)
                )
                files = [entry for entry in entries if entry.is_file]
                yield pa.record_batch(
                    {
                        "file_path": pa.array(
                            [entry.path[len(root) + 1 :] for entry in files],
                            pa.string(),
                        ),
                        "size_bytes": pa.array(
                            [entry.size for entry in files], pa.int64()
                        ),
                        "modified_at": pa.array(
                            [entry.mtime_ns // 1000 for entry in files], pa.int64()
                        ),
                    }
                )

        indices_df = self._spark.range(
            len(selectors), numPartitions=min(len(selectors), self._tasks)
        )
        files_df = indices_df.mapInArrow(
            list_files, "file_path STRING, size_bytes BIGINT, modified_at BIGINT"
        )
        return files_df.withColumn("modified_at", timestamp_micros("modified_at"))

    def files_of(self, datasets: Sequence[str]) -> DataFrame:
        """List the files that belong to the given datasets, adding a `dataset` column."""
        return (
            self.listing()
            .withColumn("dataset", dataset_from_path("file_path", datasets))
            .filter("dataset IS NOT NULL")
        )

    def open(self, files_df: DataFrame, amount: FileTotals | None = None) -> DataFrame:
        """Read the files listed by `files_of`, failing if any is missing. Files listed as empty are read as empty.

        Pass `amount` (file count, total bytes) to skip the aggregation job that determines the task count.
        """
        filesystem, root = self._file_system()

        def read_files(batches):
            for row in (row for batch in batches for row in batch.to_pylist()):
                with filesystem.open_input_stream(
                    f"{root}/{row['path']}", compression=None
                ) as stream:
                    yield pa.RecordBatch.from_pylist(
                        [
                            {
                                **row,
                                "content": stream.read() if row["size_bytes"] else b"",
                            }
                        ]
                    )

        file_count, total_bytes = (
            amount or files_df.agg(count("*"), F.sum("size_bytes")).first()
        )
        num_tasks = max(
            min(file_count, self._tasks), (total_bytes or 0) // _BYTES_PER_TASK, 1
        )
        metadata_df = files_df.selectExpr(
            "dataset",
            "file_path AS path",
            "size_bytes",
            "unix_micros(modified_at) AS micros",
        )
        output_schema = (
            "dataset STRING, path STRING, size_bytes LONG, micros LONG, content BINARY"
        )
        return (
            metadata_df.repartition(num_tasks, "path")
            .mapInArrow(read_files, output_schema)
            .selectExpr(
                "dataset",
                "path source_file",
                "timestamp_micros(micros) landed_at",
                "string(content) text",
            )
        )

    def _file_system(self) -> tuple[fs.FileSystem, str]:
        scheme, _, location = self._root.partition(":")
        return fs.FileSystem.from_uri(
            f"{'s3' if scheme == 's3a' else scheme}:{quote(location, safe='/:@')}"
        )


def _split_tree(
    filesystem: fs.FileSystem, root: str, target_splits: int
) -> list[tuple[str, bool]]:
    """Split a directory tree breadth-first into (directory, recursive) pairs, aiming for `target_splits` subtrees."""
    visited, frontier = [], [root]
    while 0 < len(frontier) < target_splits:
        visited += frontier
        entries = (
            entry
            for directory in frontier
            for entry in filesystem.get_file_info(fs.FileSelector(directory))
        )
        frontier = [
            entry.path for entry in entries if entry.type == fs.FileType.Directory
        ]
    return [(directory, False) for directory in visited] + [
        (directory, True) for directory in frontier
    ]
