"""Scratch space in the shared folder that the cluster names in `spark.checkpoint.dir`."""

import tempfile
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from kerbside.storage.buckets import read_bucketed, write_bucketed
from kerbside.storage.folder import TemporaryFolder

_current_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)
_folders: WeakKeyDictionary[DataFrame, TemporaryFolder] = WeakKeyDictionary()


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Create an empty directory shared by all executors. It is deleted when its scope or the application exits."""
    return _new_folder(spark, label).path


def create_hidden_scratch_dir(spark: SparkSession, parent: str) -> TemporaryFolder:
    """Create a hidden scratch directory under `parent`, so files can be moved out by rename instead of copied."""
    return _register_cleanup(TemporaryFolder(spark, parent, "_scratch"))


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch directories that the current thread created within the block."""
    with ExitStack() as scope:
        scope.callback(_current_scope.reset, _current_scope.set(scope))
        yield


def materialize(
    df: DataFrame, compression: str | None = None, partition_by: str | None = None
) -> DataFrame:
    """Write a DataFrame to a scratch table and read it back, so it is computed only once.

    This truncates the lineage and survives executor loss. It also gives the planner accurate size
    statistics, so a later join broadcasts the result only if it is small, and otherwise shuffles
    both sides, which lets adaptive query execution (AQE) split skewed partitions.
    """
    scratch_dir = _new_folder(df.sparkSession, "table")
    df.write.parquet(
        f"{scratch_dir.path}/rows", partitionBy=partition_by, compression=compression
    )
    materialized_df = df.sparkSession.read.schema(df.schema).parquet(
        f"{scratch_dir.path}/rows"
    )
    _folders[materialized_df] = scratch_dir
    return materialized_df


def materialize_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize a DataFrame and collect aggregate metrics in the same pass."""
    observation = Observation()
    materialized_df = materialize(
        df.observe(observation, *(expr.alias(name) for name, expr in metrics.items()))
    )
    return materialized_df, observation.get


def materialize_bucketed(
    df: DataFrame, columns: Sequence[str], buckets: int, shuffle: bool = True
) -> DataFrame:
    """Materialize a DataFrame bucketed by `columns`, so later joins on those columns don't shuffle it."""
    scratch_dir = _new_folder(df.sparkSession, "table")
    path = f"{scratch_dir.qualified()}/rows"
    write_bucketed(df, path, columns, buckets, shuffle)
    materialized_df = read_bucketed(
        df.sparkSession, path, df.schema.toNullable(), columns, buckets
    )
    _folders[materialized_df] = scratch_dir
    return materialized_df


def release(*dfs: DataFrame) -> None:
    """Delete the scratch files of materialized DataFrames that won't be read again. Other DataFrames are ignored."""
    for df in dfs:
        if scratch_dir := _folders.pop(df, None):
            scratch_dir.remove()


def _new_folder(spark: SparkSession, label: str) -> TemporaryFolder:
    return _register_cleanup(
        TemporaryFolder(spark, _shared_root(spark), f"kerbside-{label}")
    )


def _register_cleanup(scratch_dir: TemporaryFolder) -> TemporaryFolder:
    if scope := _current_scope.get():
        scope.callback(scratch_dir.remove)
    return scratch_dir


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master == "local" or sc.master.startswith("local["):
        return f"file:{tempfile.gettempdir()}"
    raise ValueError(
        "Set spark.checkpoint.dir to a folder that every executor can reach."
    )
