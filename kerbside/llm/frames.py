"""DataFrame helpers for staging intermediate results and joining them to documents with arbitrary extra columns."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Observation, SparkSession
from pyspark.sql.functions import array, coalesce, col, crc32, lit, xxhash64

from kerbside.operators.joins import broadcast_if_small
from kerbside.storage.scratch import materialize

_WRITE_SETTINGS = {
    # Shuffle files are never read again once a result is materialized.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Rows can be several megabytes. Small row groups and frequent size checks bound writer and reader memory.
    "parquet.block.size": str(16 * 2**20),
    "parquet.page.size.row.check.min": "1",
}

_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARROW_BATCH_BYTES = 12 * 2**20

DOCUMENT_KEY = ["key_id", "key_text"]


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the size of Arrow batches sent to Python for the rest of the session, unless already configured.

    Each batch is copied several times outside the executor's heap. The limit does not affect results.
    """
    if spark.conf.get(_ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(_ARROW_BATCH_SETTING, _ARROW_BATCH_BYTES)


@contextmanager
def frugal_writes(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable low-memory writes and shuffle file cleanup. Existing session settings take precedence."""
    limit_arrow_batch_size(spark)
    unset_keys = [key for key in _WRITE_SETTINGS if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, _WRITE_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def stage(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame in the shared scratch directory, where it survives executor loss, and read it back."""
    with frugal_writes(df.sparkSession):
        return materialize(df, "zstd")


def stage_with_metrics(df: DataFrame, **metrics: Column) -> tuple[DataFrame, dict]:
    """Stage a DataFrame and compute aggregate metrics in the same pass. Every metric is 0 for empty input."""
    observation = Observation()
    staged = stage(
        df.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
    )
    return staged, {name: observation.get.get(name) or 0 for name in metrics}


def apply_per_group(
    groups: GroupedData, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Apply any callable to each group. Spark itself accepts only plain functions whose type hints it can inspect."""

    def apply(group: pa.Table) -> pa.Table:
        return func(group)

    return groups.applyInArrow(apply, schema)


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns, replacing existing columns of the same name."""
    temp_name = f"fields_{uuid4().hex}"
    with_struct = df.withColumn(temp_name, struct_col)
    return with_struct.withColumns(
        {
            name: col(temp_name)[name]
            for name in with_struct.schema[temp_name].dataType.names
        }
    ).drop(temp_name)


def document_key(docs: DataFrame, *extra_cols: Column) -> list[Column]:
    """Return a two-column composite key that identifies documents even when `doc_id` is null or duplicated.

    Rows share a key only if their id, text and `extra_cols` all match.
    """
    parts = coalesce(docs["doc_id"].cast("long"), lit(-(2**63))), xxhash64(
        docs["text"], *extra_cols
    )
    return [part.alias(name) for part, name in zip(parts, DOCUMENT_KEY)]


def join_by_document_key(docs: DataFrame, lookup: DataFrame, how: str) -> DataFrame:
    """Join documents to a staged table on the document key. A small table is broadcast to avoid shuffling them."""
    key_id, key_text = document_key(docs)
    return docs.join(
        broadcast_if_small(lookup),
        (key_id == lookup["key_id"]) & (key_text == lookup["key_text"]),
        how,
    )


def with_list_column(
    docs: DataFrame, lookup: DataFrame, column: str, *extra_cols: Column
) -> DataFrame:
    """Add an array column from a staged table with at most one row per document key. Unmatched rows get an empty array."""
    temp_names = {name: f"{name}_{uuid4().hex}" for name in (*DOCUMENT_KEY, column)}
    keyed = docs.withColumns(
        {
            temp_names[name]: part
            for name, part in zip(DOCUMENT_KEY, document_key(docs, *extra_cols))
        }
    )
    lookup = (
        broadcast_if_small(lookup).select(*temp_names).withColumnsRenamed(temp_names)
    )
    joined = keyed.join(lookup, [temp_names[name] for name in DOCUMENT_KEY], "left")
    return joined.withColumn(column, coalesce(temp_names[column], array())).drop(
        *temp_names.values()
    )


def with_holdout_flag(docs: DataFrame, num_folds: int, holdout_fold: int) -> DataFrame:
    """Flag rows as `held_out` if their id's CRC-32 modulo `num_folds` is `holdout_fold`. Null ids are never held out."""
    fold = crc32(col("doc_id").cast("string").cast("binary")) % num_folds
    return docs.withColumn("held_out", fold.eqNullSafe(holdout_fold))
