"""Bronze layer: ingest raw landing files and ride topic messages into append-only tables."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    substring_index,
    when,
)

from kerbside.functions.json import decode_payload
from kerbside.plans.data import MESSAGES, open_data
from kerbside.plans.lake import TOPIC_TABLE
from kerbside.schema import DATASET_FIELDS, LOOKUP_FIELDS
from kerbside.session import run_concurrently
from kerbside.sources.datasets import (
    LOADED,
    QUEUES,
    RESCUED,
    DatasetLoader,
    read_ledgers,
    read_load_metadata,
    open_schema_history,
)
from kerbside.sources.inference import (
    describe_fields,
    aggregate_field_stats,
    build_dataset_schemas,
)
from kerbside.sources.landing import LandingFolder, dataset_from_path
from kerbside.sources.topic import DEFAULT_BATCH_MESSAGES, MessageFiles, Topic
from kerbside.storage.scratch import materialize, release
from kerbside.storage.tables import Store
from kerbside.streaming.run import append_stream

DATASETS = tuple(DATASET_FIELDS)


def load_bronze(store: Store, landing_dir: str, schema_dir: str, topic: Topic) -> None:
    """Incrementally load the backfill, the six lookups and the topic."""
    run_concurrently(
        store.spark,
        [
            partial(load_files, store, landing_dir, schema_dir),
            partial(load_topic, store, topic),
        ],
    )


def load_topic(store: Store, topic: Topic) -> None:
    """Append new messages to the raw table, keeping the envelope and decoding the payload to a string."""
    messages = topic.stream(store).withColumn(
        "rides", decode_payload(col("message_value"))
    )
    append_stream(messages, store.appended(TOPIC_TABLE), store.progress(TOPIC_TABLE))


def load_files(
    store: Store, landing_dir: str, schema_dir: str, datasets: Sequence[str] = DATASETS
) -> None:
    """Load each new file path of the given datasets once. Unreadable files are recorded in the ledger and skipped.

    The landing folder is listed once for all datasets. If a dataset has no stored schema, one is first
    inferred from all of its new files, so the result doesn't depend on batch boundaries.
    """
    spark = store.spark
    landing = LandingFolder(store.spark, landing_dir)
    create_loader = partial(DatasetLoader, store, landing, schema_dir)
    loader_factories = (
        partial(create_loader, name, DATASET_FIELDS.get(name, {})) for name in datasets
    )
    loaders = dict(zip(datasets, run_concurrently(spark, loader_factories)))
    new_files = materialize(
        landing.files_of(datasets).join(
            read_load_metadata(store, QUEUES, datasets), "file_path", "left_anti"
        )
    )
    file_stats = {
        name: stats
        for name, *stats in new_files.groupBy("dataset")
        .agg(count("*"), F.sum("size_bytes"))
        .collect()
    }
    if without_schema := [
        name
        for name in file_stats
        if open_schema_history(spark, schema_dir, name).latest() is None
    ]:
        counts, sizes = zip(*(file_stats[name] for name in without_schema))
        files = landing.open(
            new_files.filter(col("dataset").isin(without_schema)),
            (sum(counts), sum(sizes)),
        )
        _save_schemas(schema_dir, aggregate_field_stats(files))

    def load_dataset(dataset: str) -> None:
        loader = loaders[dataset]
        queue_size = (
            loader.enqueue(
                new_files.filter(col("dataset") == dataset), *file_stats[dataset]
            )
            if dataset in file_stats
            else None
        )
        loader.load_queue(queue_size)

    run_concurrently(spark, (partial(load_dataset, dataset) for dataset in datasets))
    release(new_files)


def load_manifest(
    store: Store, landing_dir: str, schema_dir: str, manifest: DataFrame
) -> DataFrame:
    """Load the datasets listed in the manifest's `dataset` column and return a load summary for each."""
    entries = manifest.select("dataset").dropna().distinct()
    datasets = sorted(row.dataset for row in entries.collect())
    load_files(store, landing_dir, schema_dir, datasets)
    is_loaded = col("status") == LOADED
    return (
        entries.unionByName(read_ledgers(store, datasets), allowMissingColumns=True)
        .groupBy("dataset")
        .agg(
            count_if(is_loaded).alias("loaded_files"),
            count_if(~is_loaded).alias("unreadable_files"),
            coalesce(F.sum("row_count"), lit(0)).alias("row_count"),
            F.max(when(is_loaded, col("landed_at"))).alias("last_landed_at"),
        )
    )


def infer_schemas(
    spark: SparkSession,
    landing_dir: str,
    schema_dir: str,
    datasets: Sequence[str] = DATASETS,
) -> DataFrame:
    """Re-infer the schemas from all landing files, save them for later loads, and describe every field."""
    landing = LandingFolder(spark, landing_dir)
    field_stats = materialize(
        aggregate_field_stats(landing.open(materialize(landing.files_of(datasets))))
    )
    _save_schemas(schema_dir, field_stats)
    return describe_fields(field_stats)


def read_rescued_values(store: Store, datasets: Sequence[str] = DATASETS) -> DataFrame:
    """Read the values that didn't match the stored schemas, each with its source file, row and reason."""
    return read_load_metadata(store, RESCUED, datasets)


def count_rows_by_source(store: Store) -> DataFrame:
    """Count the stored rows per source file and topic partition."""
    files = read_ledgers(store, DATASETS)
    files = files.selectExpr(
        "dataset AS table_name", "source_file AS source", "status", "row_count"
    )
    partitions = store.appended(TOPIC_TABLE).read().groupBy("partition_id").count()
    return files.union(
        partitions.selectExpr(
            f"'{TOPIC_TABLE}'", "string(partition_id)", f"'{LOADED}'", "count"
        )
    )


def read_lookup_rows(store: Store) -> DataFrame:
    """Union the six lookup tables, aliasing their id and label columns to common names."""
    combined = None
    for name, fields in LOOKUP_FIELDS.items():
        id_column, label_column, *other_columns = fields
        table = store.appended(name).read()
        common_exprs = (
            f"'{name}' AS table_name",
            "source_file",
            f"{id_column} AS lookup_id",
            f"{label_column} AS label",
        )
        projected = table.selectExpr(*common_exprs, *other_columns)
        combined = (
            projected
            if combined is None
            else combined.unionByName(projected, allowMissingColumns=True)
        )
    return combined


def describe_landing(
    spark: SparkSession, landing_dir: str, write_log: DataFrame | None = None
) -> DataFrame:
    """List the landing files with their dataset, which is null for files that no loader will ingest.

    A file listing doesn't reveal overwrites. If `write_log` is given, with one `file_path` row per
    write, the result also includes the write count of each path.
    """
    listing = LandingFolder(spark, landing_dir).listing()
    count_columns = []
    if write_log is not None:
        listing = listing.join(
            write_log.groupBy("file_path").count(), "file_path", "left"
        )
        count_columns = [coalesce("count", lit(0)).alias("write_count")]
    file_name = substring_index("file_path", "/", -1).alias("file_name")
    dataset = dataset_from_path("file_path", DATASETS).alias("dataset")
    return listing.select(
        "file_path", file_name, "size_bytes", "modified_at", *count_columns, dataset
    )


def ingest_ride_topic(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    batch_size: int = DEFAULT_BATCH_MESSAGES,
) -> DataFrame:
    """Ingest the topic into a bronze table in size-limited batches and return the table."""
    store = Store.at(spark, store_dir)
    load_topic(
        store,
        MessageFiles(
            open_data(spark, data_dir).path(MESSAGES), max_messages_per_batch=batch_size
        ),
    )
    return store.appended(TOPIC_TABLE).read()


def _save_schemas(schema_dir: str, field_stats: DataFrame) -> None:
    for dataset, schema in build_dataset_schemas(field_stats).items():
        open_schema_history(field_stats.sparkSession, schema_dir, dataset).save(schema)
