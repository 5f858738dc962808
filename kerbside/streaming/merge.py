"""Merge change streams into current-state and history tables."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType, TimestampType

from kerbside.operators.changes import (
    REJECTED_COLUMN,
    Precedence,
    deduplicate_and_flag_rejects,
    compute_deduplicated_scd2_changes,
)
from kerbside.session import derive_session
from kerbside.storage import SPLIT_BYTES
from kerbside.storage.scratch import materialize
from kerbside.storage.tables import KeyedTable, Store
from kerbside.streaming.run import for_each_batch

# Rows are several times larger in a shuffle than in Parquet. AQE coalesces any partitions that turn out small.
PARTITIONS_PER_SPLIT = 4
PARTITION_BYTES = 64 * 2**20


@dataclass(frozen=True)
class Flow:
    """A source stream for a table. Several flows may write to the same table sequentially.

    Attributes:
        rows: The streaming DataFrame.
        name: The name that identifies the flow's checkpoint.
        trace: Lineage columns, stored only with rejected rows to trace them to their source.
    """

    rows: DataFrame
    name: str = "changes"
    trace: Sequence[str] = ()

    @property
    def schema(self) -> StructType:
        """The schema of accepted rows."""
        return self.rows.drop(*self.trace).schema

    def select(self, *expressions: str) -> "Flow":
        """Return a copy of this flow that selects the given SQL expressions."""
        return replace(self, rows=self.rows.selectExpr(*expressions))


def create_merge_session(spark: SparkSession) -> SparkSession:
    """Derive a session for reading merge input, with splits small enough for a task to sort in memory."""
    return derive_session(spark, {"spark.sql.files.maxPartitionBytes": SPLIT_BYTES})


def upsert_stream(
    flow: Flow, store: Store, name: str, keys: Sequence[str], precedence: Precedence
) -> KeyedTable:
    """Upsert the highest-precedence row per key into a table. Rows with a null key or sequence are rejected."""
    table = store.keyed(name, keys)
    table.declare(flow.schema)

    def stage(deduplicated: DataFrame, batch_id: str) -> DataFrame:
        # Each task should read one whole bucket, even without a join. This only affects the stream's cloned session.
        deduplicated.sparkSession.conf.set(
            "spark.sql.sources.bucketing.autoBucketedScan.enabled", "false"
        )
        return (
            table.stage(deduplicated)
            if table.version
            else table.load(deduplicated, batch_id)
        )

    def merge(updates: DataFrame, batch_id: str) -> None:
        table.upsert(updates, precedence, batch_id)

    merge_deduplicated_batches(flow, store, name, keys, precedence, merge, stage)
    return table


def history_stream(
    flow: Flow, store: Store, name: str, keys: Sequence[str], first: Sequence[str]
) -> KeyedTable:
    """Merge every version of each key into an SCD Type 2 table. Rows with a null key or `valid_from` are rejected."""
    table = store.keyed(name, [*keys, "valid_from"], found_by=keys)
    table.declare(history_schema(flow.schema))

    def merge(versions: DataFrame, batch_id: str) -> None:
        table.apply(
            compute_deduplicated_scd2_changes(
                table.finder(batch_id), versions, keys, first
            ),
            batch_id,
        )

    merge_deduplicated_batches(
        flow, store, name, table.keys, Precedence(first=first), merge
    )
    return table


def history_schema(version_schema: StructType) -> StructType:
    """Return the history table's schema: the version schema plus `valid_to`."""
    return StructType([*version_schema, StructField("valid_to", TimestampType())])


def merge_deduplicated_batches(
    flow: Flow,
    store: Store,
    name: str,
    keys: Sequence[str],
    precedence: Precedence,
    merge: Callable[[DataFrame, str], None],
    stage: Callable[[DataFrame, str], DataFrame] | None = None,
) -> None:
    """Read each batch once, merge the highest-precedence row per key, and append rejected rows to the rejects table.

    Accepted and rejected rows share one staging table, which `stage` may write in a layout optimized for the merge.
    """
    rejects = store.rejects(name)
    rejects.declare(flow.rows.schema)

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        _tune_shuffle_partitions(batch_df)
        deduplicated = deduplicate_and_flag_rejects(batch_df, keys, precedence)
        deduplicated = (
            stage(deduplicated, batch_id)
            if stage
            else materialize(deduplicated, partition_by=REJECTED_COLUMN)
        )
        merge(
            deduplicated.filter(f"NOT {REJECTED_COLUMN}").drop(
                REJECTED_COLUMN, *flow.trace
            ),
            batch_id,
        )
        rejects.append(
            deduplicated.filter(REJECTED_COLUMN).drop(
                *set(deduplicated.columns).difference(batch_df.columns)
            ),
            batch_id,
        )

    for_each_batch(flow.rows, store.progress(f"{name}_{flow.name}"), process_batch)


def _tune_shuffle_partitions(batch_df: DataFrame) -> None:
    """Scale the number of shuffle partitions with the batch size, so that sorts don't spill.

    The settings only affect the stream's cloned session.
    """
    conf = batch_df.sparkSession.conf
    num_partitions = max(
        int(conf.get("spark.sql.shuffle.partitions")),
        PARTITIONS_PER_SPLIT * batch_df.rdd.getNumPartitions(),
    )
    conf.set(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", num_partitions
    )
    conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", PARTITION_BYTES)
    # A task only sorts its output once it reaches a second bucket, so a single-bucket task writes without sorting.
    conf.set("spark.sql.maxConcurrentOutputFileWriters", 2)
