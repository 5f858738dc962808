"""Spark's built-in state store, configured for keys that never expire."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64

from kerbside.operators.windows import SALT_BUCKETS
from kerbside.session import derive_session

_ROCKSDB_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def create_stateful_session(spark: SparkSession) -> SparkSession:
    """Derive a session that stores streaming state on disk in RocksDB, so that it can exceed the heap size."""
    return derive_session(spark, _ROCKSDB_SETTINGS)


def deduplicate_stream(stream: DataFrame, spread_by: str) -> DataFrame:
    """Drop the `spread_by` column and emit each distinct row once across all runs.

    Streaming deduplication happens only after the shuffle, so all duplicates of a hot key would go to one
    task. To avoid this skew, rows are salted by `spread_by` and deduplicated within each salt bucket first.
    """
    salted = stream.withColumn(spread_by, pmod(xxhash64(spread_by), lit(SALT_BUCKETS)))
    return salted.dropDuplicates().drop(spread_by).dropDuplicates()
