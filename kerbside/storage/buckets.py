"""Native Spark bucketing for directories without a permanent catalog entry.

Spark only reads and writes bucketed data through the catalog. Each call registers a uniquely named
external table and drops it immediately afterwards, which leaves the data files in place.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from kerbside.storage import WRITE_OPTIONS


def write_bucketed(
    rows: DataFrame,
    path: str,
    columns: Sequence[str],
    buckets: int,
    shuffle: bool = True,
    partition_by: str | None = None,
) -> None:
    """Write one Parquet file per non-empty bucket to a new directory. `path` must include its URI scheme.

    With `shuffle=False`, rows are not repartitioned, so each task writes one file per bucket present in its data.
    """
    output_df = rows.repartition(buckets, *columns) if shuffle else rows
    with _temporary_table_name(rows.sparkSession) as table_name:
        writer = output_df.write.bucketBy(buckets, *columns)
        writer.saveAsTable(
            table_name, "parquet", partitionBy=partition_by, path=path, **WRITE_OPTIONS
        )


def read_bucketed(
    spark: SparkSession,
    path_glob: str,
    schema: StructType,
    columns: Sequence[str],
    buckets: int,
) -> DataFrame:
    """Read `write_bucketed` directories as one table that needs no shuffle when joined on the bucket columns."""
    location = path_glob.replace("\\", "\\\\").replace("'", "\\'")
    with _temporary_table_name(spark) as table_name:
        storage_clause = (
            f"USING parquet CLUSTERED BY ({', '.join(columns)}) INTO {buckets} BUCKETS"
        )
        spark.sql(
            f"CREATE TABLE {table_name} ({schema.toDDL()}) {storage_clause} LOCATION '{location}'"
        )
        return spark.table(table_name)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"spark_catalog.default.kerbside_{uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
