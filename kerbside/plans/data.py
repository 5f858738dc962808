"""Batch and streaming readers for ride data."""

from pyspark.sql import DataFrame, SparkSession

from kerbside.plans.deliveries import (
    union_deliveries,
    conform,
    deduplicate_deliveries,
    parse_backfill,
    parse_messages,
)
from kerbside.plans.lake import BACKFILL_TABLE, STAGING_TABLE, TOPIC_TABLE, Lake
from kerbside.schema import (
    COMPLETED,
    LOAD_FIELDS,
    LOOKUP_FIELDS,
    MESSAGE_FIELDS,
    REPAIR_FIELDS,
    build_schema,
)
from kerbside.sources.parquet import ALL_FILES, read_parquet, stream_parquet
from kerbside.storage.tables import AppendTable

MESSAGES = "ride_messages"
REPAIRS = "message_repairs"

# Tables read with an explicit schema. The backfill's is inferred from its files so that missing columns are detected.
_SCHEMAS = {
    MESSAGES: build_schema(MESSAGE_FIELDS),
    REPAIRS: build_schema(REPAIR_FIELDS),
    **{
        name: build_schema({**fields, **LOAD_FIELDS})
        for name, fields in LOOKUP_FIELDS.items()
    },
}


def open_data(
    spark: SparkSession, data_dir: str, in_one_batch: bool = False
) -> "RideData":
    """Open a folder of `<table>.parquet` tables, or the storage root of the refresh job.

    Streams split a large backlog into micro-batches by file count, unless `in_one_batch` is set.
    """
    lake = Lake.for_reading(spark, data_dir)
    max_files = ALL_FILES if in_one_batch else None
    return (
        RideData(spark, data_dir, max_files)
        if lake is None
        else _LakeData(spark, data_dir, max_files, lake)
    )


class RideData:
    """Reader for a folder of Parquet tables. Only the requested ride columns are parsed."""

    def __init__(
        self, spark: SparkSession, data_dir: str, files_per_batch: int | None = None
    ):
        self.spark = spark
        self._data_dir = data_dir
        self._files_per_batch = files_per_batch

    def path(self, name: str) -> str:
        """Return the path of a table."""
        return f"{self._data_dir}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        """Read a snapshot of a table."""
        return read_parquet(self.spark, self.path(name), _SCHEMAS.get(name))

    def stream(self, name: str) -> DataFrame:
        """Read a table as a stream."""
        return stream_parquet(
            self.spark, self.path(name), _SCHEMAS.get(name), self._files_per_batch
        )

    def deliveries(self, *columns: str) -> DataFrame:
        """Read all backfill and topic deliveries, including the `arrival` column."""
        return union_deliveries(
            self.table(BACKFILL_TABLE), self.table(MESSAGES), columns
        )

    def rides(self, *columns: str) -> DataFrame:
        """Read deduplicated rides, keeping the first delivery of each."""
        return deduplicate_deliveries(
            self.deliveries(*dict.fromkeys(["ride_id", *columns]))
        ).selectExpr(*columns)

    def completed_rides(self, *columns: str) -> DataFrame:
        """Read the rides whose first delivery has the completed status."""
        rides = self.rides(*dict.fromkeys(["ride_status_id", *columns]))
        return rides.filter(f"ride_status_id = {COMPLETED}").selectExpr(*columns)

    def delivery_stream(self, *columns: str) -> DataFrame:
        """Stream backfill and topic deliveries. Each source tracks its own offsets."""
        return union_deliveries(
            self.stream(BACKFILL_TABLE), self.stream(MESSAGES), columns
        )

    def backfill_stream(self, *columns: str) -> DataFrame:
        """Stream deliveries from the backfill."""
        return conform(parse_backfill(self.stream(BACKFILL_TABLE), columns))

    def topic_stream(self, *columns: str) -> DataFrame:
        """Stream deliveries from the topic."""
        return conform(parse_messages(self.stream(MESSAGES), columns))


class _LakeData(RideData):
    """Reader for a lake's bronze tables. Deliveries come from the staging table to avoid re-parsing JSON."""

    def __init__(
        self, spark: SparkSession, root: str, files_per_batch: int | None, lake: Lake
    ):
        super().__init__(spark, root, files_per_batch)
        self._lake = lake

    def path(self, name: str) -> str:
        return self._bronze(name).path

    def table(self, name: str) -> DataFrame:
        return self._bronze(name).read()

    def stream(self, name: str) -> DataFrame:
        return self._bronze(name).stream(self._files_per_batch)

    def deliveries(self, *columns: str) -> DataFrame:
        return (
            self._lake.silver.appended(STAGING_TABLE)
            .read()
            .selectExpr(*columns, "arrival")
        )

    def _bronze(self, name: str) -> AppendTable:
        return self._lake.bronze.appended(TOPIC_TABLE if name == MESSAGES else name)
