"""Ingestion of a landed dataset into an append-only table.

Each dataset has a target table, a stored schema, a queue of discovered files, a ledger of loaded files,
and a table of rescued values that did not match the schema. Files are loaded by a streaming query that
reads the queue and has its own checkpoint.
"""

from collections.abc import Mapping, Sequence
from functools import partial
from math import ceil
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_contains, arrays_zip, col, posexplode, when
from pyspark.sql.types import ArrayType, DataType, StructField, StructType

from kerbside.functions.json import parse_objects, find_incompatible_members
from kerbside.schema import LOAD_FIELDS, STRING, TIMESTAMP, LONG, build_schema
from kerbside.sources import parquet
from kerbside.sources.landing import FileTotals, LandingFolder
from kerbside.storage.folder import SchemaHistory
from kerbside.storage.tables import Store, encode_folder_name
from kerbside.streaming.run import cached, for_each_batch

LOADED = "loaded"
UNREADABLE = "unreadable"

QUEUES = "queues"
LEDGERS = "ledgers"
RESCUED = "rescued"

# Fields of the metadata tables stored alongside each dataset's target table.
_METADATA_FIELDS = {
    QUEUES: {
        "dataset": STRING,
        "file_path": STRING,
        "size_bytes": LONG,
        "modified_at": TIMESTAMP,
    },
    LEDGERS: {
        "dataset": STRING,
        "source_file": STRING,
        "landed_at": TIMESTAMP,
        "status": STRING,
        "row_count": LONG,
        "rescued_count": LONG,
        "unreadable_text": STRING,
    },
    RESCUED: {
        "dataset": STRING,
        "source_file": STRING,
        "file_row": LONG,
        "field_name": STRING,
        "reason": STRING,
        "json_kind": STRING,
        "value_json": STRING,
    },
}


def open_schema_history(
    spark: SparkSession, schema_dir: str, dataset: str
) -> SchemaHistory:
    """Open the history of inferred schemas for a dataset."""
    return SchemaHistory(spark, f"{schema_dir}/{encode_folder_name(dataset)}")


def read_load_metadata(store: Store, kind: str, datasets: Sequence[str]) -> DataFrame:
    """Read the `QUEUES`, `LEDGERS` or `RESCUED` tables of the given datasets as one DataFrame."""
    paths = [store.appended(dataset, kind).path for dataset in datasets]
    return store.spark.read.schema(build_schema(_METADATA_FIELDS[kind])).parquet(
        *paths, recursiveFileLookup=True
    )


def read_ledgers(store: Store, datasets: Sequence[str]) -> DataFrame:
    """Read one row per loaded file with its status, row count, rescued value count and, if unreadable, raw text."""
    return read_load_metadata(store, LEDGERS, datasets)


class DatasetLoader:
    """Loads the files of one dataset into its target table and metadata tables.

    The `known` fields, which downstream stages depend on, always use their declared types. Others are inferred.
    """

    def __init__(
        self,
        store: Store,
        landing: LandingFolder,
        schema_dir: str,
        dataset: str,
        known: Mapping[str, DataType],
    ):
        self._store = store
        self._landing = landing
        self._dataset = dataset
        self._inferred = open_schema_history(store.spark, schema_dir, dataset)
        self._table = store.appended(dataset)
        self._table.declare(build_schema({**known, **LOAD_FIELDS}))
        self._records = {
            kind: store.appended(dataset, kind) for kind in _METADATA_FIELDS
        }
        for kind, table in self._records.items():
            table.declare(build_schema(_METADATA_FIELDS[kind]))

    def enqueue(
        self, listing: DataFrame, file_count: int, total_bytes: int
    ) -> FileTotals | None:
        """Enqueue a file listing with one partition per batch, based on its file count and total size.

        Return the file totals for `load_queue` if these files form the only pending batch, otherwise None.
        """
        queue = self._records[QUEUES]
        num_batches = min(
            file_count, max(1, ceil(total_bytes / parquet.MAX_BATCH_BYTES))
        )
        queue.append(
            (
                listing.repartition(num_batches)
                if num_batches > 1
                else listing.coalesce(1)
            ),
            uuid4().hex,
        )
        # Each partition becomes one queue file and, once loaded, one ledger batch.
        pending_batches = len(queue.file_names()) - len(
            self._records[LEDGERS].batches()
        )
        return (file_count, total_bytes) if pending_batches == 1 else None

    def load_queue(self, amount: FileTotals | None = None) -> None:
        """Load the files queued since the last call. If `amount` is None, each batch computes its own file totals."""
        stream = self._records[QUEUES].stream(files_per_batch=1)
        for_each_batch(
            stream,
            self._store.progress(f"files_{self._dataset}"),
            partial(self._load, amount=amount),
        )

    def _load(
        self, listing: DataFrame, batch_id: str, amount: FileTotals | None
    ) -> None:
        columns = self._columns()
        json_schema = StructType(
            [
                StructField(_get_source_field_name(column), column.dataType)
                for column in columns
            ]
        )
        records = parse_objects("text", json_schema).cast(
            ArrayType(StructType(columns))
        )
        mismatches = find_incompatible_members(
            "text",
            {
                _get_source_field_name(column): _get_type_name(column)
                for column in columns
            },
        )
        is_readable = col("records").isNotNull()
        files = self._landing.open(listing, amount).withColumn("records", records)
        files = files.withColumns(
            {
                "unfit": when(is_readable, mismatches),
                "text": when(~is_readable, col("text")),
            }
        )
        with cached(files):
            self._table.append(_rows(files, columns), batch_id)
            exploded = files.select("dataset", "source_file", posexplode("unfit"))
            rescued_values = exploded.selectExpr(
                "dataset", "source_file", "pos + 1L AS file_row", "inline(col)"
            )
            self._records[RESCUED].append(rescued_values, batch_id)
            ledger_entries = files.selectExpr(
                "dataset",
                "source_file",
                "landed_at",
                f"if(records IS NULL, '{UNREADABLE}', '{LOADED}') AS status",
                "coalesce(array_size(records), 0L) AS row_count",
                "coalesce(array_size(flatten(unfit)), 0L) AS rescued_count",
                "make_valid_utf8(text) AS unreadable_text",
            )
            self._records[LEDGERS].append(ledger_entries, batch_id)

    def _columns(self) -> list[StructField]:
        """Evolve the table schema to include every field of the latest inferred schema, and return the data columns."""
        inferred_schema = self._inferred.latest()
        columns = [
            column for column in self._table.schema if column.name not in LOAD_FIELDS
        ]
        existing_fields = set(map(_get_source_field_name, columns))
        # JSON keys are case-sensitive ("Fare" vs. "fare") but Spark columns are not, so suffix colliding names.
        used_names = {"", *LOAD_FIELDS, *(column.name.lower() for column in columns)}
        for field in (
            field
            for field in inferred_schema or ()
            if field.name not in existing_fields
        ):
            name = field.name
            while name.lower() in used_names:
                name += "_"
            used_names.add(name.lower())
            columns.append(
                StructField(
                    name,
                    field.dataType,
                    metadata={**field.metadata, "field": field.name},
                )
            )
        self._table.declare(StructType(columns))
        return columns


def _rows(files: DataFrame, columns: Sequence[StructField]) -> DataFrame:
    """Return one row per JSON object. Nested values are stored as strings, so type mismatches must be set to null."""
    record = col("col.records")
    for column in (
        column for column in columns if _get_type_name(column) in ("struct", "array")
    ):
        is_compatible = ~array_contains(
            "col.unfit.field_name", _get_source_field_name(column)
        )
        quoted_name = "`" + column.name.replace("`", "``") + "`"
        record = record.withField(
            quoted_name, when(is_compatible, col("col.records")[column.name])
        )
    exploded = files.select(
        "source_file", "landed_at", posexplode(arrays_zip("records", "unfit"))
    )
    return exploded.withColumn("col", record).selectExpr(
        "col.*", "source_file", "pos + 1L AS file_row", "landed_at"
    )


def _get_type_name(column: StructField) -> str:
    return column.metadata.get("type", column.dataType.simpleString())


def _get_source_field_name(column: StructField) -> str:
    return column.metadata.get("field", column.name)
