"""Parquet tables with idempotent batch writes, for use as streaming sinks.

Each batch is written to a hidden directory and committed by renaming it. The directory names
therefore act as the commit log: interrupted writes are never visible, and a batch whose directory
exists is skipped. Nothing is overwritten or deleted. Like Spark's streaming checkpoints, this
requires a file system with atomic rename and a single writer per table.
"""

import re
from abc import ABC, abstractmethod
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import LongType, StringType, StructType

from kerbside.operators.changes import (
    CHANGE_TYPE_COLUMN,
    DELETE,
    INSERT,
    REJECTED_COLUMN,
    STORED_ROW_COLUMN,
    StoredRowLookup,
    Precedence,
    classify_upserts,
)
from kerbside.operators.conform import union_all
from kerbside.operators.joins import broadcast_if_small, join_null_safe
from kerbside.operators.ranking import first_per_key
from kerbside.sources.parquet import file_stream_reader, build_glob
from kerbside.storage import WRITE_OPTIONS
from kerbside.storage.buckets import read_bucketed, write_bucketed
from kerbside.storage.folder import Folder, SchemaHistory
from kerbside.storage.scratch import (
    create_hidden_scratch_dir,
    materialize_bucketed,
    create_scratch_dir,
)

# Compaction threshold: the maximum number of active layers that a keyed table read has to scan.
MAX_LIVE_FOLDERS = 16

# Tables start with one bucket per core. A full compaction adds buckets if they would exceed this size.
BUCKET_BYTES = 2**30

# When the lookup key is only part of the primary key, rows that share it are salted across this many buckets.
KEY_SALTS = 32

# Maximum number of scratch files per task when staging rows. With more buckets, a shuffle is cheaper.
MAX_FILES_PER_TASK = 64

# Staged files of an initial load are compacted to one per bucket if their average size is below this.
MIN_FILE_BYTES = 2**18

_MERGED = "merged"
_HASH = "_bucket_hash"
_PARTITION = "_partition"


class Table:
    """A directory of Parquet batches with a declared schema, readable even when empty."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._folder = Folder(spark, path)
        self._schemas = SchemaHistory(spark, f"{path}/_schema")

    @property
    def schema(self) -> StructType:
        """The latest declared schema."""
        schema = self._schemas.latest()
        if schema is None:
            raise FileNotFoundError(f"No table has been stored at {self.path}")
        return schema

    def is_declared(self) -> bool:
        """Return whether the table exists."""
        return self._schemas.latest() is not None

    def declare(self, schema: StructType) -> None:
        """Create the table or evolve its schema by adding missing columns. Existing columns keep their types."""
        current_schema = self._schemas.latest() or StructType()
        new_fields = [
            field
            for field in schema.toNullable()
            if field.name not in current_schema.names
        ]
        if new_fields:
            self._schemas.save(StructType([*current_schema, *new_fields]))

    @contextmanager
    def _draft(self, name: str) -> Iterator[str]:
        """Yield a hidden temporary path to write to, and commit it as `name` on success."""
        temp_name = self._folder.draft_name()
        yield f"{self.path}/{temp_name}"
        self._folder.publish(temp_name, name)


class AppendTable(Table):
    """An append-only table that downstream stages can read as a stream."""

    def has(self, batch_id: str) -> bool:
        """Return whether the batch has been committed."""
        return self._folder.has(batch_id)

    def batches(self) -> list[str]:
        """Return the IDs of the batches committed by `append`."""
        return self._folder.names()

    def append(self, rows: DataFrame, batch_id: str) -> None:
        """Append a batch of rows, skipping it if already committed."""
        if not self.has(batch_id):
            with self._draft(batch_id) as path:
                rows.write.options(**WRITE_OPTIONS).parquet(path)

    def read(self) -> DataFrame:
        """Read all committed rows."""
        return self.spark.read.schema(self.schema).parquet(
            self.path, recursiveFileLookup=True
        )

    def file_names(self) -> set[str]:
        """Return the names of all committed data files. Spark generates a unique name for each."""
        return {path.rpartition("/")[2] for path in self.read().inputFiles()}

    def appended_since(self, file_names: Iterable[str]) -> DataFrame:
        """Read the rows appended since an earlier `file_names` snapshot, without scanning those files."""
        return self.read().filter(
            col("_metadata.file_name").isin(self.file_names().difference(file_names))
        )

    def stream(self, files_per_batch: int | None = None) -> DataFrame:
        """Read the table as a stream, which resumes with newly appended rows after a restart."""
        return file_stream_reader(self.spark, self.schema, files_per_batch).parquet(
            self.path
        )


class _Layer(NamedTuple):
    """A keyed table directory with the changes of versions `first` to `number`, which are equal unless compacted."""

    number: int
    first: int
    buckets: int
    batch: str

    @classmethod
    def named(cls, name: str) -> "_Layer":
        *numeric_parts, batch_id = name.split("-", 3)
        return cls(*map(int, numeric_parts), batch_id)

    @property
    def name(self) -> str:
        return f"{self.number:08d}-{self.first}-{self.buckets}-{self.batch}"


class KeyedTable(Table, ABC):
    """A merge-on-read table with one row per key, where each batch writes only its changed rows as a new layer.

    Reads filter out rows that a later batch updated or deleted. When there are too many layers, the
    newest are compacted into one, along with each preceding layer that is at most twice their combined
    size. This limits write amplification: a row is rewritten only when its layer would grow by at least half.
    """

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str]):
        super().__init__(spark, path)
        self.keys = list(keys)

    @property
    def version(self) -> int:
        """The current table version, which can be passed to `read` for time travel."""
        return max((layer.number for layer in self._layers()), default=0)

    def has(self, batch_id: str) -> bool:
        """Return whether the batch has been committed."""
        return any(layer.batch == batch_id for layer in self._layers())

    def apply(self, changes_df: DataFrame, batch_id: str) -> None:
        """Commit a batch of changes from `kerbside.operators.changes`, skipping it if already committed."""
        layers = self._layers()
        if any(layer.batch == batch_id for layer in layers):
            return
        version, buckets = (
            (layers[-1].number + 1, layers[-1].buckets)
            if layers
            else (1, self._bucket_count(0))
        )
        layer = _Layer(version, version, buckets, batch_id)
        with self._draft(layer.name) as path:
            self._write(changes_df, f"{path}/rows", buckets)
            if layers:
                # Write replaced keys separately so the planner sees their small size and reads can broadcast them.
                replaced_df = self._read(f"{path}/rows").filter(
                    col(CHANGE_TYPE_COLUMN) != INSERT
                )
                replaced_df.select(*self.keys).write.parquet(f"{path}/replaced")
        if len(active_layers := _active_layers([*layers, layer])) > MAX_LIVE_FOLDERS:
            self._merge_newest(active_layers)

    def read(self, version: int | None = None) -> DataFrame:
        """Read the current row for each key, optionally as of an earlier `version`."""
        layers = [
            layer
            for layer in self._layers()
            if version is None or layer.number <= version
        ]
        return self._current(_active_layers(layers)).drop(_PARTITION)

    def changed_since(self, version: int) -> DataFrame:
        """Read the current rows inserted or updated after `version`, without scanning older layers."""
        new_layers = [
            layer
            for layer in self._layers()
            if layer.number > version and layer.batch != _MERGED
        ]
        return self._current(new_layers).drop(_PARTITION)

    def before(self, batch_id: str) -> DataFrame | None:
        """Read the snapshot preceding a pending or committed batch, or return None for the first batch."""
        active_layers = self._live_before(batch_id)
        return self._current(active_layers).drop(_PARTITION) if active_layers else None

    def changes_of(self, batch_id: str) -> DataFrame:
        """Read the changes committed by a batch."""
        (layer,) = (layer for layer in self._layers() if layer.batch == batch_id)
        return self._read(f"{self.path}/{layer.name}/rows").drop(_PARTITION)

    @abstractmethod
    def _write(self, changes_df: DataFrame, path: str, buckets: int) -> None:
        """Write one layer's rows using the table's physical layout."""

    def _read(self, *paths: str) -> DataFrame:
        schema = self.schema.add(CHANGE_TYPE_COLUMN, StringType()).add(
            _PARTITION, LongType()
        )
        return self.spark.read.schema(schema).parquet(*paths)

    def _layers(self) -> list[_Layer]:
        return [_Layer.named(name) for name in self._folder.names("[0-9]")]

    def _live_before(self, batch_id: str) -> list[_Layer]:
        return _active_layers(
            takewhile(lambda layer: layer.batch != batch_id, self._layers())
        )

    def _numbered(
        self, layers: Sequence[_Layer], subdir: str, version_col: str
    ) -> DataFrame:
        return union_all(
            self._read(f"{self.path}/{layer.name}/{subdir}").withColumn(
                version_col, lit(layer.number)
            )
            for layer in layers
        )

    def _last_changes(self, layers: Sequence[_Layer]) -> DataFrame:
        if len(layers) < 2:
            return self._read(*(f"{self.path}/{layer.name}/rows" for layer in layers))
        changes_df = self._numbered(layers, "rows", "_written")
        replaced_df = broadcast_if_small(
            self._numbered(layers[1:], "replaced", "_replaced")
        )
        replaced_df = replaced_df.select(*self.keys, "_replaced")
        return join_null_safe(
            changes_df,
            replaced_df,
            self.keys,
            "left_anti",
            expr("_written < _replaced"),
        ).drop("_written")

    def _current(self, layers: Sequence[_Layer]) -> DataFrame:
        return (
            self._last_changes(layers)
            .filter(col(CHANGE_TYPE_COLUMN) != DELETE)
            .drop(CHANGE_TYPE_COLUMN)
        )

    def _merge_newest(self, active_layers: Sequence[_Layer]) -> None:
        sizes, start = [
            self._folder.size_of(layer.name) for layer in active_layers
        ], len(active_layers) - 2
        while start and sizes[start - 1] <= 2 * sum(sizes[start:]):
            start -= 1
        changes_df = self._last_changes(active_layers[start:])
        buckets = active_layers[-1].buckets
        if not start:
            changes_df = changes_df.filter(col(CHANGE_TYPE_COLUMN) != DELETE)
            buckets = self._bucket_count(sum(sizes))
        with self._draft(
            _Layer(
                active_layers[-1].number + 1,
                active_layers[start].first,
                buckets,
                _MERGED,
            ).name
        ) as path:
            self._write(changes_df, f"{path}/rows", buckets)
            if start:
                replaced_df = self._read(
                    *(
                        f"{self.path}/{layer.name}/replaced"
                        for layer in active_layers[start:]
                    )
                )
                replaced_df.select(*self.keys).distinct().write.parquet(
                    f"{path}/replaced"
                )

    def _bucket_count(self, size: int) -> int:
        return max(self.spark.sparkContext.defaultParallelism, size // BUCKET_BYTES)


class BucketedTable(KeyedTable):
    """A keyed table bucketed by a hash of the lookup key `found_by`, so merges never shuffle the stored rows."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        found_by: Sequence[str],
    ):
        super().__init__(spark, path, keys)
        self._found_by = list(found_by)
        self._salts = 1 if set(found_by) == set(keys) else KEY_SALTS

    def finder(self, batch_id: str) -> StoredRowLookup | None:
        """Return a lookup function over the snapshot preceding a batch, or None for the first batch.

        Only the lookup keys are shuffled, to match the table's bucketing. Each bucket is then hash-joined to its keys.
        """
        active_layers = self._live_before(batch_id)
        return partial(self._find, active_layers) if active_layers else None

    def stage(self, rows: DataFrame) -> DataFrame:
        """Materialize `deduplicate_and_flag_rejects` output with the table's bucketing, so `upsert` needs no shuffle."""
        layers = self._layers()
        buckets = layers[-1].buckets if layers else self._bucket_count(0)
        return materialize_bucketed(
            self._placed(rows), [_HASH], buckets, shuffle=buckets > MAX_FILES_PER_TASK
        )

    def load(self, rows: DataFrame, batch_id: str) -> DataFrame:
        """Commit the valid rows from `deduplicate_and_flag_rejects` as the initial load, and return the rejected rows.

        There are no existing rows to compare against, so the staged files are moved into the table without
        a rewrite, unless they are small enough to need compaction.
        """
        buckets = self._bucket_count(0)
        schema = self.schema
        staging_path = (
            f"{create_hidden_scratch_dir(self.spark, self.path).qualified()}/rows"
        )
        extra_columns = set(rows.columns).difference(schema.names, [REJECTED_COLUMN])
        inserts_df = self._placed(rows).withColumn(CHANGE_TYPE_COLUMN, lit(INSERT))
        inserts_df = inserts_df.withColumns(
            {name: when(col(REJECTED_COLUMN), col(name)) for name in extra_columns}
        )
        write_bucketed(
            inserts_df,
            staging_path,
            [_HASH],
            buckets,
            shuffle=buckets > MAX_FILES_PER_TASK,
            partition_by=REJECTED_COLUMN,
        )

        valid_dir = Folder(self.spark, f"{staging_path}/{REJECTED_COLUMN}=false")
        valid_dir.create()
        file_count, total_bytes = valid_dir.contents()
        if file_count > buckets and total_bytes < file_count * MIN_FILE_BYTES:
            schema = schema.add(CHANGE_TYPE_COLUMN, StringType()).add(_HASH, LongType())
            self.apply(
                read_bucketed(
                    rows.sparkSession, valid_dir.path, schema, [_HASH], buckets
                ),
                batch_id,
            )
        else:
            with self._draft(_Layer(1, 1, buckets, batch_id).name) as path:
                valid_dir.move_to(f"{path}/rows")
        return (
            self.spark.read.schema(inserts_df.drop(CHANGE_TYPE_COLUMN).schema)
            .parquet(staging_path)
            .filter(REJECTED_COLUMN)
        )

    def upsert(
        self, source_df: DataFrame, precedence: Precedence, batch_id: str
    ) -> None:
        """Upsert deduplicated rows from `stage`: insert new keys, and update where the source row takes precedence.

        Each task joins one source bucket to the matching table bucket and writes the resulting changes.
        """
        if not (active_layers := self._live_before(batch_id)):
            self.apply(source_df.withColumn(CHANGE_TYPE_COLUMN, lit(INSERT)), batch_id)
            return
        key = self._packed(self.keys)
        target_key = col("_found_key")
        matched_df = self._match(
            active_layers, source_df.select(_HASH, key.alias("_sought")), key
        )
        target_precedence = precedence.standing().alias(STORED_ROW_COLUMN)
        target_df = matched_df.select(
            col(_HASH).alias("_found_hash"), key.alias("_found_key"), target_precedence
        )
        join_condition = (
            col(_HASH) == col("_found_hash")
        ) & _equal_as_post_join_filter(key, target_key)
        joined_df = source_df.join(
            target_df.hint("shuffle_hash"), join_condition, "left"
        ).drop("_found_hash", "_found_key")
        self.apply(classify_upserts(joined_df, precedence), batch_id)

    def _find(
        self, active_layers: Sequence[_Layer], lookup_keys_df: DataFrame
    ) -> DataFrame:
        key = self._packed(self._found_by)
        lookup_df = lookup_keys_df.withColumn("_sought", key).drop(*self._found_by)
        salted_hashes = array(
            *(xxhash64("_sought", lit(salt)) for salt in range(self._salts))
        )
        lookup_df = lookup_df.withColumn(_HASH, explode(salted_hashes)).repartition(
            active_layers[0].buckets, _HASH
        )
        return self._match(active_layers, lookup_df, key).drop(_HASH)

    def _match(
        self, active_layers: Sequence[_Layer], lookup_df: DataFrame, key: Column
    ) -> DataFrame:
        """Return the current rows whose `key` equals `_sought` in a `lookup_df` row with the same bucket hash."""
        buckets = active_layers[0].buckets
        path_glob = f"{self._folder.qualified()}/{build_glob(layer.name for layer in active_layers)}/rows"
        schema = self.schema.add(CHANGE_TYPE_COLUMN, StringType()).add(
            _HASH, LongType()
        )
        version = expr(
            "CAST(left(substring_index(_metadata.file_path, '/', -3), 8) AS INT)"
        )
        stored_df = read_bucketed(
            self.spark, path_glob, schema, [_HASH], buckets
        ).withColumn("_written", version)

        matched_df = stored_df.join(lookup_df.hint("shuffle_hash"), _HASH).filter(
            _equal_as_post_join_filter(key, col("_sought"))
        )
        if len(active_layers) > 1:
            # A compacted layer may contain both a key's tombstone and a row that was reinserted afterwards.
            matched_df = first_per_key(
                matched_df,
                [_HASH, *self.keys],
                [desc("_written"), col(CHANGE_TYPE_COLUMN) == DELETE],
            )
        return matched_df.filter(col(CHANGE_TYPE_COLUMN) != DELETE).drop(
            CHANGE_TYPE_COLUMN, "_written", "_sought"
        )

    def _write(self, changes_df: DataFrame, path: str, buckets: int) -> None:
        is_staged = _HASH in changes_df.columns
        hashed_df = (
            changes_df if is_staged else changes_df.withColumn(_HASH, self._hash())
        )
        write_bucketed(
            hashed_df,
            Folder(self.spark, path).qualified(),
            [_HASH],
            buckets,
            shuffle=not is_staged,
        )

    def _placed(self, rows: DataFrame) -> DataFrame:
        # Distribute rejected rows by partition ID to avoid skew: null keys would all hash to one bucket.
        return rows.withColumn(
            _HASH,
            when(col(REJECTED_COLUMN), spark_partition_id()).otherwise(self._hash()),
        )

    def _hash(self) -> Column:
        salt = pmod(F.hash(*self.keys), lit(self._salts))
        return xxhash64(self._packed(self._found_by), salt)

    def _packed(self, columns: Sequence[str]) -> Column:
        """Build a struct of `columns` cast to the table's types, since equal values of different types hash differently."""
        schema = self.schema
        return struct(
            *(col(name).cast(schema[name].dataType).alias(name) for name in columns)
        )


class PartitionedTable(KeyedTable):
    """A keyed table partitioned by an integer derived from the key, such as a day number."""

    def __init__(
        self, spark: SparkSession, path: str, keys: Sequence[str], partition: str
    ):
        super().__init__(spark, path, keys)
        self._partition = expr(partition).cast("long")

    def read_partitions_of(self, rows: DataFrame) -> DataFrame:
        """Read the current snapshot, pruned to the partitions that `rows` belong to."""
        partition_values = {
            value for (value,) in rows.select(self._partition).distinct().collect()
        }
        partition_filter = col(_PARTITION).isin(list(partition_values - {None})) | (
            col(_PARTITION).isNull() & lit(None in partition_values)
        )
        return (
            self._current(_active_layers(self._layers()))
            .filter(partition_filter)
            .drop(_PARTITION)
        )

    def _write(self, changes_df: DataFrame, path: str, buckets: int) -> None:
        partitioned_df = changes_df.withColumn(_PARTITION, self._partition).hint(
            "rebalance", _PARTITION
        )
        partitioned_df.write.options(**WRITE_OPTIONS).parquet(
            path, partitionBy=_PARTITION
        )


def _equal_as_post_join_filter(key: Column, other: Column) -> Column:
    """Test equality with BETWEEN, since `==` would add a second join key that the table isn't bucketed by."""
    return key.between(other, other)


def _active_layers(layers: Iterable[_Layer]) -> list[_Layer]:
    """Return the layers that have not been superseded by a later compaction."""
    active_layers: list[_Layer] = []
    for layer in layers:
        active_layers = [
            *(older for older in active_layers if older.first < layer.first),
            layer,
        ]
    return active_layers


class Store:
    """The root directory for one job's tables, rejected rows and checkpoints."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")

    @classmethod
    def at(cls, spark: SparkSession, root: str | None) -> "Store":
        """Open the store at `root`, or create an empty temporary store in scratch space if `root` is None."""
        return cls(spark, create_scratch_dir(spark, "store") if root is None else root)

    def appended(self, name: str, subdir: str = "tables") -> AppendTable:
        """Open an append-only table."""
        return AppendTable(
            self.spark, f"{self.root}/{subdir}/{encode_folder_name(name)}"
        )

    def keyed(
        self, name: str, keys: Sequence[str], found_by: Sequence[str] | None = None
    ) -> BucketedTable:
        """Open a keyed table bucketed by the lookup key for merges: `keys`, or the subset given in `found_by`."""
        return BucketedTable(
            self.spark,
            f"{self.root}/tables/{encode_folder_name(name)}",
            keys,
            found_by or keys,
        )

    def partitioned(
        self, name: str, keys: Sequence[str], partition: str
    ) -> PartitionedTable:
        """Open a keyed table partitioned by a SQL expression over its key columns."""
        return PartitionedTable(
            self.spark,
            f"{self.root}/tables/{encode_folder_name(name)}",
            keys,
            partition,
        )

    def rejects(self, name: str) -> AppendTable:
        """Open the quarantine table that holds the named table's rejected rows."""
        return self.appended(name, "rejects")

    def progress(self, name: str) -> str:
        """Return the checkpoint location of the named streaming query."""
        return f"{self.root}/progress/{encode_folder_name(name)}"


def encode_folder_name(name: str) -> str:
    """Encode any name as a safe, non-hidden directory name. Distinct names never collide."""
    return (
        re.sub(r"[^A-Za-z0-9_]|\A_", lambda match: f"-{ord(match[0]):x}-", name) or "-"
    )
