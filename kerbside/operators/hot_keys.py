"""Many-to-few joins that handle skew by salting hot keys, regardless of session configuration.

Adaptive query execution (AQE) can't split a bucket, and by default it skips skew handling if the next
operator reuses the join's partitioning. These joins count rows per key first, salt the rows of hot keys,
and replicate the matching rows on the other side for every salt value. Other keys are not replicated.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    expr,
    pmod,
    struct,
    xxhash64,
)

from kerbside.operators.joins import broadcast_if_small, is_small, size_in_bytes
from kerbside.storage.scratch import materialize, materialize_bucketed, release

# A key with more rows than this is hot, and is salted into groups of about this size.
PART_ROWS = 250_000

# A repeatedly joined table gets one bucket per core, or more if the buckets would exceed this size.
JOIN_BUCKET_BYTES = 128 * 2**20

_SALT_COLUMN = "_key_part"
_SALT_COUNT_COLUMN = "_key_parts"


class HotKeys:
    """Detects and salts keys with more than `PART_ROWS` rows. There is at most one such key per `PART_ROWS` rows."""

    def __init__(self, rows: DataFrame, keys: Sequence[str]):
        self._keys = list(keys)
        salt_counts = rows.groupBy(struct(*keys).alias("_hot_key")).agg(
            ceil(count("*") / PART_ROWS).alias(_SALT_COUNT_COLUMN)
        )
        self._counts = materialize(salt_counts.filter(col(_SALT_COUNT_COLUMN) > 1))

    @property
    def join_columns(self) -> list[str]:
        """The key and salt columns for joining the results of `deal` and `copy`."""
        return [*self._keys, _SALT_COLUMN]

    def deal(self, rows: DataFrame) -> DataFrame:
        """Assign each row a salt value. The salt is a hash of the row, so task retries are deterministic."""
        return (
            self._with_parts(rows)
            .withColumn(_SALT_COLUMN, pmod(xxhash64(*rows.columns), _SALT_COUNT_COLUMN))
            .drop(_SALT_COUNT_COLUMN)
        )

    def copy(self, rows: DataFrame) -> DataFrame:
        """Replicate each row for every salt value of its key."""
        return (
            self._with_parts(rows)
            .withColumn(
                _SALT_COLUMN, expr(f"explode(sequence(0L, {_SALT_COUNT_COLUMN} - 1))")
            )
            .drop(_SALT_COUNT_COLUMN)
        )

    def release(self) -> None:
        """Release the salt counts. Results of `deal` and `copy` must not be read afterwards."""
        release(self._counts)

    def _with_parts(self, rows: DataFrame) -> DataFrame:
        """Add each key's salt count. Struct equality is null-safe, so null keys are salted like any other."""
        joined = rows.join(
            broadcast_if_small(self._counts),
            struct(*self._keys) == col("_hot_key"),
            "left",
        )
        return joined.drop("_hot_key").fillna(1, [_SALT_COUNT_COLUMN])


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    counted_in: DataFrame | None = None,
) -> DataFrame:
    """Left-join a lookup table, using a broadcast join if it is small and a salted join otherwise.

    Args:
        rows: The left side of the join. Null or unmatched keys get null lookup columns.
        lookup: The lookup table, with the same key column names and few rows per key.
        keys: The join key columns.
        counted_in: A materialized table with the same keys as `rows`, used to detect hot keys when
            `rows` is expensive to compute twice.
    """
    if is_small(lookup):
        return rows.join(broadcast(lookup), list(keys), "left")
    hot_keys = HotKeys(rows if counted_in is None else counted_in, keys)
    return (
        hot_keys.deal(rows)
        .join(hot_keys.copy(lookup), hot_keys.join_columns, "left")
        .drop(_SALT_COLUMN)
    )


class RepeatedJoin:
    """A table prepared for joining on the same keys in every iteration of a loop.

    The table is salted and bucketed once, so each join shuffles only the other side.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str]):
        materialized = materialize(rows)
        num_buckets = max(
            materialized.sparkSession.sparkContext.defaultParallelism,
            size_in_bytes(materialized) // JOIN_BUCKET_BYTES,
        )
        self._hot = HotKeys(materialized, keys)
        self._rows = materialize_bucketed(
            self._hot.deal(materialized), self._hot.join_columns, num_buckets
        )
        release(materialized)

    def join(self, other: DataFrame, how: str = "inner") -> DataFrame:
        """Inner- or left-join this table (the left side) to `other`, which should have few rows per key."""
        return self._rows.join(self._hot.copy(other), self._hot.join_columns, how).drop(
            _SALT_COLUMN
        )

    def release(self) -> None:
        """Release the bucketed table and salt counts. Results of `join` must not be read afterwards."""
        release(self._rows)
        self._hot.release()
