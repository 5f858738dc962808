"""Lookup enrichment for tables and streams, and joins on nullable or skewed keys."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, ceil, col, expr, pmod, xxhash64

from kerbside.operators.ranking import last_per_key
from kerbside.storage.scratch import materialize

BROADCAST_BYTES = 10 * 2**20

# Approximate maximum number of rows per key and salt value on each side of a many-to-many join.
CROWD_ROWS = 512


@dataclass(frozen=True)
class Entry:
    """One source of a wide table. The first spec in a list is the base table and the rest are lookups.

    Attributes:
        table: The name of the table to read.
        columns: The columns to include in the output.
        on: For a lookup, the join keys: a column from an earlier spec and the matching column in this table.
        rename: Output names for any selected columns that should be renamed.
        where: A SQL filter applied after all lookups have been joined.
        alias: The qualifier for this table's columns in `on` and `where`. Defaults to `table`.
    """

    table: str
    columns: Sequence[str] = ()
    on: tuple[str, str] | None = None
    rename: Mapping[str, str] = field(default_factory=dict)
    where: str = ""
    alias: str = ""

    @property
    def name(self) -> str:
        """The qualifier for this table's columns."""
        return self.alias or self.table

    @property
    def earlier_column(self) -> str:
        """The unqualified name of a lookup's left join key."""
        return self.on[0].rpartition(".")[2]

    @property
    def outputs(self) -> list[str]:
        """The output column names, after renaming."""
        return [self.rename.get(column, column) for column in self.columns]


def size_in_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate for a DataFrame, based on its source files."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def is_small(lookup: DataFrame) -> bool:
    """Return whether a lookup's estimated size is at most `BROADCAST_BYTES`."""
    return size_in_bytes(lookup) <= BROADCAST_BYTES


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Add a broadcast hint if the lookup `is_small`.

    Larger lookups are left to the planner, which shuffles them and splits skewed partitions.
    """
    return broadcast(lookup) if is_small(lookup) else lookup


def wide_table(
    specs: Sequence[Entry], read_table: Callable[[str], DataFrame]
) -> DataFrame:
    """Build a wide table by left-joining lookups to a base table or stream in the order of `specs`.

    Null or unmatched keys produce nulls, and duplicate lookup keys fan out rows. Each filter is applied
    as a single condition after all joins, and may reference columns that aren't in the output.
    """
    base, *lookups = specs
    if len({spec.name for spec in specs}) < len(specs):
        raise ValueError("A table that is used twice needs an alias.")
    joined = read_table(base.table).alias(base.name)
    for spec in lookups:
        if spec.on is None:
            raise ValueError(
                f"The lookup {spec.name} needs a pair of columns to match on."
            )
        left_key, right_key = spec.on
        join_condition = expr(f"{left_key} = `{spec.name}`.`{right_key}`")
        joined = joined.join(
            broadcast_if_small(read_table(spec.table)).alias(spec.name),
            join_condition,
            "left",
        )
    for spec in specs:
        if spec.where.strip():
            joined = joined.filter(spec.where)
    return joined.selectExpr(
        *(
            f"`{s.name}`.`{column}` AS `{output}`"
            for s in specs
            for column, output in zip(s.columns, s.outputs)
        )
    )


def join_null_safe(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    where: Column | None = None,
) -> DataFrame:
    """Join on same-named key columns using null-safe equality. Only the left side's key columns are kept."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    key_conditions = [
        expr(f"`{key}` <=> `{alias}`") for key, alias in right_aliases.items()
    ]
    join_condition = reduce(
        and_, key_conditions if where is None else [*key_conditions, where]
    )
    return left.join(right.withColumnsRenamed(right_aliases), join_condition, how).drop(
        *right_aliases.values()
    )


def join_many_to_many(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Run a many-to-many join, salting both sides to spread each hot key's output across tasks.

    Adaptive query execution (AQE) detects skew by input size, so it misses keys with few rows but a large
    fan-out. These keys are salted in two dimensions: each side is hashed along one and replicated along
    the other, so every pair of rows is joined exactly once.
    """
    tagged_keys = left.selectExpr(*keys, "1 AS _down", "0 AS _across").union(
        right.selectExpr(*keys, "0", "1")
    )
    salt_counts = tagged_keys.groupBy(*keys).agg(
        *(ceil(F.sum(axis) / CROWD_ROWS).alias(axis) for axis in ("_down", "_across"))
    )
    salt_counts = broadcast_if_small(
        materialize(salt_counts.filter("_down * _across > 1"))
    )

    def salt_and_replicate(
        df: DataFrame, salt_column: str, replica_column: str
    ) -> DataFrame:
        with_counts = df.join(salt_counts, list(keys), "left").fillna(
            1, [salt_column, replica_column]
        )
        salted = with_counts.withColumn(
            salt_column, pmod(xxhash64(*df.columns), salt_column)
        )
        return salted.withColumn(
            replica_column, expr(f"explode(sequence(0L, {replica_column} - 1))")
        )

    joined = salt_and_replicate(left, "_down", "_across").join(
        salt_and_replicate(right, "_across", "_down"), [*keys, "_down", "_across"]
    )
    return joined.drop("_down", "_across")


def join_as_of(df: DataFrame, versions: DataFrame, key: str, at: str) -> DataFrame:
    """Left-join each row to the version of its key valid at the time in column `at` (a point-in-time join).

    A key's versions are valid from `valid_from` (inclusive) to `valid_to` (exclusive) and must not overlap.
    """
    event_time = col(at)
    is_valid = (col("valid_from") <= event_time) & (
        col("valid_to").isNull() | (event_time < col("valid_to"))
    )
    join_condition = (col(key) == col("_version_key")) & is_valid
    joined = df.join(
        broadcast_if_small(versions).withColumnRenamed(key, "_version_key"),
        join_condition,
        "left",
    )
    return joined.drop("_version_key", "valid_from", "valid_to")


def build_label_mapping(
    lookup: DataFrame, label_column: str, code_column: str, order_by: Sequence[str]
) -> DataFrame:
    """Map each label in a lookup to a single code, taken from its last row in `order_by` order."""
    return last_per_key(lookup, [label_column], order_by).selectExpr(
        f"`{label_column}` AS _label", f"`{code_column}` AS _code"
    )


def encode_label(
    df: DataFrame, mapping: DataFrame, label_column: str, output_column: str
) -> DataFrame:
    """Replace labels with codes from `build_label_mapping`. Matching is null-safe; unknown labels map to null."""
    joined = df.join(
        broadcast_if_small(mapping), expr(f"`{label_column}` <=> _label"), "left"
    )
    return joined.drop(label_column, "_label").withColumnRenamed("_code", output_column)
