"""Change data capture (CDC): compute the changes that incoming rows make to a keyed table.

The `compute_*_changes` functions take the stored rows or a lookup function for them (None for a new
table) and return only the changed rows, tagged as inserts, updates or deletes. Write cost therefore scales
with the change set, not the table. `upsert` and `merge_scd2_history` apply the changes and return the full table.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    asc,
    collect_list,
    desc,
    exists,
    expr,
    inline,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from kerbside.functions.times import time_bucket
from kerbside.operators.joins import join_null_safe
from kerbside.operators.ranking import first_per_key
from kerbside.operators.windows import with_running_aggregates

CHANGE_TYPE_COLUMN = "_change"
INSERT = "insert"
UPDATE = "update"
DELETE = "delete"

REJECTED_COLUMN = "_rejected"

# Holds the `Precedence.standing` struct of the stored row matching an incoming row's key, or null if unmatched.
STORED_ROW_COLUMN = "_rival"

# Takes one row per requested key and returns the matching stored rows, joined with the request's other columns.
StoredRowLookup = Callable[[DataFrame], DataFrame]

# A key's versions are split into time segments of this length, so no task has to sort its full history.
_VERSION_SEGMENT = timedelta(hours=6)


@dataclass(frozen=True)
class Precedence:
    """Conflict resolution rule for rows with the same key. On an exact tie, the stored row is kept.

    Attributes:
        newest: Optional sequence column. The highest value takes precedence.
        first: Tie-breaker columns, such as arrival order. The lowest values take precedence.
    """

    newest: str | None = None
    first: Sequence[str] = ()

    def order(self) -> list[Column]:
        """Return sort expressions that put the highest-precedence row first."""
        return [*([desc(self.newest)] if self.newest else []), *map(asc, self.first)]

    def standing(self) -> Column:
        """Return a struct of the columns that determine precedence."""
        return struct(*([self.newest] if self.newest else []), *self.first)

    def beats(self, other: Column) -> Column:
        """Return a condition that is true when a row takes precedence over another row's `standing` struct."""
        pairs = [(F.col(name), other[name]) for name in self.first]
        if self.newest:
            pairs.insert(0, (other[self.newest], F.col(self.newest)))
        left, right = (
            struct(*(col.alias(f"by_{i}") for i, col in enumerate(side)))
            for side in zip(*pairs)
        )
        return left < right


def deduplicate_and_flag_rejects(
    df: DataFrame, keys: Sequence[str], precedence: Precedence
) -> DataFrame:
    """Deduplicate by key in one pass. Rows with a null key or sequence are kept and flagged in `REJECTED_COLUMN`."""
    required_columns = [*keys, precedence.newest] if precedence.newest else keys
    flagged = df.withColumn(
        REJECTED_COLUMN,
        expr(" OR ".join(f"`{name}` IS NULL" for name in required_columns)),
    )
    # Assign each rejected row a unique ID so that it survives deduplication.
    with_reject_ids = flagged.withColumn(
        "_reject", when(F.col(REJECTED_COLUMN), monotonically_increasing_id())
    )
    return first_per_key(with_reject_ids, [*keys, "_reject"], precedence.order()).drop(
        "_reject"
    )


def compute_upsert_changes(
    stored: DataFrame | None,
    incoming: DataFrame,
    keys: Sequence[str],
    precedence: Precedence,
) -> DataFrame:
    """Return the incoming rows that have a new key or take precedence over the stored row.

    An update replaces the entire row, and the resulting table does not depend on how the input is batched.
    """
    lookup_stored = None if stored is None else lambda requested_keys: stored
    return compute_deduplicated_upsert_changes(
        lookup_stored,
        first_per_key(incoming, keys, precedence.order()),
        keys,
        precedence,
    )


def compute_deduplicated_upsert_changes(
    lookup_stored: StoredRowLookup | None,
    incoming: DataFrame,
    keys: Sequence[str],
    precedence: Precedence,
) -> DataFrame:
    """Compute upsert changes for input with one row per key. Reads only the stored key and precedence columns."""
    if lookup_stored is None:
        return incoming.withColumn(CHANGE_TYPE_COLUMN, lit(INSERT))
    stored_precedence = lookup_stored(incoming.select(*keys)).select(
        *keys, precedence.standing().alias(STORED_ROW_COLUMN)
    )
    return classify_upserts(
        join_null_safe(incoming, stored_precedence, keys, "left"), precedence
    )


def classify_upserts(joined: DataFrame, precedence: Precedence) -> DataFrame:
    """Tag rows as inserts if `STORED_ROW_COLUMN` is null, or as updates if they take precedence. Drop the rest."""
    change_type = when(F.col(STORED_ROW_COLUMN).isNull(), INSERT).when(
        precedence.beats(F.col(STORED_ROW_COLUMN)), UPDATE
    )
    return (
        joined.withColumn(CHANGE_TYPE_COLUMN, change_type)
        .filter(F.col(CHANGE_TYPE_COLUMN).isNotNull())
        .drop(STORED_ROW_COLUMN)
    )


def compute_scd2_changes(
    stored: DataFrame | None,
    versions: DataFrame,
    keys: Sequence[str],
    first: Sequence[str],
) -> DataFrame:
    """Return new or replaced SCD Type 2 versions, plus the stored versions whose `valid_to` changes.

    A version is identified by its key and `valid_from`, and is valid until the next one. Duplicates resolve
    to the row with the lowest `first` values. A late-arriving version splits the interval it falls in.
    """
    lookup_stored = (
        None
        if stored is None
        else lambda requested_keys: join_null_safe(stored, requested_keys, keys)
    )
    return compute_deduplicated_scd2_changes(
        lookup_stored,
        first_per_key(versions, [*keys, "valid_from"], first),
        keys,
        first,
    )


def compute_deduplicated_scd2_changes(
    lookup_stored: StoredRowLookup | None,
    versions: DataFrame,
    keys: Sequence[str],
    first: Sequence[str],
) -> DataFrame:
    """Compute SCD Type 2 changes for input with one row per version.

    Stored versions that end at or before a key's earliest incoming `valid_from` are skipped.
    """
    if lookup_stored is None:
        return _with_valid_to(versions, keys).withColumn(
            CHANGE_TYPE_COLUMN, lit(INSERT)
        )
    earliest = versions.groupBy(*keys).agg(F.min("valid_from").alias("_earliest"))
    affected = lookup_stored(earliest).filter(
        "valid_to IS NULL OR valid_to > _earliest"
    )
    affected = affected.withColumn("_stored", struct("valid_to")).drop(
        "valid_to", "_earliest"
    )

    # Each version has at most two candidate rows: one stored and one incoming.
    candidates = affected.unionByName(versions, allowMissingColumns=True)
    ranked_row = struct(
        struct(*first, F.col("_stored").isNull()).alias("rank"),
        struct(*candidates.columns).alias("row"),
    )
    grouped = candidates.groupBy(*keys, "valid_from").agg(
        collect_list(ranked_row).alias("_rivals")
    )
    change_type = when(
        exists("_rivals", lambda candidate: candidate["row"]["_stored"].isNotNull()),
        UPDATE,
    ).otherwise(INSERT)
    resolved = grouped.select(
        inline(array(array_min("_rivals")["row"])),
        change_type.alias(CHANGE_TYPE_COLUMN),
    )
    return (
        _with_valid_to(resolved, keys)
        .filter(~struct("valid_to").eqNullSafe(F.col("_stored")))
        .drop("_stored")
    )


def compute_snapshot_changes(
    old_snapshot: DataFrame | None, new_snapshot: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the inserts, updates and deletes that turn the old snapshot into the new one."""
    if old_snapshot is None:
        return new_snapshot.withColumn(CHANGE_TYPE_COLUMN, lit(INSERT))
    values = struct(*(name for name in new_snapshot.columns if name not in keys))
    old, new = F.col("_old"), F.col("_new")
    joined = old_snapshot.select(
        struct(*keys).alias("_key"), values.alias("_old")
    ).join(
        new_snapshot.select(struct(*keys).alias("_key"), values.alias("_new")),
        "_key",
        "full",
    )
    change_type = (
        when(old.isNull(), INSERT).when(new.isNull(), DELETE).otherwise(UPDATE)
    )
    return joined.filter(~old.eqNullSafe(new)).select(
        "_key.*", "_new.*", change_type.alias(CHANGE_TYPE_COLUMN)
    )


def apply_changes(
    stored: DataFrame | None, changes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Apply a change set to the stored rows and return the resulting table."""
    upserts = changes.filter(F.col(CHANGE_TYPE_COLUMN) != DELETE).drop(
        CHANGE_TYPE_COLUMN
    )
    if stored is None:
        return upserts
    return join_null_safe(stored, changes.select(*keys), keys, "left_anti").unionByName(
        upserts
    )


def upsert(
    stored: DataFrame | None,
    incoming: DataFrame,
    keys: Sequence[str],
    precedence: Precedence,
) -> DataFrame:
    """Upsert incoming rows, keeping the highest-precedence row per key (SCD Type 1)."""
    return apply_changes(
        stored, compute_upsert_changes(stored, incoming, keys, precedence), keys
    )


def merge_scd2_history(
    stored: DataFrame | None,
    versions: DataFrame,
    keys: Sequence[str],
    first: Sequence[str],
) -> DataFrame:
    """Merge incoming versions into the history, keeping every version with its validity interval (SCD Type 2)."""
    return apply_changes(
        stored,
        compute_scd2_changes(stored, versions, keys, first),
        [*keys, "valid_from"],
    )


def build_scd2_history(
    observations: DataFrame, keys: Sequence[str], tracked_columns: Sequence[str]
) -> DataFrame:
    """Build an SCD Type 2 history, starting a new version whenever a tracked column changes.

    Expects one observation per key and `valid_from`. Adds `version_number`, `valid_to` and `observation_count`.
    """
    states = observations.select(
        *keys, "valid_from", struct(*tracked_columns).alias("_state")
    )
    count_agg = (F.sum, lit(1))
    previous_agg = (F.max, struct("valid_from", "_state"))
    version_starts = (
        with_running_aggregates(
            states,
            keys,
            "valid_from",
            before={"_previous": previous_agg},
            after={"_later": count_agg},
        )
        .filter("_state IS DISTINCT FROM _previous._state")
        .selectExpr(
            *keys, "valid_from", "_state", "coalesce(_later, 0) + 1 AS _remaining"
        )
    )
    next_agg = (F.min, struct("valid_from", "_remaining"))
    return with_running_aggregates(
        version_starts,
        keys,
        "valid_from",
        before={"_earlier": count_agg},
        after={"_next": next_agg},
    ).selectExpr(
        *keys,
        "int(coalesce(_earlier, 0) + 1) AS version_number",
        "_state.*",
        "valid_from",
        "_next.valid_from AS valid_to",
        "_remaining - coalesce(_next._remaining, 0) AS observation_count",
    )


def _with_valid_to(versions: DataFrame, keys: Sequence[str]) -> DataFrame:
    next_agg = (F.min, F.col("valid_from"))
    segment = time_bucket("valid_from", _VERSION_SEGMENT)
    return with_running_aggregates(
        versions, keys, "valid_from", after={"valid_to": next_agg}, segment=segment
    )
