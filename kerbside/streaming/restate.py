"""Incremental ride summaries that stay exact despite late, duplicate and out-of-order deliveries."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from kerbside.operators.changes import (
    CHANGE_TYPE_COLUMN,
    UPDATE,
    Precedence,
    compute_snapshot_changes,
    compute_deduplicated_upsert_changes,
)
from kerbside.operators.joins import broadcast_if_small, join_null_safe
from kerbside.operators.ranking import first_per_key
from kerbside.storage.scratch import materialize
from kerbside.storage.tables import BucketedTable, PartitionedTable, Store
from kerbside.streaming.run import for_each_batch

FIRST_TO_ARRIVE = Precedence(first=["arrival"])


def upsert_first_deliveries(
    deliveries: DataFrame,
    table: BucketedTable,
    checkpoint_dir: str,
    after_batch: Callable[[str], None] | None = None,
) -> None:
    """Upsert the first delivery per key into a table, and call `after_batch` with the ID of each stored batch.

    Keys never expire from the table. A delivery with an earlier arrival than the stored row replaces
    it, which can happen when partitions are consumed at different rates.
    """
    table.declare(deliveries.schema)

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        _store_first_deliveries(batch_df, table, batch_id)
        if after_batch is not None:
            after_batch(batch_id)

    for_each_batch(deliveries, checkpoint_dir, process_batch)


@dataclass(frozen=True)
class RideSummary:
    """A summary table in which each batch recomputes the groups affected by its rides.

    Two state tables support it: rides keyed by ID for deduplication, and a partitioned table of group
    members. A batch reads only the partitions of the affected groups.

    Attributes:
        name: The name of the summary table.
        keys: The table's key columns, which include `group`.
        group: The columns that identify a group that can be recomputed independently.
        partition: A SQL expression that maps the `group` columns to an integer partition value, such as a day.
        assign: Adds the `group` columns to rides. It may drop a ride or assign it to several groups.
        summarize: Computes the summary rows of complete groups from their assigned rides.
    """

    name: str
    keys: Sequence[str]
    group: Sequence[str]
    partition: str
    assign: Callable[[DataFrame], DataFrame]
    summarize: Callable[[DataFrame], DataFrame]

    def follow(
        self,
        deliveries: DataFrame,
        store: Store,
        steps: Mapping[str, Column] | None = None,
    ) -> DataFrame:
        """Process a stream of new deliveries and return the updated summary.

        With `steps`, each batch is read once and applied as sub-batches, one per named filter condition.
        """
        rides, members, summary = self._tables(store)
        empty_df = store.spark.range(0).select(
            *(lit(None).cast(f.dataType).alias(f.name) for f in deliveries.schema)
        )
        if not summary.is_declared():
            rides.declare(deliveries.schema)
            members.declare(self.assign(empty_df).schema)
            summary.declare(self.summarize(self.assign(empty_df)).schema)

        def process_batch(batch_df: DataFrame, batch_id: str) -> None:
            if steps is None:
                self._apply(store, batch_df, batch_id)
                return
            batch_df = materialize(batch_df)
            for step, condition in steps.items():
                if not batch_df.filter(condition).isEmpty():
                    self._apply(store, batch_df.filter(condition), f"{batch_id}-{step}")

        for_each_batch(
            deliveries.filter("ride_id IS NOT NULL"),
            store.progress(self.name),
            process_batch,
        )
        return summary.read()

    def _tables(
        self, store: Store
    ) -> tuple[BucketedTable, PartitionedTable, BucketedTable]:
        return (
            store.keyed(f"{self.name}_rides", ["ride_id"]),
            store.partitioned(
                f"{self.name}_members", [*self.group, "ride_id"], self.partition
            ),
            store.keyed(self.name, self.keys, found_by=self.group),
        )

    def _apply(self, store: Store, batch_df: DataFrame, batch_id: str) -> None:
        rides, members, summary = self._tables(store)
        if summary.has(batch_id):
            return
        _store_first_deliveries(batch_df, rides, batch_id)
        changes = rides.changes_of(batch_id)
        updated_keys = changes.filter(col(CHANGE_TYPE_COLUMN) == UPDATE).select(
            *rides.keys
        )
        old_members = (
            None
            if updated_keys.isEmpty()
            else self.assign(rides.finder(batch_id)(updated_keys))
        )
        members.apply(
            compute_snapshot_changes(
                old_members, self.assign(changes.drop(CHANGE_TYPE_COLUMN)), members.keys
            ),
            batch_id,
        )

        if (lookup := summary.finder(batch_id)) is None:
            old_summary, assigned = None, members.read()
        else:
            affected_groups = materialize(
                members.changes_of(batch_id).select(*self.group).distinct()
            )
            candidates = members.read_partitions_of(affected_groups)
            old_summary = lookup(affected_groups)
            assigned = join_null_safe(
                candidates, broadcast_if_small(affected_groups), self.group, "left_semi"
            )
        summary.apply(
            compute_snapshot_changes(old_summary, self.summarize(assigned), self.keys),
            batch_id,
        )


def _store_first_deliveries(
    batch_df: DataFrame, table: BucketedTable, batch_id: str
) -> None:
    deduplicated = first_per_key(batch_df, table.keys, FIRST_TO_ARRIVE.order())
    lookup = table.finder(batch_id)
    table.apply(
        compute_deduplicated_upsert_changes(
            lookup,
            materialize(deduplicated) if lookup else deduplicated,
            table.keys,
            FIRST_TO_ARRIVE,
        ),
        batch_id,
    )
