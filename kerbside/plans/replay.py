"""Quarantine invalid messages and replay them into silver and gold once they are repaired.

The quarantine is append-only and retains every original payload. A message is released by a valid record in
the repair attempts table, which silver reads as a third source alongside the backfill and the valid messages.
"""

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, struct, xxhash64

from kerbside.operators.conform import union_all
from kerbside.operators.joins import broadcast_if_small
from kerbside.operators.ranking import last_per_key
from kerbside.plans.data import MESSAGES, REPAIRS, RideData, open_data
from kerbside.plans.gold import build_gold
from kerbside.plans.lake import WIDE_TABLE
from kerbside.plans.silver import build_silver
from kerbside.plans.star import STAR_TABLES, StarTable
from kerbside.quality.messages import (
    CLEAN_TABLE,
    QUARANTINE_TABLE,
    validate_messages,
    route_messages,
)
from kerbside.schema import MESSAGE_KEY, RIDE_COLUMNS, STRING, LONG, build_schema
from kerbside.storage.folder import Folder
from kerbside.storage.scratch import materialize, scratch_scope
from kerbside.storage.tables import Store

ATTEMPTS_TABLE = "repair_attempts"
EFFECTS_TABLE = "replay_effects"

_MESSAGE_KEY_COLUMNS = list(MESSAGE_KEY)
_ATTEMPT_FIELDS = {
    **dict.fromkeys([*_MESSAGE_KEY_COLUMNS, "repair_id"], LONG),
    "reason": STRING,
    "replay": STRING,
}
_EFFECT_FIELDS = {
    **dict.fromkeys([*_MESSAGE_KEY_COLUMNS, "wide_rows"], LONG),
    "added_to": STRING,
    "changed_in": STRING,
}


def replay_quarantined_messages(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Build silver and gold without invalid messages, replay their repairs, and report each one's effect on gold."""
    data = open_data(spark, data_dir)
    store = Store.at(spark, store_dir)
    build_with_quarantine(store, data)
    replay_repairs(store, data, data.table(REPAIRS))
    return describe_repairs(store)


def build_with_quarantine(store: Store, data: RideData) -> None:
    """Load new backfill rows and valid messages into silver and gold, and quarantine invalid messages."""
    route_messages(store, data.stream(MESSAGES))
    store.appended(ATTEMPTS_TABLE).declare(store.appended(CLEAN_TABLE).schema)
    store.appended(ATTEMPTS_TABLE).declare(build_schema(_ATTEMPT_FIELDS))
    store.appended(EFFECTS_TABLE).declare(build_schema(_EFFECT_FIELDS))
    _build_silver_and_gold(store, data)


def replay_repairs(store: Store, data: RideData, repairs: DataFrame) -> None:
    """Validate the latest repair of each message still in quarantine, and merge the valid ones into an existing store.

    A replayed message keeps its original arrival order, so gold ends up as if the message had always been valid.
    Rerunning resumes an interrupted replay, and is otherwise a no-op unless there are new repairs.

    Args:
        store: A store built by `build_with_quarantine`.
        data: The store's source data and lookup tables.
        repairs: Replacement payloads, with the columns of `kerbside.schema.REPAIR_FIELDS`.
    """
    attempts, effects, wide = map(
        store.appended, (ATTEMPTS_TABLE, EFFECTS_TABLE, WIDE_TABLE)
    )
    # Record the gold table versions before each replay, so its effects can be computed even after a failure.
    replay_log = Folder(store.spark, f"{store.root}/replays")

    def run_replay(replay_id: str, existing_files: set[str] | None = None) -> None:
        attempts.append(
            _validate_pending_repairs(store, repairs).withColumn(
                "replay", lit(replay_id)
            ),
            replay_id,
        )
        _build_silver_and_gold(store, data)
        released = attempts.read().filter(
            (col("replay") == replay_id) & col("reason").isNull()
        )
        # After a failure, the files containing this replay's wide rows are unknown, so read the whole table.
        wide_rows = (
            wide.read()
            if existing_files is None
            else wide.appended_since(existing_files)
        )
        with scratch_scope():
            effects.append(
                _effects(
                    store,
                    released,
                    wide_rows,
                    json.loads(replay_log.read_text(replay_id)),
                ),
                replay_id,
            )

    for replay_id in replay_log.names()[-1:]:
        if not effects.has(replay_id):
            run_replay(replay_id)
    if not _validate_pending_repairs(store, repairs).isEmpty():
        replay_id = f"replay-{len(replay_log.names()) + 1:06d}"
        replay_log.write_text(
            replay_id,
            json.dumps(
                {table.name: table.open(store).version for table in STAR_TABLES}
            ),
        )
        run_replay(replay_id, wide.file_names())


def describe_repairs(store: Store) -> DataFrame:
    """Return the latest repair attempt, its outcome and its effects for every message ever quarantined."""
    latest_attempts = last_per_key(
        store.appended(ATTEMPTS_TABLE).read(), _MESSAGE_KEY_COLUMNS, ["replay"]
    )
    messages = (
        store.appended(QUARANTINE_TABLE)
        .read()
        .select(*_MESSAGE_KEY_COLUMNS)
        .join(latest_attempts, _MESSAGE_KEY_COLUMNS, "left")
    )
    return messages.join(
        store.appended(EFFECTS_TABLE).read(), _MESSAGE_KEY_COLUMNS, "left"
    ).selectExpr(
        *_MESSAGE_KEY_COLUMNS,
        "repair_id",
        "if(repair_id IS NULL, 'unrepaired', if(reason IS NULL, 'replayed', 'still_bad')) AS outcome",
        "if(reason IS NULL, ride_id, NULL) AS ride_id",
        "coalesce(wide_rows, 0) AS wide_rows",
        "coalesce(added_to, '') AS added_to",
        "coalesce(changed_in, '') AS changed_in",
    )


def _build_silver_and_gold(store: Store, data: RideData) -> None:
    repaired = (
        store.appended(ATTEMPTS_TABLE)
        .stream()
        .filter("reason IS NULL")
        .drop(*_ATTEMPT_FIELDS)
    )
    sources = [
        data.backfill_stream(*RIDE_COLUMNS),
        store.appended(CLEAN_TABLE).stream(),
        repaired,
    ]
    build_silver(store, union_all(sources), data.table)
    build_gold(store, silver=store)


def _validate_pending_repairs(store: Store, repairs: DataFrame) -> DataFrame:
    """Validate the latest repair of each message still in quarantine, skipping repairs already attempted."""
    attempts = store.appended(ATTEMPTS_TABLE).read()
    quarantined = (
        store.appended(QUARANTINE_TABLE)
        .read()
        .select(*_MESSAGE_KEY_COLUMNS, "enqueued_at")
    )
    quarantined = quarantined.join(
        attempts.filter("reason IS NULL"), _MESSAGE_KEY_COLUMNS, "left_anti"
    )
    pending = last_per_key(
        repairs, _MESSAGE_KEY_COLUMNS, ["repaired_at", "repair_id"]
    ).join(attempts, "repair_id", "left_anti")
    messages = quarantined.join(
        pending.selectExpr(
            *_MESSAGE_KEY_COLUMNS, "repair_id", "repaired_value AS message_value"
        ),
        _MESSAGE_KEY_COLUMNS,
    )
    return validate_messages(messages, keep=[*_MESSAGE_KEY_COLUMNS, "repair_id"]).drop(
        "payload"
    )


def _effects(
    store: Store, released: DataFrame, wide_rows: DataFrame, versions: dict[str, int]
) -> DataFrame:
    """Count each released message's wide rows, and list the gold tables with a new or changed row attributed to it.

    `wide_rows` can be any subset of the wide table that contains all rows for those messages.
    """
    messages = released.select("arrival", *_MESSAGE_KEY_COLUMNS)
    added = _prefilter_by_key_hash(wide_rows, messages, ["arrival"]).join(
        broadcast_if_small(messages), "arrival"
    )
    counts = materialize(
        added.groupBy("arrival", *_MESSAGE_KEY_COLUMNS).agg(
            count("*").alias("wide_rows")
        )
    )
    changes = union_all(
        _differences(table, store, versions[table.name], counts)
        for table in STAR_TABLES
    )
    conditions = {"added_to": "is_new", "changed_in": "NOT is_new"}
    agg_exprs = (
        f"array_join(sort_array(collect_set(if({condition}, name, NULL))), ',') {name}"
        for name, condition in conditions.items()
    )
    return counts.join(
        changes.groupBy("arrival").agg(*map(expr, agg_exprs)), "arrival", "left"
    ).drop("arrival")


def _differences(
    table: StarTable, store: Store, version: int, replayed: DataFrame
) -> DataFrame:
    """Return the first `arrival` of each key added or changed since `version`, if it may be a replayed message's."""
    gold_table = table.open(store)
    changed = gold_table.changed_since(version)
    values = struct(*changed.drop(*table.first).columns)
    if table.first[0] == "arrival":
        # The stored row already comes from its key's first delivery.
        first_arrivals = _prefilter_by_key_hash(changed, replayed, ["arrival"])
    else:
        deliveries = _prefilter_by_key_hash(
            table.with_key(store.appended(WIDE_TABLE).read()), changed, gold_table.keys
        )
        first_arrivals = (
            deliveries.groupBy(*gold_table.keys)
            .agg(F.min("arrival").alias("arrival"))
            .join(changed, gold_table.keys)
        )

    before = _prefilter_by_key_hash(
        gold_table.read(version), changed, gold_table.keys
    ).select(*gold_table.keys, values.alias("before"))
    rows = first_arrivals.select(
        *gold_table.keys, "arrival", values.alias("after")
    ).join(before, gold_table.keys, "left")
    diffs = rows.filter("before IS DISTINCT FROM after")
    return diffs.select(
        "arrival", lit(table.name).alias("name"), col("before").isNull().alias("is_new")
    )


def _prefilter_by_key_hash(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep the rows whose join key hash appears in `lookup`, to reduce the input to a subsequent exact join.

    Hashes can still be broadcast when the keys themselves are too large, which avoids shuffling all rows.
    """
    key_hash = xxhash64(*keys)
    lookup_hashes = broadcast_if_small(lookup.select(key_hash.alias("_digest")))
    return rows.join(lookup_hashes, key_hash == col("_digest"), "left_semi")
