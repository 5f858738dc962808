"""Streaming windowed aggregations per city, using booking time as event time."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)

from kerbside.functions.money import sum_or_zero
from kerbside.functions.times import (
    DAY,
    to_micros,
    micros_between,
    time_bucket_start,
    time_bucket,
)
from kerbside.operators.changes import (
    CHANGE_TYPE_COLUMN,
    INSERT,
    UPDATE,
    compute_snapshot_changes,
)
from kerbside.operators.joins import join_null_safe
from kerbside.operators.windows import with_running_aggregates
from kerbside.plans.data import open_data
from kerbside.plans.silver import EXPECTED_DELAY_MINUTES
from kerbside.schema import COMPLETED, DOUBLE, STRING, TIMESTAMP, LONG, build_schema
from kerbside.storage.scratch import materialize, materialize_with_metrics
from kerbside.storage.tables import Store
from kerbside.streaming.restate import RideSummary, upsert_first_deliveries
from kerbside.streaming.run import for_each_batch

WINDOW = timedelta(minutes=5)

# Surge is sustained if a window has at least SUSTAINED_RIDES rides and most are at or above HIGH_SURGE.
SUSTAINED_RIDES = 3
HIGH_SURGE = 1.5

_WINDOW_KEY = ("window_start", "pickup_city_id")


def stream_city_demand(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Maintain message counts and distinct ride counts per city and five-minute window.

    There is no watermark, because rides arrive up to a month late and must still update their
    windows. Messages only need a running count, so only each window's distinct rides are kept as state.
    """
    store = Store.at(spark, store_dir)
    count_columns = ("message_count", "ride_count")
    windows = store.keyed("city_demand", _WINDOW_KEY)
    rides = store.keyed("city_demand_rides", [*_WINDOW_KEY, "ride_id"])
    window_fields = {"window_start": TIMESTAMP, "pickup_city_id": LONG}
    windows.declare(
        build_schema({**window_fields, **dict.fromkeys(count_columns, LONG)})
    )
    rides.declare(build_schema({**window_fields, "ride_id": STRING}))

    def update_counts(messages: DataFrame, batch_id: str) -> None:
        message_counts = materialize(
            messages.groupBy(*rides.keys).agg(count("*").alias("message_count"))
        )
        new_rides = message_counts.select(*rides.keys)
        if lookup := rides.finder(batch_id):
            new_rides = join_null_safe(
                new_rides, lookup(new_rides), rides.keys, "left_anti"
            )
        rides.apply(new_rides.withColumn(CHANGE_TYPE_COLUMN, lit(INSERT)), batch_id)

        partial_counts = message_counts.selectExpr(
            *_WINDOW_KEY, "message_count", "0L AS ride_count", "false AS stored"
        )
        partial_counts = partial_counts.union(
            rides.changes_of(batch_id).selectExpr(*_WINDOW_KEY, "0L", "1L", "false")
        )
        if lookup := windows.finder(batch_id):
            partial_counts = partial_counts.union(
                lookup(message_counts.select(*_WINDOW_KEY).distinct()).selectExpr(
                    *_WINDOW_KEY, *count_columns, "true"
                )
            )
        change_type = (
            when(bool_or("stored"), UPDATE).otherwise(INSERT).alias(CHANGE_TYPE_COLUMN)
        )
        windows.apply(
            partial_counts.groupBy(*_WINDOW_KEY).agg(
                *(F.sum(name).alias(name) for name in count_columns), change_type
            ),
            batch_id,
        )

    stream = open_data(spark, data_dir).topic_stream(
        "ride_id", "booking_timestamp", "pickup_city_id"
    )
    stream = stream.withColumn(
        "window_start",
        time_bucket_start(time_bucket("booking_timestamp", WINDOW), WINDOW),
    )
    for_each_batch(
        stream.dropna(subset=["ride_id", "window_start"]),
        store.progress("city_demand"),
        update_counts,
    )
    return windows.read()


def stream_sliding_surge(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Maintain surge metrics per city over one-hour windows that slide every 15 minutes, and flag sustained surge."""
    input_columns = ["booking_timestamp", "pickup_city_id", "surge_multiplier"]

    def assign_windows(rides: DataFrame) -> DataFrame:
        window = F.window("booking_timestamp", "1 hour", "15 minutes")
        return rides.dropna(subset=input_columns).withColumn(
            "window_start", window["start"]
        )

    def aggregate_surge(rides: DataFrame) -> DataFrame:
        ride_count = count("*")
        high_surge_count = count_if(col("surge_multiplier") >= HIGH_SURGE)
        return rides.groupBy(*_WINDOW_KEY).agg(
            ride_count.alias("ride_count"),
            avg("surge_multiplier").alias("mean_surge"),
            F.max("surge_multiplier").alias("max_surge"),
            (
                (ride_count >= SUSTAINED_RIDES) & (2 * high_surge_count > ride_count)
            ).alias("sustained"),
        )

    day_partition = f"unix_micros(window_start) DIV {to_micros(DAY)}"
    summary = RideSummary(
        "sliding_surge",
        _WINDOW_KEY,
        _WINDOW_KEY,
        day_partition,
        assign_windows,
        aggregate_surge,
    )
    return summary.follow(
        open_data(spark, data_dir).topic_stream("ride_id", *input_columns),
        Store.at(spark, store_dir),
    )


def stream_closed_revenue_windows(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Emit each city's five-minute revenue once, when its window closes, and return all closed windows."""
    windows = ClosingWindows(Store.at(spark, store_dir))
    windows.follow(open_data(spark, data_dir).topic_stream(*ClosingWindows.INPUTS))
    return windows.closed.read()


class ClosingWindows:
    """Revenue windows that are final once emitted, for consumers that can't handle corrections.

    `clock` tracks the maximum event time seen so far, where event time is booking time capped at arrival
    time. A window closes when `clock` reaches its end plus the expected delay. Each ride goes to
    exactly one of three tables: it is aggregated into `closed` or `open`, or written to `diverted` if it
    arrived after its window closed or has no booking time.

    Spark's watermark would silently drop such rides, and only advances between batches. `clock`
    advances with every ride in arrival order, so catching up gives the same result as running live.
    """

    INPUTS = (
        "ride_id",
        "booking_timestamp",
        "pickup_city_id",
        "ride_status_id",
        "total_fare",
    )

    _TOTALS = {"ride_count": LONG, "completed_count": LONG, "revenue": DOUBLE}
    _WINDOW_FIELDS = {
        "window_start": TIMESTAMP,
        "window_end": TIMESTAMP,
        "pickup_city_id": LONG,
        **_TOTALS,
    }

    def __init__(self, store: Store):
        self.closed = store.appended("closed_revenue_windows")
        self.open = store.keyed("open_revenue_windows", _WINDOW_KEY)
        self.diverted = store.appended("diverted_rides")
        self._rides = store.keyed("revenue_window_rides", ["ride_id"])
        self._progress = store.progress("closed_revenue_windows")

    def follow(self, deliveries: DataFrame) -> None:
        """Process a stream of new deliveries, ignoring duplicates of a ride."""
        self.closed.declare(build_schema(self._WINDOW_FIELDS))
        self.open.declare(build_schema({**self._WINDOW_FIELDS, "clock": LONG}))
        self.diverted.declare(
            deliveries.withColumn("reason", lit(None).cast(STRING)).schema
        )
        upsert_first_deliveries(
            deliveries.filter("ride_id IS NOT NULL"),
            self._rides,
            self._progress,
            self._advance,
        )

    def _advance(self, batch_id: str) -> None:
        # The latest booking's window is always open, so the maximum event time can be recovered from the open windows.
        open_windows = self.open.before(batch_id)
        prev_max_event_time = lit(
            None
            if open_windows is None
            else open_windows.agg(F.max("clock")).first()[0]
        )

        booked_at = col("booking_timestamp")
        slot = time_bucket("booking_timestamp", WINDOW)
        rides = (
            self._rides.changes_of(batch_id)
            .filter(col(CHANGE_TYPE_COLUMN) == INSERT)
            .drop(CHANGE_TYPE_COLUMN)
        )
        windowed = rides.withColumns(
            {
                "window_start": time_bucket_start(slot, WINDOW),
                "window_end": time_bucket_start(slot + 1, WINDOW),
                "clock": when(
                    booked_at.isNotNull(),
                    unix_micros(least(booked_at, "arrival.arrived_at")),
                ),
            }
        )
        windowed = with_running_aggregates(
            windowed, [], "arrival", before={"clock_then": (F.max, col("clock"))}
        )
        reason = when(booked_at.isNull(), "untimed").when(
            _has_closed(greatest("clock_then", prev_max_event_time)), "late"
        )
        classified, metrics = materialize_with_metrics(
            windowed.withColumn("reason", reason), clock=F.max("clock")
        )
        self.diverted.append(
            classified.filter("reason IS NOT NULL").select(*rides.columns, "reason"),
            batch_id,
        )

        is_completed = col("ride_status_id").eqNullSafe(COMPLETED)
        on_time_rides = classified.filter("reason IS NULL").withColumns(
            {
                "ride_count": lit(1),
                "completed_count": is_completed.cast("int"),
                "revenue": when(is_completed, col("total_fare")),
            }
        )
        partial_totals = (
            on_time_rides
            if open_windows is None
            else on_time_rides.unionByName(open_windows, allowMissingColumns=True)
        )
        windows = partial_totals.groupBy(
            "window_start", "window_end", "pickup_city_id"
        ).agg(
            *(sum_or_zero(name).alias(name) for name in self._TOTALS),
            F.max("clock").alias("clock"),
        )
        is_closed = _has_closed(greatest(lit(metrics["clock"]), prev_max_event_time))
        self.closed.append(windows.filter(is_closed).drop("clock"), batch_id)
        self.open.apply(
            compute_snapshot_changes(
                open_windows, windows.filter(~is_closed), _WINDOW_KEY
            ),
            batch_id,
        )


def _has_closed(max_event_time: Column) -> Column:
    delay_micros = to_micros(timedelta(minutes=EXPECTED_DELAY_MINUTES))
    return (
        micros_between("window_end", timestamp_micros(max_event_time.cast("long")))
        >= delay_micros
    )
