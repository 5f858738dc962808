"""Streaming passenger sessions and driver state."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, max_by, struct, when

from kerbside.functions.money import sum_or_zero
from kerbside.functions.times import to_micros, micros_between
from kerbside.operators.changes import (
    CHANGE_TYPE_COLUMN,
    INSERT,
    compute_snapshot_changes,
)
from kerbside.operators.intervals import merge_intervals
from kerbside.operators.windows import with_key_totals
from kerbside.plans.data import open_data
from kerbside.schema import CANCELLED, COMPLETED, STRING, TIMESTAMP, LONG, build_schema
from kerbside.storage.scratch import materialize
from kerbside.storage.tables import Store
from kerbside.streaming.restate import RideSummary, upsert_first_deliveries

SESSION_GAP = timedelta(minutes=30)
DRIVER_PARTITIONS = 64


def stream_passenger_sessions(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Incrementally sessionize each passenger's bookings. A late booking may merge two sessions."""
    store = Store.at(spark, store_dir)
    booking_columns = ["ride_id", "passenger_id", "booking_timestamp"]
    bookings = store.keyed("session_bookings", booking_columns)
    sessions = store.keyed(
        "passenger_sessions", ["passenger_id", "start"], found_by=["passenger_id"]
    )
    sessions.declare(
        build_schema(
            {
                "passenger_id": STRING,
                "start": TIMESTAMP,
                "end": TIMESTAMP,
                "booking_count": LONG,
            }
        )
    )

    def update_sessions(batch_id: str) -> None:
        intervals = bookings.changes_of(batch_id).filter(
            col(CHANGE_TYPE_COLUMN) == INSERT
        )
        intervals = intervals.selectExpr(
            "passenger_id",
            "booking_timestamp start",
            "booking_timestamp end",
            "1L booking_count",
        )
        # A stored session represents all its bookings. Only re-merge the sessions that a new booking could affect.
        candidate_sessions = None
        lookup = sessions.finder(batch_id)
        if lookup is not None:
            earliest_bookings = intervals.groupBy("passenger_id").agg(
                F.min("start").alias("earliest")
            )
            is_candidate = micros_between("end", "earliest") <= to_micros(SESSION_GAP)
            candidate_sessions = materialize(
                lookup(earliest_bookings).filter(is_candidate).drop("earliest")
            )
            intervals = intervals.unionByName(candidate_sessions)
        merged = merge_intervals(
            intervals, ["passenger_id"], SESSION_GAP, ["booking_count"]
        )
        sessions.apply(
            compute_snapshot_changes(candidate_sessions, merged, sessions.keys),
            batch_id,
        )

    messages = (
        open_data(spark, data_dir)
        .topic_stream(*booking_columns)
        .dropna(subset=booking_columns)
    )
    upsert_first_deliveries(
        messages, bookings, store.progress("passenger_sessions"), update_sessions
    )
    return sessions.read().withColumnsRenamed(
        {"start": "first_booked_at", "end": "last_booked_at"}
    )


def stream_driver_state(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Maintain each driver's totals, last known location and current cancellation streak."""
    input_columns = (
        "ride_id",
        "driver_id",
        "booking_timestamp",
        "ride_status_id",
        "total_fare",
        "dropoff_location_id",
    )
    summary = RideSummary(
        "driver_state",
        keys=["driver_id"],
        group=["driver_id"],
        partition=f"pmod(xxhash64(driver_id), {DRIVER_PARTITIONS})",
        assign=lambda rides: rides.dropna(subset=["driver_id", "booking_timestamp"]),
        summarize=_aggregate_driver_states,
    )
    return summary.follow(
        open_data(spark, data_dir).topic_stream(*input_columns),
        Store.at(spark, store_dir),
    )


def _aggregate_driver_states(rides: DataFrame) -> DataFrame:
    """Aggregate rides per driver without sorting. The streak counts cancellations since the last non-cancelled ride."""
    is_completed, is_cancelled = (
        col("ride_status_id").eqNullSafe(status) for status in (COMPLETED, CANCELLED)
    )
    rides = rides.withColumn("turn", struct("booking_timestamp", "ride_id"))
    latest_ride = F.max("turn")
    completed_sort_key = when(is_completed, col("turn"))
    return (
        with_key_totals(
            rides,
            ["driver_id"],
            "ride_id",
            last_break=(F.max, when(~is_cancelled, col("turn"))),
        )
        .groupBy("driver_id")
        .agg(
            count("*").alias("ride_count"),
            sum_or_zero(when(is_completed, col("total_fare"))).alias("revenue"),
            latest_ride["ride_id"].alias("last_ride_id"),
            latest_ride["booking_timestamp"].alias("last_booked_at"),
            max_by("dropoff_location_id", completed_sort_key).alias("last_location_id"),
            expr("count_if(last_break IS NULL OR turn > last_break)").alias(
                "cancel_streak"
            ),
        )
    )
