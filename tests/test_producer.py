"""Tests for the producer using synthetic edge-case bookings."""

import json
from datetime import UTC

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from kerbside.plans.data import open_data
from kerbside.plans.producer import (
    encode_booking_labels,
    price_bookings,
    publish_bookings,
    publish_ride_bookings,
    with_fares,
)
from kerbside.schema import RIDE_COLUMNS
from kerbside.sources.topic import MessageFiles
from tests.comparison import assert_matches_sql, collect_sorted_rows
from tests.samples import add_messy_lookups, at, frame

DEFAULT_BOOKING = {
    "vehicle_type": "Small",
    "vehicle_make": "one",
    "payment_method": "Cash",
    "ride_status": "one",
    "pickup_city": "Alder",
    "dropoff_city": "Alder Bay",
    "pickup_address": "1 Elm\nAlder",
    "vehicle_model": "zen GT",
    "distance_miles": 1.5,
    "duration_minutes": 5,
    "surge_multiplier": 1.25,
    "tip_amount": 0.005,
    "rating": 4.5,
    "pickup_time": at(150.001).replace(tzinfo=UTC),
    "lead_minutes": 3,
}
BOOKINGS = [
    *[{**DEFAULT_BOOKING, "ride_id": "a twice"}] * 2,
    {"ride_id": "blank"},
    {
        **DEFAULT_BOOKING,
        "ride_id": "negative",
        "distance_miles": -1.5,
        "duration_minutes": -5,
        "lead_minutes": -1,
    },
    {**DEFAULT_BOOKING, "ride_id": "no tip", "tip_amount": None},
    {
        **DEFAULT_BOOKING,
        "ride_id": "unknown",
        "pickup_city": "ALDER",
        "dropoff_city": "Nowhere",
        "payment_method": "Cash ",
    },
]


@pytest.fixture
def bookings_dir(feed, data_dir) -> str:
    add_messy_lookups(feed)
    schema = pq.ParquetDataset(f"{data_dir}/ride_bookings.parquet").schema
    pq.write_table(pa.Table.from_pylist(BOOKINGS, schema), feed.path("ride_bookings"))
    return feed.dir


def test_fares_are_rounded_to_cents_at_each_step(spark, bookings_dir):
    assert collect_sorted_rows(price_bookings(spark, bookings_dir))[1:5] == [
        ("a twice", 2.5, 2.63, 1.75, 8.6, 8.61),
        ("blank", 2.5, None, None, None, None),
        ("negative", 2.5, -2.63, -1.75, -2.35, -2.35),
        ("no tip", 2.5, 2.63, 1.75, 8.6, None),
    ]


def test_large_offsetting_fares_preserve_cent_precision(spark):
    schema = "distance_miles DOUBLE, duration_minutes LONG, surge_multiplier DOUBLE, tip_amount DOUBLE"
    priced_df = with_fares(
        frame(
            spark,
            [(1e15, -4999999999999999, 1.0, 0.01), (1e6, 10**6, 1e6, 0.0)],
            schema,
        )
    )
    assert collect_sorted_rows(priced_df.select("subtotal", "total_fare")) == [
        (2.85, 2.86),
        (2100002500000.0,) * 2,
    ]


@pytest.mark.parametrize("query", [encode_booking_labels, publish_ride_bookings])
def test_edge_case_bookings_are_not_dropped_or_duplicated(spark, bookings_dir, query):
    assert_matches_sql(query, query(spark, bookings_dir), bookings_dir)


def test_messages_have_null_key_and_all_fields_in_schema_order(
    spark, bookings_dir, tmp_path
):
    data = open_data(spark, bookings_dir)
    topic = MessageFiles(str(tmp_path / "topic"))
    publish_bookings(data.table("ride_bookings"), data.table, topic)
    published = [
        (row.message_key, tuple(json.loads(row.message_value)))
        for row in topic.sent(spark).collect()
    ]
    assert published == [(None, RIDE_COLUMNS)] * len(BOOKINGS)
