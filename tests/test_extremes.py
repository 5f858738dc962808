"""Test that queries handle empty tables and data type boundary values."""

import pytest

from kerbside.cli import find_queries
from kerbside.schema import DOUBLE, RIDE_FIELDS, LONG
from tests.samples import (
    SourceTableWriter,
    add_messy_lookups,
    add_messy_rides,
    at,
    ride,
)

# Queries that read tables other than the ride feed and its lookups.
EXCLUDED_QUERIES = (
    "configured_wide_order_lines",
    "publish_ride_bookings",
    "encode_booking_labels",
    "price_bookings",
    "derive_trip_times",
    "clean_booking_text",
)
EMPTY_INPUT_ROW_COUNTS = {
    "silver_to_gold": 7,
    "layer_row_counts": 3,
    "validate_ride_rules": 18,
    "profile_staged_columns": 86,
    "revenue_rollup": 1,
    "payment_and_vehicle_mix": 1,
}
QUERIES = {
    name: query
    for name, query in find_queries().items()
    if name not in EXCLUDED_QUERIES
}


def make_boundary_value_rides(booked: float) -> list[dict]:
    """Build one ride per column and boundary value of that column's data type."""
    bounds = {
        DOUBLE: [1.7e308, 1.7e308, -1.7e308, 5e-324, -0.0, 1e20],
        LONG: [2**63 - 1, -(2**63)],
    }
    cases = [
        {name: value}
        for name, dtype in RIDE_FIELDS.items()
        for value in bounds.get(dtype, ["", "\x00" * 9999])
    ]
    cases += [
        {name: "1969-12-31T23:59:59.5"}
        for name in RIDE_FIELDS
        if name.endswith("timestamp")
    ]
    cases += [{"total_fare": 1.7e308, "passenger_id": "rich"}] * 2
    defaults = {name: 5.0 for name, dtype in RIDE_FIELDS.items() if dtype == DOUBLE} | {
        "duration_minutes": 5
    }
    defaults |= {
        "dropoff_location_id": "b",
        "pickup_timestamp": str(at(5)),
        "dropoff_timestamp": str(at(10)),
    }
    return [
        ride(f"{booked}-{i}", booked, driver_id=str(i)) | defaults | case
        for i, case in enumerate(cases)
    ]


@pytest.fixture(scope="module")
def extreme_dir(tmp_path_factory) -> str:
    writer = SourceTableWriter(tmp_path_factory.mktemp("extreme"))
    add_messy_lookups(writer)
    add_messy_rides(writer, 0)
    for booked in (0, 30_000):
        writer.send(*make_boundary_value_rides(booked), enqueued=booked)
    return writer.dir


@pytest.mark.parametrize("name", QUERIES)
def test_empty_tables(spark, feed, with_siblings, name):
    def check(name):
        assert len(
            QUERIES[name](spark, feed.dir).collect()
        ) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)

    with_siblings(check)


@pytest.mark.parametrize("name", QUERIES)
def test_extreme_values(spark, extreme_dir, with_siblings, name):
    def check(name):
        assert QUERIES[name](spark, extreme_dir).toArrow().num_rows > 0

    with_siblings(check)


@pytest.mark.parametrize("name", ["first_ride_deliveries", "fact_rides", "dim_booking"])
def test_boundary_values_are_preserved(spark, extreme_dir, with_siblings, name):
    def check(name):
        result = QUERIES[name](spark, extreme_dir).drop("booking_timestamp").toArrow()
        actual_by_id = {row["ride_id"]: row for row in result.to_pylist()}
        for input_ride in make_boundary_value_rides(0):
            input_ride["rating"] = (
                int(input_ride["rating"]) if abs(input_ride["rating"]) < 2**63 else None
            )
            expected = {
                column: value
                for column, value in input_ride.items()
                if column in result.column_names
            }
            assert {
                column: actual_by_id[input_ride["ride_id"]][column]
                for column in expected
            } == expected

    with_siblings(check)
