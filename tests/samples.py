"""Builders for small test datasets. All names, contact details and rides are synthetic."""

import json
import os
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kerbside.schema import (
    DATASET_FIELDS,
    LOAD_FIELDS,
    MESSAGE_FIELDS,
    REPAIR_FIELDS,
    RIDE_COLUMNS,
    build_schema,
)

# The Sunday on which daylight saving time starts in the test session's time zone.
EPOCH = datetime(2025, 3, 9)

# Test times are expressed as minute offsets from EPOCH.
MINUTES_PER_DAY = 1440

_TABLE_FIELDS = {
    "ride_messages": MESSAGE_FIELDS,
    "message_repairs": REPAIR_FIELDS,
    **{name: {**fields, **LOAD_FIELDS} for name, fields in DATASET_FIELDS.items()},
}


def at(minutes: float) -> datetime:
    """Return the UTC timestamp the given number of minutes after `EPOCH`."""
    return EPOCH + timedelta(minutes=minutes)


def day(days: int) -> date:
    """Return the date the given number of days after `EPOCH`."""
    return at(days * MINUTES_PER_DAY).date()


def ride(ride_id: str | None, booked: float = 0, **overrides) -> dict:
    """Build a completed ride with a booking time `booked` minutes after `EPOCH`."""
    ids = {
        "passenger_id": "p",
        "driver_id": "d",
        "vehicle_id": "v",
        "pickup_location_id": "a",
    }
    lookup_keys = {
        "pickup_city_id": 1,
        "payment_method_id": 1,
        "ride_status_id": 1,
        "vehicle_type_id": 1,
    }
    booking = {"booking_timestamp": at(booked).isoformat(), "total_fare": 10.0}
    return {"ride_id": ride_id, **ids, **lookup_keys, **booking, **overrides}


def make_completed_ride(ride_id: str, start: float, end: float, **overrides) -> dict:
    """Build a completed ride with pickup at `start` and dropoff at `end`, in minutes after `EPOCH`."""
    return ride(
        ride_id,
        pickup_timestamp=str(at(start)),
        dropoff_timestamp=str(at(end)),
        **overrides,
    )


def frame(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Create a small DataFrame via Arrow so that later scans do not need Python workers."""
    pa_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(pa_schema.names, row)) for row in rows], pa_schema
        )
    )


class SourceTableWriter:
    """Write source tables under a directory, appending one Parquet file per write."""

    def __init__(self, base_dir: Path):
        self.dir = str(base_dir)
        self._files = 0
        self._offset = 0
        for name in _TABLE_FIELDS:
            self.add(name, [])

    def path(self, name: str) -> str:
        return f"{self.dir}/{name}.parquet"

    def add(self, name: str, rows: list[dict]) -> str:
        self._files += 1
        Path(self.path(name)).mkdir(parents=True, exist_ok=True)
        file_path = f"{self.path(name)}/{self._files:04d}.parquet"
        pq.write_table(
            pa.Table.from_pylist(
                rows, to_arrow_schema(build_schema(_TABLE_FIELDS[name]))
            ),
            file_path,
        )
        return file_path

    def load(self, name: str, *rows: dict | tuple, landed: float = 0) -> None:
        """Append rows to the backfill or a lookup table as a single ingested file."""
        load_metadata = {
            "source_file": f"file-{self._files:04d}",
            "landed_at": at(landed),
        }
        records = (
            row if isinstance(row, dict) else dict(zip(DATASET_FIELDS[name], row))
            for row in rows
        )
        self.add(
            name,
            [
                {**row, **load_metadata, "file_row": row_number}
                for row_number, row in enumerate(records, 1)
            ],
        )

    def send(
        self, *payloads: dict | bytes | None, enqueued: float = 0, partition: int = 0
    ) -> str:
        """Append messages at the next offsets."""
        return self.add(
            "ride_messages",
            [self.message(payload, enqueued, partition) for payload in payloads],
        )

    def message(
        self,
        payload: dict | bytes | None,
        enqueued: float = 0,
        partition: int = 0,
        skip: int = 0,
    ) -> dict:
        self._offset += 1 + skip
        return {
            "message_value": (
                json.dumps(payload).encode() if isinstance(payload, dict) else payload
            ),
            "topic": "rides",
            "partition_id": partition,
            "message_offset": self._offset,
            "enqueued_at": at(enqueued),
            "timestamp_type": 0,
        }


def write_landing_file(
    landing_dir: Path, name: str, content: str | list | dict, landed: float = 0
) -> None:
    """Write a file to the landing directory and set its modification time to `landed` minutes after `EPOCH`."""
    path = landing_dir / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(
        content if isinstance(content, str) else json.dumps(content, indent=1),
        encoding="utf-8",
    )
    os.utime(
        path,
        ns=((at(landed) - datetime(1970, 1, 1)) // timedelta(microseconds=1) * 1000,)
        * 2,
    )


def add_messy_lookups(writer: SourceTableWriter) -> None:
    """Populate the lookup tables with duplicate keys, nulls and late-arriving rows."""
    writer.load(
        "map_cities",
        (1, "Alder", "AA", "North", "2025-03-01T00:00:00Z"),
        (2, "Birch", "AA", "North", "2025-03-09T23:00:00-05:00"),
        (2, "Birch", "BB", "South", "2025-03-10T01:00:00+05:30"),
        (3, "Cedar", None, None, "pending"),
        (None, "Nowhere", "CC", "East", "2025-03-01T00:00:00Z"),
    )
    writer.load(
        "map_cities",
        (1, "Alder Bay", "AA", "West", "2025-03-01T01:00:00+01:00"),
        landed=900,
    )
    writer.load(
        "map_vehicle_types",
        (1, "Small", None, 2.5, 1.75, 0.35),
        (2, "Large", "Six seats", 3.805, 1.25, None),
    )
    writer.load(
        "map_vehicle_types",
        (1, "Compact", None, 2.0, 1.5, 0.3),
        (1, "Mini", None, 1.0, 1.1, 0.2),
        landed=900,
    )
    writer.load(
        "map_payment_methods",
        (1, "Card", True, True),
        (2, "Cash", False, False),
        (2, None, None, None),
    )
    for name in ("map_vehicle_makes", "map_ride_statuses", "map_cancellation_reasons"):
        writer.load(name, (1, "one"), (2, None))
    writer.load("map_cancellation_reasons", (1, "first"), landed=2000)


def add_messy_rides(writer: SourceTableWriter, seed: int, count: int = 150) -> None:
    """Append rides with low-cardinality values to produce frequent ties, duplicates, nulls and hot keys.

    Arrival times are resampled on each call, so later calls also add out-of-order deliveries.
    """
    rng = random.Random(seed)
    writer.load(
        "bulk_rides",
        *(_make_messy_ride(rng) for _ in range(count)),
        landed=rng.randrange(0, 3000, 300),
    )
    malformed_payloads = [
        None,
        b"",
        b"{cut",
        b"[]",
        b"null",
        b'{"ride_id": 7, "distance_miles": "3", "extra": [1]}',
    ]
    payloads = [*(_make_messy_ride(rng) for _ in range(count)), *malformed_payloads]
    writer.add(
        "ride_messages",
        [
            writer.message(
                payload,
                rng.randrange(0, 3000, 100),
                rng.randrange(2),
                rng.choice([0, 0, 0, 70_000]),
            )
            for payload in payloads
        ],
    )


def _make_messy_ride(rng: random.Random) -> dict:
    def sample_skewed_id(prefix: str, cardinality: int) -> str:
        return f"{prefix}{rng.choice([0, rng.randrange(cardinality), rng.randrange(cardinality)])}"

    def sample_timestamp_string(minutes: float) -> str:
        naive = at(minutes).isoformat()
        with_offset = at(minutes + 330).isoformat(" ") + "+05:30"
        return rng.choice([naive] * 8 + [naive + "Z", with_offset, "soon"])

    booking_minute = (
        rng.choice([0, 1380, 2880, 20_000])
        + rng.randrange(0, 300, 5)
        + rng.choice([0, 0, 0, 0.001])
    )
    pickup_minute = booking_minute + rng.choice([-1, 1, 5, 5, 10, 11])
    duration_minutes = rng.choice([-5, 0, 5, 5, 10, 15, 30, 120] * 6 + [4000])
    record = {
        **{name: rng.choice(["a", "a", "A", "", " é"]) for name in RIDE_COLUMNS},
        **{name: rng.choice([1, 1, 1, 2, 2, 3, 9]) for name in RIDE_COLUMNS[7:14]},
        **{
            name: rng.choice([-3.5, 0.0, 1.5, 2.675, 4.9, 20.0])
            for name in RIDE_COLUMNS[35:]
        },
        **{
            f"{name}_id": sample_skewed_id(name, 12)
            for name in ("passenger", "driver", "vehicle")
        },
        **{
            f"{prefix}_location_id": sample_skewed_id("place", 9)
            for prefix in ("pickup", "dropoff")
        },
        **{
            f"{prefix}_latitude": rng.choice([0.0, 0.011, -0.004, 37.5, 91.0])
            for prefix in ("pickup", "dropoff")
        },
        **{
            f"{prefix}_longitude": rng.choice([0.0, 0.02, -0.01, 0.03])
            for prefix in ("pickup", "dropoff")
        },
        "ride_id": f"ride{rng.randrange(500)}",
        "driver_rating": rng.choice([3.9, 4.0, 4.5]),
        "distance_miles": rng.choice([-1.0, 0.5, 1.5, 12.25, 60.0]),
        "duration_minutes": duration_minutes,
        "booking_timestamp": sample_timestamp_string(booking_minute),
        "pickup_timestamp": sample_timestamp_string(pickup_minute),
        "dropoff_timestamp": sample_timestamp_string(pickup_minute + duration_minutes),
    }
    return {
        name: None if rng.random() < 0.04 else value
        for name, value in record.items()
        if rng.random() > 0.01
    }
