"""Schema definitions and status codes for rides, messages and lookup tables."""

from collections.abc import Iterable, Mapping

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
TIMESTAMP = TimestampType()

# Ride confirmation fields, matching the order and types of the source payload.
RIDE_FIELDS = {
    "ride_id": STRING,
    "confirmation_number": STRING,
    "passenger_id": STRING,
    "driver_id": STRING,
    "vehicle_id": STRING,
    "pickup_location_id": STRING,
    "dropoff_location_id": STRING,
    "vehicle_type_id": LONG,
    "vehicle_make_id": LONG,
    "payment_method_id": LONG,
    "ride_status_id": LONG,
    "pickup_city_id": LONG,
    "dropoff_city_id": LONG,
    "cancellation_reason_id": LONG,
    "passenger_name": STRING,
    "passenger_email": STRING,
    "passenger_phone": STRING,
    "driver_name": STRING,
    "driver_rating": DOUBLE,
    "driver_phone": STRING,
    "driver_license": STRING,
    "vehicle_model": STRING,
    "vehicle_color": STRING,
    "license_plate": STRING,
    "pickup_address": STRING,
    "pickup_latitude": DOUBLE,
    "pickup_longitude": DOUBLE,
    "dropoff_address": STRING,
    "dropoff_latitude": DOUBLE,
    "dropoff_longitude": DOUBLE,
    "distance_miles": DOUBLE,
    "duration_minutes": LONG,
    "booking_timestamp": STRING,
    "pickup_timestamp": STRING,
    "dropoff_timestamp": STRING,
    "base_fare": DOUBLE,
    "distance_fare": DOUBLE,
    "time_fare": DOUBLE,
    "surge_multiplier": DOUBLE,
    "subtotal": DOUBLE,
    "tip_amount": DOUBLE,
    "total_fare": DOUBLE,
    "rating": DOUBLE,
}
RIDE_COLUMNS = tuple(RIDE_FIELDS)

# Values of ride_status_id.
COMPLETED = 1
CANCELLED = 2

# Fields of each lookup table. The first is its ID column and the second is its label column.
LOOKUP_FIELDS = {
    "map_cities": {
        "city_id": LONG,
        "city": STRING,
        "state": STRING,
        "region": STRING,
        "updated_at": STRING,
    },
    "map_vehicle_types": {
        "vehicle_type_id": LONG,
        "vehicle_type": STRING,
        "description": STRING,
        "base_rate": DOUBLE,
        "per_mile": DOUBLE,
        "per_minute": DOUBLE,
    },
    "map_vehicle_makes": {"vehicle_make_id": LONG, "vehicle_make": STRING},
    "map_payment_methods": {
        "payment_method_id": LONG,
        "payment_method": STRING,
        "is_card": BOOLEAN,
        "requires_auth": BOOLEAN,
    },
    "map_ride_statuses": {
        "ride_status_id": LONG,
        "ride_status": STRING,
        "is_completed": BOOLEAN,
    },
    "map_cancellation_reasons": {
        "cancellation_reason_id": LONG,
        "cancellation_reason": STRING,
    },
}

# Maps each foreign key of a ride to the lookup table it references.
KEY_LOOKUPS = {
    "vehicle_type_id": "map_vehicle_types",
    "vehicle_make_id": "map_vehicle_makes",
    "payment_method_id": "map_payment_methods",
    "ride_status_id": "map_ride_statuses",
    "pickup_city_id": "map_cities",
    "dropoff_city_id": "map_cities",
    "cancellation_reason_id": "map_cancellation_reasons",
}

# File-based datasets and the fields that downstream stages depend on.
DATASET_FIELDS = {"bulk_rides": RIDE_FIELDS, **LOOKUP_FIELDS}

# Lineage columns of a loaded row, and the load order derived from them.
LOAD_FIELDS = {"source_file": STRING, "file_row": LONG, "landed_at": TIMESTAMP}
LOAD_ORDER = ("landed_at", "source_file", "file_row")

# The envelope of a message on the ride topic.
MESSAGE_FIELDS = {
    "message_key": BinaryType(),
    "message_value": BinaryType(),
    "topic": STRING,
    "partition_id": LONG,
    "message_offset": LONG,
    "enqueued_at": TIMESTAMP,
    "timestamp_type": IntegerType(),
}
MESSAGE_KEY = ("partition_id", "message_offset")

# A replacement payload submitted for a malformed message.
REPAIR_FIELDS = {
    "repair_id": LONG,
    "partition_id": LONG,
    "message_offset": LONG,
    "repaired_at": TIMESTAMP,
    "repaired_value": BinaryType(),
}


def build_schema(
    fields: Mapping[str, DataType], names: Iterable[str] | None = None
) -> StructType:
    """Build a schema from the named fields, or from all fields if `names` is None."""
    return StructType(
        [
            StructField(name, fields[name])
            for name in (fields if names is None else names)
        ]
    )


def lookup_id(lookup: str) -> str:
    """Return the name of a lookup table's ID column."""
    return list(LOOKUP_FIELDS[lookup])[0]


def get_label_column(lookup: str) -> str:
    """Return the name of a lookup table's label column."""
    return list(LOOKUP_FIELDS[lookup])[1]
