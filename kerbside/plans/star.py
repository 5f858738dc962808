"""The star schema: five first-seen dimensions, an SCD Type 2 city dimension, and the fact table."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from kerbside.functions.times import parse_time
from kerbside.operators.changes import (
    CHANGE_TYPE_COLUMN,
    Precedence,
    merge_scd2_history,
    upsert,
    compute_deduplicated_scd2_changes,
    compute_deduplicated_upsert_changes,
)
from kerbside.storage.tables import BucketedTable, Store
from kerbside.streaming.merge import (
    Flow,
    merge_deduplicated_batches,
    history_schema,
    upsert_stream,
)


@dataclass(frozen=True)
class StarTable:
    """A gold table that keeps the first wide row for each key.

    Attributes:
        name: Name of the stored table.
        keys: Key columns. Rows with a null in any of them are rejected.
        attributes: Non-key columns.
        first: Lineage columns of the wide table that order rows for deduplication.
    """

    name: str
    keys: tuple[str, ...]
    attributes: tuple[str, ...]
    first: tuple[str, ...] = ("arrival",)

    @property
    def inputs(self) -> tuple[str, ...]:
        """The wide table columns required to build this table."""
        return (*self.keys, *self.attributes, *self.first)

    def build(self, wide: DataFrame) -> DataFrame:
        """Compute the table from a snapshot of wide rows."""
        rows = wide.selectExpr(*self.inputs).dropna(subset=self.keys)
        return upsert(None, rows, self.keys, Precedence(first=self.first)).drop(
            *self.first
        )

    def maintain(self, store: Store, wide: Flow) -> None:
        """Upsert a stream of wide rows into the stored table."""
        upsert_stream(
            self._narrow(wide),
            store,
            self.name,
            self.keys,
            Precedence(first=self.first),
        )

    def read(self, store: Store) -> DataFrame:
        """Read the stored table."""
        return self.open(store).read().drop(*self.first)

    def open(self, store: Store) -> BucketedTable:
        """Open the stored table, including the lineage columns in `first`."""
        return store.keyed(self.name, self.keys)

    def with_key(self, wide: DataFrame) -> DataFrame:
        """Return the wide rows with all key columns of the stored table."""
        return wide

    def _narrow(self, wide: Flow) -> Flow:
        trace_columns = () if "arrival" in self.first else ("arrival",)
        return replace(wide.select(*self.inputs, *trace_columns), trace=trace_columns)


@dataclass(frozen=True, kw_only=True)
class Scd2StarTable(StarTable):
    """An SCD Type 2 gold table with one version per key and timestamp parsed from the `changed_at` string column."""

    changed_at: str

    def build(self, wide: DataFrame) -> DataFrame:
        """Compute the SCD2 history from a snapshot of wide rows."""
        versions = self.with_key(wide.selectExpr(*self.inputs).distinct()).dropna(
            subset=self._version_key
        )
        return merge_scd2_history(None, versions, self.keys, self.first).drop(
            *self.first
        )

    def maintain(self, store: Store, wide: Flow) -> None:
        """Store the distinct versions from a stream of wide rows, and merge the new ones into the SCD2 history."""
        flow = self._narrow(wide)
        flow = replace(flow, rows=self.with_key(flow.rows))
        versions_table = store.keyed(f"{self.name}_versions", self._version_key)
        versions_table.declare(flow.schema)
        history = self.open(store)
        history.declare(history_schema(flow.schema))
        precedence = Precedence(first=self.first)

        def merge_batch(versions: DataFrame, batch_id: str) -> None:
            versions_table.apply(
                compute_deduplicated_upsert_changes(
                    versions_table.finder(batch_id),
                    versions,
                    versions_table.keys,
                    precedence,
                ),
                batch_id,
            )
            new_versions = versions_table.changes_of(batch_id).drop(CHANGE_TYPE_COLUMN)
            if not new_versions.isEmpty():
                history.apply(
                    compute_deduplicated_scd2_changes(
                        history.finder(batch_id), new_versions, self.keys, self.first
                    ),
                    batch_id,
                )

        merge_deduplicated_batches(
            flow, store, self.name, self._version_key, precedence, merge_batch
        )

    def open(self, store: Store) -> BucketedTable:
        """Open the stored SCD2 history, including the lineage columns in `first`."""
        return store.keyed(self.name, self._version_key, found_by=self.keys)

    def with_key(self, wide: DataFrame) -> DataFrame:
        """Add `valid_from`, the start timestamp of each wide row's version."""
        return wide.withColumn("valid_from", parse_time(col(self.changed_at)))

    @property
    def _version_key(self) -> list[str]:
        return [*self.keys, "valid_from"]


PASSENGERS = StarTable(
    "dim_passenger",
    ("passenger_id",),
    ("passenger_name", "passenger_email", "passenger_phone"),
)
DRIVERS = StarTable(
    "dim_driver",
    ("driver_id",),
    ("driver_name", "driver_rating", "driver_phone", "driver_license"),
)
VEHICLES = StarTable(
    "dim_vehicle",
    ("vehicle_id",),
    (
        "vehicle_make_id",
        "vehicle_type_id",
        "vehicle_model",
        "vehicle_color",
        "license_plate",
        "vehicle_make",
        "vehicle_type",
    ),
    first=("arrival", "vehicle_make_load", "vehicle_type_load"),
)
PAYMENTS = StarTable(
    "dim_payment",
    ("payment_method_id",),
    ("payment_method", "is_card", "requires_auth"),
    first=("payment_method_load",),
)
BOOKINGS = StarTable(
    "dim_booking",
    ("ride_id",),
    (
        "confirmation_number",
        "dropoff_location_id",
        "ride_status_id",
        "dropoff_city_id",
        "cancellation_reason_id",
        "dropoff_address",
        "dropoff_latitude",
        "dropoff_longitude",
        "booking_timestamp",
        "dropoff_timestamp",
        "pickup_address",
        "pickup_latitude",
        "pickup_longitude",
        "pickup_location_id",
    ),
)
LOCATIONS = Scd2StarTable(
    "dim_location",
    ("pickup_city_id",),
    ("pickup_city", "city_updated_at", "region", "state"),
    first=("city_load",),
    changed_at="city_updated_at",
)
FACT = StarTable(
    "fact",
    (
        "ride_id",
        "pickup_city_id",
        "payment_method_id",
        "driver_id",
        "passenger_id",
        "vehicle_id",
    ),
    (
        "distance_miles",
        "duration_minutes",
        "base_fare",
        "distance_fare",
        "time_fare",
        "surge_multiplier",
        "total_fare",
        "tip_amount",
        "rating",
        "base_rate",
        "per_mile",
        "per_minute",
    ),
    first=("arrival", "vehicle_type_load"),
)
STAR_TABLES = (PASSENGERS, DRIVERS, VEHICLES, PAYMENTS, BOOKINGS, LOCATIONS, FACT)
