"""An append-only fare ledger, in which a correction reverses the old charge and posts the new one."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, struct, when
from pyspark.sql.types import StructType

from kerbside.operators.changes import CHANGE_TYPE_COLUMN, INSERT, UPDATE
from kerbside.operators.windows import with_running_aggregates
from kerbside.plans.data import open_data
from kerbside.schema import COMPLETED
from kerbside.storage.scratch import materialize
from kerbside.storage.tables import Store
from kerbside.streaming.run import for_each_batch

_ENTRY_SCHEMA = """ride_id STRING, delivery_number BIGINT, entry_type STRING, posted_at TIMESTAMP, payment_method_id BIGINT,
    amount DOUBLE"""
_RIDE_STATE_SCHEMA = "ride_id STRING, deliveries BIGINT, charge STRUCT<payment_method_id: BIGINT, total_fare: DOUBLE>"


def post_revenue_ledger(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Post each ride's fare and the later corrections that the first-seen fact table omits, and return all entries.

    A ride's amounts sum to the fare of its latest delivery, or to 0 if its status isn't completed. Entries
    are immutable. Each run processes all new input as one batch in arrival order, so an out-of-order
    delivery that is read after later ones were posted is treated as the latest.
    """
    store = Store.at(spark, store_dir)
    data = open_data(spark, data_dir, in_one_batch=True)
    ledger = store.appended("revenue_ledger")
    state_table = store.keyed("standing_charges", ["ride_id"])
    ledger.declare(StructType.fromDDL(_ENTRY_SCHEMA))
    state_table.declare(StructType.fromDDL(_RIDE_STATE_SCHEMA))

    def process_batch(deliveries: DataFrame, batch_id: str) -> None:
        charges = materialize(deliveries)
        lookup = state_table.finder(batch_id)
        if lookup is not None:
            # A ride's stored state has a null arrival, so it sorts first and represents all earlier deliveries.
            charges = charges.unionByName(
                materialize(lookup(charges.select("ride_id").distinct())),
                allowMissingColumns=True,
            )
        ledger.append(_build_ledger_entries(charges), batch_id)
        state_table.apply(_compute_ride_state_changes(charges), batch_id)

    is_chargeable = (col("ride_status_id") == COMPLETED) & col("total_fare").isNotNull()
    charge = when(is_chargeable, struct("payment_method_id", "total_fare")).alias(
        "charge"
    )
    stream = data.delivery_stream(
        "ride_id", "ride_status_id", "payment_method_id", "total_fare"
    )
    stream = stream.select(
        "ride_id", "arrival", lit(1).cast("long").alias("deliveries"), charge
    )
    for_each_batch(
        stream.filter("ride_id IS NOT NULL"),
        store.progress("revenue_ledger"),
        process_batch,
    )
    return ledger.read()


def _build_ledger_entries(charges: DataFrame) -> DataFrame:
    preceding_aggs = {
        "counted": (F.sum, col("deliveries")),
        "previous": (F.max, struct("arrival", "charge")),
    }
    with_previous = with_running_aggregates(
        charges, ["ride_id"], "arrival", before=preceding_aggs
    )
    entries = with_previous.filter(
        "arrival IS NOT NULL AND charge IS DISTINCT FROM previous.charge"
    ).selectExpr(
        "ride_id",
        "coalesce(counted, 0) + 1 AS delivery_number",
        """stack(2,
            'reversal', arrival.arrived_at, previous.charge.payment_method_id, -previous.charge.total_fare,
            'charge', arrival.arrived_at, charge.payment_method_id, charge.total_fare
        ) AS (entry_type, posted_at, payment_method_id, amount)""",
    )
    return entries.filter("amount IS NOT NULL")


def _compute_ride_state_changes(charges: DataFrame) -> DataFrame:
    return charges.groupBy("ride_id").agg(
        F.sum("deliveries").alias("deliveries"),
        F.max(struct("arrival", "charge"))["charge"].alias("charge"),
        when(bool_or(col("arrival").isNull()), UPDATE)
        .otherwise(INSERT)
        .alias(CHANGE_TYPE_COLUMN),
    )
