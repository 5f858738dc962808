"""Entity resolution for passenger accounts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from kerbside.functions.text import normalise_email, normalise_phone
from kerbside.operators.graph import connected_components, relabel
from kerbside.operators.windows import with_key_totals
from kerbside.plans.data import open_data
from kerbside.storage.scratch import materialize


def linked_passenger_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts linked directly or transitively by a shared email or phone number."""
    deliveries = open_data(spark, data_dir).deliveries(
        "passenger_id", "passenger_email", "passenger_phone"
    )
    passenger_id = col("passenger_id")
    contact_details = materialize(
        deliveries.drop("arrival")
        .filter(passenger_id.isNotNull())
        .distinct()
        .select(
            passenger_id,
            normalise_email(col("passenger_email")).alias("email"),
            normalise_phone(col("passenger_phone")).alias("phone"),
        )
    )
    # Link each account to the minimum passenger id with the same contact, so n accounts sharing
    # a contact produce O(n) edges instead of O(n^2).
    contacts = contact_details.unpivot(
        "passenger_id", ["email", "phone"], "kind", "contact"
    ).filter("contact != ''")
    edges = with_key_totals(
        contacts, ["kind", "contact"], "passenger_id", target=(F.min, passenger_id)
    )
    edges = materialize(
        edges.selectExpr("passenger_id AS source", "target").filter("source != target")
    )

    accounts = contact_details.select(
        passenger_id, passenger_id.alias("label")
    ).distinct()
    members = materialize(relabel(accounts, "label", connected_components(edges)))
    aggregations = {"group_id": (F.min, passenger_id), "group_size": (F.sum, lit(1))}
    groups = with_key_totals(members, ["label"], "passenger_id", **aggregations)
    return groups.drop("label")
