"""Destination recommendations for passengers."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, desc, explode, lit

from kerbside.models.features import TRAIN_UNTIL
from kerbside.operators.ranking import first_per_key, top_per_key
from kerbside.plans.data import open_data
from kerbside.storage.scratch import materialize

# Weights relative to a passenger's past drop-off at a location (weight 1). PICKUP_WEIGHT applies to their past
# pickups, since return trips are common, and CITY_WEIGHT to the most popular destination in their home city.
PICKUP_WEIGHT = 0.7
CITY_WEIGHT = 0.6


def recommend_destinations(
    spark: SparkSession,
    data_dir: str,
    places: int = 3,
    train_until: datetime = TRAIN_UNTIL,
) -> DataFrame:
    """Return ranked destination recommendations for each passenger.

    Candidates come from the passenger's ride history and the top destinations in their most frequent city,
    with the global top destinations as a fallback. This avoids a cross join of passengers and all locations.
    """
    rides = open_data(spark, data_dir).completed_rides(
        "passenger_id",
        "pickup_city_id",
        "pickup_location_id",
        "dropoff_location_id",
        "booking_timestamp",
    )
    rides = rides.filter(col("booking_timestamp") < train_until).dropna(
        subset=["passenger_id", "dropoff_location_id"]
    )
    rides = materialize(
        rides.withColumnRenamed("dropoff_location_id", "location_id").drop(
            "booking_timestamp"
        )
    )

    popularity_order = [desc("count"), "location_id"]
    destinations = materialize(rides.groupBy("location_id").count())
    top_location_ids = [
        row.location_id for row in destinations.orderBy(*popularity_order).take(places)
    ]
    top_by_city = top_per_key(
        rides.groupBy("pickup_city_id", "location_id").count(),
        ["pickup_city_id"],
        popularity_order,
        places,
    )
    city_counts = rides.groupBy("passenger_id", "pickup_city_id").count()
    home_cities = first_per_key(
        city_counts, ["passenger_id"], [desc("count"), asc_nulls_last("pickup_city_id")]
    )

    unpivot_expr = f"stack(2, location_id, 1D, pickup_location_id, {PICKUP_WEIGHT}D) AS (location_id, score)"
    history_candidates = rides.selectExpr("passenger_id", unpivot_expr).join(
        destinations, "location_id", "left_semi"
    )
    city_candidates = home_cities.join(materialize(top_by_city), "pickup_city_id")
    city_candidates = city_candidates.selectExpr(
        "passenger_id", "location_id", f"{CITY_WEIGHT}D / place AS score"
    )
    global_candidates = home_cities.select(
        "passenger_id",
        explode(lit(top_location_ids).cast("array<string>")).alias("location_id"),
        lit(0.0).alias("score"),
    )
    candidates = history_candidates.unionByName(city_candidates).unionByName(
        global_candidates
    )
    scores = candidates.groupBy("passenger_id", "location_id").agg(
        F.round(F.sum("score"), 3).alias("score")
    )
    ranked = top_per_key(
        scores, ["passenger_id"], [desc("score"), "location_id"], places
    )
    return ranked.select("passenger_id", "place", "location_id")
