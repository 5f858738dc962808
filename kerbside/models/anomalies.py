"""Multivariate anomaly detection for rides."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asinh, col, get, lit

from kerbside.functions.geo import DROPOFF, PICKUP
from kerbside.operators.outliers import Cloud
from kerbside.plans.data import open_data
from kerbside.storage.scratch import materialize

REPORTED_MEASURES = (
    "total_fare",
    "distance_miles",
    "duration_minutes",
    "surge_multiplier",
)
MEASURES = (*REPORTED_MEASURES, "direct_miles")

# Rides that score above this many standard deviations are flagged.
ANOMALY_THRESHOLD = 8.0


def score_ride_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ride's anomaly score and identify the measure least consistent with the others.

    On a log scale, the measures of typical rides form a single correlated distribution. The score is a ride's
    Mahalanobis distance from it, so an otherwise common fare is anomalous if the trip is too short for it.
    """
    rides = open_data(spark, data_dir).rides(
        "ride_id", *REPORTED_MEASURES, *PICKUP, *DROPOFF
    )
    rides = rides.select(
        "ride_id", *REPORTED_MEASURES, PICKUP.miles_to(DROPOFF).alias("direct_miles")
    )
    # Unlike log, asinh is defined for zero and negative values, which then show up as outliers.
    scaled = {f"scaled_{name}": asinh(name) for name in MEASURES}
    rides = materialize(rides.withColumns(scaled))
    scored = Cloud.fit(rides, list(scaled)).score(rides)
    return scored.select(
        "ride_id",
        col("distance").alias("anomaly_score"),
        (col("distance") > ANOMALY_THRESHOLD).alias("is_anomaly"),
        get(lit(list(MEASURES)), "misfit").alias("least_fitting"),
        *MEASURES,
    )
