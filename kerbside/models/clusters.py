"""K-means clustering for dispatch zones and passenger segments."""

import sys

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    count,
    least,
    lit,
    log,
    log1p,
    stddev_pop,
)

from kerbside.functions.geo import PICKUP
from kerbside.functions.times import DAY, time_bucket
from kerbside.operators.clustering import cluster_points
from kerbside.plans.data import open_data
from kerbside.reports.places import read_pickup_points
from kerbside.storage.scratch import materialize_with_metrics


def cluster_pickup_zones(
    spark: SparkSession, data_dir: str, zones: int = 5
) -> DataFrame:
    """Cluster each city's pickup points into dispatch zones and count the rides in each zone."""
    centroids = cluster_points(
        read_pickup_points(open_data(spark, data_dir)), "pickup_city_id", PICKUP, zones
    )
    return centroids.toDF(
        "pickup_city_id",
        "zone_number",
        "centre_latitude",
        "centre_longitude",
        "ride_count",
    )


def segment_passengers(
    spark: SparkSession, data_dir: str, segments: int = 5
) -> DataFrame:
    """Segment passengers by recency, frequency and spend (RFM). Segment 1 has the highest spend."""
    totals = (
        open_data(spark, data_dir)
        .completed_rides("passenger_id", "booking_timestamp", "total_fare")
        .dropna()
        .filter("total_fare >= 0")
        .groupBy("passenger_id")
        .agg(
            count("*").alias("ride_count"),
            F.sum("total_fare").alias("spend"),
            F.max(time_bucket("booking_timestamp", DAY)).alias("last_day"),
        )
    )
    # Summing extreme fares can overflow to infinity, which would break feature scaling for all passengers.
    finite_spend = least("spend", lit(sys.float_info.max))
    features = [log1p(finite_spend), log("ride_count"), col("last_day")]
    passengers, metrics = materialize_with_metrics(
        totals,
        last_day=F.max("last_day"),
        means=array(*map(avg, features)),
        spreads=array(*map(stddev_pop, features)),
    )
    segment = lit(1)
    scaled_features = [
        (x - mean) / std
        for x, mean, std in zip(features, metrics["means"], metrics["spreads"])
        if std
    ]
    if scaled_features:
        passengers = passengers.withColumn(
            "features", array_to_vector(array(*scaled_features))
        )
        model = KMeans(k=segments, seed=1, tol=0.01).fit(passengers)
        centroids = model.clusterCenters()
        clusters_by_spend = sorted(
            range(len(centroids)), key=lambda cluster: -centroids[cluster][0]
        )
        passengers = model.transform(passengers)
        segment = array_position(lit(clusters_by_spend), col("prediction")).cast("int")
    days_since_last = (
        (lit(metrics["last_day"]) - col("last_day"))
        .cast("int")
        .alias("days_since_last")
    )
    return passengers.select(
        "passenger_id", "ride_count", "spend", days_since_last, segment.alias("segment")
    )
