"""Analytics on the location graph, where each completed ride is a directed edge from pickup to drop-off."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, lit

from kerbside.operators.communities import find_communities
from kerbside.operators.graph import symmetrize_edges, page_rank, shortest_paths
from kerbside.operators.windows import with_key_totals
from kerbside.plans.data import RideData, open_data
from kerbside.quality.rules import in_valid_range
from kerbside.storage.scratch import materialize


def location_importance(
    spark: SparkSession, data_dir: str, iterations: int = 20
) -> DataFrame:
    """Score locations by trip-weighted PageRank to help choose where drivers should wait."""
    return page_rank(
        _count_trips_per_edge(open_data(spark, data_dir)), iterations
    ).selectExpr(
        "node AS location_id",
        "score",
        "outgoing AS pickup_count",
        "incoming AS dropoff_count",
    )


def fastest_times_from_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shortest driving time from the busiest pickup location to every reachable location."""
    trips = _load_trip_edges(open_data(spark, data_dir), "duration_minutes")
    edges = materialize(
        trips.filter(expr("source != target") & in_valid_range("duration_minutes"))
        .groupBy("source", "target")
        .agg(F.min("duration_minutes").alias("cost"), count("*").alias("rides"))
    )
    departures = edges.groupBy(col("source").alias("node")).agg(
        F.sum("rides").alias("rides")
    )
    hub = departures.orderBy(desc("rides"), "node").limit(1)
    return shortest_paths(edges, hub).toDF("location_id", "total_minutes", "leg_count")


def service_area_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group locations into service areas by community detection, so that most trips stay within one area.

    Each area is identified by its minimum location id. For each location, `trip_count` is the number of
    pickups and drop-offs there, and `inside_count` is how many have their other endpoint in the same area.
    """
    edges = materialize(_count_trips_per_edge(open_data(spark, data_dir)))
    areas = materialize(find_communities(edges))
    location_stats = (
        symmetrize_edges(edges)
        .join(areas.toDF("source", "area"), "source")
        .join(areas.toDF("target", "other_area"), "target")
        .groupBy(col("source").alias("node"))
        .agg(
            F.sum("weight").alias("trip_count"),
            expr("sum(if(area = other_area, weight, 0)) AS inside_count"),
        )
    )
    area_members = with_key_totals(
        areas,
        ["label"],
        "node",
        area_id=(F.min, col("node")),
        area_size=(F.sum, lit(1)),
    )
    return (
        area_members.join(location_stats, "node")
        .withColumnRenamed("node", "location_id")
        .drop("label")
    )


def _load_trip_edges(data: RideData, *columns: str) -> DataFrame:
    rides = data.completed_rides("pickup_location_id", "dropoff_location_id", *columns)
    return rides.toDF("source", "target", *columns).dropna(subset=["source", "target"])


def _count_trips_per_edge(data: RideData) -> DataFrame:
    return (
        _load_trip_edges(data)
        .groupBy("source", "target")
        .agg(count("*").alias("weight"))
    )
