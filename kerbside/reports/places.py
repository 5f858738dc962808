"""Geospatial reports on ride coordinates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, floor, try_divide

from kerbside.functions.geo import DROPOFF, PICKUP
from kerbside.operators.ranking import top_per_key
from kerbside.plans.data import RideData, open_data

CELLS_PER_DEGREE = 100


def read_pickup_points(data: RideData) -> DataFrame:
    """Read the pickup city and coordinates of rides with a non-null city and valid pickup coordinates."""
    return data.rides("pickup_city_id", *PICKUP).filter(
        col("pickup_city_id").isNotNull() & PICKUP.is_valid()
    )


def pickup_hotspots(spark: SparkSession, data_dir: str, places: int = 20) -> DataFrame:
    """Rank each city's grid cells by the pickup count in their 3x3 neighbourhood."""
    y, x = (
        floor(col(coord_col) * CELLS_PER_DEGREE).cast("int") for coord_col in PICKUP
    )
    cells = (
        read_pickup_points(open_data(spark, data_dir))
        .groupBy("pickup_city_id", y.alias("y"), x.alias("x"))
        .count()
    )
    neighbourhood_counts = (
        cells.withColumn("cell_y", expr("explode(array(y - 1, y, y + 1))"))
        .withColumn("cell_x", expr("explode(array(x - 1, x, x + 1))"))
        .groupBy("pickup_city_id", "cell_y", "cell_x")
        .agg(
            expr("sum(if(cell_y = y AND cell_x = x, count, 0)) AS ride_count"),
            F.sum("count").alias("area_count"),
        )
        .filter("ride_count > 0")
    )
    order_by = [desc("area_count"), desc("ride_count"), "cell_y", "cell_x"]
    ranked = top_per_key(neighbourhood_counts, ["pickup_city_id"], order_by, places)
    return ranked.select(
        "pickup_city_id", "place", "cell_y", "cell_x", "ride_count", "area_count"
    )


def route_detours(
    spark: SparkSession, data_dir: str, min_miles: float = 1, max_ratio: float = 2
) -> DataFrame:
    """Find completed rides billed for more than `max_ratio` times the direct distance from pickup to dropoff."""
    output_cols = ("ride_id", "driver_id", "distance_miles")
    return (
        open_data(spark, data_dir)
        .completed_rides(*output_cols, *PICKUP, *DROPOFF)
        .filter(PICKUP.is_valid() & DROPOFF.is_valid())
        .select(*output_cols, PICKUP.miles_to(DROPOFF).alias("direct_miles"))
        .withColumn("detour_ratio", try_divide("distance_miles", "direct_miles"))
        .filter((col("direct_miles") >= min_miles) & (col("detour_ratio") > max_ratio))
    )
