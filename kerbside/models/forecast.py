"""Daily booking demand forecasts."""

from datetime import date
from statistics import fmean

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    date_add,
    datediff,
    explode,
    floor,
    greatest,
    lit,
    map_from_entries,
    pmod,
    sequence,
    struct,
    try_divide,
    try_element_at,
    when,
)

from kerbside.functions.times import utc_date
from kerbside.plans.data import open_data
from kerbside.storage.scratch import materialize_with_metrics

FORECAST_FROM = date(2025, 3, 24)

# Half-life of the exponential decay used to weight historical days.
HALF_LIFE_DAYS = 14

# Strength of the global weekly seasonality prior. A city's own seasonality dominates once its
# recency-weighted week count exceeds this value.
SEASONALITY_PRIOR_WEEKS = 16


def forecast_city_demand(
    spark: SparkSession, data_dir: str, start: date = FORECAST_FROM, days: int = 14
) -> DataFrame:
    """Forecast daily bookings per city from the history before `start`, and return them with the actuals.

    The forecast is the city's recent level times a weekday factor. All days since the city's first ride are
    included, with empty days counted as 0. `baseline_rides` is the seasonal naive baseline: the count for the
    same weekday in the last week of history.
    """
    rides = (
        open_data(spark, data_dir).rides("pickup_city_id", "booking_timestamp").dropna()
    )
    # Days are offsets from `start`, so historical days are negative. The weekday index is the offset modulo 7.
    booking_day = datediff(utc_date("booking_timestamp"), lit(start))
    daily_counts = rides.groupBy("pickup_city_id", booking_day.alias("day")).count()
    day = col("day")
    count = col("count")
    weekdays = range(7)
    weighted_counts = [
        F.sum(
            when(
                (day < 0) & (pmod(day, 7) == i), count * _recency_weight(day)
            ).otherwise(0)
        )
        for i in weekdays
    ]
    city_stats = daily_counts.groupBy("pickup_city_id").agg(
        array(*weighted_counts).alias("rides"),
        array(*(_sum_weekday_weights(F.min(day), i) for i in weekdays)).alias("weeks"),
        map_from_entries(
            collect_list(when(day.between(-7, days - 1), struct(day, count)))
        ).alias("counts"),
        F.min(day).alias("first_day"),
    )
    weekday_means = array(
        *(try_divide(F.sum(col("rides")[i]), F.sum(col("weeks")[i])) for i in weekdays)
    )
    city_stats, metrics = materialize_with_metrics(
        city_stats.filter("first_day < 0"), rhythm=weekday_means
    )
    seasonality = _impute_missing_weekdays(metrics["rhythm"])

    city_rides = col("rides")
    city_weeks = col("weeks")
    weekday = day % 7
    level = try_divide(
        sum(city_rides[i] for i in weekdays),
        sum(city_weeks[i] * seasonality[i] for i in weekdays),
    )
    prior_mean = lit(seasonality)[weekday] * coalesce(level, lit(0))
    forecast = (city_rides[weekday] + SEASONALITY_PRIOR_WEEKS * prior_mean) / (
        city_weeks[weekday] + SEASONALITY_PRIOR_WEEKS
    )
    return city_stats.withColumn(
        "day", explode(sequence(lit(0), lit(days - 1)))
    ).select(
        "pickup_city_id",
        date_add(lit(start), day).alias("forecast_date"),
        forecast.alias("forecast_rides"),
        coalesce(try_element_at("counts", day), lit(0)).alias("actual_rides"),
        coalesce(try_element_at("counts", weekday - 7), lit(0)).alias("baseline_rides"),
    )


def _recency_weight(day: Column) -> Column:
    return F.pow(2.0, day / HALF_LIFE_DAYS)


def _sum_weekday_weights(first_day: Column, weekday: int) -> Column:
    """Sum a weekday's recency weights since `first_day`. Uses a geometric series, so empty days need no rows."""
    last_day = lit(weekday - 7)
    ratio = _recency_weight(lit(-7))
    num_weeks = greatest(floor((last_day - first_day) / 7) + 1, lit(0))
    return _recency_weight(last_day) * (1 - F.pow(ratio, num_weeks)) / (1 - ratio)


def _impute_missing_weekdays(means: list[float | None]) -> list[float]:
    """Impute weekdays missing from a short history with the mean of the observed weekdays."""
    observed = [mean for mean in means if mean is not None] or [0.0]
    return [fmean(observed) if mean is None else mean for mean in means]
