"""Trip duration and cancellation predictions for new bookings."""

from datetime import datetime

from pyspark.ml.regression import GeneralizedLinearRegression, LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_if,
    exp,
    expr,
    lit,
    log,
    struct,
    weekday,
    when,
)

from kerbside.functions.geo import DROPOFF, PICKUP
from kerbside.functions.times import parse_time, seconds_between, utc_date, utc_hour
from kerbside.models.features import (
    TRAIN_UNTIL,
    TYPICAL_MILES,
    clamp,
    clamp_to_valid_range,
    valid_or_default,
    with_features,
)
from kerbside.plans.data import open_data
from kerbside.quality.rules import LEAD_MINUTES, in_valid_range
from kerbside.schema import CANCELLED, COMPLETED
from kerbside.storage.scratch import materialize, materialize_with_metrics

# Fallback heuristics for rides without a valid distance, and for an empty training set.
ROAD_MILES_PER_DIRECT_MILE = 1.3
MINUTES_PER_MILE = 3.0


def predict_trip_duration(
    spark: SparkSession, data_dir: str, train_until: datetime = TRAIN_UNTIL
) -> DataFrame:
    """Train on completed rides booked before `train_until` and predict durations for the later ones.

    Traffic, city and distance have multiplicative effects on duration, so the model is log-linear.
    It is fitted in a single pass over the training data.
    """
    feature_cols = (
        "distance_miles",
        "pickup_city_id",
        "dropoff_city_id",
        "vehicle_type_id",
        "surge_multiplier",
    )
    rides = open_data(spark, data_dir).completed_rides(
        "ride_id",
        "duration_minutes",
        "booking_timestamp",
        *feature_cols,
        *PICKUP,
        *DROPOFF
    )
    is_training = (col("booking_timestamp") < train_until) & in_valid_range(
        "duration_minutes"
    )
    rides, train_metrics = materialize_with_metrics(rides, size=count_if(is_training))

    estimated_miles = when(
        PICKUP.is_valid() & DROPOFF.is_valid(),
        PICKUP.miles_to(DROPOFF) * ROAD_MILES_PER_DIRECT_MILE,
    )
    rides = rides.withColumn(
        "miles",
        valid_or_default(
            "distance_miles", coalesce(estimated_miles, lit(TYPICAL_MILES))
        ),
    )
    log_miles = log(clamp_to_valid_range(col("miles"), "distance_miles"))
    is_weekend = weekday(utc_date("booking_timestamp")) >= 5
    rides = with_features(
        rides,
        numbers={
            "miles": log_miles,
            "miles_squared": log_miles**2,
            "surge": valid_or_default("surge_multiplier", 1.0),
        },
        categories={
            "city": col("pickup_city_id"),
            "leaves_city": expr("pickup_city_id != dropoff_city_id"),
            "vehicle_type": col("vehicle_type_id"),
            "hour": struct(is_weekend, utc_hour("booking_timestamp")),
        },
    )
    test_df = rides.filter(col("booking_timestamp") >= train_until)
    if train_metrics["size"]:
        train_df = materialize(
            rides.filter(is_training).select(
                "features", log("duration_minutes").alias("label")
            )
        )
        test_df = (
            LinearRegression(solver="normal", regParam=1e-3)
            .fit(train_df)
            .transform(test_df)
        )
        minutes = exp("prediction")
    else:
        minutes = col("miles") * MINUTES_PER_MILE
    predicted = clamp_to_valid_range(minutes, "duration_minutes").alias(
        "predicted_minutes"
    )
    return test_df.select("ride_id", "duration_minutes", predicted)


def predict_cancellation(
    spark: SparkSession, data_dir: str, train_until: datetime = TRAIN_UNTIL
) -> DataFrame:
    """Fit logistic regression on bookings before `train_until` and predict cancellation probability for later ones."""
    categorical_cols = ("payment_method_id", "pickup_city_id", "vehicle_type_id")
    feature_cols = (
        "booking_timestamp",
        "pickup_timestamp",
        "surge_multiplier",
        "distance_miles",
        "driver_rating",
    )
    rides = (
        open_data(spark, data_dir)
        .rides("ride_id", "ride_status_id", *feature_cols, *categorical_cols)
        .filter(col("ride_status_id").isin(COMPLETED, CANCELLED))
        .withColumn("cancelled", col("ride_status_id") == CANCELLED)
    )
    is_training = col("booking_timestamp") < train_until
    label = col("cancelled").cast("double")
    rides, train_metrics = materialize_with_metrics(
        rides, cancelled_share=avg(when(is_training, label))
    )

    rides = rides.withColumn(
        "wait",
        seconds_between("booking_timestamp", parse_time(col("pickup_timestamp"))) / 60,
    )
    rides = with_features(
        rides,
        numbers={
            "wait": coalesce(
                clamp(col("wait"), *LEAD_MINUTES), lit(sum(LEAD_MINUTES) / 2)
            ),
            "surge": valid_or_default("surge_multiplier", 1.0),
            "miles": log(valid_or_default("distance_miles", TYPICAL_MILES)),
            "driver_rating": valid_or_default("driver_rating", 4.5),
        },
        categories={name: col(name) for name in categorical_cols},
    )
    test_df = rides.filter(~is_training)
    cancel_rate = train_metrics["cancelled_share"]
    if cancel_rate is not None and 0 < cancel_rate < 1:
        train_df = materialize(
            rides.filter(is_training).select("features", label.alias("label"))
        )
        test_df = (
            GeneralizedLinearRegression(family="binomial", regParam=3e-3, tol=1e-3)
            .fit(train_df)
            .transform(test_df)
        )
        probability = col("prediction")
    else:
        probability = lit(0.5 if cancel_rate is None else cancel_rate)
    return test_df.select(
        "ride_id", "cancelled", probability.alias("cancel_probability")
    )
