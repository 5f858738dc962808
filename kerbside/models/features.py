"""Feature engineering for ride attributes available at booking time."""

from collections.abc import Mapping
from datetime import UTC, datetime

from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from kerbside.quality.rules import VALID_RANGES, in_valid_range

# Default training cutoff: models train on rides booked before this time and score the later ones.
TRAIN_UNTIL = datetime(2025, 3, 10, tzinfo=UTC)

# Imputed value for missing or invalid distances.
TYPICAL_MILES = 5.0

_CATEGORY_HASH_BUCKETS = 512


def valid_or_default(column: str, default: Column | float) -> Column:
    """Return the column's value if it is within the producer's valid range, otherwise `default`."""
    return when(in_valid_range(column), col(column)).otherwise(default)


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a value to [low, high], preserving nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def clamp_to_valid_range(value: Column, column: str) -> Column:
    """Clamp a value to the valid range of a ride column."""
    return clamp(value, *VALID_RANGES[column])


def with_features(
    rides: DataFrame, numbers: Mapping[str, Column], categories: Mapping[str, Column]
) -> DataFrame:
    """Add a `features` vector. Numeric features must be non-null; categorical features may be null or unseen.

    Categorical features are hashed, so there is no vocabulary to collect and the vector size is fixed.
    """
    numeric_cols = {f"_{name}": value.cast("double") for name, value in numbers.items()}
    categorical_cols = {
        f"_{name}": value.cast("string") for name, value in categories.items()
    }
    hasher = FeatureHasher(
        inputCols=list(categorical_cols),
        outputCol="_categories",
        numFeatures=_CATEGORY_HASH_BUCKETS,
    )
    assembler = VectorAssembler(
        inputCols=[*numeric_cols, "_categories"], outputCol="features"
    )
    assembled = assembler.transform(
        hasher.transform(rides.withColumns({**numeric_cols, **categorical_cols}))
    )
    return assembled.drop(*numeric_cols, *categorical_cols, "_categories")
