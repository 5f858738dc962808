"""Version append-only lookup tables so that ids repeated in later files don't cause join fan-out."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, lead

from kerbside.functions.times import parse_time
from kerbside.operators.ranking import Order
from kerbside.schema import LOAD_ORDER


def city_versions(cities: DataFrame, *columns: str) -> DataFrame:
    """Return each city's version history by `updated_at`, keeping the first loaded row on ties."""
    timestamped = cities.withColumn("valid_from", parse_time(col("updated_at"))).filter(
        "valid_from IS NOT NULL"
    )
    return _versions(
        timestamped, "city_id", [desc(name) for name in LOAD_ORDER], columns
    )


def current_cities(cities: DataFrame, *columns: str) -> DataFrame:
    """Return `city_id` and the given columns from each city's latest version."""
    return (
        city_versions(cities, *columns)
        .filter("valid_to IS NULL")
        .select("city_id", *columns)
    )


def versions_by_load_time(lookup: DataFrame, key: str, *columns: str) -> DataFrame:
    """Return each key's version history by load time, where a row is valid until the next one is loaded."""
    return _versions(
        lookup.withColumn("valid_from", col("landed_at")), key, LOAD_ORDER, columns
    )


def _versions(
    df: DataFrame, key: str, tiebreakers: Order, columns: Sequence[str]
) -> DataFrame:
    """Set `valid_to` to the key's next `valid_from`. On ties, keep the row that sorts last by `tiebreakers`."""
    window = Window.partitionBy(key).orderBy("valid_from", *tiebreakers)
    versions = df.select(
        key, *columns, "valid_from", lead("valid_from").over(window).alias("valid_to")
    )
    return versions.filter(
        f"{key} IS NOT NULL AND valid_from IS DISTINCT FROM valid_to"
    )
