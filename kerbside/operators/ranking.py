"""Top-N selection and deduplication per key.

Spark plans a filter on `row_number` as a window group limit before and after the shuffle. Each input
partition therefore shuffles at most N rows per key, even for hot keys.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, desc, row_number

Order = Sequence[Column | str]


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    n: int,
    rank_column: str = "place",
) -> DataFrame:
    """Return the first `n` rows per key, ranked from 1. Null keys are grouped like any other value."""
    ranked = df.withColumn(
        rank_column, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(col(rank_column) <= n)


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: Order) -> DataFrame:
    """Return the first row per key in the given order."""
    return top_per_key(df, keys, order_by, 1, "_place").drop("_place")


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key in the given order."""
    return first_per_key(df, keys, [desc(name) for name in order_by])
