"""Helpers for conforming DataFrames to a fixed set of columns."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame


def require_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the DataFrame unchanged, or raise a ValueError listing all missing columns."""
    present = set(df.columns)
    missing = [name for name in columns if name not in present]
    if missing:
        raise ValueError(f"The table lacks the columns: {', '.join(missing)}")
    return df


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union batch or streaming DataFrames by column name, keeping duplicates."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)
