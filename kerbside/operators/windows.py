"""Skew-resistant window aggregates that never shuffle all rows of a key to a single task."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    asc,
    col,
    desc,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from kerbside.storage.scratch import materialize

# An aggregate function (`F.min`, `F.max` or `F.sum`) and its input column.
Aggregate = tuple[Callable[[Column | str], Column], Column]

SALT_BUCKETS = 256
SEGMENT_ROWS = 4096


def with_key_totals(
    df: DataFrame, keys: Sequence[str], spread_by: str, **aggregates: Aggregate
) -> DataFrame:
    """Add per-key aggregates to every row. Rows with a null key are dropped.

    Each key is salted into buckets by the hash of `spread_by`. Only the partial aggregates are
    combined in a single task, and the result is joined back on the salted key.
    """
    salted_keys = [*keys, "_part"]
    salted = df.withColumn("_part", pmod(xxhash64(spread_by), lit(SALT_BUCKETS)))
    partials = salted.groupBy(*salted_keys).agg(
        *(agg(value).alias(name) for name, (agg, value) in aggregates.items())
    )
    key_window = Window.partitionBy(*keys)
    totals = partials.withColumns(
        {name: agg(name).over(key_window) for name, (agg, _) in aggregates.items()}
    )
    return salted.join(totals, salted_keys).drop("_part")


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    before: Mapping[str, Aggregate] | None = None,
    after: Mapping[str, Aggregate] | None = None,
    segment: Column | None = None,
) -> DataFrame:
    """Add running aggregates over the preceding or following rows of each key.

    A plain window sorts all rows of a key in one task. Here the rows are sorted across the cluster and
    split into segments of at most `SEGMENT_ROWS`, regardless of skew. Each segment is seeded with one
    extra row holding the combined aggregates of the segments before or after it, so only one row per
    segment is shuffled to a key's task.

    Args:
        df: The input rows. Their last stage runs twice, since Spark samples it to choose the range bounds.
        keys: The columns to partition by; empty to aggregate over the whole DataFrame.
        order_by: The column to sort by within each key. Ties are ordered arbitrarily.
        before: Aggregates over all preceding rows, by output column. They are null in a key's first row.
        after: Like `before`, but over all following rows.
        segment: A number that is non-decreasing in `order_by` and shared by few rows of a key, such as an
            offset bucket. It avoids the global sort and materialization, but `df` is read twice.
    """
    if segment is None:
        ordered = df.repartitionByRange(*keys, order_by).sortWithinPartitions(
            *keys, order_by
        )
        numbered = materialize(
            ordered.withColumn("_position", monotonically_increasing_id())
        )
        segment = expr(f"_position DIV {SEGMENT_ROWS}")
    else:
        numbered = df.withColumn("_position", col(order_by))

    specs = [(name, *aggregate, asc) for name, aggregate in (before or {}).items()]
    specs += [(name, *aggregate, desc) for name, aggregate in (after or {}).items()]
    segmented = numbered.withColumns({"_segment": segment, "_own": lit(True)})
    segmented = segmented.withColumns({name: value for name, _, value, _ in specs})

    segment_totals = segmented.groupBy(*keys, "_segment").agg(
        *(agg(name).alias(name) for name, agg, _, _ in specs)
    )
    seed_rows = segment_totals.withColumns(
        {
            name: agg(name).over(_preceding_rows_window(keys, sort("_segment")))
            for name, agg, _, sort in specs
        }
    )
    seeded = segmented.unionByName(
        seed_rows.withColumn("_own", lit(False)), allowMissingColumns=True
    )
    segment_keys = [*keys, "_segment"]
    aggregated = seeded.withColumns(
        {
            name: agg(name).over(
                _preceding_rows_window(segment_keys, "_own", sort("_position"))
            )
            for name, agg, _, sort in specs
        }
    )
    return aggregated.filter("_own").drop("_position", "_segment", "_own")


def _preceding_rows_window(keys: Sequence[str], *order_by: Column | str) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
