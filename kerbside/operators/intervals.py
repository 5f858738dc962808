"""Operators on time intervals defined by the columns `start` (inclusive) and `end` (exclusive)."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    coalesce,
    col,
    collect_set,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    inline,
    lit,
    log2,
    sequence,
    struct,
    timestamp_micros,
    transform,
    unix_micros,
    when,
)

from kerbside.functions.times import (
    DAY,
    to_micros,
    micros_between,
    time_bucket_start,
    time_bucket,
    utc_date,
)
from kerbside.operators.joins import join_many_to_many
from kerbside.operators.windows import with_running_aggregates
from kerbside.storage.scratch import materialize_with_metrics


def merge_intervals(
    df: DataFrame, keys: Sequence[str], max_gap: timedelta, sum_columns: Sequence[str]
) -> DataFrame:
    """Merge each key's intervals into sessions separated by more than `max_gap`, summing `sum_columns`.

    Intervals that start in the same time bucket of length `max_gap` always share a session, so they are
    pre-aggregated before the shuffle. The window then processes one row per bucket, even for hot keys.
    """
    aggregates = [
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        *(F.sum(name).alias(name) for name in sum_columns),
    ]
    buckets = df.groupBy(*keys, time_bucket("start", max_gap).alias("_slot")).agg(
        *aggregates
    )
    window = Window.partitionBy(*keys).orderBy("_slot")
    previous_max_end = F.max("end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = buckets.withColumn(
        "_opens", micros_between(previous_max_end, "start") > to_micros(max_gap)
    )
    session_id = count_if("_opens").over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        flagged.withColumn("_run", session_id)
        .groupBy(*keys, "_run")
        .agg(*aggregates)
        .drop("_run")
    )


def with_incremental_coverage(
    df: DataFrame, keys: Sequence[str], output_column: str
) -> DataFrame:
    """Add the number of microseconds in each interval not covered by an earlier interval with the same key.

    Summing this column gives the total time covered by at least one interval.
    """
    with_max_end = with_running_aggregates(
        df, keys, "start", before={"_reached": (F.max, col("end"))}
    )
    incremental_micros = greatest(
        micros_between(greatest("start", "_reached"), "end"), lit(0)
    )
    return with_max_end.withColumn(output_column, incremental_micros).drop("_reached")


def find_overlapping_pairs(
    df: DataFrame, keys: Sequence[str], id_column: str
) -> DataFrame:
    """Return all pairs of overlapping intervals per key, as the structs `earlier` and `later`.

    Two intervals overlap when one starts inside the other. Each interval is assigned to a time grid
    whose bin size is close to its duration, so it spans at most two bins, and is compared only with
    intervals that start in those bins. Cost scales with the number of overlaps rather than the number
    of rows per key, and a very long interval costs no more than the pairs it belongs to.
    """
    # The bin size is 2**bin_bits microseconds. Exponents are multiples of 3, giving at most 21 grids.
    bin_bits = (floor(log2(micros_between("start", "end")) / 3) * 3 + 3).cast("int")
    row_struct = struct(*df.columns)
    intervals, metrics = materialize_with_metrics(
        df.withColumn("_bits", bin_bits), grids=collect_set("_bits")
    )

    first_bin = expr("shiftright(unix_micros(start), _bits)")
    last_bin = expr("shiftright(unix_micros(end) - 1, _bits)")
    covered_bins = intervals.select(
        *keys,
        "_bits",
        explode(sequence(first_bin, last_bin)).alias("_cell"),
        row_struct.alias("earlier"),
    )
    start_bins = intervals.withColumn(
        "_bits", explode(lit(sorted(metrics["grids"])).cast("array<int>"))
    )
    start_bins = start_bins.select(
        *keys, "_bits", first_bin.alias("_cell"), row_struct.alias("later")
    )
    order_condition = (
        f"(earlier.start, earlier.`{id_column}`) < (later.start, later.`{id_column}`)"
    )
    candidate_pairs = join_many_to_many(
        covered_bins, start_bins, [*keys, "_bits", "_cell"]
    )
    return candidate_pairs.filter(
        f"later.start < earlier.end AND {order_condition}"
    ).drop("_bits", "_cell")


def compute_daily_peak_concurrency(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the maximum concurrent intervals (`peak`) and when first reached (`peak_at`) per key and UTC `date`."""

    def make_event(timestamp: Column, delta: int) -> Column:
        return struct(timestamp.alias("at"), lit(delta).alias("step"))

    # Emit a zero-delta event at each midnight within an interval to capture the count at the start of that day.
    inclusive_end = timestamp_micros(unix_micros("end") - 1)
    days = sequence(time_bucket("start", DAY), time_bucket(inclusive_end, DAY))
    start_events = transform(
        days,
        lambda day, i: when(i == 0, make_event(col("start"), 1)).otherwise(
            make_event(time_bucket_start(day, DAY), 0)
        ),
    )
    events = df.select(
        *keys, inline(array_append(start_events, make_event(col("end"), -1)))
    )
    events = events.groupBy(*keys, "at").agg(F.sum("step").alias("step"))

    running_totals = with_running_aggregates(
        events, keys, "at", before={"_open": (F.sum, col("step"))}
    )
    concurrency = running_totals.withColumn(
        "_open", coalesce("_open", lit(0)) + col("step")
    ).filter("_open > 0")
    earliest_peak = F.min(struct((-col("_open")).alias("negated"), "at")).alias(
        "_highest"
    )
    peaks = concurrency.groupBy(*keys, utc_date("at").alias("date")).agg(earliest_peak)
    return peaks.selectExpr(
        *keys, "date", "-_highest.negated AS peak", "_highest.at AS peak_at"
    )
