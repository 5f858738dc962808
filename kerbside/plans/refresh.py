"""End-to-end refresh job: process new input through bronze, silver and gold, in that order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, expr, when

from kerbside.operators.conform import union_all
from kerbside.plans.bronze import DATASETS, load_bronze
from kerbside.plans.deliveries import union_deliveries
from kerbside.plans.gold import build_gold
from kerbside.plans.lake import (
    BACKFILL_TABLE,
    STAGING_TABLE,
    TOPIC_TABLE,
    WIDE_TABLE,
    Lake,
)
from kerbside.plans.silver import build_silver
from kerbside.plans.star import STAR_TABLES
from kerbside.sources.topic import Topic


def refresh(
    spark: SparkSession,
    landing_dir: str,
    topic: Topic,
    root: str,
    full_refresh: bool = False,
) -> Lake:
    """Refresh all three layers. Each layer starts only if the previous one succeeded.

    A rerun, including after a failure, processes exactly the input that is still pending.

    Args:
        spark: The Spark session.
        landing_dir: The landing folder for backfill and lookup files.
        topic: The ride topic.
        root: The storage root for tables and checkpoints.
        full_refresh: Rebuild everything from the sources, e.g. after late-arriving or overwritten
            lookup files. Later runs continue from the rebuilt tables.
    """
    lake = Lake.for_writing(spark, root, fresh=full_refresh)
    refresh_bronze(lake, landing_dir, topic)
    refresh_silver(lake)
    refresh_gold(lake)
    return lake


def refresh_bronze(lake: Lake, landing_dir: str, topic: Topic) -> None:
    """Refresh only the bronze layer."""
    load_bronze(lake.bronze, landing_dir, lake.schema_dir, topic)


def refresh_silver(lake: Lake) -> None:
    """Refresh only the silver layer."""
    open_bronze = lake.bronze.appended
    deliveries = union_deliveries(
        open_bronze(BACKFILL_TABLE).stream(), open_bronze(TOPIC_TABLE).stream()
    )
    build_silver(
        lake.silver, deliveries, lambda name: open_bronze(name).read(), lake.run_number
    )


def refresh_gold(lake: Lake) -> None:
    """Refresh only the gold layer and mark the run as complete."""
    build_gold(lake.gold, lake.silver)
    lake.finish_run()


def read_tables(lake: Lake) -> dict[tuple[str, str], DataFrame]:
    """Read every table of a lake, keyed by layer and table name."""
    return {
        **{
            ("bronze", name): lake.bronze.appended(name).read()
            for name in (*DATASETS, TOPIC_TABLE)
        },
        **{
            ("silver", name): lake.silver.appended(name).read()
            for name in (STAGING_TABLE, WIDE_TABLE)
        },
        **{("gold", table.name): table.read(lake.gold) for table in STAR_TABLES},
    }


def count_tables(lake: Lake) -> DataFrame:
    """Return each table's row count and, if it has a `ride_id` column, its distinct ride count."""
    tables = read_tables(lake)
    ride_tables = [name for (_, name), df in tables.items() if "ride_id" in df.columns]
    # A zero-weight placeholder row per table keeps empty tables in the result.
    placeholder_rows = ", ".join(
        f"('{layer}', '{name}', NULL, 0L)" for layer, name in tables
    )
    dfs = [
        lake.gold.spark.sql(
            f"VALUES {placeholder_rows} AS tables(layer, table_name, ride_id, weight)"
        )
    ]
    for (layer, name), df in tables.items():
        ride_id_sql = "string(ride_id)" if name in ride_tables else "NULL"
        dfs.append(
            df.selectExpr(
                f"'{layer}' layer",
                f"'{name}' table_name",
                f"{ride_id_sql} ride_id",
                "1L weight",
            )
        )
    ride_count = when(col("table_name").isin(ride_tables), count_distinct("ride_id"))
    grouped = union_all(dfs).groupBy("layer", "table_name")
    return grouped.agg(
        F.sum("weight").alias("row_count"), ride_count.alias("ride_count")
    )


def compare_wide_tables(before: Lake, after: Lake) -> DataFrame:
    """Count wide rows, null city names and distinct rides per pickup city, before and after a full refresh."""
    lakes = {"before": before, "after": after}
    combined = union_all(
        lake.silver.appended(WIDE_TABLE)
        .read()
        .selectExpr("pickup_city_id", "pickup_city", "ride_id", f"'{side}' side")
        for side, lake in lakes.items()
    )
    per_ride = combined.groupBy("pickup_city_id", "ride_id").agg(
        *(expr(f"count_if(side = '{side}') AS rows_{side}") for side in lakes),
        *(
            expr(f"count_if(side = '{side}' AND pickup_city IS NULL) AS unnamed_{side}")
            for side in lakes
        ),
    )
    return per_ride.groupBy("pickup_city_id").agg(
        *(
            F.sum(f"{measure}_{side}").alias(f"{measure}_{side}")
            for measure in ("rows", "unnamed")
            for side in lakes
        ),
        *(
            expr(f"count_if(ride_id IS NOT NULL AND rows_{side} > 0) AS rides_{side}")
            for side in lakes
        ),
    )
