"""Schema inference for landed datasets, based on every JSON object in their files."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    expr,
    inline_outer,
    size,
    try_divide,
)
from pyspark.sql.types import BooleanType, DoubleType, LongType, StringType, StructType

from kerbside.functions.json import deduplicate_members, members_per_object
from kerbside.operators.ranking import top_per_key

# Exceeding this limit indicates that data values are being used as JSON keys. The most frequent fields
# become columns, and the loader stores the rest as JSON strings in the rescued values table.
MAX_COLUMNS = 1000

# Storage type for each inferred type. Nested values are stored as JSON strings.
_STORED_TYPES = {
    "bigint": LongType(),
    "double": DoubleType(),
    "boolean": BooleanType(),
    "string": StringType(),
    "struct": StringType(),
    "array": StringType(),
}

_DATA_TYPE_SQL = """
    CASE array_join(array_sort(array_remove(collect_set(kind), 'null')), ' ')
        WHEN 'integer' THEN 'bigint'
        WHEN 'number' THEN 'double'
        WHEN 'integer number' THEN 'double'
        WHEN 'boolean' THEN 'boolean'
        WHEN 'object' THEN 'struct'
        WHEN 'array' THEN 'array'
        ELSE 'string'
    END
"""


def aggregate_field_stats(files: DataFrame) -> DataFrame:
    """Aggregate statistics per dataset and top-level field. Empty objects produce a row with a null field name.

    `files` has the columns `dataset`, `landed_at` and `text`. Unreadable files are skipped.
    """
    objects = files.select(
        "dataset", "landed_at", explode(members_per_object("text")).alias("members")
    )
    # Nearly all objects share one of a few schemas, so aggregate by schema before exploding the fields.
    object_schemas = objects.groupBy("dataset", "members")
    object_schemas = object_schemas.agg(
        F.min("landed_at").alias("landed_at"), count("*").alias("count")
    )
    field_weight = try_divide("count", size("members")).alias("share")
    return (
        object_schemas.select(
            "dataset",
            "landed_at",
            field_weight,
            deduplicate_members("members").alias("members"),
        )
        .select("dataset", "landed_at", "share", inline_outer("members"))
        .groupBy("dataset", col("name").alias("field_name"))
        .agg(
            expr(_DATA_TYPE_SQL).alias("data_type"),
            F.min("landed_at").alias("first_seen_at"),
            F.sum("share").alias("commonness"),
        )
    )


def describe_fields(field_stats: DataFrame) -> DataFrame:
    """Return each field's type, first-seen time and whether it was added after the dataset's first objects.

    `field_stats` is the output of `aggregate_field_stats`.
    """
    dataset_first_seen = F.min("first_seen_at").over(Window.partitionBy("dataset"))
    flagged = field_stats.drop("commonness").withColumn(
        "added_later", col("first_seen_at") > dataset_first_seen
    )
    return flagged.filter("field_name IS NOT NULL")


def build_dataset_schemas(field_stats: DataFrame) -> dict[str, StructType]:
    """Build a schema for each non-empty dataset from the output of `aggregate_field_stats`."""
    top_fields = top_per_key(
        field_stats, ["dataset"], [desc("commonness"), "field_name"], MAX_COLUMNS
    )
    schemas: dict[str, StructType] = {}
    for row in sorted(top_fields.collect(), key=lambda row: row.field_name or ""):
        schema = schemas.setdefault(row.dataset, StructType())
        if row.field_name is not None:
            schema.add(
                row.field_name,
                _STORED_TYPES[row.data_type],
                metadata={"type": row.data_type},
            )
    return schemas
