"""The command line: run the whole job, one of its stages, the producer, or a query."""

import argparse
import inspect
import json
import logging
import os
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from importlib import import_module
from pathlib import Path
from pkgutil import iter_modules

from pyspark.sql import DataFrame, SparkSession

import kerbside
from kerbside.operators.joins import Entry, wide_table
from kerbside.plans import bronze, producer
from kerbside.plans.catalog import register_tables, trace_rides
from kerbside.plans.data import open_data
from kerbside.plans.lake import BACKFILL_TABLE, Lake
from kerbside.plans.refresh import (
    count_tables,
    read_tables,
    refresh,
    refresh_bronze,
    refresh_gold,
    refresh_silver,
)
from kerbside.session import build_session
from kerbside.sources.topic import KafkaTopic, MessageFiles, Topic

USERNAME_VARIABLE = "KERBSIDE_TOPIC_USERNAME"
PASSWORD_VARIABLE = "KERBSIDE_TOPIC_PASSWORD"

_QUERY_PACKAGES = ("models", "network", "plans", "quality", "reports", "streaming")


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, and print or store the table that it gives."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger(kerbside.__name__).setLevel(logging.INFO)
    result = args.run(
        SparkSession.getActiveSession() or build_session(args.master), args
    )
    if result is not None and args.output:
        result.write.parquet(args.output)
    elif result is not None:
        result.show(args.rows, truncate=60)


def find_queries() -> dict[str, Callable[..., DataFrame]]:
    """Find the library's queries: its public functions of a session and a data folder that give a table."""
    packages = (import_module(f"kerbside.{name}") for name in _QUERY_PACKAGES)
    names = (
        module.name
        for package in packages
        for module in iter_modules(package.__path__, f"{package.__name__}.")
    )
    return {
        name: function
        for module in map(import_module, names)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
        and inspect.signature(function).return_annotation is DataFrame
    }


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Carry new files and messages through bronze, silver and gold."""
    refresh(spark, args.landing, _create_topic(args), args.root, args.full_refresh)


def _bronze(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load new files and messages."""
    refresh_bronze(
        Lake.for_writing(spark, args.root), args.landing, _create_topic(args)
    )


def _silver(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stage and enrich new deliveries."""
    refresh_silver(Lake.for_writing(spark, args.root))


def _gold(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge new wide rows into the star schema."""
    refresh_gold(Lake.for_writing(spark, args.root))


def _load_manifest(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load the datasets that a manifest lists."""
    lake = Lake.for_writing(spark, args.root)
    manifest = spark.read.json(
        args.manifest, "file STRING", multiLine=True, mode="FAILFAST"
    ).toDF("dataset")
    return bronze.load_manifest(lake.bronze, args.landing, lake.schema_dir, manifest)


def _infer_schemas(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Infer the landed datasets' schemas again, so that later loads keep new fields."""
    return bronze.infer_schemas(
        spark, args.landing, Lake.for_writing(spark, args.root).schema_dir
    )


def _list_landing(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """List the landing folder."""
    return bronze.describe_landing(spark, args.landing)


def _show(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Show a stored table, or the row counts of all of them."""
    lake = _open_lake(spark, args)
    if args.table is None:
        return count_tables(lake).orderBy("layer", "table_name")
    tables = {name: rows for (_, name), rows in read_tables(lake).items()}
    if args.table not in tables:
        raise SystemExit(f"The tables are: {', '.join(tables)}")
    return tables[args.table]


def _sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a statement in which the stored tables go by their names."""
    register_tables(spark, args.root)
    return spark.sql(args.statement)


def _trace(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Count each ride's rows from bronze to gold."""
    return trace_rides(spark, args.root)


def _rescued(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Show the landed values that the stored schemas couldn't hold."""
    return bronze.read_rescued_values(Lake.for_writing(spark, args.root).bronze)


def _wide_table(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Join a base table to the lookups that a list of entries describes."""
    entries = [
        Entry(**entry)
        for entry in json.loads(Path(args.entries).read_text(encoding="utf-8"))
    ]
    return wide_table(entries, open_data(spark, args.data).table)


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Price and encode raw bookings, and send them to the topic."""
    data = open_data(spark, args.data)
    producer.publish_bookings(
        data.table(producer.BOOKINGS_TABLE), data.table, _create_topic(args)
    )


def _replay(spark: SparkSession, args: argparse.Namespace) -> None:
    """Send the backfill to the topic."""
    producer.publish_backfill(
        open_data(spark, args.data).table(BACKFILL_TABLE), _create_topic(args)
    )


def _query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a report, check, model or incremental table."""
    return args.query(
        spark,
        args.data,
        **{
            name: getattr(args, f"query_{name}")
            for name in _get_optional_params(args.query)
        },
    )


def _get_optional_params(query: Callable) -> dict[str, object]:
    """Give the optional parameters of a query with their defaults."""
    return {
        name: parameter.default
        for name, parameter in list(inspect.signature(query).parameters.items())[2:]
    }


def _utc_time(text: str) -> datetime:
    time = datetime.fromisoformat(text)
    return time if time.tzinfo else time.replace(tzinfo=UTC)


def _open_lake(spark: SparkSession, args: argparse.Namespace) -> Lake:
    lake = Lake.for_reading(spark, args.root)
    if lake is None:
        raise SystemExit(f"No run has finished in {args.root}.")
    return lake


def _create_topic(args: argparse.Namespace) -> Topic:
    cap = args.max_messages_per_batch or None
    if args.messages:
        return MessageFiles(args.messages, args.topic, cap)
    return KafkaTopic(
        args.brokers,
        args.topic,
        os.getenv(USERNAME_VARIABLE),
        os.getenv(PASSWORD_VARIABLE, ""),
        cap,
    )


def _build_parser() -> argparse.ArgumentParser:
    def required(option: str, meaning: str) -> argparse.ArgumentParser:
        group = argparse.ArgumentParser(add_help=False)
        group.add_argument(option, required=True, help=meaning)
        return group

    root = required("--root", "the folder that holds the three layers")
    landing = required("--landing", "the folder in which files land")
    data = required(
        "--data", "a folder of Parquet tables, or the root of the three layers"
    )
    manifest = required(
        "--manifest", 'a JSON array of entries such as {"file": "map_cities"}'
    )

    topic = argparse.ArgumentParser(add_help=False)
    location = topic.add_mutually_exclusive_group(required=True)
    sign_in = f"to sign in, set {USERNAME_VARIABLE} and {PASSWORD_VARIABLE}"
    location.add_argument("--brokers", help=f"Kafka servers; {sign_in}")
    location.add_argument(
        "--messages", help="Parquet files of messages, in place of a broker"
    )
    topic.add_argument("--topic", default="rides", help="the topic's name")
    topic.add_argument(
        "--max-messages-per-batch",
        type=int,
        help="by default a backlog is read in large batches",
    )

    parser = argparse.ArgumentParser(prog="kerbside", description=kerbside.__doc__)
    parser.add_argument(
        "--master", help="the Spark master, if spark-submit doesn't set it"
    )
    parser.add_argument(
        "--rows", type=int, default=20, help="how many rows of a result to print"
    )
    parser.add_argument(
        "--output",
        help="a new folder to write the result to as Parquet, instead of printing it",
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        run: Callable, *options: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        added = commands.add_parser(
            run.__name__[1:].replace("_", "-"), help=run.__doc__, parents=options
        )
        added.set_defaults(run=run)
        return added

    whole_job = command(_refresh, root, landing, topic)
    whole_job.add_argument(
        "--full-refresh",
        action="store_true",
        help="rebuild all tables from the sources",
    )
    command(_bronze, root, landing, topic)
    command(_silver, root)
    command(_gold, root)
    command(_load_manifest, root, landing, manifest)
    command(_infer_schemas, root, landing)
    command(_list_landing, landing)
    command(_show, root).add_argument("table", nargs="?")
    command(_sql, root).add_argument("statement")
    command(_trace, root)
    command(_rescued, root)
    command(
        _wide_table,
        data,
        required(
            "--entries", "a JSON array of entries, of which the first is the base"
        ),
    )
    command(_publish, data, topic)
    command(_replay, data, topic)
    _add_query_subparsers(command(_query), data)
    return parser


def _add_query_subparsers(
    parser: argparse.ArgumentParser, data: argparse.ArgumentParser
) -> None:
    readers = {int: int, float: float, date: date.fromisoformat, datetime: _utc_time}
    queries = parser.add_subparsers(required=True, metavar="name")
    for name, query in find_queries().items():
        added = queries.add_parser(
            name, help=query.__doc__.splitlines()[0].replace("%", "%%"), parents=[data]
        )
        added.set_defaults(query=query)
        for setting, default in _get_optional_params(query).items():
            added.add_argument(
                f"--{setting.replace('_', '-')}",
                dest=f"query_{setting}",
                metavar=setting.upper(),
                type=readers.get(type(default), str),
                default=default,
                help=(
                    "where to keep tables and progress"
                    if setting == "store_dir"
                    else "by default %(default)s"
                ),
            )
