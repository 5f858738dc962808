"""End-to-end pipeline tests, including the CLI and failure recovery."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from kerbside.cli import main
from kerbside.plans import star
from kerbside.plans.catalog import register_tables, trace_rides
from kerbside.plans.gold import preview_fact, star_ride_report
from kerbside.plans.lake import WIDE_TABLE, Lake
from kerbside.plans.refresh import compare_wide_tables, count_tables, refresh
from kerbside.reports.revenue import revenue_rollup
from kerbside.sources.topic import MessageFiles
from kerbside.storage.folder import Folder
from tests.comparison import collect_sorted_rows
from tests.samples import at, write_landing_file, ride


def city(name: str, updated_minute: float) -> dict:
    return {
        "city_id": 1,
        "city": name,
        "region": name.upper(),
        "updated_at": at(updated_minute).isoformat(),
    }


def list_data_files(root: str) -> set[Path]:
    return set(Path(root).rglob("*.parquet"))


def test_refresh_is_incremental_and_full_refresh_rebuilds_tables(spark, feed, tmp_path):
    landing = tmp_path / "landing"
    root = str(tmp_path / "lake")
    topic = MessageFiles(feed.path("ride_messages"))
    write_landing_file(landing, "map_cities.json", [city("old", -100)])
    write_landing_file(
        landing, "bulk_rides.json", [ride("both", passenger_name="first", rating=4.9)]
    )
    feed.send(ride("both", passenger_name="second"), None, enqueued=5)
    reader_session = spark.newSession()
    with pytest.raises(FileNotFoundError):
        register_tables(reader_session, root)
    refresh(spark, str(landing), topic, root)
    assert len(register_tables(reader_session, root)) == 17
    assert [
        reader_session.table(name).count() for name in ("fact", "map_vehicle_makes")
    ] == [1, 0]

    write_landing_file(landing, "update/map_cities.json", [city("new", 50)], landed=60)
    write_landing_file(landing, "bulk_rides.json", [ride("rewritten")], landed=60)
    feed.send(ride("weeks late", -30_000, passenger_name="third"), enqueued=70)
    lake = refresh(spark, str(landing), topic, root)
    assert collect_sorted_rows(
        lake.silver.appended(WIDE_TABLE)
        .read()
        .select("run_number", "ride_id", "pickup_city")
    ) == [
        (1, "both", "old"),
        (1, "both", "old"),
        (1, None, None),
        (2, "weeks late", "new"),
        (2, "weeks late", "old"),
    ]
    assert collect_sorted_rows(
        star.FACT.read(lake.gold).select("ride_id", "rating")
    ) == [("both", 4), ("weeks late", None)]
    assert collect_sorted_rows(star.PASSENGERS.read(lake.gold)) == [
        ("p", "first", None, None)
    ]
    assert [
        row[-2:] for row in collect_sorted_rows(star.LOCATIONS.read(lake.gold))
    ] == [(at(50), None), (at(-100), at(50))]
    assert lake.gold.rejects("fact").read().count() == 1
    assert collect_sorted_rows(revenue_rollup(spark, root))[0] == (
        "city",
        "NEW",
        None,
        1,
        2,
        1,
        20.0,
        10.0,
    )
    report_df = star_ride_report(spark, root).select(
        "ride_id", "passenger_name", "pickup_city"
    )
    assert collect_sorted_rows(report_df) == [
        ("both", "first", "new"),
        ("weeks late", "first", "new"),
    ]
    assert [row.ride_id for row in preview_fact(spark, root, rows=1).collect()] == [
        "both"
    ]

    files_before = list_data_files(root)
    assert collect_sorted_rows(trace_rides(reader_session, root)) == [
        ("both", 1, 2, 2, 1, 1, at(0), 10.0, 1, "NEW"),
        ("weeks late", 0, 1, 2, 1, 1, at(-30_000), 10.0, 1, "NEW"),
    ]
    refresh(spark, str(landing), topic, root)
    assert list_data_files(root) == files_before

    rebuilt_lake = refresh(spark, str(landing), topic, root, full_refresh=True)
    assert collect_sorted_rows(compare_wide_tables(lake, rebuilt_lake)) == [
        (1, 4, 6, 0, 0, 2, 3),
        (None, 1, 1, 1, 1, 0, 0),
    ]
    feed.send(ride("afterwards"), enqueued=80)
    assert star.FACT.read(refresh(spark, str(landing), topic, root).gold).count() == 4


def test_refresh_recovers_from_failure_between_writes(
    spark, feed, tmp_path, monkeypatch
):
    landing = tmp_path / "landing"
    root = str(tmp_path / "lake")
    topic = MessageFiles(feed.path("ride_messages"))
    write_landing_file(landing, "map_cities.json", [city("only", 0)])
    write_landing_file(landing, "bulk_rides.json", [ride("a"), ride(None)])
    original_publish = Folder.publish

    def refresh_with_write_failure(*failing_suffixes: str) -> None:
        def publish_or_fail(folder, draft, name):
            if folder.path.endswith(failing_suffixes):
                raise OSError("the storage went away")
            original_publish(folder, draft, name)

        monkeypatch.setattr(Folder, "publish", publish_or_fail)
        with pytest.raises(StreamingQueryException, match="went away"):
            refresh(spark, str(landing), topic, root)
        assert Lake.for_reading(spark, root) is None

    refresh_with_write_failure("ledgers/bulk_rides")
    assert not list(Path(root).glob("*/silver"))
    refresh_with_write_failure("rejects/fact", "tables/dim_location")
    monkeypatch.undo()

    lake = refresh(spark, str(landing), topic, root)
    counts = {
        name: (row_count, ride_count)
        for _, name, row_count, ride_count in collect_sorted_rows(count_tables(lake))
    }
    assert len(counts) == 17
    assert [counts[name] for name in ("bulk_rides", "silver_obt", "fact")] == [
        (2, 1),
        (2, 1),
        (1, 1),
    ]
    assert [counts[name] for name in ("rides_raw", "dim_location")] == [
        (0, None),
        (1, None),
    ]
    assert lake.gold.rejects("fact").read().count() == 1


def test_cli_runs_stages_individually(spark, feed, tmp_path, capsys):
    landing = tmp_path / "landing"
    root = str(tmp_path / "lake")
    write_landing_file(landing, "bulk_rides.json", [ride("from-a-file")])
    write_landing_file(landing, "tolls.json", [{"price": 1}])
    write_landing_file(
        tmp_path, "manifest.json", [{"file": "tolls"}, {"file": "bulk_rides"}]
    )
    feed.load("bulk_rides", ride("replayed"))
    message_args = ["--messages", str(tmp_path / "topic")]
    main(["replay", "--data", feed.dir, *message_args])
    main(
        [
            "load-manifest",
            "--root",
            root,
            "--landing",
            str(landing),
            "--manifest",
            str(tmp_path / "manifest.json"),
        ]
    )
    main(["bronze", "--root", root, "--landing", str(landing), *message_args])
    main(["silver", "--root", root])
    main(["gold", "--root", root])
    main(["show", "--root", root, "fact"])
    stdout = capsys.readouterr().out
    assert [stdout.count(text) for text in ("tolls", "from-a-file", "replayed")] == [
        1,
        1,
        1,
    ]

    main(
        [
            "--output",
            str(tmp_path / "counts"),
            "query",
            "layer_row_counts",
            "--data",
            root,
        ]
    )
    counts = collect_sorted_rows(spark.read.parquet(str(tmp_path / "counts")))
    assert [row[:2] for row in counts] == [
        ("fact", 2),
        ("rides_raw", 1),
        ("stg_rides", 2),
    ]
    assert len({row[2] for row in counts}) == 1

    main(
        [
            "sql",
            "--root",
            root,
            "SELECT sum(total_fare) FROM fact JOIN dim_booking USING (ride_id)",
        ]
    )
    assert "20.0|" in capsys.readouterr().out


def test_cli_builds_wide_table_from_config_file(spark, feed, tmp_path):
    feed.load("bulk_rides", ride("known"), ride("unknown", pickup_city_id=9))
    feed.load("map_cities", (1, "Alder"))
    city_join = {
        "table": "map_cities",
        "columns": ["city"],
        "on": ["pickup_city_id", "city_id"],
        "where": "city > ''",
    }
    write_landing_file(
        tmp_path,
        "entries.json",
        [{"table": "bulk_rides", "columns": ["ride_id"]}, city_join],
    )
    output_path = str(tmp_path / "wide")
    config_path = str(tmp_path / "entries.json")
    main(
        [
            "--output",
            output_path,
            "wide-table",
            "--data",
            feed.dir,
            "--entries",
            config_path,
        ]
    )
    assert collect_sorted_rows(spark.read.parquet(output_path)) == [("known", "Alder")]
