"""Tests for ingesting landing zone files. The malformed files here are synthetic."""

import json

import pytest

from kerbside.plans import bronze
from kerbside.plans.bronze import (
    describe_landing,
    infer_schemas,
    load_files,
    load_manifest,
    read_rescued_values,
)
from kerbside.sources.datasets import read_ledgers, open_schema_history
from kerbside.sources.landing import LandingFolder
from kerbside.sources.topic import MessageFiles
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.samples import at, frame, write_landing_file

MINUTES_PER_YEAR = 365 * 1440


@pytest.fixture
def landing(tmp_path):
    folder = tmp_path / "landing zone"
    folder.mkdir()
    return folder


@pytest.fixture
def load(store, landing):
    return lambda *datasets: load_files(
        store, str(landing), f"{store.root}/schemas", datasets
    )


def test_each_dataset_file_is_recorded_exactly_once(store, landing, load):
    files = {
        "map_cities.json": ([{"city_id": 1}, {"city_id": 1}], "loaded", 2),
        "a/b/c/map_cities.json": ({"city_id": 2}, "loaded", 1),
        "day=1/50% [ü]*?/map_cities.json": ([{"city_id": "three"}], "loaded", 1),
        "12:30/map_cities.json": ([{}], "loaded", 1),
        "_held/.back/map_cities.json": ([{"city_id": 4}], "loaded", 1),
        "_day=2/map_cities.json": ([{"city_id": 5}], "loaded", 1),
        "none/map_cities.json": ([], "loaded", 0),
        "blank/map_cities.json": ("", "unreadable", 0),
        "cut/map_cities.json": ('[{"city_id": 6}, {"ci', "unreadable", 0),
    }
    for name, (content, _, _) in files.items():
        write_landing_file(landing, name, content)
    for unmatched_path in (
        "Map_Cities.json",
        "map_cities.json.bak",
        "old_map_cities.json",
        "x/map_cities.json/inner.json",
    ):
        write_landing_file(landing, unmatched_path, [{"city_id": 7}])
    for _ in range(2):
        load("map_cities")
        ledger_df = read_ledgers(store, ["map_cities"])
        expected = [(name, *outcome) for name, (_, *outcome) in files.items()]
        assert_same_rows(
            collect_sorted_rows(ledger_df.select("source_file", "status", "row_count")),
            expected,
        )
        assert [
            row[0] for row in collect_sorted_rows(store.appended("map_cities").read())
        ] == [1, 1, 2, 4, 5, None, None]
    assert collect_sorted_rows(ledger_df.select("unreadable_text").dropna()) == [
        ("",),
        (files["cut/map_cities.json"][0],),
    ]


def test_loads_only_new_paths_regardless_of_modification_time(store, landing, load):
    write_landing_file(landing, "bulk_rides.json", [{"ride_id": "first", "rating": 4}])
    write_landing_file(landing, "recent/bulk_rides.json", [], landed=MINUTES_PER_YEAR)
    load("bulk_rides")
    write_landing_file(
        landing,
        "bulk_rides.json",
        [{"ride_id": "overwritten"}],
        landed=MINUTES_PER_YEAR,
    )
    write_landing_file(
        landing,
        "copied/bulk_rides.json",
        [{}, {"ride_id": "old", "rating": 4.5}],
        landed=-MINUTES_PER_YEAR,
    )
    load("bulk_rides")
    rides_df = (
        store.appended("bulk_rides")
        .read()
        .select("ride_id", "rating", "file_row", "landed_at")
    )
    assert collect_sorted_rows(rides_df) == [
        ("first", 4.0, 1, at(0)),
        ("old", 4.5, 2, at(-MINUTES_PER_YEAR)),
        (None, None, 1, at(-MINUTES_PER_YEAR)),
    ]


def test_stored_schema_is_used_until_reinferred(spark, store, landing, load):
    write_landing_file(landing, "0/tolls.json", [])
    load("tolls")
    write_landing_file(
        landing,
        "1/tolls.json",
        {"id": 1, "ID": "upper", "source_file": "own", "a.b": {"c": [1]}},
    )
    load("tolls")
    write_landing_file(landing, "2/tolls.json", {"id": 2, "price": 1.5})
    load("tolls")
    infer_schemas(spark, str(landing), f"{store.root}/schemas", ["tolls"])
    write_landing_file(landing, "3/tolls.json", {"id": 3, "price": 2})
    load("tolls")
    tolls_df = store.appended("tolls").read()
    assert collect_sorted_rows(
        tolls_df.select("id_", "ID", "source_file_", "`a.b`", "price")
    ) == [
        (1, "upper", "own", '{"c":[1]}', None),
        (2, None, None, None, None),
        (3, None, None, None, 2.0),
    ]


def test_types_are_inferred_from_all_values(spark, store, landing):
    first_record = {
        "whole": 1,
        "real": 1,
        "huge": 2**63,
        "flag": True,
        "nested": {},
        "list": [],
        "mixed": 1,
        "none": None,
    }
    write_landing_file(landing, "0/tolls.json", '[{"broken": 1}, 2]', landed=-5)
    write_landing_file(
        landing,
        "1/tolls.json",
        [first_record, {"real": 1.0, "mixed": "1", "whole": None}],
    )
    write_landing_file(
        landing, "_2/tolls.json", {"Flag": "2025-03-09T00:00:00"}, landed=5
    )
    fields_df = infer_schemas(
        spark, str(landing), store.root, ["tolls", "absent"]
    ).drop("dataset")
    types = [
        "bigint",
        "double",
        "double",
        "boolean",
        "struct",
        "array",
        "string",
        "string",
    ]
    expected = [
        ("Flag", "string", at(5), True),
        *((name, dtype, at(0), False) for name, dtype in zip(first_record, types)),
    ]
    assert_same_rows(collect_sorted_rows(fields_df), expected)
    assert open_schema_history(spark, store.root, "tolls").latest().names == sorted(
        ["Flag", *first_record]
    )


def test_manifest_matches_dataset_names_exactly(spark, store, landing):
    for name in ("map_*", "map_a", "unlisted", "_{odd}, name"):
        write_landing_file(landing, f"{name}.json", [{"id": 1}, {}], landed=3)
    write_landing_file(landing, "cut/map_a.json", "[{", landed=9)
    entries = ["map_*", "map_a", "map_a", "MAP_A", "_{odd}, name", "cut/map_a", None]
    manifest_df = spark.createDataFrame(
        [(entry,) for entry in entries], "dataset STRING"
    )
    assert collect_sorted_rows(
        load_manifest(store, str(landing), f"{store.root}/schemas", manifest_df)
    ) == [
        ("MAP_A", 0, 0, 0, None),
        ("_{odd}, name", 1, 0, 2, at(3)),
        ("cut/map_a", 0, 0, 0, None),
        ("map_*", 1, 0, 2, at(3)),
        ("map_a", 1, 1, 2, at(3)),
    ]
    assert (
        load_manifest(
            store, str(landing), f"{store.root}/schemas", manifest_df.limit(0)
        ).count()
        == 0
    )


def test_listing_includes_empty_hidden_and_unrecognized_files(spark, landing):
    files = {
        "_SUCCESS": "",
        ".cache/read me.txt": "é",
        **{f"day/{n}/in/bulk_rides.json": "[]" for n in range(70)},
    }
    for name, text in files.items():
        write_landing_file(landing, name, text, landed=1)
    expected = [
        (
            name,
            name.rpartition("/")[2],
            len(text.encode()),
            at(1),
            "bulk_rides" if text == "[]" else None,
        )
        for name, text in files.items()
    ]
    assert_same_rows(
        collect_sorted_rows(describe_landing(spark, str(landing))), expected
    )


@pytest.mark.parametrize("batch_bytes", [1, 2**40])
def test_loaded_table_is_independent_of_batch_size(
    store, landing, load, monkeypatch, batch_bytes
):
    monkeypatch.setattr("kerbside.sources.parquet.MAX_BATCH_BYTES", batch_bytes)
    write_landing_file(landing, "1/tolls.json", {"price": 1}, landed=0.0020576)
    write_landing_file(
        landing, "_2/tolls.json", {"price": 1.5, "extra": "x"}, landed=0.0020576
    )
    load("tolls")
    table = store.appended("tolls")
    landed_at = at(0).replace(microsecond=123_456)
    assert collect_sorted_rows(table.read().select("price", "extra", "landed_at")) == [
        (1.0, None, landed_at),
        (1.5, "x", landed_at),
    ]
    assert table.has("files_tolls-00000001") == (batch_bytes == 1)


def test_file_with_over_ten_thousand_fields_loads_without_data_loss(
    spark, store, landing, load, monkeypatch
):
    monkeypatch.setattr("kerbside.sources.inference.MAX_COLUMNS", 50)
    write_landing_file(
        landing, "1/tolls.json", {f"field {i}": i for i in range(10_001)}
    )
    write_landing_file(landing, "2/tolls.json", {"price": 1.5})
    load("tolls")
    assert collect_sorted_rows(store.appended("tolls").read().select("price")) == [
        (1.5,),
        (None,),
    ]
    assert read_rescued_values(store, ["tolls"]).count() == 10_001 - 49
    assert infer_schemas(spark, str(landing), store.root, ["tolls"]).count() == 10_002


def test_values_not_matching_stored_schema_are_rescued_once(store, landing, load):
    write_landing_file(
        landing,
        "1/map_cities.json",
        {"city_id": 1, "zones": [1], "size": 1.5, "note": None},
    )
    load("map_cities")
    nested = {"a:": ': " x', "b": [" y", {"c": " z"}]}
    drifted_records = [
        {
            "city_id": 2.5,
            "city": 7,
            "zones": nested,
            "size": 2,
            "note": [],
            "City": ' "é"\n',
            "new": None,
        },
        {},
    ]
    duplicate_keys_json = '{"size": "x", "size": 1, "zones": [], "zones": true}'
    write_landing_file(
        landing,
        "2/map_cities.json",
        f"{json.dumps(drifted_records)[:-1]}, {duplicate_keys_json}]",
    )
    for _ in range(2):
        load("map_cities")
    assert [
        (*row[2:6], json.loads(row[6]))
        for row in collect_sorted_rows(read_rescued_values(store, ["map_cities"]))
    ] == [
        (1, "City", "new_field", "string", ' "é"\n'),
        (1, "city_id", "wrong_type", "number", 2.5),
        (1, "zones", "wrong_type", "object", nested),
        (3, "zones", "wrong_type", "boolean", True),
    ]
    stored_df = (
        store.appended("map_cities").read().select("city_id", "city", "zones", "size")
    )
    assert collect_sorted_rows(stored_df) == [
        (1, None, "[1]", 1.5),
        (None, "7", None, 2.0),
        (None, None, None, 1.0),
        (None,) * 4,
    ]
    assert collect_sorted_rows(
        read_ledgers(store, ["map_cities"]).select("row_count", "rescued_count")
    ) == [(1, 0), (3, 4)]


def test_bronze_load_lists_files_once_and_reports_every_source(
    spark, feed, store, landing, monkeypatch
):
    write_landing_file(
        landing,
        "map_vehicle_makes.json",
        [{"vehicle_make_id": 1, "vehicle_make": "Zen"}],
    )
    write_landing_file(
        landing, "map_cities.json", {"city_id": 2, "city": "Alder", "region": "North"}
    )
    write_landing_file(landing, "bulk_rides.json", '[{"ride_id":"a"}],null]} junk')
    feed.send(None, b"{", partition=3)
    listing_calls = []
    original_listing = LandingFolder.listing
    monkeypatch.setattr(
        LandingFolder,
        "listing",
        lambda folder: listing_calls.append(folder) or original_listing(folder),
    )
    bronze.load_bronze(
        store,
        str(landing),
        f"{store.root}/schemas",
        MessageFiles(feed.path("ride_messages")),
    )
    assert len(listing_calls) == 1
    assert collect_sorted_rows(bronze.count_rows_by_source(store)) == [
        ("bulk_rides", "bulk_rides.json", "unreadable", 0),
        ("map_cities", "map_cities.json", "loaded", 1),
        ("map_vehicle_makes", "map_vehicle_makes.json", "loaded", 1),
        ("rides_raw", "3", "loaded", 2),
    ]
    lookups_df = bronze.read_lookup_rows(store).select(
        "table_name", "lookup_id", "label", "region"
    )
    assert collect_sorted_rows(lookups_df) == [
        ("map_cities", 2, "Alder", "North"),
        ("map_vehicle_makes", 1, "Zen", None),
    ]
    writes_df = frame(
        spark,
        [("map_cities.json",), ("map_cities.json",), ("bulk_rides.json",)],
        "file_path STRING",
    )
    counts_df = describe_landing(spark, str(landing), writes_df).select(
        "file_path", "write_count"
    )
    assert collect_sorted_rows(counts_df) == [
        ("bulk_rides.json", 1),
        ("map_cities.json", 2),
        ("map_vehicle_makes.json", 0),
    ]
