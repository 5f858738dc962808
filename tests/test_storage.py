"""Tests for table storage: idempotent and atomic writes, and scratch space."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from kerbside.schema import STRING, LONG, build_schema
from kerbside.storage import tables
from kerbside.storage.scratch import (
    materialize,
    release,
    create_scratch_dir,
    scratch_scope,
)
from kerbside.storage.tables import encode_folder_name
from tests.comparison import collect_sorted_rows

SCHEMA = build_schema({"key": LONG, "value": STRING})


def changes(spark, *rows):
    return spark.createDataFrame(list(rows), "key BIGINT, value STRING, _change STRING")


def test_table_is_readable_once_declared(store):
    with pytest.raises(FileNotFoundError):
        store.appended("rows").read()
    for table in (store.appended("rows"), store.keyed("keyed", ["key"])):
        table.declare(SCHEMA)
        assert (table.read().schema, table.read().count()) == (SCHEMA, 0)


def test_append_is_atomic_and_idempotent(spark, store):
    table = store.appended("rows")
    table.declare(SCHEMA)
    with pytest.raises(PySparkException, match="lost the disk"):
        failing_expr = "if(id = 7, raise_error('lost the disk'), 'x') AS value"
        table.append(spark.range(8).selectExpr("id AS key", failing_expr), "one")
    assert table.read().count() == 0
    for _ in range(2):
        table.append(spark.range(8).selectExpr("id AS key", "'x' AS value"), "one")
    assert table.read().count() == 8


def test_schema_evolution_adds_columns_and_preserves_existing_types(spark, store):
    table = store.appended("rows")
    table.declare(SCHEMA)
    table.append(spark.createDataFrame([(1, "a")], SCHEMA), "one")
    table.declare(build_schema({"extra": LONG, "key": STRING}))
    assert collect_sorted_rows(table.read()) == [(1, "a", None)]


@pytest.mark.parametrize(
    ("live_folders", "partition"), [(2, None), (2, "key % 2"), (32, None)]
)
def test_later_batches_supersede_earlier_rows(
    spark, store, monkeypatch, live_folders, partition
):
    monkeypatch.setattr(tables, "MAX_LIVE_FOLDERS", live_folders)
    table = (
        store.partitioned("keyed", ["key"], partition)
        if partition
        else store.keyed("keyed", ["key"])
    )
    table.declare(SCHEMA)
    table.apply(
        changes(spark, (1, "a", "insert"), (2, "b", "insert"), (None, "c", "insert")),
        "z",
    )
    table.apply(
        changes(spark, (None, "d", "update"), (2, None, "delete"), (3, "e", "insert")),
        "y",
    )
    table.apply(changes(spark, (2, "f", "insert"), (3, None, "update")), "x")
    table.apply(changes(spark, (1, None, "delete")), "w")
    table.apply(changes(spark, (9, "repeated", "insert")), "y")
    assert collect_sorted_rows(table.read()) == [(2, "f"), (3, None), (None, "d")]
    assert collect_sorted_rows(table.before("x")) == [(1, "a"), (3, "e"), (None, "d")]
    assert table.before("z") is None
    assert any("merged" in file for file in table.read().inputFiles()) == (
        live_folders == 2
    )


def test_compaction_merges_small_batches_without_rewriting_large_batch(spark, store):
    table = store.keyed("keyed", ["key"])
    expected = {}
    table.declare(SCHEMA)
    table.apply(
        spark.range(100_000).selectExpr(
            "id key", "sha(string(id)) value", "'insert' _change"
        ),
        "large",
    )
    for batch_index in range(100):
        key = batch_index % 37
        change_type = ("delete", "insert", "update")[batch_index // 37]
        table.apply(
            spark.sql(
                f"SELECT {key}L key, '{batch_index}' value, '{change_type}' _change"
            ),
            f"small-{batch_index}",
        )
        expected[key] = str(batch_index)
    folders = {file.split("/")[-3] for file in table.read().inputFiles()}
    assert len(folders) <= tables.MAX_LIVE_FOLDERS and min(folders).endswith("large")
    assert table.read().count() == 100_000
    matched_df = table.finder("next")(spark.range(37).toDF("key"))
    assert (
        collect_sorted_rows(matched_df)
        == collect_sorted_rows(table.read().filter("key < 37"))
        == sorted(expected.items())
    )
    assert not any(
        entry.name.startswith("kerbside") for entry in spark.catalog.listTables()
    )


def test_encoded_folder_names_are_path_safe_and_unique():
    names = ["", "-", ".", "..", "_a", "a_", "a/b", "a b", "a-20-b", "*", "é"]
    folders = [encode_folder_name(name) for name in names]
    assert len(set(folders)) == len(names)
    assert all(
        folder[0] != "_" and folder.replace("-", "a").replace("_", "a").isalnum()
        for folder in folders
    )


def test_scratch_tables_are_written_to_shared_directory(spark):
    shared_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or Path(create_scratch_dir(spark, "probe")).parent.name
    )
    assert all(
        f"{shared_dir}/" in file for file in materialize(spark.range(3)).inputFiles()
    )


def test_scratch_scope_deletes_only_tables_created_inside_it(spark):
    def create_scratch_file() -> Path:
        return Path(materialize(spark.range(1)).inputFiles()[0].removeprefix("file:"))

    existing_file = create_scratch_file()
    with scratch_scope():
        scoped_file = create_scratch_file()
        assert scoped_file.exists()
    assert [
        file.exists() for file in (existing_file, scoped_file, create_scratch_file())
    ] == [True, False, True]


def test_release_deletes_only_scratch_tables(spark, tmp_path):
    spark.range(1).write.parquet(str(tmp_path / "own"))
    external_df = spark.read.parquet(str(tmp_path / "own"))
    scratch_df = materialize(spark.range(1))
    files = [
        Path(df.inputFiles()[0].removeprefix("file:"))
        for df in (external_df, scratch_df)
    ]
    release(external_df, scratch_df)
    assert [file.exists() for file in files] == [True, False]


def test_scratch_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        create_scratch_dir(SimpleNamespace(sparkContext=context, conf={}), "table")
