"""Tests for the configurable wide table and other join operators."""

import pytest

from kerbside.operators.joins import (
    Entry,
    encode_label,
    join_as_of,
    build_label_mapping,
    join_many_to_many,
    wide_table,
)
from tests.comparison import collect_sorted_rows
from tests.samples import frame


@pytest.fixture(scope="module")
def tables(spark):
    return {
        "sales": frame(
            spark, [(1, 1), (2, 2), (3, 9), (4, None)], "id INT, shop_id INT"
        ),
        "shops": frame(
            spark,
            [(1, "old", 7), (1, "new", 7), (2, "far", 8), (None, "lost", 7)],
            "id INT, name STRING, town_id INT",
        ),
        "towns": frame(spark, [(7, "Alder")], "id INT, name STRING"),
    }


def entries(sales="", shops="", towns=""):
    return [
        Entry("sales", ["id"], where=sales),
        Entry("shops", ["name"], ("shop_id", "id"), {"name": "shop"}, shops),
        Entry("towns", ["name"], ("shops.town_id", "id"), {"name": "town"}, towns),
    ]


def test_wide_table_keeps_unmatched_rows_and_fans_out_on_duplicate_keys(tables):
    wide_df = wide_table(entries(), tables.get)
    assert wide_df.columns == ["id", "shop", "town"]
    assert collect_sorted_rows(wide_df) == [
        (1, "new", "Alder"),
        (1, "old", "Alder"),
        (2, "far", None),
        (3, None, None),
        (4, None, None),
    ]


def test_filters_apply_as_separate_predicates_after_joins(tables):
    wide_df = wide_table(
        entries(sales="sales.id > 2", shops="town_id = 8 OR town_id IS NULL"),
        tables.get,
    )
    assert collect_sorted_rows(wide_df) == [(3, None, None), (4, None, None)]


def test_rejects_invalid_join_specs(tables):
    with pytest.raises(ValueError, match="alias"):
        wide_table([*entries(), entries()[1]], tables.get)
    with pytest.raises(ValueError, match="match on"):
        wide_table([Entry("sales"), Entry("shops")], tables.get)


def test_many_to_many_join_matches_inner_join_on_skewed_keys(spark, monkeypatch):
    monkeypatch.setattr("kerbside.operators.joins.CROWD_ROWS", 7)
    left = spark.range(60).selectExpr(
        "nullif(greatest(id, 50), 55) AS key", "id % 20 AS one"
    )
    right = spark.range(30, 58).selectExpr(
        "nullif(greatest(id, 50), 55) AS key", "id AS other"
    )
    assert collect_sorted_rows(
        join_many_to_many(left, right, ["key"])
    ) == collect_sorted_rows(left.join(right, "key"))


def test_as_of_join_uses_half_open_validity_intervals(spark):
    df = frame(spark, [(1, 0), (1, 1), (1, 5), (1, None), (2, 5)], "key INT, time INT")
    schema = "key INT, value STRING, valid_from INT, valid_to INT"
    history_df = frame(spark, [(1, "a", 1, 5), (1, "b", 5, None)], schema)
    assert [
        row[2] for row in collect_sorted_rows(join_as_of(df, history_df, "key", "time"))
    ] == [None, "a", "b", None, None]


def test_encode_label_uses_exact_null_safe_matching(spark):
    lookup_df = frame(
        spark,
        [("a", 1, 1), ("a", 2, 2), (None, 4, 3)],
        "label STRING, id INT, place INT",
    )
    df = frame(
        spark, list(enumerate(["a", "A", "a ", None])), "number INT, label STRING"
    )
    encoded_df = encode_label(
        df, build_label_mapping(lookup_df, "label", "id", ["place"]), "label", "id"
    )
    assert collect_sorted_rows(encoded_df) == [(0, 2), (1, None), (2, None), (3, 4)]
