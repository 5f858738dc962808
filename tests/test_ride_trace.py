"""Tests for tracing rides across tables registered in the catalog."""

from kerbside.plans import catalog
from kerbside.session import derive_session
from tests.comparison import collect_sorted_rows
from tests.test_plans import get_executed_plan


def test_trace_sorts_only_fact_rows_to_resolve_region(spark, monkeypatch):
    session = derive_session(spark, {})
    views = {
        "bulk_rides": "('a'), ('unstaged') AS t(ride_id)",
        "stg_rides": "('a'), ('a'), ('b'), ('c'), (NULL) AS t(ride_id)",
        "silver_obt": "('a'), ('a'), ('a'), ('b'), ('c'), (NULL) AS t(ride_id)",
        "dim_booking": "('a', 5), ('b', NULL), ('c', 7) AS t(ride_id, booking_timestamp)",
        "fact": "('a', 1, 2D), ('a', 2, 3D), ('a', 9, NULL), ('c', 9, NULL) AS t(ride_id, pickup_city_id, total_fare)",
        "dim_location": "(1, 'A', 4), (1, 'W', NULL), (2, 'E', NULL) AS t(pickup_city_id, region, valid_to)",
    }
    for name, values_sql in views.items():
        session.sql(f"VALUES {values_sql}").createTempView(name)
    monkeypatch.setattr(catalog, "register_tables", lambda spark, root: list(views))
    trace_df = catalog.trace_rides(session, "unused")
    sort_aggregates = [
        line
        for line in get_executed_plan(trace_df).splitlines()
        if "SortAggregate" in line
    ]
    assert collect_sorted_rows(trace_df) == [
        ("a", 1, 2, 3, 1, 3, 5, 5.0, 2, "E"),
        ("b", 0, 1, 1, 1, 0, None, 0.0, 0, None),
        ("c", 0, 1, 1, 1, 1, 7, 0.0, 0, None),
    ]
    assert not any("booking_timestamp" in node for node in sort_aggregates)
