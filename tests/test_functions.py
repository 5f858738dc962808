"""Test timestamp, money, text and geospatial functions against Python reference results."""

from datetime import UTC, date, datetime
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from kerbside.functions.geo import Point
from kerbside.functions.money import (
    ExceedsCentTolerance,
    RoundedProduct,
    RoundedSum,
    with_amounts,
)
from kerbside.functions.text import (
    capitalize,
    normalise_email,
    normalise_phone,
    to_single_line,
)
from kerbside.functions.times import (
    format_time,
    parse_time,
    utc_date,
    utc_hour,
    week_start,
)
from tests.comparison import collect_sorted_rows
from tests.samples import frame


def evaluate_columns(spark, schema, inputs, *columns):
    rows = [
        (i, *(value if isinstance(value, tuple) else (value,)))
        for i, value in enumerate(inputs)
    ]
    results = collect_sorted_rows(
        spark.createDataFrame(rows, f"place INT, {schema}").select("place", *columns)
    )
    return [row[1] if len(columns) == 1 else row[1:] for row in results]


def test_parse_time_accepts_only_full_iso_timestamps(spark):
    cases = {
        "2025-03-09T02:30:00": datetime(2025, 3, 9, 2, 30),
        "2025-03-09 02:30:00.5Z": datetime(2025, 3, 9, 2, 30, 0, 500_000),
        "2025-03-09T02:30:00.1234569999+05:30": datetime(2025, 3, 8, 21, 0, 0, 123_456),
        "2024-02-29T23:59:59-00:30": datetime(2024, 3, 1, 0, 29, 59),
    }
    invalid = [
        None,
        "",
        "now",
        "2025-03-09",
        "2025-03-09T02:30",
        "2025-3-9T02:30:00",
        " 2025-03-09T02:30:00",
    ]
    invalid += [
        "2025-02-29T00:00:00",
        "2025-03-09T24:00:00",
        "2025-03-09T23:59:60",
        "0000-01-01T00:00:00",
    ]
    invalid += [
        f"2025-03-09T02:30:00{suffix}"
        for suffix in ("\n", ".", "z", " UTC", "+0530", "+05:61")
    ]
    actual = evaluate_columns(
        spark, "text STRING", [*cases, *invalid], parse_time(col("text"))
    )
    assert actual == [*cases.values(), *[None] * len(invalid)]


def test_format_time_uses_zero_or_six_fractional_digits(spark):
    whole = datetime(2025, 3, 9, 2, 30, tzinfo=UTC)
    fraction = datetime(1969, 12, 31, 23, 59, 59, 120_000, tzinfo=UTC)
    cases = {
        (whole, 0): "2025-03-09T02:30:00",
        (whole, -151): "2025-03-08T23:59:00",
        (fraction, 0): "1969-12-31T23:59:59.120000",
        (whole, -1_000_000_000): "0123-11-11T15:50:00",
        (whole, -1_100_000_000): None,
        (whole, 5_000_000_000): None,
        (whole, 2**63 - 1): None,
        (whole, None): None,
        (None, 1): None,
    }
    actual = evaluate_columns(
        spark,
        "time TIMESTAMP, minutes BIGINT",
        cases,
        format_time(col("time"), col("minutes")),
    )
    assert actual == list(cases.values())


def test_date_hour_and_week_start_use_utc(spark):
    times = [
        datetime(2025, 3, 10, tzinfo=UTC),
        datetime(1969, 12, 28, 23, 59, 59, 999_999, tzinfo=UTC),
    ]
    assert evaluate_columns(
        spark,
        "time TIMESTAMP",
        times,
        utc_date("time"),
        utc_hour("time"),
        week_start("time"),
    ) == [
        (date(2025, 3, 10), 0, date(2025, 3, 10)),
        (date(1969, 12, 28), 23, date(1969, 12, 22)),
    ]


def evaluate_steps(spark, pairs, *steps, amount_type="double"):
    df = frame(
        spark,
        [(i, *pair) for i, pair in enumerate(pairs)],
        "place INT, a DOUBLE, b DOUBLE",
    )
    result_df = with_amounts(
        df, {f"step_{i}": step for i, step in enumerate(steps)}, amount_type
    )
    return [row[3:] for row in collect_sorted_rows(result_df)]


def round_to_cents(amount: Decimal) -> Decimal:
    return amount.quantize(Decimal("0.01"), ROUND_HALF_UP)


_AMOUNTS = st.one_of(
    st.integers(-(10**6), 10**6).map(lambda n: n / 1000),
    st.floats(-1e6, 1e6),
    st.floats(allow_nan=False, allow_infinity=False),
)


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.tuples(_AMOUNTS, _AMOUNTS), min_size=50, max_size=100))
def test_money_functions_match_decimal_arithmetic(spark, samples):
    pairs = [
        *samples,
        (1.5, 1.75),
        (-1.5, 1.75),
        (2.675, 0.0),
        (0.002857142857142857, 1.75),
        (1.0049999999999997, 1.0),
    ]
    pairs += [
        (0.005, -5e-324),
        (1e6, -1e6),
        (0.028571428571428571, 0.175),
        (169135800946917.44, 1.75),
    ]
    actual = evaluate_steps(
        spark,
        pairs,
        RoundedProduct("b", "a"),
        RoundedSum("a", "b"),
        amount_type="string",
    )
    with localcontext(prec=1000):
        decimals = [(Decimal(repr(a)), Decimal(repr(b))) for a, b in pairs]
        assert [tuple(map(Decimal, row)) for row in actual] == [
            (round_to_cents(a * b), round_to_cents(a + b)) for a, b in decimals
        ]


def test_rounded_product_handles_very_large_amounts(spark):
    pairs = [(1e300, 1.75), (3.0, 1e20), (9e14, 9e14), (None, 1.0), (None, 1e300)]
    assert evaluate_steps(spark, pairs, RoundedProduct("b", "a")) == [
        (1.75e300,),
        (3e20,),
        (8.1e29,),
        (None,),
        (None,),
    ]


def test_one_cent_difference_is_within_tolerance(spark):
    cases = {
        (1.01, 1.0): False,
        (0.29, 0.3): False,
        (1.0101, 1.0): True,
        (1e30, 1e30): False,
        (1e30, 1.0): True,
    }
    cases[None, 1.0] = None
    assert [
        flag for (flag,) in evaluate_steps(spark, cases, ExceedsCentTolerance("a", "b"))
    ] == list(cases.values())


def test_capitalize_matches_python_str_capitalize(spark):
    models = [
        "zen GT line",
        " zen",
        "4WD",
        "",
        "éTÉ",
        "ßeta",
        "ǆEM",
        "ΑΣ",
        "İSTANBUL",
        "ﬁat",
        "😀 Car",
    ]
    actual = evaluate_columns(
        spark, "text STRING", [*models, None], capitalize(col("text"))
    )
    assert actual == [*map(str.capitalize, models), None]


def test_normalises_addresses_and_contact_details(spark):
    # The address and contact details are synthetic.
    text = col("text")
    assert evaluate_columns(
        spark, "text STRING", ["1 Elm\r\n\nTown\n"], to_single_line(text)
    ) == ["1 Elm\r, , Town, "]
    assert evaluate_columns(
        spark, "text STRING", ["  ÉVA@Mail.test\t "], normalise_email(text)
    ) == ["Éva@mail.test\t"]
    assert evaluate_columns(
        spark, "text STRING", ["+1 (٢) 555-01"], normalise_phone(text)
    ) == ["155501"]


def test_great_circle_distance(spark):
    origin = Point("a", "b")
    destination = Point("c", "d")
    coordinates = [
        (0.0, 0.0, 0.0, 180.0),
        (10.0, 179.5, 10.0, 179.5),
        (91.0, 1.0, None, 1.0),
    ]
    schema = "a DOUBLE, b DOUBLE, c DOUBLE, d DOUBLE"
    miles, valid = zip(
        *evaluate_columns(
            spark, schema, coordinates, origin.miles_to(destination), origin.is_valid()
        )
    )
    assert miles == pytest.approx((12436.937, 0, None))
    assert valid == (False, True, False)
