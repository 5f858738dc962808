"""Exact decimal arithmetic on monetary amounts stored as doubles.

Each double is interpreted as its shortest decimal representation, and results are rounded to cents,
half away from zero, so 1.5 times 1.75 is 2.63 where floating-point arithmetic yields 2.62. This holds
for any magnitude. Spark decimals handle all realistic fares. They are limited to 38 digits, so rare
rows with extremely large or small inputs fall back to Python decimals with the same rules.
"""

import json
from collections.abc import Mapping, Sequence
from decimal import ROUND_HALF_UP, Decimal, localcontext
from functools import reduce
from operator import add, or_

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    floor,
    greatest,
    length,
    lit,
    sequence,
    struct,
    translate,
    try_sum,
    when,
)
from pyspark.sql.types import DecimalType

MONEY = DecimalType(38, 2)

_CENT = Decimal("0.01")

# Inputs in this range have at most 18 decimal places, and a product of three has at most 19 integer digits.
_TYPICAL_MAGNITUDE_RANGE = (0.01, 1e6)
_FACTOR_TYPE = DecimalType(33, 18)
_TERM_TYPE = DecimalType(37, 18)

_GROUP_DIGITS = 24


class AmountStep:
    """An operation on input columns or earlier step results. Evaluates to null if any operand is null."""

    def __init__(self, *operands: str):
        self.operands = operands


class RoundedSum(AmountStep):
    """A single amount or the sum of two, rounded to cents."""

    def in_spark(self, *amounts: Column) -> Column:
        """Evaluate the step on Spark decimal columns."""
        return F.round(reduce(add, (amount.cast(_TERM_TYPE) for amount in amounts)), 2)

    def in_python(self, *amounts: Decimal) -> Decimal:
        """Evaluate the step on arbitrary-precision Python decimals."""
        return sum(amounts).quantize(_CENT)


class RoundedProduct(AmountStep):
    """The first operand multiplied by the sum of the others, rounded to cents."""

    def in_spark(self, factor: Column, *amounts: Column) -> Column:
        """Evaluate the step on Spark decimal columns."""
        total = reduce(add, (amount.cast(_FACTOR_TYPE) for amount in amounts)).cast(
            _FACTOR_TYPE
        )
        # Spark reduces a product of this precision to scale 6. Shifting the decimal point four places
        # first puts the cents in the sixth place, which avoids double rounding.
        return (
            total * lit(Decimal("0.0001")) * factor.cast(_FACTOR_TYPE) * 10_000
        ).cast(MONEY)

    def in_python(self, factor: Decimal, *amounts: Decimal) -> Decimal:
        """Evaluate the step on arbitrary-precision Python decimals."""
        return (factor * sum(amounts)).quantize(_CENT)


class ExceedsCentTolerance(AmountStep):
    """Whether two amounts differ by more than 0.01."""

    def in_spark(self, left: Column, right: Column) -> Column:
        """Evaluate the step on Spark decimal columns."""
        return F.abs(left.cast(_TERM_TYPE) - right.cast(_TERM_TYPE)) > lit(_CENT)

    def in_python(self, left: Decimal, right: Decimal) -> bool:
        """Evaluate the step on arbitrary-precision Python decimals."""
        return abs(left - right) > _CENT


def with_amounts(
    df: DataFrame, steps: Mapping[str, AmountStep], amount_type: str = "double"
) -> DataFrame:
    """Add a column for each step. Intermediate amounts stay exact; only the results are cast to `amount_type`.

    Use "string" to preserve full precision.
    """
    input_cols = list(
        dict.fromkeys(
            name
            for step in steps.values()
            for name in step.operands
            if name not in steps
        )
    )
    magnitudes = (F.abs(col(name).cast("double")) for name in input_cols)
    needs_fallback = reduce(
        or_,
        (
            (magnitude != 0) & ~magnitude.between(*_TYPICAL_MAGNITUDE_RANGE)
            for magnitude in magnitudes
        ),
    )

    @arrow_udf("array<string>")
    def evaluate_fallback(rows: pa.Array) -> pa.Array:
        results = [
            _evaluate_steps_in_python(steps, input_cols, row)
            for row in rows.drop_null().to_pylist()
        ]
        result_indices = pc.cumulative_sum(rows.is_valid().cast(pa.int64()), start=-1)
        return pa.array(results, pa.list_(pa.string())).take(
            pc.if_else(rows.is_valid(), result_indices, None)
        )

    df = df.withColumn(
        "_unusual",
        when(needs_fallback, array(*(col(name).cast("string") for name in input_cols))),
    )
    in_range = col("_unusual").isNull()
    exact_cols = {name: f"_exact_{name}" for name in (*input_cols, *steps)}
    df = df.withColumn("_worked_out", evaluate_fallback("_unusual"))
    df = df.withColumns(
        {
            exact_cols[name]: when(in_range, col(name).try_cast(_FACTOR_TYPE))
            for name in input_cols
        }
    )
    results = {}
    for step_index, (name, step) in enumerate(steps.items()):
        df = df.withColumn(
            exact_cols[name],
            step.in_spark(*(col(exact_cols[operand]) for operand in step.operands)),
        )
        result_type = (
            "boolean" if isinstance(step, ExceedsCentTolerance) else amount_type
        )
        results[name] = coalesce(
            col(exact_cols[name]).cast(result_type),
            col("_worked_out")[step_index].cast(result_type),
        )
    return df.withColumns(results).drop("_unusual", "_worked_out", *exact_cols.values())


def sum_or_zero(amount: Column | str) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return coalesce(F.sum(amount), lit(0))


def sum_of_cents(amount: Column) -> Column:
    """Round each double to cents and sum them, returning a struct that sorts by the sum.

    `total` is the exact sum, or null if the sum or any amount reaches 10^36 and overflows the decimal
    type. `overflow` is the approximate sum in that case, and 0 otherwise.
    """
    rounded = amount.try_cast(MONEY)
    total = when(
        count(amount) == count(rounded), try_sum(coalesce(rounded, lit(0).cast(MONEY)))
    )
    return struct(
        when(total.isNull(), F.sum(amount)).otherwise(0).alias("overflow"),
        total.alias("total"),
    )


def digit_group_indices(*amounts: Column | str) -> Column:
    """Return the digit group indices of string amounts, with 0 the least significant. Typical amounts have one group.

    Summing per group with `extract_digit_group` and then `combine_digit_groups` is exact at any magnitude.
    """
    max_length = greatest(lit(1), *map(length, amounts))
    return sequence(lit(0), floor((max_length - 1) / _GROUP_DIGITS).cast("int"))


def extract_digit_group(amount: Column, group_index: Column) -> Column:
    """Extract one digit group from an amount, preserving its sign."""
    digits = translate(amount, "-.", "")
    group_digits = F.right(
        F.left(digits, length(digits) - group_index * _GROUP_DIGITS), lit(_GROUP_DIGITS)
    )
    return concat(when(amount.startswith("-"), "-0").otherwise("0"), group_digits).cast(
        "decimal(28, 0)"
    )


def combine_digit_groups(group_sums: Column, group_index: Column) -> Column:
    """Aggregate digit group sums into an amount. The result is null only when its magnitude reaches 10^36."""

    @arrow_udf("string")
    def combine_sums(groups: pa.Array) -> pa.Array:
        rows = groups.to_pylist()
        totals = [
            sum(
                int(part["sum"]) * 10 ** (_GROUP_DIGITS * part["group"]) for part in row
            )
            for row in rows
        ]
        return pa.array(
            [
                f"{cents}E-2" if abs(cents) < 10**MONEY.precision else None
                for cents in totals
            ],
            pa.string(),
        )

    return combine_sums(
        collect_list(struct(group_index.alias("group"), group_sums.alias("sum")))
    ).cast(MONEY)


def _evaluate_steps_in_python(
    steps: Mapping[str, AmountStep],
    input_cols: Sequence[str],
    row: Sequence[str | None],
) -> list[str | None]:
    values = {
        name: text and Decimal(repr(json.loads(text)))
        for name, text in zip(input_cols, row)
    }
    # Doubles span about 650 decimal digits, so products and sums of a few stay well within this precision.
    with localcontext(prec=5000, rounding=ROUND_HALF_UP, traps=[]):
        for name, step in steps.items():
            operands = [values[operand] for operand in step.operands]
            values[name] = None if None in operands else step.in_python(*operands)
    return [None if values[name] is None else str(values[name]) for name in steps]
