"""Exact decimal arithmetic for monetary amounts. All rounding is half away from zero."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PRICE_TYPE = "decimal(12,2)"
AMOUNT_TYPE = "decimal(14,2)"
TOTAL_TYPE = "decimal(24,2)"
RATE_TYPE = "decimal(12,6)"
FRACTION_TYPE = "decimal(5,4)"

# A single-precision float is accurate to six significant decimal digits.
FLOAT_DIGITS = 6

# Holds a float fraction; its product with an AMOUNT_TYPE stays within Spark's 38-digit precision.
FLOAT_FRACTION_TYPE = "decimal(21,20)"


def _significand_and_scale_sql(float_col: str) -> tuple[str, str]:
    """Return SQL for a float's six-digit integer significand and its decimal scale.

    Scaling a float by a power of ten is exact in double precision, which avoids double rounding.
    """
    scale = f"({FLOAT_DIGITS - 1}d - floor(log10(greatest(abs({float_col}), 1e-30d))))"
    scale_up, scale_down = (f"pow(10, greatest({sign}{scale}, 0))" for sign in "+-")
    return (
        f"signum({float_col}) * floor(abs({float_col}) * {scale_up} / {scale_down} + 0.5d)",
        scale,
    )


def float_to_decimal(float_col: str, result_type: str) -> Column:
    """Convert a float column to a decimal with six significant digits.

    A float stores 32.38 as 32.380001; rounding to six digits recovers the original input. Returns
    null if the value is not finite or overflows ``result_type``.
    """
    significand, scale = _significand_and_scale_sql(float_col)
    scale_up, scale_down = (f"pow(10, greatest({sign}{scale}, 0))" for sign in "+-")
    return F.expr(
        f"try_cast({significand} * {scale_down} / {scale_up} AS {result_type})"
    )


def float_to_fraction(float_col: str) -> dict[str, Column]:
    """Convert a float column to an integer fraction, in half cents per millionth of a rate.

    Clamping does not affect results: out-of-range amounts overflow or are below half a cent anyway.
    """
    significand, scale = _significand_and_scale_sql(float_col)
    multiplier, divisor = (
        f"pow(10, greatest({sign}({scale} + 4), 0))" for sign in "-+"
    )
    numerator = (
        f"bigint(least(greatest(2 * {significand} * {multiplier}, -9e18), 9e18))"
    )
    return {
        "float_numerator": F.expr(
            f"if(abs({float_col}) < double('inf'), {numerator}, NULL)"
        ),
        "float_denominator": F.expr(f"bigint(least({divisor}, 9e18))"),
    }


def convert_currency_sql(rate: str, result_type: str) -> str:
    """Return SQL that multiplies the ``float_to_fraction`` output by ``rate``, rounded to cents.

    A six-digit significand times a twelve-digit rate fits in a 64-bit integer, so the product is
    exact at any magnitude. Rounding only needs the whole number of half cents. The result is null
    on overflow.
    """
    product = f"try_multiply(float_numerator, bigint({rate} * 1000000))"
    return f"try_cast({product} DIV float_denominator * 0.005 AS {result_type})"


def total(amount_col: str) -> Column:
    """Return the exact sum of an amount column, or null if it has no non-null values."""
    return F.expr(f"cast(sum({amount_col}) as {TOTAL_TYPE})")


def rounded_quotient(
    dividend: Column, divisor: Column, precision: int, scale: int
) -> Column:
    """Return ``dividend / divisor`` rounded exactly once, or null if the divisor is zero.

    Both operands may have up to two decimal places. Spark's decimal division rounds to as few as
    six places, so rounding its result again can be off by one in the last digit. Subtracting the
    remainder first makes the division exact.
    """
    integer_type = "decimal(37,0)"
    numerator = (F.abs(dividend).cast("decimal(32,2)") * (200 * 10**scale)).cast(
        integer_type
    )
    half_denominator = (F.nullifzero(F.abs(divisor)).cast("decimal(32,2)") * 100).cast(
        integer_type
    )
    biased_numerator = numerator + half_denominator
    denominator = half_denominator + half_denominator
    unscaled_value = (
        (biased_numerator - biased_numerator % denominator) / denominator
    ).cast(f"decimal({precision},0)")
    sign = (F.signum(dividend) * F.signum(divisor)).cast("decimal(1,0)")
    return (unscaled_value * sign * F.expr(f"1e-{scale}BD")).cast(
        f"decimal({precision},{scale})"
    )


def ratio(dividend: Column | str, divisor: Column | str) -> Column:
    """Return the unrounded quotient as a double, or null if the divisor is zero."""
    operands = (
        F.col(arg) if isinstance(arg, str) else arg for arg in (dividend, divisor)
    )
    return F.try_divide(*(operand.cast("double") for operand in operands))
