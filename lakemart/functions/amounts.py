"""Parsing and arithmetic helpers for monetary amounts, IDs and measurements."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY = DecimalType(18, 2)
MONEY_TOTAL = DecimalType(38, 2)


def is_plain_decimal(text: Column) -> Column:
    """Check for digits with an optional minus sign and fraction, and no exponent, spaces or separators."""
    return text.rlike(r"\A-?[0-9]+(\.[0-9]+)?\z")


def parse_money(text: Column) -> Column:
    """Parse a plain decimal string, rounding half up to cents. Return null for invalid input."""
    return F.when(is_plain_decimal(text), text.try_cast(MONEY))


def parse_id(text: Column) -> Column:
    """Parse an integer ID, accepting spreadsheet exports such as ``17.0``. Return null for invalid input."""
    return F.regexp_extract(text, r"\A(-?[0-9]+)(\.0+)?\z", 1).try_cast("bigint")


def to_money(amount: Column) -> Column:
    """Round a floating-point amount to cents via its string representation, so 2.675 becomes 2.68, not 2.67.

    NaN, infinite and out-of-range values become null.
    """
    return amount.cast("string").try_cast(MONEY)


def line_amount() -> Column:
    """Return an order line's quantity times unit price as an exact decimal, or null if either is null."""
    return (F.col("quantity") * F.col("unit_price")).cast(MONEY_TOTAL)


def money_or_zero(amount: Column | str) -> Column:
    """Cast an amount to ``MONEY_TOTAL``, replacing null with 0."""
    return F.coalesce(amount, F.lit(0)).cast(MONEY_TOTAL)


def money_sum(amount: Column | str) -> Column:
    """Sum a money column, returning 0 if there are no non-null values."""
    return money_or_zero(F.sum(amount))


def integer_sum(column: Column | str) -> Column:
    """Sum an integer column, returning 0 if there are no non-null values."""
    return F.coalesce(F.sum(column), F.lit(0))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, since wide decimal division keeps only six decimal places. Division by 0 returns null."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def finite_or_null(column: str) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(column) < math.inf, F.col(column))


def nan_to_null(column: str) -> Column:
    """Replace NaN with null."""
    return F.when(~F.isnan(column), F.col(column))
