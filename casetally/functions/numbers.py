"""Lenient number parsing, plus rate and percentage formatting for reports."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from casetally.functions.text import (
    ColumnOrName,
    as_column,
    matches_when_trimmed,
    trimmed,
)

WHOLE_NUMBER = r"[+-]?\d++"
DECIMAL_NUMBER = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"

# Enough optional decimal places to represent the smallest double.
_PLAIN_DECIMALS = "0." + "#" * 340


def parse_number(text: ColumnOrName) -> Column:
    """Parse a finite decimal number, returning null for invalid input.

    A plain cast would also accept ``5d``, ``NaN`` and ``inf``.
    """
    number = trimmed(text).try_cast("double")
    return F.when(
        matches_when_trimmed(text, DECIMAL_NUMBER) & (F.abs(number) < math.inf), number
    )


def plain_decimals(number: Column) -> Column:
    """Format a number without scientific notation or trailing fractional zeros."""
    return _format_number(number + 0.0, _PLAIN_DECIMALS)


def rate(count: ColumnOrName, total: ColumnOrName) -> Column:
    """Return ``count / total`` rounded half to even at four decimal places.

    0/0 returns 0; any other n/0 returns infinity.
    """
    fallback = F.when(as_column(count) == 0, 0.0).otherwise(math.inf)
    return F.coalesce(F.rint(F.try_divide(count, total) * 10_000) / 10_000, fallback)


def round_two_decimals(number: ColumnOrName) -> Column:
    """Round to two decimal places, replacing null with 0."""
    return F.coalesce(
        _format_number(number, "0.00").try_cast("double") + 0.0, F.lit(0.0)
    )


def format_percent(count: ColumnOrName, total: ColumnOrName) -> Column:
    """Format ``count / total`` as a percentage like ``12.50%``, or ``0.00%`` if the total is 0."""
    percent = F.coalesce(F.try_divide(count, total) * 100, F.lit(0.0))
    return F.concat(_format_number(percent, "0.00"), F.lit("%"))


def _format_number(number: ColumnOrName, pattern: str) -> Column:
    # Unlike ``round`` and ``bround``, this rounds the exact binary value, as Python does.
    return F.call_function("format_number", number, F.lit(pattern))
