"""Lenient date parsing and ISO week helpers. All timestamps are timezone-naive."""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from casetally.functions.text import (
    ColumnOrName,
    as_column,
    matches_when_trimmed,
    trimmed,
)

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

_YEAR = r"(?!0000)\d{4}"
_TIME = r"(?:[ T]\d\d?:\d\d(?::\d\d)?)?"
_YEAR_FIRST = rf"{_YEAR}-\d\d-\d\d{_TIME}"
_MONTH_FIRST = rf"\d\d?/\d\d?/{_YEAR}{_TIME}"

# Spreadsheet serial dates count days from 1899-12-30. The bounds are their valid range in seconds.
_SERIAL_ORIGIN = date(1899, 12, 30)
_FIRST_SERIAL_SECOND = (date(1900, 1, 1) - _SERIAL_ORIGIN).days * 86_400
_LAST_SERIAL_SECOND = (date.max - _SERIAL_ORIGIN).days * 86_400 + 86_399


def start_of_day(day: date) -> Column:
    """Return midnight at the start of ``day`` as a ``TIMESTAMP_NTZ`` literal."""
    return F.expr(f"TIMESTAMP_NTZ '{day.isoformat()}'")


def parse_time(text: ColumnOrName) -> Column:
    """Parse ``2026-09-30 10:06:00`` or ``9/30/2026 10:06`` (time optional), else return null."""
    year_first = F.regexp_replace(trimmed(text), r"^(\d+)/(\d+)/(\d+)", "$3-$1-$2")
    return (
        F.when(matches_when_trimmed(text, _YEAR_FIRST), trimmed(text))
        .when(matches_when_trimmed(text, _MONTH_FIRST), year_first)
        .try_cast("timestamp_ntz")
    )


def serial_to_time(days: Column, epoch_days: Column | int = 0) -> Column:
    """Convert a spreadsheet serial date to a timestamp, rounded to the nearest second.

    Dates outside the years 1900 to 9999 become null.
    """
    seconds = F.rint(days * 86_400) + epoch_days * 86_400
    return F.when(
        seconds.between(_FIRST_SERIAL_SECOND, _LAST_SERIAL_SECOND),
        start_of_day(_SERIAL_ORIGIN)
        + seconds.try_cast("long") * F.expr("INTERVAL 1 SECOND"),
    )


def epoch_micros(time: ColumnOrName) -> Column:
    """Return wall-clock microseconds since 1970, so that differences ignore daylight saving."""
    seconds = (as_column(time) - start_of_day(date(1970, 1, 1))).cast("decimal(18,6)")
    return (seconds * 1_000_000).cast("long")


def time_bucket(time: ColumnOrName, width_micros: int) -> Column:
    """Return the index of the fixed-width time bucket that contains the timestamp."""
    shifted_micros = epoch_micros(time) + date(1970, 1, 1).toordinal() * MICROS_PER_DAY
    return F.call_function("div", shifted_micros, F.lit(width_micros))


def elapsed(start: ColumnOrName, end: ColumnOrName, unit_micros: int) -> Column:
    """Return the signed, fractional duration from ``start`` to ``end`` in the given unit."""
    seconds = (as_column(end) - as_column(start)).cast("decimal(18,6)").cast("double")
    return seconds / (unit_micros / 1_000_000)


def calendar_day(time: ColumnOrName) -> Column:
    """Cast a timestamp to a date."""
    return as_column(time).cast("date")


def week_start(time: ColumnOrName) -> Column:
    """Return the Monday of the ISO week."""
    return F.trunc(calendar_day(time), "week")


def week_number(time: ColumnOrName) -> Column:
    """Return the ISO week number, from 1 to 53."""
    return F.weekofyear(calendar_day(time)).cast("long")


def week_year(time: ColumnOrName) -> Column:
    """Return the ISO week-numbering year."""
    return F.extract(F.lit("YEAROFWEEK"), calendar_day(time)).cast("long")


def reporting_week(as_of: date) -> int:
    """Return the ISO week number used to label a report: the week before ``as_of``."""
    return (as_of - timedelta(weeks=1)).isocalendar().week
