"""Timestamp and calendar week columns for cases."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casetally.functions.dates import (
    calendar_day,
    parse_time,
    week_number,
    week_start,
    week_year,
)
from casetally.operators.columns import computed_once


def case_weeks(cases: DataFrame) -> DataFrame:
    """Return each case's timestamp and ISO week, or nulls if its date cannot be parsed."""
    return cases.select(
        "row_no", parse_time("case_date").alias("case_time")
    ).withColumns(
        {
            "iso_year": week_year("case_time"),
            "week_no": week_number("case_time"),
            "week_start": week_start("case_time"),
            "previous_week_no": week_number(F.date_sub(calendar_day("case_time"), 7)),
        }
    )


def with_week_start(cases: DataFrame) -> DataFrame:
    """Add ``week_start`` and drop cases without a valid date."""
    dated_cases = cases.withColumn("week_start", week_start(parse_time("case_date")))
    return computed_once(dated_cases, "week_start").filter("week_start IS NOT NULL")
