"""Case lifecycle summary: one row per case across all three exports, showing missing stages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casetally.functions.dates import parse_time
from casetally.functions.text import clean_id, empty_to_null, normalize_text
from casetally.functions.verdicts import is_invalid
from casetally.operators.columns import computed_once
from casetally.operators.joins import stack
from casetally.sources.review_sheets import (
    RESOLVED_SHEET,
    STATUS_SHEETS,
    build_queue_from_table,
)

NOT_LISTED = "Absent"


def case_lifecycle(
    cases: DataFrame, resolutions: DataFrame, review_queue: DataFrame
) -> DataFrame:
    """Summarize how often and when each case was raised, worked on and listed for review.

    ``category`` comes from the first resolution and ``time_to_close`` from the first resolved
    listing, even if null. ``status`` is the most advanced status sheet reached. Rows without a
    valid case ID are dropped.

    The exports are unioned and aggregated rather than joined, so hot IDs are reduced map-side.
    """
    case_events = cases.select(
        "case_id",
        F.coalesce(is_invalid(), F.lit(False)).alias("is_invalid"),
        parse_time("case_date").alias("raised_at"),
    )
    resolution_events = resolutions.select(
        "case_id",
        empty_to_null(normalize_text("associate")).alias("associate"),
        F.struct("row_no", "category").alias("work"),
        "resolved_at",
    )
    review_events = build_queue_from_table(review_queue).listings.select(
        "case_id",
        F.array_position(F.lit(list(STATUS_SHEETS)), F.col("sheet"))
        .cast("int")
        .alias("stage"),
        F.expr(
            f"IF(sheet = '{RESOLVED_SHEET}', (row_no, time_to_close), NULL) AS closing"
        ),
    )
    events = stack(case_events, resolution_events, review_events).withColumn(
        "case_id", clean_id("case_id")
    )
    status = F.lit([NOT_LISTED, *STATUS_SHEETS])[F.coalesce(F.max("stage"), F.lit(0))]
    return (
        computed_once(events, "case_id")
        .filter("case_id IS NOT NULL")
        .groupBy("case_id")
        .agg(
            F.count("is_invalid").alias("raised_count"),
            F.count_if("is_invalid").alias("invalid_count"),
            F.min("raised_at").alias("first_raised_at"),
            F.count("work").alias("resolve_count"),
            F.count_distinct("associate").alias("associate_count"),
            F.min("work")["category"].alias("category"),
            F.max("resolved_at").alias("last_resolved_at"),
            F.count("stage").alias("listing_count"),
            status.alias("status"),
            F.min("closing")["time_to_close"].alias("time_to_close"),
        )
    )
