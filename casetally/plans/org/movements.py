"""Supervisor history per associate and case handoffs between teams."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casetally.functions.dates import MICROS_PER_HOUR, elapsed
from casetally.functions.text import clean_id, clean_login
from casetally.operators.columns import computed_once
from casetally.operators.joins import stack
from casetally.operators.ordered import with_running_aggregates
from casetally.workspace import checkpoint

_TIME_ORDER = ("resolved_at", "row_no")


def supervisor_periods(resolutions: DataFrame) -> DataFrame:
    """Return each associate's contiguous periods under one supervisor, numbered by resolution time.

    Only rows where the supervisor changes are kept, plus a sentinel row that ends each
    associate's history. Each row closes the period opened by the previous one.
    """
    events = _resolutions_with_supervisor(
        resolutions, "associate", clean_login("associate")
    )
    rows = with_running_aggregates(
        events,
        ["associate"],
        _TIME_ORDER,
        totals={"position": F.lit(1)},
        latest={"before": "supervisor"},
    )
    changes = stack(
        rows.filter("NOT supervisor <=> before").drop("before", "row_no"),
        events.groupBy("associate").agg(F.count("*").alias("position")),
    )
    periods = with_running_aggregates(
        checkpoint(changes),
        ["associate"],
        ["position"],
        totals={"period_no": F.lit(1)},
        latest={"opening": F.struct("supervisor", "resolved_at", "position")},
    )
    return periods.filter("period_no > 0").selectExpr(
        "associate",
        "period_no",
        "opening.supervisor",
        "opening.resolved_at AS valid_from",
        "resolved_at AS valid_to",
        "position - opening.position AS resolution_count",
    )


def team_handoffs(resolutions: DataFrame) -> DataFrame:
    """Count handoffs between a case's consecutive resolutions per team pair, with the mean gap."""
    events = _resolutions_with_supervisor(resolutions, "case_id", clean_id("case_id"))
    event = F.struct("supervisor", "resolved_at")
    gap_hours = elapsed("before.resolved_at", "resolved_at", MICROS_PER_HOUR)
    return (
        with_running_aggregates(
            events, ["case_id"], _TIME_ORDER, latest={"before": event}
        )
        .filter("before.supervisor <> supervisor")
        .groupBy(
            F.expr("before.supervisor AS from_manager"),
            F.expr("supervisor AS to_manager"),
        )
        .agg(
            F.count("*").alias("handoff_count"),
            F.count_distinct("case_id").alias("case_count"),
            F.avg(gap_hours).alias("avg_gap_hours"),
        )
    )


def _resolutions_with_supervisor(
    resolutions: DataFrame, key_name: str, key_expr: Column
) -> DataFrame:
    cleaned = resolutions.withColumns(
        {key_name: key_expr, "supervisor": clean_login("supervisor")}
    )
    return computed_once(
        cleaned.select(key_name, "supervisor", *_TIME_ORDER), key_name, "supervisor"
    ).dropna()
