"""Weekly review: each associate's resolutions and the cases they raised with the regional team."""

import logging
import math
from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casetally.functions.dates import (
    parse_time,
    reporting_week,
    week_number,
    week_start,
)
from casetally.functions.text import normalize_text, trimmed
from casetally.functions.verdicts import is_invalid
from casetally.operators.columns import computed_once, quoted
from casetally.operators.joins import first_per_key, lookup, stack
from casetally.plans.cases.enrichment import enrich_ignoring_case
from casetally.sources.sinks import ReportWriter, Tables
from casetally.workspace import checkpoint

log = logging.getLogger(__name__)

# Constant column values in the review's output tables.
TEAM_SKILL = "Investigation"
SCORECARD_LITERALS = {
    "skip_manager": "",
    "category": "Investigation-Regional",
    "current_skill": "Investigation-Regional",
    "role": "Production",
    "tenure": "",
}


def filter_answered_by_team(cases: DataFrame, allow_lists: DataFrame) -> DataFrame:
    """Return cases whose advisor is on the regional team, matched case-insensitively."""
    lowercase_lists = allow_lists.withColumn("entry", F.lower("entry"))
    return _filter_by_allow_list(
        cases, normalize_text("resolver"), lowercase_lists, "team"
    )


def regional_cases(
    cases: DataFrame,
    resolutions: DataFrame,
    allow_lists: DataFrame,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Return the team's cases in allow-listed categories, with parsed dates and ``is_invalid``."""
    enriched_df = enrich_ignoring_case(
        filter_answered_by_team(cases, allow_lists), resolutions, scope
    )
    allowed_df = _filter_by_allow_list(
        enriched_df, F.col("enriched_category"), allow_lists, "case_category"
    )
    return allowed_df.withColumn("case_time", parse_time("case_date")).select(
        *scope,
        "row_no",
        "case_id",
        trimmed("gap").alias("gap"),
        "question",
        "case_time",
        trimmed("site").alias("site"),
        F.lit(TEAM_SKILL).alias("skill"),
        "requester",
        F.col("enriched_category").alias("category"),
        trimmed("resolver").alias("resolver"),
        "advisor_comments",
        week_number("case_time").alias("week_no"),
        is_invalid().alias("is_invalid"),
    )


def invalid_cases(regional: DataFrame) -> DataFrame:
    """Return the regional cases flagged as invalid."""
    return regional.filter("is_invalid").drop("is_invalid")


def kept_resolutions(resolutions: DataFrame, allow_lists: DataFrame) -> DataFrame:
    """Return eligible resolutions (allow-listed category, supervisor present), trimmed."""
    allowed_df = _filter_by_allow_list(
        resolutions, trimmed("category"), allow_lists, "resolution_category"
    )
    trimmed_columns = {
        name: trimmed(name)
        for name in ("case_id", "associate", "supervisor", "category")
    }
    trimmed_df = computed_once(allowed_df.withColumns(trimmed_columns), "supervisor")
    return trimmed_df.filter("supervisor NOT IN ('', 'nan')").select(
        *map(quoted, resolutions.columns)
    )


def count_by_associate(
    regional: DataFrame, eligible_resolutions: DataFrame, group_by: Sequence[str] = ()
) -> DataFrame:
    """Count cases, invalid cases and resolutions for each associate present in either input.

    ``manager`` is the supervisor on the associate's first resolution by ``row_no``.
    """
    events = stack(
        regional.selectExpr(*group_by, "requester AS associate", "is_invalid"),
        eligible_resolutions.select(*group_by, "associate", "row_no", "supervisor"),
    )
    # Pre-aggregate by supervisor so the pass over all rows stays a plain hash aggregate.
    supervisor_counts = events.groupBy(*group_by, "associate", "supervisor").agg(
        F.count("is_invalid").alias("cases"),
        F.count_if("is_invalid").alias("invalid"),
        F.count("row_no").alias("resolved"),
        F.min("row_no").alias("row_no"),
    )
    return supervisor_counts.groupBy(*group_by, "associate").agg(
        F.sum("cases").alias("case_count"),
        F.sum("invalid").alias("invalid_case_count"),
        F.sum("resolved").alias("resolve_count"),
        F.min_by("supervisor", "row_no").alias("manager"),
    )


def compute_associate_effort(
    eligible_resolutions: DataFrame, group_by: Sequence[str] = ()
) -> DataFrame:
    """Compute average effort metrics per associate, ignoring null and non-finite values."""
    touches, minutes = (
        F.when(F.abs(name) < math.inf, F.col(name))
        for name in ("touches", "handle_minutes")
    )
    return eligible_resolutions.groupBy(*group_by, "associate").agg(
        F.count("*").alias("resolve_count"),
        F.count(minutes).alias("timed_count"),
        F.avg(touches).alias("avg_touches"),
        F.avg(minutes).alias("avg_handle_minutes"),
        F.avg(F.col("reopened").cast("int")).alias("reopened_share"),
    )


def scorecard(
    counts: DataFrame, cases: DataFrame, as_of: date, scope: Sequence[str] = ()
) -> DataFrame:
    """Build the scorecard, with one row per associate who has an eligible resolution.

    ``site`` comes from the associate's first case, regional or not. ``as_of`` only labels the
    rows with the preceding week's number; it does not filter them.
    """
    logins = cases.select(
        *scope, normalize_text("requester").alias("login"), "row_no", "site"
    )
    sites = first_per_key(logins, [*scope, "login"], "row_no")
    join_keys = {**{name: name for name in scope}, "login": F.lower("associate")}
    return lookup(counts.filter("resolve_count > 0"), sites, join_keys).select(
        *scope,
        F.lit(reporting_week(as_of)).cast("long").alias("week_no"),
        "associate",
        "case_count",
        "resolve_count",
        "manager",
        *(F.lit(value).alias(name) for name, value in SCORECARD_LITERALS.items()),
        "invalid_case_count",
        trimmed("site").alias("site"),
    )


def build_weekly_scorecards(
    regional: DataFrame, eligible_resolutions: DataFrame
) -> DataFrame:
    """Compute scorecard counts per ISO week, assigning each row to a week by its own timestamp."""
    counts = count_by_associate(
        regional.withColumn("week_start", week_start("case_time")),
        eligible_resolutions.dropna(subset="resolved_at").withColumn(
            "week_start", week_start("resolved_at")
        ),
        ["week_start"],
    )
    return counts.filter("resolve_count > 0").select(
        "week_start",
        week_number("week_start").alias("week_no"),
        "associate",
        "case_count",
        "resolve_count",
        "invalid_case_count",
        "manager",
    )


def publish(
    cases: DataFrame,
    resolutions: DataFrame,
    allow_lists: DataFrame,
    output_dir: str,
    as_of: date,
    scope: Sequence[str] = (),
) -> Tables:
    """Write the review's seven tables, computed independently for each ``scope`` value."""
    writer = ReportWriter(cases.sparkSession, output_dir, scope)
    regional, eligible_resolutions = writer.write_all(
        {
            "Regional_Cases": partial(
                regional_cases, cases, resolutions, allow_lists, scope
            ),
            "Resolve_Data": partial(kept_resolutions, resolutions, allow_lists),
        }
    ).values()
    counts = checkpoint(
        count_by_associate(regional, eligible_resolutions, scope).orderBy(
            *scope, "associate"
        )
    )

    def select_positive_counts(count_column: str) -> DataFrame:
        return counts.filter(F.col(count_column) > 0).select(
            *scope, "associate", count_column
        )

    writer.write_all(
        {
            "Invalid_Cases": partial(invalid_cases, regional),
            "Case_Agg": partial(select_positive_counts, "case_count"),
            "Invalid_Agg": partial(select_positive_counts, "invalid_case_count"),
            "Resolve_Agg": partial(select_positive_counts, "resolve_count"),
            "WBR_Report": partial(scorecard, counts, cases, as_of, scope),
        }
    )
    totals = (
        counts.groupBy()
        .sum("case_count", "invalid_case_count", "resolve_count")
        .first()
    )
    log.info(
        "weekly review: %d regional cases, %d invalid, %d kept resolutions",
        *(total or 0 for total in totals),
    )
    return writer.tables


def _filter_by_allow_list(
    df: DataFrame, join_key: Column, allow_lists: DataFrame, list_name: str
) -> DataFrame:
    allowed_values = allow_lists.filter(F.col("list_name") == list_name).selectExpr(
        "entry AS _member"
    )
    return df.join(allowed_values, join_key == F.col("_member"), "left_semi")
