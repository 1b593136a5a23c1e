"""Drill-down analyses for the queue report: slow cases, trends, backlog and time to close."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casetally.functions.dates import week_start
from casetally.functions.text import is_present, trimmed
from casetally.operators.columns import computed_once
from casetally.operators.crosstab import explode_values
from casetally.operators.joins import sum_by_key, first_per_key, lookup
from casetally.operators.ordered import lag_one_week, with_rank
from casetally.operators.percentiles import exact_percentiles
from casetally.plans.cases.enrichment import enrich_exact
from casetally.plans.comments.labels import with_category_group, with_label
from casetally.plans.queue.variants import (
    unpivot_durations,
    list_variants,
    explode_variants,
)
from casetally.sources.review_sheets import METRICS, RESOLVED_SHEET, ReviewQueue
from casetally.workspace import checkpoint

_SERIES_KEYS = ["variant", "metric"]


def tail_cases(queue: ReviewQueue) -> DataFrame:
    """Return listings strictly above the TP90 of their variant and metric, ranked slowest first."""
    durations = unpivot_durations(
        explode_variants(queue, list(METRICS)), "variant", "row_no", "case_id"
    )
    thresholds = exact_percentiles(durations, _SERIES_KEYS, "duration")
    # Safe to broadcast: nine variants with three metrics each give at most 27 rows.
    tail = durations.join(F.broadcast(thresholds), _SERIES_KEYS).filter(
        "duration > tp90_floor"
    )
    flagged = tail.selectExpr(
        *_SERIES_KEYS,
        "row_no",
        "case_id",
        "duration",
        "duration > tp99_floor AS above_tp99",
    )
    return with_rank(flagged, _SERIES_KEYS, "duration", "slow_rank", salt_by="row_no")


def weekly_percentiles(queue: ReviewQueue) -> DataFrame:
    """Return the mean, TP90 and TP99 by creation week, along with the previous week's TP90."""
    keys = [*_SERIES_KEYS, "week_start"]
    rows = explode_variants(queue, [*METRICS, "created_at"])
    rows = rows.withColumn("week_start", week_start("created_at"))
    stats = exact_percentiles(
        unpivot_durations(rows, "variant", "week_start"), keys, "duration"
    )
    previous_tp90 = lag_one_week("tp90", _SERIES_KEYS).alias("previous_tp90")
    return stats.select(*keys, "value_count", "average", "tp90", "tp99", previous_tp90)


def approx_percentiles(queue: ReviewQueue, accuracy: int = 10_000) -> DataFrame:
    """Estimate TP90 and TP99 in one pass, with a relative rank error of at most ``1 / accuracy``."""
    estimates = (
        unpivot_durations(explode_variants(queue, list(METRICS)), "variant")
        .groupBy(*_SERIES_KEYS)
        .agg(
            F.count("*").alias("value_count"),
            F.min("duration").alias("min_value"),
            F.max("duration").alias("max_value"),
            F.percentile_approx("duration", [0.9, 0.99], accuracy).alias("tail"),
        )
    )
    all_series = explode_values(
        list_variants(queue).select("variant"), "metric", list(METRICS.values())
    )
    joined = all_series.join(estimates, _SERIES_KEYS, "left")
    return joined.selectExpr(
        "* EXCEPT (tail)", "tail[0] AS tp90", "tail[1] AS tp99"
    ).fillna(0)


def daily_backlog(queue: ReviewQueue) -> DataFrame:
    """Return created, transferred and end-of-day backlog counts per queue and day with activity.

    An open case without a transfer time stays in the backlog. Listings with inconsistent or
    unknown timestamps are excluded, so the backlog is never negative.
    """
    valid_listings = (
        computed_once(queue.listings, "created_at", "transferred_at")
        .filter("created_at IS NOT NULL")
        .filter(f"coalesce(transferred_at >= created_at, sheet <> '{RESOLVED_SHEET}')")
    )
    events = valid_listings.withColumn("queue", trimmed("queue")).selectExpr(
        "queue",
        """stack(2, date(created_at), 1, 0, date(transferred_at), 0, 1)
           AS (calendar_day, created_count, transferred_count)""",
    )
    daily_counts = sum_by_key(
        ["queue", "calendar_day"], events.filter("calendar_day IS NOT NULL")
    )
    # Window partitions stay small: each queue has one row per day, regardless of case volume.
    window = Window.partitionBy("queue").orderBy("calendar_day")
    return daily_counts.withColumn(
        "backlog", F.expr("sum(created_count - transferred_count)").over(window)
    )


def close_time_by_label(
    queue: ReviewQueue,
    cases: DataFrame,
    resolutions: DataFrame,
    category_groups: DataFrame,
) -> DataFrame:
    """Return mean and TP90 time to close by the label and category group of each case's first record."""
    closed = (
        queue.listings.filter(F.col("sheet") == RESOLVED_SHEET)
        .select("row_no", trimmed("case_id").alias("case_id"), "time_to_close")
        .transform(computed_once, "time_to_close")
        .filter("time_to_close IS NOT NULL")
    )
    # Assign labels first to avoid shuffling the comment text.
    labelled = with_label(cases.filter(is_present("case_id"))).select(
        trimmed("case_id").alias("case_id"),
        "row_no",
        "requester",
        "requester_skill",
        "label",
    )
    deduplicated = checkpoint(first_per_key(labelled, ["case_id"], "row_no"))
    enriched = with_category_group(
        enrich_exact(deduplicated, resolutions), category_groups
    )

    keys = ["category_group", "label"]
    close_times = lookup(
        closed, enriched.select("case_id", *keys), ["case_id"], salt_by="row_no"
    )
    close_times = checkpoint(close_times.select(*keys, "time_to_close"))
    stats = exact_percentiles(close_times, keys, "time_to_close", [90])
    return stats.select(*keys, "value_count", "average", "tp90")
