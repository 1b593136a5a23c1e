"""The review-queue report: durations, processing days and ages for each variant."""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casetally.functions.dates import MICROS_PER_DAY, elapsed
from casetally.functions.numbers import round_two_decimals
from casetally.operators.crosstab import TOTAL_LABEL, explode_values
from casetally.operators.joins import sum_by_key
from casetally.operators.ordered import with_row_number
from casetally.operators.percentiles import exact_percentiles
from casetally.plans.queue.variants import (
    unpivot_durations,
    list_variants,
    explode_variants,
)
from casetally.sources.review_sheets import METRICS, ReviewQueue
from casetally.sources.sinks import ReportWriter, Tables

log = logging.getLogger(__name__)

AGE_GROUP_WIDTH = 10
NO_AGE_GROUP = "<0 or (blank)"

# Sentinel lower bounds that sort the blank bucket first and the total last.
_NO_AGE_BOUND = -1
_TOTAL_BOUND = 2**62
_MAX_AGE = 10**18


def age_group_lower_bound(age_column: str = "in_review") -> Column:
    """Return the lower bound of the age bucket. Negative and null ages map to ``_NO_AGE_BOUND``."""
    bound_sql = f"floor(least({age_column}, {_MAX_AGE})) DIV {AGE_GROUP_WIDTH} * {AGE_GROUP_WIDTH}"
    return F.expr(f"IF({age_column} >= 0, {bound_sql}, {_NO_AGE_BOUND})")


def age_group(lower_bound: Column) -> Column:
    """Return the label of the age bucket with this lower bound, such as ``10-20``."""
    return (
        F.when(lower_bound == _NO_AGE_BOUND, NO_AGE_GROUP)
        .when(lower_bound == _TOTAL_BOUND, TOTAL_LABEL)
        .otherwise(F.concat_ws("-", lower_bound, lower_bound + AGE_GROUP_WIDTH))
    )


def statistics(
    rows: DataFrame, variants: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Return the mean, TP90 and TP99 per variant and metric to two decimals, or 0 for empty groups."""
    keys = [*scope, "variant"]
    stats = exact_percentiles(
        unpivot_durations(rows, *keys), [*keys, "metric"], "duration"
    )
    variant_counts = variants.join(rows.groupBy(*keys).count(), keys, "left")
    return (
        explode_values(variant_counts, "metric", list(METRICS.values()))
        .join(stats, [*keys, "metric"], "left")
        .select(
            *keys,
            "variant_no",
            "metric",
            F.expr("coalesce(count, 0) AS row_count"),
            F.expr("coalesce(value_count, 0) AS value_count"),
            *(
                round_two_decimals(name).alias(name)
                for name in ("average", "tp90", "tp99")
            ),
        )
    )


def processing_days(
    rows: DataFrame, variants: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Return the mean days from creation to transfer per variant, over rows that have both dates."""
    keys = [*scope, "variant"]
    with_days = rows.withColumn(
        "days", elapsed("created_at", "transferred_at", MICROS_PER_DAY)
    )
    stats = with_days.groupBy(*keys).agg(
        F.count("*").alias("listed"),
        F.count("days").alias("dated"),
        F.avg("days").alias("days"),
    )
    return variants.join(stats, keys, "left").select(
        *keys,
        F.expr("coalesce(listed, 0) AS row_count"),
        F.expr("coalesce(dated, 0) AS dated_count"),
        round_two_decimals("days").alias("avg_processing_days"),
    )


def age_histogram(
    rows: DataFrame, variants: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Count rows per variant and non-empty age bucket.

    The blank bucket (sorted first) and the total (sorted last) are always included. Both are 0
    for a sheet without an age column, regardless of its row count.
    """
    keys = [*scope, "variant"]
    counts = (
        rows.groupBy(*keys, age_group_lower_bound().alias("bound"))
        .agg(F.count("*").alias("case_count"))
        .join(variants.filter("has_ages"), keys, "left_semi")
        .withColumn("bound", F.explode(F.array("bound", F.lit(_TOTAL_BOUND))))
    )
    required_buckets = explode_values(
        variants.select(*keys), "bound", [_NO_AGE_BOUND, _TOTAL_BOUND]
    )
    numbered = with_row_number(
        sum_by_key([*keys, "bound"], counts, required_buckets), keys, ["bound"]
    )
    label = age_group(F.col("bound")).alias("age_group")
    return numbered.select(*keys, label, "case_count", "sort_no")


def publish(queue: ReviewQueue, output_dir: str) -> Tables:
    """Write the report's four tables. ``Rows`` is partitioned by variant."""
    writer = ReportWriter(queue.listings.sparkSession, output_dir, queue.scope)
    rows = writer.write("Rows", explode_variants(queue), ["variant"])
    variants = list_variants(queue)
    writer.write_all(
        {
            "Statistics": partial(statistics, rows, variants, queue.scope),
            "Processing_Days": partial(processing_days, rows, variants, queue.scope),
            "Age_Groups": partial(age_histogram, rows, variants, queue.scope),
        }
    )
    _log_row_counts(
        variants.join(writer.tables["Processing_Days"], [*queue.scope, "variant"])
    )
    return writer.tables


def _log_row_counts(variant_counts: DataFrame) -> None:
    totals = variant_counts.groupBy("variant", "sheet").agg(
        F.sum("row_count"), F.max("unfiltered")
    )
    row_counts = {}
    for variant, sheet, row_count, unfiltered in sorted(totals.collect()):
        row_counts[variant] = row_count
        log.info(
            "queue report: %s keeps %d of %d rows",
            variant,
            row_count,
            row_counts[sheet],
        )
        if unfiltered:
            log.warning(
                "queue report: %s is unfiltered where its filter column is absent",
                variant,
            )
