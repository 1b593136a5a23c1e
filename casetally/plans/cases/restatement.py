"""Stored case counts per week and site, restated for late-arriving cases.

Counts are stored at ``path``. ``<path>_Cases`` tracks the cases already counted, partitioned by week.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casetally.functions.dates import parse_time, week_start
from casetally.functions.text import trimmed
from casetally.functions.verdicts import is_invalid
from casetally.operators.joins import lookup
from casetally.sources.sinks import read_with_schema_of, write_table
from casetally.workspace import checkpoint

_KEYS = ["week_start", "site"]


def build_weekly_counts(cases: DataFrame, path: str) -> DataFrame:
    """Write case counts partitioned by week, overwriting any existing counts."""
    processed_cases = write_table(
        _rebalance_by_week(_entries(cases)), f"{path}_Cases", ["week_start"]
    )
    return write_table(
        _rebalance_by_week(_aggregate_weekly_counts(processed_cases)),
        path,
        ["week_start"],
    )


def refresh_weekly_counts(incoming_cases: DataFrame, path: str) -> DataFrame:
    """Add cases incrementally, reading only their weeks and overwriting only changed partitions.

    Cases are identified by ``row_no`` and counted once, regardless of arrival time or redelivery,
    so the refresh is idempotent and safe to retry after a partial failure.

    Returns every row of the refreshed table alongside its previous counts.
    """
    spark = incoming_cases.sparkSession
    incoming = checkpoint(_entries(incoming_cases))
    is_affected_week = _week_partition_filter(incoming)

    def read_processed_cases() -> DataFrame:
        return read_with_schema_of(spark, f"{path}_Cases", incoming).filter(
            is_affected_week
        )

    new_cases = checkpoint(
        _rebalance_by_week(incoming.join(read_processed_cases(), "row_no", "left_anti"))
    )
    new_cases.write.partitionBy("week_start").parquet(f"{path}_Cases", mode="append")

    updated_counts = checkpoint(_aggregate_weekly_counts(read_processed_cases()))
    previous_counts = checkpoint(read_with_schema_of(spark, path, updated_counts))
    is_changed_week = _week_partition_filter(updated_counts.subtract(previous_counts))
    refreshed = write_table(
        _rebalance_by_week(updated_counts.filter(is_changed_week)),
        path,
        ["week_start"],
        keep_other_partitions=True,
    )
    previous_cols = ["earlier_case_count", "earlier_invalid_count"]
    comparison = lookup(
        refreshed, previous_counts.toDF(*_KEYS, *previous_cols), _KEYS
    ).fillna(0, previous_cols)
    return comparison.withColumn("week_rewritten", is_changed_week)


def _entries(cases: DataFrame) -> DataFrame:
    return cases.select(
        "row_no",
        week_start(parse_time("case_date")).alias("week_start"),
        trimmed("site").alias("site"),
        is_invalid().alias("is_invalid"),
    )


def _aggregate_weekly_counts(entries: DataFrame) -> DataFrame:
    return entries.groupBy(*_KEYS).agg(
        F.count("*").alias("case_count"),
        F.count_if("is_invalid").alias("invalid_case_count"),
    )


def _week_partition_filter(df: DataFrame) -> Column:
    """Build a partition-pruning filter for the weeks in ``df``. Collects only one row per week."""
    week = F.coalesce(F.col("week_start").cast("string"), F.lit("undated"))
    return week.isin([value for (value,) in df.select(week).distinct().collect()])


def _rebalance_by_week(df: DataFrame) -> DataFrame:
    return df.hint("rebalance", "week_start")
