"""Incremental refresh of drop folder reports.

A report is recomputed only for folders whose selected input files have changed since the last run.
Only their exports are read, and only the buckets that hold their rows are rewritten. The resulting
tables match those of a full run over all files.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casetally.functions.dates import reporting_week
from casetally.plans.drops import reports
from casetally.plans.drops.reports import INPUTS, NEWEST_TABLES, REJECTED, SCOPE
from casetally.sources import filesystem
from casetally.sources.buckets import BucketedTable
from casetally.sources.drops import get_latest_files
from casetally.sources.layouts import (
    CASES,
    ENRICHED_CASES,
    QUEUE,
    RESOLUTIONS,
    ExportKind,
)
from casetally.sources.sinks import ReportWriter, Tables, run_concurrently
from casetally.workspace import checkpoint, discard, new_scratch_path

REFRESH_LOG_TABLE = "Refresh_Log"


@dataclass(frozen=True)
class FolderReport:
    """A refreshable report. ``settings`` is a fingerprint of all its inputs other than files."""

    kinds: Sequence[ExportKind]
    main_table: str
    publish: Callable[..., Tables]
    settings: str = ""


def weekly_review_spec(
    allow_lists: DataFrame, as_of: date, infer_types: bool = False
) -> FolderReport:
    """Return the refresh spec for the weekly review."""
    options = {"allow_lists": allow_lists, "as_of": as_of, "infer_types": infer_types}
    settings = f"week {reporting_week(as_of)}, typed {infer_types}, lists {_hash_settings(allow_lists)}"
    publish = partial(reports.weekly_reviews, **options)
    return FolderReport([CASES, RESOLUTIONS], "WBR_Report", publish, settings)


def rates() -> FolderReport:
    """Return the refresh spec for the rate report."""
    return FolderReport([CASES, RESOLUTIONS], "Source_Data", reports.rate_reports)


def queue() -> FolderReport:
    """Return the refresh spec for the queue report."""
    return FolderReport([QUEUE], "Rows", reports.queue_reports)


def comment_report_spec(
    category_groups: DataFrame, infer_types: bool = False
) -> FolderReport:
    """Return the comment report's refresh spec. It reads dropped files, never output tables."""
    options = {"category_groups": category_groups, "infer_types": infer_types}
    settings = f"typed {infer_types}, groups {_hash_settings(category_groups)}"
    publish = partial(reports.comment_reports, **options)
    return FolderReport([ENRICHED_CASES], "Cleaned Data", publish, settings)


def refresh(
    report: FolderReport, files: DataFrame, output_dir: str, buckets: int | None = None
) -> Tables:
    """Incrementally refresh the report's tables in ``output_dir`` and return them.

    ``Refresh_Log`` records whether each folder was recomputed (``redone``), and its acceptance and
    main table row count before and after. Falls back to a full refresh if there is no completed
    refresh with the same settings. By default, a new table gets one bucket per core.
    """
    spark = files.sparkSession
    # Every run of the report overwrites this table first, which also deletes the marker file.
    marker_path = f"{output_dir}/{INPUTS}/_settings"
    settings = f"{report.main_table}: {report.settings}"
    is_incremental = filesystem.read_text(spark, marker_path) == settings
    latest_files = checkpoint(get_latest_files(files, report.kinds))
    log = checkpoint(
        _compared(
            latest_files,
            f"{output_dir}/{REFRESH_LOG_TABLE}" if is_incremental else None,
        )
    )
    outdated_folders = log.filter("is_outdated").select(*SCOPE)
    writer = ReportWriter(spark, output_dir, SCOPE)

    def merge_table(name: str, rows: DataFrame) -> DataFrame:
        if name in (INPUTS, NEWEST_TABLES):
            return writer.write(name, rows)
        num_buckets = buckets or spark.sparkContext.defaultParallelism
        table = BucketedTable(spark, f"{output_dir}/{name}", SCOPE, buckets=num_buckets)
        if is_incremental:
            table.upsert(rows, replacing=outdated_folders)
        else:
            table.create(rows)
        return table.read()

    staging_dir = new_scratch_path(spark, "redone-reports")
    try:
        staged = report.publish(files, output_dir=staging_dir, folders=outdated_folders)
        staged[INPUTS] = latest_files.filter("candidates > 0")
        filesystem.write_text(spark, marker_path, "unfinished")
        tables = run_concurrently(
            spark, {name: partial(merge_table, name, staged[name]) for name in staged}
        )
    finally:
        discard(spark, staging_dir)
    tables[REFRESH_LOG_TABLE] = writer.write(
        REFRESH_LOG_TABLE,
        _completed_log_entries(log, tables[report.main_table], tables[REJECTED]),
    )
    filesystem.write_text(spark, marker_path, settings)
    return tables


def _hash_settings(settings: DataFrame) -> int:
    return settings.select(F.bit_xor(F.xxhash64("*"))).first()[0]


def _compared(latest_files: DataFrame, previous_log_path: str | None) -> DataFrame:
    """Compare selected files with the previous run's. A new or removed folder ``is_outdated`` too."""
    current = latest_files.groupBy(*SCOPE).agg(
        F.sort_array(F.collect_set("file_id")).alias("file_ids")
    )
    previous_log = current.limit(0).selectExpr(
        "*", "false AS accepted", "0L AS row_count"
    )
    if previous_log_path:
        previous_log = latest_files.sparkSession.read.parquet(
            filesystem.escape_glob(previous_log_path)
        )
    previous = previous_log.select(
        *SCOPE, F.struct("file_ids", "accepted", "row_count").alias("last")
    )
    return current.join(previous, list(SCOPE), "full").selectExpr(
        *SCOPE,
        "file_ids",
        "coalesce(last.accepted, false) AS was_accepted",
        "file_ids <> coalesce(last.file_ids, array()) AS redone",
        "coalesce(last.row_count, 0) AS earlier_row_count",
        "NOT file_ids <=> last.file_ids AS is_outdated",
    )


def _completed_log_entries(
    log: DataFrame, main_table: DataFrame, rejected: DataFrame
) -> DataFrame:
    rejected_folders = rejected.selectExpr(*SCOPE, "false AS accepted").distinct()
    row_counts = main_table.groupBy(*SCOPE).agg(F.count("*").alias("row_count"))
    entries = log.filter("file_ids IS NOT NULL").join(
        rejected_folders, list(SCOPE), "left"
    )
    entries = entries.join(row_counts, list(SCOPE), "left").fillna(
        {"accepted": True, "row_count": 0}
    )
    status_columns = (
        "was_accepted",
        "accepted",
        "redone",
        "earlier_row_count",
        "row_count",
    )
    return entries.select(*SCOPE, *status_columns, "file_ids")
