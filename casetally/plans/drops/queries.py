"""Drop folder queries over the warehouse table ``export_files``."""

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casetally.operators.joins import lookup, stack
from casetally.operators.ordered import split_by_range
from casetally.plans.drops import changes, contents, reports, run_log, typed_tabs
from casetally.plans.drops.history import ExportHistory
from casetally.plans.rates.report import COUNT_COLUMNS, LEVEL_TABLES
from casetally.plans.weekly import review
from casetally.settings import CLOSING_DATE
from casetally.sources import review_sheets
from casetally.sources.drops import get_latest_files
from casetally.sources.grids import parse_csv_grids, explode_grid_records
from casetally.sources.layouts import CASES, QUEUE, RESOLUTIONS
from casetally.sources.sinks import ReportWriter, run_concurrently, write_table
from casetally.sources.tables import read_table, read_tables
from casetally.sources.workbooks import open_workbooks
from casetally.workspace import checkpoint, new_scratch_path


def folder_weekly_reviews(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    as_of: date = CLOSING_DATE,
) -> DataFrame:
    """Write the weekly review of every drop folder and return the scorecards."""
    output_dir = output_dir or new_scratch_path(spark, "folder-reviews")
    allow_lists = read_table(spark, tables_dir, "allow_lists")
    tables = reports.weekly_reviews(
        _read_export_files(spark, tables_dir), allow_lists, output_dir, as_of
    )
    return tables["WBR_Report"].drop(*review.SCORECARD_LITERALS)


def folder_rate_reports(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the rate report of every drop folder and return its category and manager rates."""
    output_dir = output_dir or new_scratch_path(spark, "folder-rates")
    tables = reports.rate_reports(_read_export_files(spark, tables_dir), output_dir)
    metric_columns = [*COUNT_COLUMNS, "case_rate", "invalid_rate"]
    rates_by_level = [
        tables[table].selectExpr(
            "folder", f"'{level}' AS level", f"{level} AS name", *metric_columns
        )
        for level, table in LEVEL_TABLES.items()
    ]
    return stack(*rates_by_level)


def folder_queue_reports(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the queue report of every drop folder and return its statistics and processing days."""
    output_dir = output_dir or new_scratch_path(spark, "folder-queues")
    tables = reports.queue_reports(_read_export_files(spark, tables_dir), output_dir)
    join_keys = ["folder", "variant"]
    stat_columns = ["row_count", "average", "tp90", "tp99", "avg_processing_days"]
    return (
        tables["Statistics"]
        .join(tables["Variants"], join_keys)
        .join(tables["Processing_Days"].drop("row_count"), join_keys)
        .select(*join_keys, "metric", "unfiltered", *stat_columns)
    )


def folder_comment_reports(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the comment report of every drop folder and return each label's share per group."""
    output_dir = output_dir or new_scratch_path(spark, "folder-comments")
    groups = read_table(spark, tables_dir, "category_groups")
    return reports.comment_reports(
        _read_export_files(spark, tables_dir), groups, output_dir
    )["By Category"]


def folder_report_chain(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run every folder's rate report, then run its comment report on that output.

    Returns the labelled cases, with the file names of their two source exports.
    """
    output_dir = output_dir or new_scratch_path(spark, "folder-chain")
    files = _read_export_files(spark, tables_dir)
    groups = read_table(spark, tables_dir, "category_groups")
    reports.rate_reports(files, f"{output_dir}/rates")
    tables = reports.comment_reports(
        files, groups, f"{output_dir}/comments", f"{output_dir}/rates"
    )
    inputs = (
        tables[reports.INPUTS]
        .groupBy("folder")
        .pivot("kind", [CASES.name, RESOLUTIONS.name])
    )
    file_names = inputs.agg(F.min("file_name")).toDF(
        "folder", "case_file", "resolution_file"
    )
    return lookup(
        tables["Cleaned Data"], file_names, ["folder"], salt_by="row_no"
    ).selectExpr(
        *(
            "folder",
            "row_no AS record_no",
            "case_file",
            "resolution_file",
            "case_id",
            "requester",
        ),
        *("advisor_comments", "label", "enriched_category", "category_group"),
    )


def folder_run_log(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ``Run_Log``: input files, rejection reasons and staleness per report and folder."""
    writer = ReportWriter(
        spark, output_dir or new_scratch_path(spark, "run-log"), reports.SCOPE
    )
    return writer.write(
        "Run_Log", run_log.build_run_log(_read_export_files(spark, tables_dir))
    )


def associate_effort(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    as_of: date = CLOSING_DATE,
) -> DataFrame:
    """Write the weekly reviews with typed measures and return their averages per associate."""
    output_dir = output_dir or new_scratch_path(spark, "folder-reviews")
    files = _read_export_files(spark, tables_dir)
    allow_lists = read_table(spark, tables_dir, "allow_lists")
    tables = reports.weekly_reviews(
        files, allow_lists, output_dir, as_of, infer_types=True
    )
    return review.compute_associate_effort(tables["Resolve_Data"], reports.SCOPE)


def folder_typed_extras(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    as_of: date = CLOSING_DATE,
) -> DataFrame:
    """Write the weekly reviews and comment reports, inferring pass-through column types per file.

    Returns each pass-through column's type, and the count and sum of the values written.
    """
    output_dir = output_dir or new_scratch_path(spark, "typed-reports")
    files = _read_export_files(spark, tables_dir)
    allow_lists, groups = read_tables(
        spark, tables_dir, "allow_lists", "category_groups"
    )

    def publish_and_summarize(table: str, report: str, publish: Callable) -> DataFrame:
        publish(output_dir=f"{output_dir}/{report}", infer_types=True)
        summary = reports.read_detail_table(
            spark, f"{output_dir}/{report}", table
        ).summary()
        return summary.selectExpr(
            "folder", f"'{table}' AS table_name", "* EXCEPT (folder)"
        )

    publish_weekly = partial(reports.weekly_reviews, files, allow_lists, as_of=as_of)
    publish_comments = partial(reports.comment_reports, files, groups)
    runs = {
        "weekly": ("Resolve_Data", publish_weekly),
        "comments": ("Cleaned Data", publish_comments),
    }
    tasks = {
        name: partial(publish_and_summarize, table, name, run)
        for name, (table, run) in runs.items()
    }
    return stack(*run_concurrently(spark, tasks).values())


def latest_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the latest export of each kind in every folder, with nulls where there is none."""
    return get_latest_files(
        _read_export_files(spark, tables_dir), [CASES, RESOLUTIONS, QUEUE]
    )


def latest_any_format(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the input file for each folder's comment report, with its row and column counts."""
    return contents.latest_table_sizes(_read_export_files(spark, tables_dir))


def csv_case_rows(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return all case export records as strings. Failures are written to ``Unreadable_Files``."""
    grids = parse_csv_grids(
        _read_export_files(spark, tables_dir).filter(CASES.selector())
    )
    return explode_grid_records(
        _record_unreadable_files(grids, output_dir), CASES.headers, ["file_id"]
    )


def csv_resolution_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return all resolution export records, with string ids and measures in inferred types."""
    return contents.typed_resolutions(_read_export_files(spark, tables_dir))


def csv_column_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Infer the type of every column of every CSV file."""
    return contents.column_types(_read_export_files(spark, tables_dir))


def csv_header_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check that each case and resolution export has the columns required by the reports."""
    return contents.check_headers(_read_export_files(spark, tables_dir))


def workbook_cells(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the cell values of all workbooks. Failures are written to ``Unreadable_Files``."""
    return contents.extract_cells(
        _record_unreadable_files(_read_workbooks(spark, tables_dir), output_dir)
    )


def workbook_typed_tables(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all sheets' values to ``Typed_Values``, and return each column's type and dates."""
    output_dir = output_dir or new_scratch_path(spark, "typed-tabs")
    blocks = _record_unreadable_files(_read_workbooks(spark, tables_dir), output_dir)
    writer = ReportWriter(spark, output_dir, ["file_id", "sheet_no"])
    values = writer.write("Typed_Values", typed_tabs.typed_values(blocks))
    return typed_tabs.column_summary(blocks, values)


def workbook_sheet_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check that each review workbook has its three status sheets."""
    return contents.check_status_sheets(
        review_sheets.open_review_workbooks(_read_export_files(spark, tables_dir))
    )


def workbook_column_bindings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the source column of each field on each status sheet, to expose schema drift."""
    return contents.column_bindings(_read_status_blocks(spark, tables_dir))


def workbook_queue_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the status sheets of all review workbooks as one typed table."""
    return review_sheets.extract_workbook_listings(
        _read_status_blocks(spark, tables_dir), "file_id"
    )


def workbook_source_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the Average, TP90 and TP99 statistics stated in the review workbooks."""
    return review_sheets.extract_stated_statistics(
        checkpoint(_read_status_blocks(spark, tables_dir))
    )


def workbook_stats_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare each sheet's stated statistics with recomputed values and flag stale rows."""
    return contents.statistics_drift(_read_status_blocks(spark, tables_dir))


def case_export_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the cases added, removed or changed between each folder's two latest case exports."""
    return changes.case_changes(_read_export_files(spark, tables_dir))


def queue_status_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the status transitions of review cases since each folder's previous workbook."""
    return changes.status_moves(_read_export_files(spark, tables_dir))


def case_export_history(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None, loads: int = 2
) -> DataFrame:
    """Update the stored history of all case exports and return it.

    Files are loaded in ``loads`` batches in upload order, so an interruption loses only one batch.
    """
    history = ExportHistory(
        spark, output_dir or new_scratch_path(spark, "export-history")
    )
    for batch in split_by_range(
        _read_export_files(spark, tables_dir), "file_id", loads
    ):
        history.load(batch)
    return history.history()


def _read_export_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "export_files")


def _read_workbooks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return open_workbooks(
        _read_export_files(spark, tables_dir).filter(
            F.col("file_name").endswith(".xlsx")
        )
    )


def _read_status_blocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    blocks = review_sheets.open_review_workbooks(_read_export_files(spark, tables_dir))
    return review_sheets.select_status_blocks(blocks)


def _record_unreadable_files(parsed: DataFrame, output_dir: str | None) -> DataFrame:
    """Write ``Unreadable_Files`` and return the input, checkpointed so files are parsed once."""
    parsed = checkpoint(parsed)
    output_dir = output_dir or new_scratch_path(parsed.sparkSession, "load")
    write_table(
        contents.find_unreadable_files(parsed), f"{output_dir}/Unreadable_Files"
    )
    return parsed
