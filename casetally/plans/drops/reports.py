"""Build the four reports for all drop folders at once.

``folder`` is an additional key in every join and aggregation, so there is no loop over folders
and a large folder is distributed across the cluster like any other data. ``Input_Files`` lists the
files that were read, and ``Input_Columns`` lists their columns. A folder whose latest export is
invalid is recorded in ``Rejected_Folders``, and the others are still processed. Pass a ``folders``
DataFrame to restrict a run to those folders.
"""

import logging
from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casetally.operators.joins import broadcast_if_small, stack
from casetally.plans.comments import report as comment_report
from casetally.plans.drops.carried_columns import FolderTable
from casetally.plans.drops.contents import missing_for, with_measures
from casetally.plans.queue import report as queue_report
from casetally.plans.queue.variants import list_variants
from casetally.plans.rates import report as rate_report
from casetally.plans.weekly import review
from casetally.sources import filesystem
from casetally.sources.buckets import BUCKET_COLUMN
from casetally.sources.drops import fetch_selected_files, get_latest_files
from casetally.sources.grids import parse_grids, parse_csv_grids, missing_headers
from casetally.sources.layouts import (
    CASES,
    ENRICHED_CASES,
    QUEUE,
    REQUIRED_CASE_COLUMNS,
    RESOLUTIONS,
    ExportKind,
    required_case_headers,
)
from casetally.sources.review_sheets import (
    open_review_workbooks,
    workbook_rejection_reason,
    build_queue_from_workbooks,
)
from casetally.sources.sinks import ReportWriter, Tables, write_table
from casetally.workspace import checkpoint

log = logging.getLogger(__name__)

SCOPE = ("folder",)
REJECTED = "Rejected_Folders"
INPUTS = "Input_Files"
COLUMNS = "Input_Columns"
NEWEST_TABLES = "Newest_Tables"


def weekly_reviews(
    files: DataFrame,
    allow_lists: DataFrame,
    output_dir: str,
    as_of: date,
    infer_types: bool = False,
    folders: DataFrame | None = None,
) -> Tables:
    """Write the weekly review for each folder from its latest case and resolution exports.

    With ``infer_types``, the types of extra ``Resolve_Data`` columns are inferred per source file.
    """
    cases, resolutions, audit_tables = _load_cases_and_resolutions(
        files, "weekly", output_dir, folders
    )
    if infer_types:
        resolutions = resolutions.typed(list(RESOLUTIONS.headers))
    resolution_rows = (
        with_measures(resolutions.rows) if infer_types else resolutions.rows
    )
    audit_tables |= _write_input_columns(output_dir, cases, resolutions)
    return (
        review.publish(
            cases.rows, resolution_rows, allow_lists, output_dir, as_of, SCOPE
        )
        | audit_tables
    )


def rate_reports(
    files: DataFrame, output_dir: str, folders: DataFrame | None = None
) -> Tables:
    """Write the rate report for each folder from its latest case and resolution exports.

    Also writes ``Newest_Tables``, a snapshot of each folder's latest table file, which
    :func:`comment_reports` uses to detect files that arrived after this run.
    """
    cases, resolutions, audit_tables = _load_cases_and_resolutions(
        files, "rates", output_dir, folders
    )
    audit_tables |= _write_input_columns(output_dir, cases, resolutions)
    tables = (
        rate_report.publish(cases.rows, resolutions.rows, output_dir, SCOPE)
        | audit_tables
    )
    snapshot = write_table(
        get_latest_files(files, [ENRICHED_CASES]), f"{output_dir}/{NEWEST_TABLES}"
    )
    return tables | {NEWEST_TABLES: snapshot}


def queue_reports(
    files: DataFrame, output_dir: str, folders: DataFrame | None = None
) -> Tables:
    """Write the queue report for each folder from its latest review workbook.

    Also writes ``Variants``, which flags unfiltered tiers and sheets without an age column.
    """
    selected_files = checkpoint(_select_input_files(files, [QUEUE], folders))
    parsed = open_review_workbooks(fetch_selected_files(files, selected_files, [QUEUE]))
    blocks, audit_tables = _validate_and_audit_inputs(
        parsed, workbook_rejection_reason(), selected_files, output_dir
    )
    queue = build_queue_from_workbooks(blocks, SCOPE)
    variants = write_table(list_variants(queue), f"{output_dir}/Variants")
    return (
        queue_report.publish(queue, output_dir) | {"Variants": variants} | audit_tables
    )


def comment_reports(
    files: DataFrame,
    category_groups: DataFrame,
    output_dir: str,
    rates_dir: str | None = None,
    infer_types: bool = False,
    folders: DataFrame | None = None,
) -> Tables:
    """Write the comment report for each folder from its latest table.

    If ``rates_dir`` contains rate reports, their ``Source_Data`` and rejections are reused for
    every folder that has not received a new CSV file or workbook since they were written.
    With ``infer_types``, the types of extra ``Cleaned Data`` columns are inferred per source file.
    """
    spark = files.sparkSession
    selected_files = _select_input_files(files, [ENRICHED_CASES], folders)
    upstream_tables = {}
    if rates_dir and filesystem.exists(spark, f"{rates_dir}/{NEWEST_TABLES}"):
        snapshot = _read_report_table(spark, rates_dir, NEWEST_TABLES)
        unchanged = checkpoint(
            selected_files.join(snapshot, "file_id", "left_semi").select("folder")
        )
        unchanged = broadcast_if_small(unchanged, unchanged.count())
        selected_files = selected_files.join(unchanged, "folder", "left_anti")
        for name in ("Source_Data", INPUTS, COLUMNS, REJECTED):
            upstream_tables[name] = _read_report_table(spark, rates_dir, name).join(
                unchanged, "folder", "left_semi"
            )

    selected_files = checkpoint(selected_files)
    required_columns = REQUIRED_CASE_COLUMNS["comments"]
    parsed = parse_grids(fetch_selected_files(files, selected_files, [ENRICHED_CASES]))
    parsed = parsed if infer_types else parsed.drop("cell_types")
    rejection_reason = _grid_defect(missing_headers(required_case_headers("comments")))
    grids, audit_tables = _validate_and_audit_inputs(
        parsed, rejection_reason, selected_files, output_dir, upstream_tables
    )
    cases = FolderTable.of_grids(grids, ENRICHED_CASES, required_columns)
    if upstream_tables:
        rows = stack(upstream_tables["Source_Data"], cases.rows)
        columns = stack(
            upstream_tables[COLUMNS].filter(F.col("kind") == CASES.name), cases.columns
        )
        cases = FolderTable(rows, columns).requiring(required_columns)
    if infer_types:
        cases = cases.typed(required_columns, grids)
    accepted_folders = (
        audit_tables[INPUTS]
        .select(*SCOPE)
        .subtract(audit_tables[REJECTED].select(*SCOPE))
    )
    audit_tables |= _write_input_columns(output_dir, cases)
    return (
        comment_report.publish(
            cases.rows, category_groups, output_dir, accepted_folders
        )
        | audit_tables
    )


def read_detail_table(spark: SparkSession, report_dir: str, name: str) -> FolderTable:
    """Read ``Source_Data``, ``Resolve_Data`` or ``Cleaned Data`` with its column metadata."""
    is_source = (F.col("kind") == RESOLUTIONS.name) == (name == "Resolve_Data")
    columns = _read_report_table(spark, report_dir, COLUMNS).filter(is_source)
    return FolderTable(_read_report_table(spark, report_dir, name), columns)


def _select_input_files(
    files: DataFrame, kinds: Sequence[ExportKind], folders: DataFrame | None
) -> DataFrame:
    latest_files = get_latest_files(files, kinds)
    return (
        latest_files
        if folders is None
        else latest_files.join(folders, "folder", "left_semi")
    )


def _load_cases_and_resolutions(
    files: DataFrame, report: str, output_dir: str, folders: DataFrame | None
) -> tuple[FolderTable, FolderTable, Tables]:
    selected_files = checkpoint(
        _select_input_files(files, [CASES, RESOLUTIONS], folders)
    )
    parsed = parse_csv_grids(
        fetch_selected_files(files, selected_files, [CASES, RESOLUTIONS])
    )
    grids, audit_tables = _validate_and_audit_inputs(
        parsed, _grid_defect(missing_for(report)), selected_files, output_dir
    )
    cases = FolderTable.of_grids(grids, CASES, REQUIRED_CASE_COLUMNS[report])
    return (
        cases,
        FolderTable.of_grids(grids, RESOLUTIONS, list(RESOLUTIONS.headers)),
        audit_tables,
    )


def _write_input_columns(output_dir: str, *tables: FolderTable) -> Tables:
    columns = stack(*(table.columns for table in tables))
    return {
        COLUMNS: ReportWriter(columns.sparkSession, output_dir, SCOPE).write(
            COLUMNS, columns
        )
    }


def _read_report_table(spark: SparkSession, report_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(filesystem.escape_glob(f"{report_dir}/{table}")).drop(
        BUCKET_COLUMN
    )


def _grid_defect(missing_columns: Column) -> Column:
    missing_message = F.when(
        missing_columns != "", F.concat(F.lit("missing columns: "), missing_columns)
    )
    return F.coalesce("problem", missing_message)


def _validate_and_audit_inputs(
    parsed: DataFrame,
    rejection_reason: Column,
    selected_files: DataFrame,
    output_dir: str,
    upstream_tables: Tables | None = None,
) -> tuple[DataFrame, Tables]:
    """Write the input and rejection audit tables, and filter out rows from rejected folders."""
    parsed = checkpoint(parsed.withColumn("reason", rejection_reason))
    invalid = parsed.filter("reason IS NOT NULL").select(
        "folder", "file_name", "reason"
    )
    missing = selected_files.filter("candidates = 0").selectExpr(
        "folder", "'no export: ' || kind AS reason"
    )
    audit_tables = {
        INPUTS: selected_files.filter("candidates > 0"),
        REJECTED: stack(invalid, missing).distinct(),
    }
    if upstream_tables:
        audit_tables = {
            name: stack(df, upstream_tables[name]) for name, df in audit_tables.items()
        }
    writer = ReportWriter(parsed.sparkSession, output_dir, SCOPE)
    audit_tables = writer.write_all(
        {name: partial(stack, df) for name, df in audit_tables.items()}
    )
    log.info("the files chosen in each folder are named in %s/%s", output_dir, INPUTS)
    return parsed.join(audit_tables[REJECTED], "folder", "left_anti"), audit_tables
