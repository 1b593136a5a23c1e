"""Run log of the input files selected per report and drop folder, with their validation status."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casetally.operators.joins import stack
from casetally.plans.drops.contents import missing_for
from casetally.sources import review_sheets
from casetally.sources.drops import fetch_selected_files, get_latest_files
from casetally.sources.grids import parse_grids, parse_csv_grids, missing_headers
from casetally.sources.layouts import (
    CASES,
    ENRICHED_CASES,
    QUEUE,
    RESOLUTIONS,
    required_case_headers,
)
from casetally.sources.workbooks import data_rows
from casetally.workspace import checkpoint

_KINDS = (CASES, RESOLUTIONS, QUEUE, ENRICHED_CASES)
_REPORTS_BY_KIND_SQL = f"""CASE kind WHEN '{QUEUE.name}' THEN array('queue')
                         WHEN '{ENRICHED_CASES.name}' THEN array('comments')
                         ELSE array('weekly', 'rates') END"""


def build_run_log(files: DataFrame) -> DataFrame:
    """Return one row per folder, ``report`` and input ``kind``. Only the selected files are read.

    A report is ``accepted`` if all its inputs have ``status`` ``ok``. The most recently modified
    file is always selected; ``is_stale`` is true if another candidate has a later date in its name.
    """
    selected_files = checkpoint(get_latest_files(files, _KINDS))
    matching_kinds = F.array_compact(
        F.array(*(F.when(kind.selector(), kind.name) for kind in _KINDS))
    )
    candidates = files.withColumn("kind", F.explode(matching_kinds)).groupBy(
        "folder", "kind"
    )
    rows = (
        selected_files.join(
            candidates.agg(F.max(_parse_file_name_date()).alias("latest")),
            ["folder", "kind"],
            "left",
        )
        .selectExpr("*", f"explode({_REPORTS_BY_KIND_SQL}) AS report")
        .join(
            _validate_input_files(files, selected_files), ["file_id", "report"], "left"
        )
        .fillna({"status": "absent"})
    )
    all_ok = F.every(F.col("status") == "ok").over(
        Window.partitionBy("folder", "report")
    )
    return rows.select(
        *("folder", "report", "kind", "file_id", "file_name", "status"),
        F.expr("IF(status = 'ok', row_count, NULL) AS row_count"),
        all_ok.alias("accepted"),
        _parse_file_name_date().alias("name_date"),
        (_parse_file_name_date() < F.col("latest")).eqNullSafe(True).alias("is_stale"),
    )


def _parse_file_name_date() -> Column:
    date_str = F.regexp_extract("file_name", r"\d{4}-\d\d-\d\d", 0)
    return F.when(~date_str.startswith("0000"), date_str.try_cast("date"))


def _validate_input_files(files: DataFrame, selected_files: DataFrame) -> DataFrame:
    """Return the ``status`` and ``row_count`` of each selected file, per report that reads it."""

    def explode_report_checks(
        blocks: DataFrame, row_count: Column, **incomplete_by_report: Column
    ) -> DataFrame:
        checks = [
            F.struct(F.lit(report), is_incomplete)
            for report, is_incomplete in incomplete_by_report.items()
        ]
        exploded_checks = F.inline(F.array(*checks)).alias("report", "incomplete")
        return blocks.select(
            "file_id", "problem", row_count.alias("rows"), exploded_checks
        )

    is_status_sheet = F.col("sheet").isin(*review_sheets.STATUS_SHEETS)
    blocks = stack(
        explode_report_checks(
            parse_csv_grids(
                fetch_selected_files(files, selected_files, [CASES, RESOLUTIONS])
            ),
            F.array_size("records"),
            **{report: missing_for(report) != "" for report in ("weekly", "rates")},
        ),
        explode_report_checks(
            review_sheets.open_review_workbooks(
                fetch_selected_files(files, selected_files, [QUEUE])
            ),
            F.when(is_status_sheet, F.array_size(data_rows())),
            queue=F.array_size("missing_sheets") > 0,
        ),
        explode_report_checks(
            parse_grids(fetch_selected_files(files, selected_files, [ENRICHED_CASES])),
            F.array_size("records"),
            comments=missing_headers(required_case_headers("comments")) != "",
        ),
    )
    status_sql = "IF(problem IS NOT NULL, 'unreadable', IF(incomplete, 'incomplete', 'ok')) AS status"
    return blocks.groupBy("file_id", "report", F.expr(status_sql)).agg(
        F.sum("rows").alias("row_count")
    )
