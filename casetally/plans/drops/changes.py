"""Change detection between consecutive exports in a folder."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casetally.functions.text import trimmed
from casetally.operators.columns import computed_once
from casetally.sources.drops import open_latest_two_files
from casetally.sources.grids import parse_csv_grids, explode_grid_records
from casetally.sources.layouts import CASES, QUEUE
from casetally.sources.review_sheets import (
    STATUS_SHEETS,
    open_review_workbooks,
    select_status_blocks,
    extract_workbook_listings,
)


def case_changes(files: DataFrame) -> DataFrame:
    """Return cases added, removed or changed between each folder's two latest readable exports."""
    grids = open_latest_two_files(
        files, CASES, lambda batch: parse_csv_grids(batch).filter("problem IS NULL")
    )
    records = explode_grid_records(grids, CASES.headers, ["folder", "is_new"])

    keys = ["case_id", "requester"]
    value_columns = sorted(set(CASES.headers) - set(keys))
    record = F.struct("record_no", *value_columns)
    versions = records.groupBy(
        "folder", *(trimmed(key).alias(key) for key in keys)
    ).agg(
        F.min_by(record, F.expr("IF(is_new, NULL, record_no)")).alias("old"),
        F.min_by(record, F.expr("IF(is_new, record_no, NULL)")).alias("new"),
    )
    diff_exprs = ", ".join(
        f"IF(old.{name} <=> new.{name}, NULL, '{name}')" for name in value_columns
    )
    return versions.selectExpr(
        "folder",
        *keys,
        "IF(old IS NULL, 'added', IF(new IS NULL, 'removed', 'changed')) AS change_type",
        f"IF(old IS NULL OR new IS NULL, NULL, concat_ws(',', {diff_exprs})) AS changed_columns",
        "old.record_no AS old_record_no",
        "new.record_no AS new_record_no",
    ).filter("NOT changed_columns <=> ''")


def status_moves(files: DataFrame) -> DataFrame:
    """Count case status transitions between each folder's two latest complete workbooks.

    A case listed on several sheets of a workbook takes the most advanced of those statuses.
    """

    def read_complete_workbooks(batch: DataFrame) -> DataFrame:
        return select_status_blocks(
            open_review_workbooks(batch).filter("array_size(missing_sheets) = 0")
        )

    sheets = F.array(*map(F.lit, STATUS_SHEETS))
    is_new = F.col("is_new")
    listings = extract_workbook_listings(
        open_latest_two_files(files, QUEUE, read_complete_workbooks), "folder", "is_new"
    ).select(
        "folder",
        "is_new",
        trimmed("case_id").alias("case_id"),
        F.array_position(sheets, F.col("sheet")).cast("int").alias("stage"),
    )

    def resolve_status(in_workbook: Column) -> Column:
        max_stage = F.max(F.when(in_workbook, F.col("stage")))
        return F.coalesce(F.try_element_at(sheets, max_stage), F.lit("Absent"))

    return (
        computed_once(listings, "case_id")
        .groupBy("folder", "case_id")
        .agg(
            resolve_status(~is_new).alias("old_status"),
            resolve_status(is_new).alias("new_status"),
        )
        .filter("case_id <> ''")
        .groupBy("folder", "old_status", "new_status")
        .agg(F.count("*").alias("case_count"))
    )
