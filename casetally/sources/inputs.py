"""Report input sources: an export folder or a warehouse. Both return data in the same shape."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from casetally.errors import InputError
from casetally.operators.columns import markers_to_null, require_columns, text_columns
from casetally.sources import filesystem, review_sheets
from casetally.sources.drops import scan_file
from casetally.sources.exports import (
    find_latest_export,
    require_latest_export,
    read_export,
    infer_extra_column_types,
)
from casetally.sources.layouts import CASES, ENRICHED_CASES, QUEUE, RESOLUTIONS
from casetally.sources.review_sheets import ReviewQueue
from casetally.sources.tables import has_table, read_table, repartition_for_parallelism
from casetally.workspace import checkpoint

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ExportFolder:
    """A folder of exported CSV files and workbooks. Only the latest export of each kind is read.

    Extra columns pass through as strings, or with inferred types if ``infer_types`` is set.
    """

    spark: SparkSession
    folder: str
    infer_types: bool = False

    def cases(self) -> DataFrame:
        """Read the latest case export."""
        return read_export(self.spark, self.folder, CASES, self.infer_types)

    def resolutions(self) -> DataFrame:
        """Read the latest resolution export."""
        return read_export(self.spark, self.folder, RESOLUTIONS, self.infer_types)

    def enriched_cases(self, rates_dir: str) -> DataFrame:
        """Read the latest export of any name or format, or the rate report's ``Source_Data``.

        Whichever was modified more recently is used.
        """
        source_data_path = f"{rates_dir}/Source_Data"
        success_markers = filesystem.list_folder(
            self.spark, f"{source_data_path}/_SUCCESS"
        )
        latest_export = success_markers and find_latest_export(
            self.spark, self.folder, ENRICHED_CASES
        )
        if (
            not success_markers
            or latest_export
            and success_markers[0].modified < latest_export.modified
        ):
            return read_export(
                self.spark, self.folder, ENRICHED_CASES, self.infer_types
            )
        log.info("reading %s, which is newer than any export", source_data_path)
        df = self.spark.read.parquet(filesystem.escape_glob(source_data_path))
        extra_columns = text_columns(df.drop(*ENRICHED_CASES.headers, "cross_check"))
        return infer_extra_column_types(df, extra_columns) if self.infer_types else df

    def review_queue(self) -> ReviewQueue:
        """Read the latest review workbook, which must contain all three status sheets."""
        path = require_latest_export(self.spark, self.folder, QUEUE).path
        workbook_df = review_sheets.open_review_workbooks(scan_file(self.spark, path))
        blocks = checkpoint(workbook_df.repartition("sheet_no", "block_no"))
        if rejection_reason := blocks.select(
            review_sheets.workbook_rejection_reason()
        ).first()[0]:
            raise InputError(f"{path}: {rejection_reason}")
        return review_sheets.build_queue_from_workbooks(blocks)


@dataclass(frozen=True)
class Warehouse:
    """A folder of Parquet tables containing the rows of the latest exports."""

    spark: SparkSession
    folder: str

    def cases(self) -> DataFrame:
        """Read the cases table, normalizing nulls to match the export reader."""
        return markers_to_null(self._table("cases"))

    def resolutions(self) -> DataFrame:
        """Read the resolutions table, normalizing nulls to match the export reader."""
        return markers_to_null(self._table("resolutions"))

    def review_queue(self) -> ReviewQueue:
        """Read the review queue entries."""
        df = self._table("review_queue")
        require_columns(df, ["row_no", "sheet"], "the review queue")
        return review_sheets.build_queue_from_table(
            repartition_for_parallelism(df, "row_no")
        )

    def _table(self, name: str) -> DataFrame:
        log.info("reading the table %s in %s", name, self.folder)
        return read_table(self.spark, self.folder, name)


Inputs = ExportFolder | Warehouse


def resolve_inputs(
    spark: SparkSession, source: str | Inputs, infer_types: bool = False
) -> Inputs:
    """Resolve a path to a warehouse if it contains input tables, otherwise to an export folder."""
    if isinstance(source, Inputs):
        return source
    folder = str(source)
    has_tables = any(
        has_table(spark, folder, name) for name in ("cases", "review_queue")
    )
    return (
        Warehouse(spark, folder)
        if has_tables
        else ExportFolder(spark, folder, infer_types)
    )
