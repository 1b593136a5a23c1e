"""Read the latest export in a data folder as a DataFrame of string columns."""

import logging
import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casetally.errors import InputError
from casetally.functions.dates import epoch_micros
from casetally.operators.columns import markers_to_null
from casetally.operators.inference import with_inferred_types
from casetally.sources import filesystem
from casetally.sources.csv_files import read_csv
from casetally.sources.drops import newest_first_sort_key, scan_drop_folders, scan_file
from casetally.sources.grids import parse_first_sheet_grids
from casetally.sources.headers import deduplicate_names, reserve_unique_name
from casetally.sources.layouts import ID_HEADER, ExportKind
from casetally.workspace import checkpoint

log = logging.getLogger(__name__)


def find_latest_export(
    spark: SparkSession, data_dir: str, kind: ExportKind
) -> filesystem.Entry | None:
    """Return the most recently modified export, or None if there is none.

    Dates in file names are ignored. Ties are broken by file name in ascending order.
    """
    files = scan_drop_folders(spark, data_dir, recursive=False).filter(kind.selector())
    path = F.concat_ws("/", "folder", "file_name")
    modified_ms = epoch_micros("modified_at") / 1000
    entry = F.struct("file_name", path, modified_ms.cast("long"), "size")
    latest, candidate_count = files.select(
        F.min_by(entry, newest_first_sort_key()), F.count("*")
    ).first()
    if not candidate_count:
        return None
    log.info("found %s, the newest of %d %s", latest[1], candidate_count, kind.pattern)
    return filesystem.Entry(*latest)


def require_latest_export(
    spark: SparkSession, data_dir: str, kind: ExportKind
) -> filesystem.Entry:
    """Like :func:`find_latest_export`, but raise :class:`InputError` if it is missing or empty."""
    if not (latest := find_latest_export(spark, data_dir, kind)):
        raise InputError(f"no {kind.pattern} in {data_dir}")
    if not latest.size:
        raise InputError(f"{latest.path} is empty")
    return latest


def read_export(
    spark: SparkSession, data_dir: str, kind: ExportKind, infer_types: bool = False
) -> DataFrame:
    """Read the latest export of the given kind from a CSV file or a workbook's first sheet.

    ``row_no`` increases in file order. All other columns are strings, which preserves leading
    zeros in IDs. Empty fields and null markers become null. Known headers map to canonical column
    names. Extra columns pass through under unique names and, if ``infer_types`` is set, are cast
    to their narrowest types.
    """
    path = require_latest_export(spark, data_dir, kind).path
    header, records = (_read_first_sheet if path.endswith(".xlsx") else read_csv)(
        spark, path
    )
    names_by_index = _resolve_column_names(header, kind.headers)
    fields = [
        F.get("fields", index).alias(name) for index, name in names_by_index.items()
    ]
    df = markers_to_null(records.select("row_no", *fields))
    extra_columns = [
        name for name in names_by_index.values() if name not in kind.headers
    ]
    return infer_extra_column_types(df, extra_columns) if infer_types else df


def infer_extra_column_types(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast the given columns to their narrowest types, skipping duplicate case ID columns."""
    id_pattern = re.compile(rf"{ID_HEADER}\.\d+_*")
    return with_inferred_types(
        df, [name for name in columns if not id_pattern.fullmatch(name)]
    )


def _read_first_sheet(
    spark: SparkSession, path: str
) -> tuple[list[str | None], DataFrame]:
    grids = parse_first_sheet_grids(scan_file(spark, path))
    grids = checkpoint(grids.repartition("skipped"))
    error, header = grids.select("problem", "header").first()
    if error:
        raise InputError(f"{path}: {error}")
    records = grids.selectExpr("skipped", "posexplode(records) AS (place, fields)")
    return header, records.selectExpr("skipped + place + 1 AS row_no", "fields")


def _resolve_column_names(
    header: Sequence[str | None], known_headers: Mapping[str, str]
) -> dict[int, str]:
    """Map column indices to unique names. The first of duplicate headers gets the canonical name."""
    canonical_names = {source: name for name, source in known_headers.items()}
    used_names = {"row_no", *known_headers}
    names = enumerate(deduplicate_names([text and text.strip() for text in header]))
    return {
        index: canonical_names.get(name) or reserve_unique_name(name, used_names)
        for index, name in names
        if name
    }
