"""Expose teams' drop folders as a DataFrame of files.

The DataFrame has ``file_id``, ``folder``, ``file_name`` and ``modified_at``. It either includes
the file contents in ``body`` or is a directory listing whose files are read after selection.
Selecting files never reads their contents.
"""

import logging
from collections.abc import Callable, Sequence
from functools import reduce
from itertools import chain, count
from operator import or_
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casetally.errors import InputError
from casetally.functions.dates import epoch_micros
from casetally.operators.joins import BROADCAST_ROWS, broadcast_if_small, stack
from casetally.sources import filesystem, listing
from casetally.sources.layouts import ExportKind
from casetally.sources.tables import repartition_for_parallelism
from casetally.workspace import checkpoint

log = logging.getLogger(__name__)

FILE_COLUMNS = ("file_id", "folder", "file_name", "modified_at")


def scan_drop_folders(
    spark: SparkSession, root: str, recursive: bool = True
) -> DataFrame:
    """List the files under ``root`` with their ``size``, including empty files.

    Folders are listed on the executors, falling back to the driver for storage that only Spark's
    built-in readers can access. A modified file gets a new ``file_id``.
    """
    if not filesystem.exists(spark, root):
        raise InputError(f"no folder {root}")
    root = filesystem.qualify_path(spark, root)
    if listing.can_list(root):
        return _with_file_id(listing.list_files(spark, root, recursive))
    log.warning("tasks cannot open %s by themselves, so the driver lists it", root)
    scan_df = spark.read.load(
        filesystem.escape_glob(root), "binaryFile", recursiveFileLookup=True
    )
    files = _with_paths(
        stack(_select_scan_columns(scan_df), _find_empty_files(scan_df))
    )
    return files if recursive else files.filter(files.folder == root)


def scan_file(spark: SparkSession, path: str) -> DataFrame:
    """Return the files DataFrame for a single non-empty file."""
    return _with_paths(
        _select_scan_columns(
            spark.read.load(filesystem.escape_glob(path), "binaryFile")
        )
    )


def with_file_contents(files: DataFrame) -> DataFrame:
    """Return the files with their ``body``, repartitioned to spread decoding across all cores."""
    if "body" in files.columns:
        return repartition_for_parallelism(files, "file_id", bytes_per_task=256 * 2**10)
    return listing.read_file_contents(files)


def newest_first_sort_key(modified_at: str = "modified_at") -> Column:
    """Build a sort key that orders files by modification time descending, then name ascending."""
    return F.struct((-epoch_micros(modified_at)).alias("age"), "file_name", "file_id")


def get_latest_files(files: DataFrame, kinds: Sequence[ExportKind]) -> DataFrame:
    """Return the ``candidates`` count and the latest file (or nulls) per folder and ``kind``."""
    file_info = F.struct("file_id", "file_name", "modified_at")
    sort_key = newest_first_sort_key()
    aggregates = []
    for kind in kinds:
        matches_kind = kind.selector()
        aggregates.append(
            F.struct(
                F.lit(kind.name).alias("kind"),
                F.count_if(matches_kind).alias("candidates"),
                F.min_by(file_info, F.when(matches_kind, sort_key)).alias("newest"),
            )
        )
    per_folder = files.groupBy("folder").agg(F.array(*aggregates).alias("choices"))
    return per_folder.select("folder", F.inline("choices")).select(
        "folder", "kind", "candidates", "newest.*"
    )


def get_latest_n_per_folder(files: DataFrame, n: int) -> DataFrame:
    """Return the latest ``n`` files per folder, with their 1-based rank in ``place``.

    Spark applies the limit in each task before the shuffle, so large folders do not cause skew.
    """
    rank = F.row_number().over(
        Window.partitionBy("folder").orderBy(newest_first_sort_key())
    )
    return files.withColumn("place", rank).filter(F.col("place") <= n)


def open_latest_two_files(
    files: DataFrame,
    kind: ExportKind,
    parse_valid_files: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return the blocks of the latest two valid files per folder, flagging the newer ``is_new``.

    Folders with fewer than two valid files are omitted. ``parse_valid_files`` must return no rows
    for an invalid file. Files are parsed newest first. Older files are parsed only for folders
    that still have fewer than two, in batches of one, two, four and so on.
    """
    pending_files = files.filter(kind.selector()).select(*FILE_COLUMNS)
    parsed_batches = []
    for batch_size in chain([2], (2**exponent for exponent in count())):
        batch = checkpoint(
            get_latest_n_per_folder(pending_files, batch_size).withColumn(
                "kind", F.lit(kind.name)
            )
        )
        if parsed_batches and batch.isEmpty():
            break
        parsed_batches.append(
            checkpoint(parse_valid_files(fetch_selected_files(files, batch, [kind])))
        )
        valid_files = stack(*parsed_batches).select(*FILE_COLUMNS).distinct()
        latest_files = checkpoint(get_latest_n_per_folder(valid_files, 2))
        complete_folders = latest_files.filter("place = 2").select("folder")
        pending_files = pending_files.join(
            complete_folders, "folder", "left_anti"
        ).join(batch, "file_id", "left_anti")
    file_pairs = latest_files.join(complete_folders, "folder").selectExpr(
        "file_id", "place = 1 AS is_new"
    )
    return stack(*parsed_batches).join(
        broadcast_if_small(file_pairs, latest_files.count()), "file_id"
    )


def fetch_selected_files(
    files: DataFrame, selection_df: DataFrame, kinds: Sequence[ExportKind]
) -> DataFrame:
    """Filter ``files`` to those listed in ``selection_df`` for the given kinds.

    ``selection_df`` is a checkpointed DataFrame with ``kind`` and ``file_id``. The file name
    filter is pushed down to the scan, as are the IDs if there are few enough to broadcast.
    """
    selected_ids = selection_df.filter(
        F.col("kind").isin([kind.name for kind in kinds])
    ).select("file_id")
    matching_files = files.filter(reduce(or_, (kind.selector() for kind in kinds)))
    id_literals = [
        f"{file_id}L" for (file_id,) in selected_ids.dropna().head(BROADCAST_ROWS + 1)
    ]
    if len(id_literals) > BROADCAST_ROWS:
        return matching_files.join(selected_ids, "file_id", "left_semi")
    return matching_files.filter(f"file_id IN ({', '.join(id_literals) or 'NULL'})")


def _with_file_id(files: DataFrame) -> DataFrame:
    return files.selectExpr(
        "xxhash64(folder, file_name, modified, size) AS file_id",
        "TIMESTAMP_NTZ '1970-01-01' + modified * INTERVAL 1 MILLISECOND AS modified_at",
        "* EXCEPT (modified)",
    )


def _select_scan_columns(scan_df: DataFrame) -> DataFrame:
    return scan_df.selectExpr(
        "_metadata.file_path AS uri",
        "unix_millis(_metadata.file_modification_time) AS modified",
        "_metadata.file_size AS size",
        "content AS body",
    )


def _with_paths(files: DataFrame) -> DataFrame:
    """Derive all columns except ``body`` from metadata, so filters on them skip opening files."""
    path = F.url_decode(F.replace("uri", F.lit("+"), F.lit("%2B")))
    folder = F.regexp_replace(path, r"/[^/]*\z", "")
    name = F.substring_index(path, "/", -1)
    return _with_file_id(
        files.withColumns({"folder": folder, "file_name": name}).drop("uri")
    )


def _find_empty_files(scan_df: DataFrame) -> DataFrame:
    """Find zero-byte files, which Spark lists when planning a scan but returns no rows for."""
    spark = scan_df.sparkSession
    unread_files = filesystem.list_input_files(scan_df).subtract(
        scan_df.select("_metadata.file_path")
    )
    if len(uris := unread_files.head(BROADCAST_ROWS + 1)) > BROADCAST_ROWS:
        raise InputError("too many empty files for storage that tasks cannot list")
    modified_times = [
        (uri, filesystem.list_folder(spark, unquote(uri))[0].modified)
        for (uri,) in uris
    ]
    empty_files = spark.createDataFrame(modified_times, "uri string, modified long")
    return empty_files.selectExpr("*", "0L AS size", "X'' AS body")
