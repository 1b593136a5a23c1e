"""List and read a directory tree on the executors, so no single process holds all of its paths.

Spark's built-in file source keeps every path on the driver and returns no rows for empty files.
This module traverses the tree breadth-first, with one Spark job per level, and returns the listing
as a regular DataFrame. File contents are read later, only for rows that remain after filtering.

Executors access storage through Arrow: a mounted file system, HDFS, S3, GCS or Azure.
"""

import re
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import BinaryType, StructField, StructType

from casetally.operators.crosstab import single_row_df
from casetally.operators.joins import stack
from casetally.workspace import checkpoint

_ENTRY_SCHEMA = pa.schema(
    {
        "folder": pa.string(),
        "file_name": pa.string(),
        "modified": pa.int64(),
        "size": pa.int64(),
    }
)
_URI_PATTERN = re.compile(r"([^:/]+):(?://([^/]*))?(.*)", re.DOTALL)
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_TASKS_PER_CORE = 4
_TASK_BYTES = 64 * 2**20
_BATCH_BYTES = 8 * 2**20
_MAX_VALUE_BYTES = 2**31 - 1


class _FileSystemCache:
    """Cache of Arrow file systems, keyed by scheme and host so that each is opened only once."""

    def __init__(self):
        self._opened: dict[str, tuple[fs.FileSystem, str]] = {}

    def locate(self, location: str) -> tuple[fs.FileSystem, str]:
        scheme, host, path = _URI_PATTERN.fullmatch(location).groups("")
        root_uri = f"{_ARROW_SCHEMES.get(scheme, scheme)}://{host}/"
        if root_uri not in self._opened:
            self._opened[root_uri] = fs.FileSystem.from_uri(root_uri)
        filesystem, prefix = self._opened[root_uri]
        return filesystem, prefix.rstrip("/") + path


def can_list(root: str) -> bool:
    """Return whether Arrow can find a directory at ``root``, which must include a URI scheme."""
    try:
        filesystem, path = _FileSystemCache().locate(root)
        return filesystem.get_file_info(path).type == fs.FileType.Directory
    except (OSError, pa.ArrowException):
        return False


def list_files(spark: SparkSession, root: str, recursive: bool = True) -> DataFrame:
    """Return a snapshot of each file's ``folder``, ``file_name``, ``modified`` (ms) and ``size``.

    As in Spark, files and folders whose names start with an underscore or a dot are skipped.
    """
    folders = single_row_df(spark).select(F.lit(root).alias("folder"))
    folder_count = 1
    files_by_level = []
    while folder_count:
        num_partitions = min(
            folder_count, _TASKS_PER_CORE * spark.sparkContext.defaultParallelism
        )
        partitioned_df = folders.repartition(num_partitions, "folder")
        entries = checkpoint(
            partitioned_df.mapInArrow(_list_folders, from_arrow_schema(_ENTRY_SCHEMA))
        )
        files_by_level.append(entries.where("size IS NOT NULL"))
        folders = entries.where("size IS NULL").selectExpr(
            "folder || '/' || file_name AS folder"
        )
        folder_count = folders.count() if recursive else 0
    return stack(*files_by_level)


def read_file_contents(files: DataFrame) -> DataFrame:
    """Add each file's contents as ``body``. Files deleted since the listing are read as empty."""
    file_count, total_bytes = files.selectExpr(
        "count(*)", "coalesce(sum(size), 0)"
    ).first()
    parallelism = files.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(file_count, max(parallelism, total_bytes // _TASK_BYTES)) or 1
    schema = StructType([*files.schema, StructField("body", BinaryType())])
    return files.repartition(num_partitions, "folder", "file_name").mapInArrow(
        _read_files, schema
    )


def _list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the entries of each folder. Subfolders have a null ``size``."""
    fs_cache = _FileSystemCache()
    for folder in (
        folder for batch in batches for folder in batch["folder"].to_pylist()
    ):
        filesystem, path = fs_cache.locate(folder)
        entries = [
            (
                folder,
                info.base_name,
                (info.mtime_ns or 0) // 10**6,
                info.size if info.is_file else None,
            )
            for info in filesystem.get_file_info(
                fs.FileSelector(path, allow_not_found=True)
            )
            if info.type in (fs.FileType.File, fs.FileType.Directory)
            and not info.base_name.startswith(("_", "."))
        ]
        yield pa.RecordBatch.from_struct_array(
            pa.array(entries, pa.struct(_ENTRY_SCHEMA))
        )


def _read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield file contents in batches of about ``_BATCH_BYTES``. Larger files are not split."""
    fs_cache = _FileSystemCache()
    for batch in batches:
        bodies, buffered_bytes = [], 0
        for end, file in enumerate(
            batch.select(["folder", "file_name"]).to_pylist(), 1
        ):
            bodies.append(
                _read_bytes(*fs_cache.locate(f"{file['folder']}/{file['file_name']}"))
            )
            buffered_bytes += len(bodies[-1])
            if buffered_bytes >= _BATCH_BYTES or end == len(batch):
                metadata_batch = batch[end - len(bodies) : end]
                yield metadata_batch.append_column(
                    "body", pa.array(bodies, pa.binary())
                )
                bodies, buffered_bytes = [], 0


def _read_bytes(filesystem: fs.FileSystem, path: str) -> bytes:
    try:
        with filesystem.open_input_file(path) as file:
            if file.size() > _MAX_VALUE_BYTES:
                raise OSError(f"{path} has more than the 2 GB that one value can hold")
            return file.read()
    except FileNotFoundError:
        return b""
