"""File metadata helpers for any Spark-accessible storage, using the Hadoop FileSystem API."""

import re
from contextlib import closing
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession


class Entry(NamedTuple):
    """Metadata for a file or folder. ``modified`` is in milliseconds since the Unix epoch."""

    name: str
    path: str
    modified: int
    size: int


def list_folder(spark: SparkSession, folder: str) -> list[Entry]:
    """List a folder's entries, including empty files.

    A file path returns the entry for that file, and a missing path returns an empty list.
    """
    fs, path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(path):
        return []
    return [
        Entry(
            s.getPath().getName(),
            s.getPath().toString(),
            s.getModificationTime(),
            s.getLen(),
        )
        for s in fs.listStatus(path)
    ]


def list_partition_values(spark: SparkSession, table: str, column: str) -> set[int]:
    """Return the values of an integer partition column from a table's partition directories."""
    fs, path = _get_filesystem_and_path(spark, table)
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(fs.listStatus(path))
    # Fetching the listing as a single string takes one JVM call instead of several per entry.
    listing = spark._jvm.org.apache.commons.lang3.ArrayUtils.toString(paths)
    return set(map(int, re.findall(rf"/{re.escape(column)}=(\d+)(?:,|\}}$)", listing)))


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at ``location``."""
    fs, path = _get_filesystem_and_path(spark, location)
    return fs.exists(path)


def create_marker(spark: SparkSession, location: str) -> None:
    """Create an empty marker file. Fails if it already exists."""
    fs, path = _get_filesystem_and_path(spark, location)
    fs.create(path, False).close()


def write_text(spark: SparkSession, location: str, text: str) -> None:
    """Write a small text file, overwriting any existing file."""
    fs, path = _get_filesystem_and_path(spark, location)
    with closing(fs.create(path, True)) as stream:
        stream.write(bytearray(text.encode()))


def read_text(spark: SparkSession, location: str) -> str | None:
    """Read a file written by :func:`write_text`, or return None if it does not exist."""
    fs, path = _get_filesystem_and_path(spark, location)
    if not fs.exists(path):
        return None
    with closing(fs.open(path)) as stream:
        return stream.readAllBytes().decode()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder to ``target``, which must not already exist."""
    fs, path = _get_filesystem_and_path(spark, target)
    if fs.exists(path) or not fs.rename(
        _get_filesystem_and_path(spark, source)[1], path
    ):
        raise OSError(f"could not move {source} to {target}")


def remove_folder(spark: SparkSession, folder: str) -> None:
    """Delete a folder recursively. Does nothing if it does not exist."""
    fs, path = _get_filesystem_and_path(spark, folder)
    fs.delete(path, True)


def list_input_files(scan_df: DataFrame) -> DataFrame:
    """Return the ``uri`` of each input file of a scan without transferring the list to Python."""
    spark = scan_df.sparkSession
    input_files = scan_df._jdf.inputFiles()
    java = spark._jvm.java
    object_array = spark.sparkContext._gateway.new_array(
        java.lang.Object, len(input_files)
    )
    java.lang.System.arraycopy(input_files, 0, object_array, 0, len(input_files))
    uris = java.util.Arrays.asList(object_array)
    string_encoder = getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    uris_df = DataFrame(
        spark._jsparkSession.createDataset(uris, string_encoder).toDF(), spark
    )
    return uris_df.selectExpr("replace(value, ':///', ':/') AS uri")


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, path = _get_filesystem_and_path(spark, location)
    return fs.makeQualified(path).toString()


def escape_glob(location: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", location)


def _get_filesystem_and_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
