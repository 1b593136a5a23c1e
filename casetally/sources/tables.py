"""Read warehouse tables, stored as ``<table>.parquet`` datasets in a single directory."""

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from casetally.errors import InputError
from casetally.sources import filesystem


def has_table(spark: SparkSession, tables_dir: str, name: str) -> bool:
    """Return whether the named table exists in ``tables_dir``."""
    return filesystem.exists(spark, _table_path(tables_dir, name))


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a table, raising :class:`InputError` if it does not exist."""
    if not has_table(spark, tables_dir, name):
        raise InputError(f"no table {name} in {tables_dir}")
    return spark.read.parquet(filesystem.escape_glob(_table_path(tables_dir, name)))


def read_tables(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    """Read the named tables and return them in the given order."""
    return [read_table(spark, tables_dir, name) for name in names]


def read_repartitioned(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a table, repartitioning by ``row_no`` if needed for expensive per-row processing.

    See :func:`repartition_for_parallelism`.
    """
    return repartition_for_parallelism(read_table(spark, tables_dir, name), "row_no")


def repartition_for_parallelism(
    df: DataFrame, partition_col: str, bytes_per_task: int = 2 * 2**20
) -> DataFrame:
    """Repartition a table with few input files so expensive per-row processing uses more cores.

    Return ``df`` unchanged if it is very small or has at least as many files as there are cores.
    """
    spark, paths = df.sparkSession, df.inputFiles()
    num_cores = spark.sparkContext.defaultParallelism
    if len(paths) >= num_cores:
        return df
    total_bytes = sum(
        file.size
        for path in paths
        for file in filesystem.list_folder(spark, unquote(path))
    )
    num_partitions = min(num_cores, total_bytes // bytes_per_task)
    return (
        df.repartition(num_partitions, partition_col)
        if num_partitions > len(paths)
        else df
    )


def _table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir}/{name}.parquet"
