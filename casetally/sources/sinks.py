"""Write a report as a directory with one dataset per named table."""

from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from casetally.operators.columns import quoted
from casetally.sources import filesystem

Result = TypeVar("Result")
Tables = dict[str, DataFrame]

# A CSV dialect that round-trips quotes, commas, line breaks and surrounding whitespace.
CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    keep_other_partitions: bool = False,
) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and read it back.

    With ``keep_other_partitions``, use dynamic partition overwrite to replace only the partitions
    present in ``df``.
    """
    writer = df.write.partitionBy(*partition_by) if partition_by else df.write
    overwrite_mode = "dynamic" if keep_other_partitions else "static"
    writer.option("partitionOverwriteMode", overwrite_mode).parquet(
        path, mode="overwrite"
    )
    return read_with_schema_of(df.sparkSession, path, df)


def read_with_schema_of(spark: SparkSession, path: str, df: DataFrame) -> DataFrame:
    """Read the Parquet table at ``path`` with the schema of ``df``, even if it has no data files."""
    stored_df = spark.read.schema(df.schema).parquet(filesystem.escape_glob(path))
    return (
        stored_df
        if stored_df.columns == df.columns
        else stored_df.select(*map(quoted, df.columns))
    )


def run_concurrently(
    spark: SparkSession, jobs: Mapping[str, Callable[[], Result]]
) -> dict[str, Result]:
    """Run independent Spark jobs concurrently so that small jobs do not leave cores idle."""

    def inherit_job_group(job: Callable[[], Result]) -> Callable[[], Result]:
        # Each thread needs its own copy of the caller's job group and scheduler pool.
        return inheritable_thread_target(spark)(job)

    with ThreadPoolExecutor(max(len(jobs), 1)) as pool:
        futures = {
            name: pool.submit(inherit_job_group(job)) for name, job in jobs.items()
        }
    return {name: future.result() for name, future in futures.items()}


class ReportWriter:
    """Writes a report's tables, overwriting tables of the same name from the previous run.

    Nothing else in the output directory is modified. Reports covering many drop folders pass
    ``sort_by`` so that readers filtering on one folder can skip data using Parquet statistics.
    Partitioning by drop folder would create millions of small files.
    """

    def __init__(
        self, spark: SparkSession, output_dir: str, sort_by: Sequence[str] = ()
    ):
        self._spark = spark
        self._output_dir = output_dir
        self._sort_by = list(sort_by)
        self.tables: Tables = {}

    def write(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write one table and read it back for use by downstream tables."""
        if self._sort_by:
            df = df.sortWithinPartitions(*partition_by, *self._sort_by)
        self.tables[name] = write_table(df, f"{self._output_dir}/{name}", partition_by)
        return self.tables[name]

    def write_all(self, builders: Mapping[str, Callable[[], DataFrame]]) -> Tables:
        """Build and write independent tables concurrently."""

        def build_and_write(name: str) -> DataFrame:
            return self.write(name, builders[name]())

        jobs = {name: partial(build_and_write, name) for name in builders}
        return run_concurrently(self._spark, jobs)
