"""Upserts into a plain Parquet table partitioned by a hash bucket of its key.

A write replaces only the affected buckets, using Spark's dynamic partition overwrite: new files
are staged alongside the existing ones and committed once the job succeeds. The table is readable
by any tool that supports partitioned Parquet. Concurrent writers are not supported.

Spark commits a bucket by deleting the old directory and then moving the staged one into place. A
job killed between these steps leaves the bucket missing, so the table tracks its buckets in a
metadata file. Reads fail while a bucket is missing, and the next writer completes the move.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casetally.errors import InputError
from casetally.operators.joins import size_aware_lookup
from casetally.sources import filesystem
from casetally.sources.sinks import write_table

BUCKET_COLUMN = "key_bucket"
_STAGING_PREFIX = ".spark-staging-"

# Sequential IDs issued together are also updated together, so bucket them by range.
BY_CASE_RANGE = "left(case_id, length(case_id) - 6)"
BY_ROW_RANGE = "row_no DIV 1000000"


class BucketedTable:
    """A hash-partitioned Parquet table at ``path`` that supports upserts on ``keys``.

    ``bucket_expr`` is the SQL expression hashed to assign a row's bucket, defaulting to the keys.
    Its value must be stable for a given key. The number of ``buckets`` is fixed at table creation.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        bucket_expr: str | None = None,
        buckets: int = 256,
    ):
        self._spark = spark
        self._path = path
        self._keys = list(keys)
        self._placed_by = bucket_expr
        self._note = f"{path}/_buckets"
        self._filled_note = f"{path}/_filled"
        self._buckets = int(filesystem.read_text(spark, self._note) or buckets)

    def placed_alike(self, path: str, keys: Sequence[str]) -> "BucketedTable":
        """Return a co-partitioned table that can be derived from this one bucket by bucket."""
        return BucketedTable(self._spark, path, keys, self._placed_by, self._buckets)

    def bucket(self) -> Column:
        """Return the expression that computes a row's bucket ID."""
        hash_exprs = [self._placed_by] if self._placed_by else self._keys
        key_hash = F.xxhash64(*(F.expr(expr).cast("string") for expr in hash_exprs))
        return F.pmod(key_hash, F.lit(self._buckets)).cast("int")

    def buckets_of(self, df: DataFrame) -> dict[int, int]:
        """Return a mapping of bucket ID to row count for ``df``."""
        return dict(df.groupBy(self.bucket()).count().collect())

    def read(
        self, buckets: Collection[int] | None = None, like: DataFrame | None = None
    ) -> DataFrame:
        """Read the whole table or the given buckets. The result is valid until the next write.

        If the table does not exist yet, ``like`` supplies the schema for an empty result.
        Raises :class:`InputError` if a bucket is missing.
        """
        if not self._exists():
            if like is None:
                raise InputError(f"nothing has been stored in {self._path} yet")
            return like.limit(0)
        if missing_buckets := self._gaps():
            raise InputError(
                f"{self._path} lacks the buckets {missing_buckets}; run its last change again"
            )
        df = self._spark.read.parquet(filesystem.escape_glob(self._path))
        return (
            df if buckets is None else df.filter(df[BUCKET_COLUMN].isin(*buckets))
        ).drop(BUCKET_COLUMN)

    def create(self, df: DataFrame) -> None:
        """Create the table from ``df``, overwriting any existing data."""
        existing_buckets = self._write(df, keep_other_buckets=False)
        if not existing_buckets:
            self._write_empty(0, df)
        self._note_filled(existing_buckets)
        filesystem.write_text(self._spark, self._note, str(self._buckets))

    def upsert(self, df: DataFrame, replacing: DataFrame | None = None) -> list[int]:
        """Upsert ``df`` by key and return the affected bucket IDs.

        If given, ``replacing`` must contain the keys in ``df`` plus any other keys to delete.
        Both DataFrames are evaluated multiple times.
        """
        self.recover()
        keys_df = df if replacing is None else replacing
        bucket_counts = self.buckets_of(keys_df)
        existing_df = self.read(bucket_counts, like=df).withColumn(
            "_task", F.spark_partition_id()
        )
        delete_keys_df = keys_df.select(*self._keys).distinct()
        max_key_count = sum(bucket_counts.values())
        unchanged_df = size_aware_lookup(
            existing_df, delete_keys_df, max_key_count, self._keys, "_task", "left_anti"
        ).drop("_task")
        self.rewrite(
            bucket_counts, unchanged_df.unionByName(df), may_empty=replacing is not None
        )
        return list(bucket_counts)

    def rewrite(
        self, buckets: Collection[int], df: DataFrame, may_empty: bool = False
    ) -> None:
        """Overwrite the given buckets with ``df``, which may be derived from this table.

        Set ``may_empty`` if a bucket could end up empty; detecting this takes an extra pass.
        """
        self.recover()
        if not self._exists():
            self.create(df)
        elif buckets:
            empty_buckets = set(buckets).difference(
                self.buckets_of(df) if may_empty else buckets
            )
            existing_buckets = self._write(df, keep_other_buckets=True)
            self._note_filled(existing_buckets - empty_buckets)
            for bucket in existing_buckets & empty_buckets:
                self._write_empty(bucket, df)

    def recover(self) -> None:
        """Complete a bucket commit interrupted by a killed job. Only the writer may call this.

        Raises :class:`InputError` if a missing bucket cannot be restored from staging.
        """
        for bucket in self._gaps():
            entries = filesystem.list_folder(self._spark, self._path)
            staging_dirs = [
                (entry.modified, entry.path)
                for entry in entries
                if entry.name.startswith(_STAGING_PREFIX)
            ]
            staged_path = (
                f"{max(staging_dirs)[1]}/{BUCKET_COLUMN}={bucket}"
                if staging_dirs
                else None
            )
            if not staged_path or not filesystem.exists(self._spark, staged_path):
                raise InputError(
                    f"{self._folder(bucket)} is lost; build the table anew"
                )
            filesystem.move(self._spark, staged_path, self._folder(bucket))

    def _gaps(self) -> list[int]:
        expected_buckets = (
            filesystem.read_text(self._spark, self._filled_note) or ""
        ).split()
        return (
            sorted(set(map(int, expected_buckets)) - self._present())
            if expected_buckets
            else []
        )

    def _present(self) -> set[int]:
        return filesystem.list_partition_values(self._spark, self._path, BUCKET_COLUMN)

    def _note_filled(self, buckets: Collection[int]) -> None:
        filesystem.write_text(
            self._spark, self._filled_note, " ".join(map(str, sorted(buckets)))
        )

    def _exists(self) -> bool:
        return bool(filesystem.read_text(self._spark, self._note))

    def _folder(self, bucket: int) -> str:
        return f"{self._path}/{BUCKET_COLUMN}={bucket}"

    def _write(self, df: DataFrame, keep_other_buckets: bool) -> set[int]:
        # Unlike repartitioning, rebalancing splits a skewed bucket across multiple tasks.
        rebalanced_df = df.withColumn(BUCKET_COLUMN, self.bucket()).hint(
            "rebalance", BUCKET_COLUMN
        )
        sorted_df = rebalanced_df.sortWithinPartitions(BUCKET_COLUMN, *self._keys)
        write_table(sorted_df, self._path, [BUCKET_COLUMN], keep_other_buckets)
        return self._present()

    def _write_empty(self, bucket: int, like: DataFrame) -> None:
        like.limit(0).write.parquet(self._folder(bucket), mode="overwrite")
