"""Base class for live tables: a single streaming query with idempotent micro-batch writes."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from casetally.errors import InputError
from casetally.operators.joins import stack
from casetally.sources import filesystem
from casetally.sources.buckets import BucketedTable
from casetally.sources.sinks import Tables, read_with_schema_of, run_concurrently


class BucketSpec(NamedTuple):
    """Keys and bucketing configuration for a :class:`~casetally.sources.buckets.BucketedTable`."""

    keys: Sequence[str]
    placed_by: str | None = None
    buckets: int = 256


class LiveTable(ABC):
    """An incrementally maintained result whose checkpoint and tables are stored in ``folder``.

    Per-key state lives in Spark's state store, and each batch emits new totals only for the keys
    it updated. Those totals are upserted, while appended rows go to one partition per batch, so
    replaying a batch after a restart neither loses nor double-counts data.

    No watermarks are used: these are reporting figures, so late data must always be counted.
    """

    keyed: Mapping[str, BucketSpec] = {}

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder
        self.tables = {
            name: BucketedTable(spark, f"{folder}/{name}", *spec)
            for name, spec in self.keyed.items()
        }

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> Tables:
        """Build the streaming DataFrames, keyed by the :meth:`apply` parameter each one feeds."""

    @abstractmethod
    def apply(self, batch_id: int, **outputs: DataFrame) -> None:
        """Write one micro-batch's changes. Must be idempotent under full or partial replay."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result as of the last completed batch. Call again after each new batch."""

    def start(self, *streams: DataFrame, **trigger) -> StreamingQuery:
        """Start or resume the query. ``trigger`` is passed to ``DataStreamWriter.trigger``."""
        if self._has("_batch") and not self._has("_stream"):
            raise InputError(f"the tables in {self._folder} have lost their checkpoint")
        for table in self.tables.values():
            table.recover()
        outputs = self.prepare(*streams).items()
        writer = (
            stack(*(df.select(F.struct("*").alias(name)) for name, df in outputs))
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self._folder}/_stream")
            .foreachBatch(self._take_batch)
        )
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, *streams: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start(*streams, availableNow=True).awaitTermination()

    def read(self, name: str) -> DataFrame:
        """Read a keyed or append-only table by name."""
        if name in self.tables:
            return self.tables[name].read()
        df = self._spark.read.parquet(filesystem.escape_glob(f"{self._folder}/{name}"))
        return df.drop("stream_batch")

    def append(self, name: str, batch_id: int, df: DataFrame) -> None:
        """Write a batch's partition of an append-only table, overwriting any earlier attempt."""
        df.write.parquet(
            f"{self._folder}/{name}/stream_batch={batch_id}", mode="overwrite"
        )

    def at_once(self, *writes: Callable[[], object]) -> None:
        """Run writes to independent tables concurrently."""
        run_concurrently(
            self._spark, {str(index): write for index, write in enumerate(writes)}
        )

    def _has(self, name: str) -> bool:
        return filesystem.exists(self._spark, f"{self._folder}/{name}")

    def _take_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Materialize the batch so the state is updated only once. Read it back with our own
        # session, which, unlike the stream's, uses adaptive query execution.
        batch_df.write.parquet(f"{self._folder}/_batch", mode="overwrite")
        staged_df = read_with_schema_of(self._spark, f"{self._folder}/_batch", batch_df)
        outputs = {
            name: staged_df.filter(F.isnotnull(name)).select(f"{name}.*")
            for name in staged_df.columns
        }
        self.apply(batch_id, **outputs)
