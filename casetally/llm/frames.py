"""DataFrame and column helpers shared by the text operators."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import AbstractContextManager, ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casetally.operators.columns import quoted
from casetally.sources import filesystem
from casetally.workspace import discard, new_scratch_path

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_CHECKSUM_RETRY_CONF = (
    "spark.sql.shuffle.orderIndependentChecksum.enableFullRetryOnMismatch"
)
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_intermediates: ContextVar[ExitStack] = ContextVar("intermediates")


def column(name: str) -> Column:
    """Return the top-level column with this exact name, even if it contains a dot."""
    return F.col(quoted(name))


def text_or_empty(name: str) -> Column:
    """Cast a column to string, mapping null to an empty string and invalid UTF-8 to U+FFFD."""
    return F.coalesce(F.make_valid_utf8(column(name).cast("string")), F.lit(""))


def passthrough_columns(keep: Sequence[str], added: Iterable[str]) -> list[Column]:
    """Return the ``keep`` columns, excluding any named in ``added`` (case-insensitive)."""
    added_names = {name.lower() for name in added}
    return [column(name) for name in keep if name.lower() not in added_names]


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize ``df`` to shared storage and read it back, so it survives executor loss.

    Unlike a checkpoint, the table has a known size and supports column pruning. Upstream shuffle
    files are no longer needed and are released immediately. Partial output is deleted on failure.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, purpose)
    with ExitStack() as cleanup, _temporarily_enable(spark, _SHUFFLE_CLEANUP_CONF):
        cleanup.callback(discard, spark, path)
        with _limit_arrow_batch_size(spark):
            df.write.parquet(path)
        _intermediates.get(ExitStack()).push(cleanup.pop_all())
    return spark.read.schema(df.schema).parquet(filesystem.escape_glob(path))


def materialize_with_cleanup(build: Callable[[], DataFrame], purpose: str) -> DataFrame:
    """Materialize the result of ``build``, then delete the intermediate tables it wrote.

    Cleanup also runs on failure, so retries do not accumulate copies of the corpus.
    """
    with ExitStack() as cleanup:
        token = _intermediates.set(cleanup)
        try:
            df = build()
        finally:
            _intermediates.reset(token)
        return stored(df, purpose)


def with_partition_row_number(df: DataFrame, name: str) -> DataFrame:
    """Prepend a row number that is consecutive within a partition and stable across task retries.

    File scans have a deterministic row order. Shuffled rows do not, so they are sorted first.
    """
    if "Exchange" in df._jdf.queryExecution().executedPlan().toString():
        df = df.sortWithinPartitions(F.xxhash64(*map(column, df.columns)))
    return df.select(F.monotonically_increasing_id().alias(name), "*")


def shuffle_checksum_retries(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which Spark never mixes shuffle output from mismatched task attempts."""
    return _temporarily_enable(spark, _CHECKSUM_RETRY_CONF)


@contextmanager
def _limit_arrow_batch_size(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap the Arrow batch size, unless the session already configures it.

    Several off-heap copies of each batch are held while it is transferred to Python.
    """
    was_unset = spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None
    if was_unset:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, "4m")
    try:
        yield
    finally:
        if was_unset:
            spark.conf.unset(_ARROW_BATCH_BYTES_CONF)


@contextmanager
def _temporarily_enable(spark: SparkSession, setting: str) -> Iterator[None]:
    """Enable a boolean Spark setting for the duration of the context.

    Only a thread that finds it disabled modifies it, so a race cannot leave it enabled.
    """
    was_disabled = spark.conf.get(setting).lower() == "false"
    if was_disabled:
        spark.conf.set(setting, "true")
    try:
        yield
    finally:
        if was_disabled:
            spark.conf.set(setting, "false")
