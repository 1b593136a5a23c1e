"""A stored table of each case's current version, maintained by upserting incoming batches."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casetally.functions.text import normalize_text, is_present, trimmed
from casetally.sources.buckets import BY_CASE_RANGE, BY_ROW_RANGE, BucketedTable
from casetally.sources.sinks import run_concurrently
from casetally.workspace import checkpoint

_KEY_COLUMNS = ("case_id", "requester")
_VERSION_COLUMNS = ("row_no", "received_at", "gap", "resolver", "advisor_comments")


class CaseVersions:
    """Track the latest version per case id and requester, by ``received_at`` and then ``row_no``.

    The ``versions`` table is deduplicated by ``row_no``, so batches may arrive out of order,
    overlap, contain duplicates or be replayed. ``current`` is rebuilt from it for the affected
    buckets only. It stays readable after an interrupted merge; retry that batch to recover.
    """

    def __init__(self, spark: SparkSession, folder: str, buckets: int = 256):
        self._spark = spark
        make_table = partial(BucketedTable, spark, buckets=buckets)
        self._versions = make_table(f"{folder}/versions", ["row_no"], BY_CASE_RANGE)
        self._current = self._versions.placed_alike(f"{folder}/current", _KEY_COLUMNS)
        self._quarantine = make_table(f"{folder}/quarantine", ["row_no"], BY_ROW_RANGE)

    def merge(self, batch: DataFrame) -> None:
        """Upsert a batch by case id and requester, quarantining rows that lack either key."""
        deduplicated = checkpoint(batch.dropDuplicates(["row_no"]))
        has_valid_key = (is_present("case_id") & is_present("requester")).eqNullSafe(
            True
        )
        steps = {
            "usable": partial(self._merge_usable, deduplicated.filter(has_valid_key)),
            "others": partial(
                self._quarantine.upsert, deduplicated.filter(~has_valid_key)
            ),
        }
        run_concurrently(self._spark, steps)

    def current(self) -> DataFrame:
        """Return the current version per key, with its ``first_row_no`` and ``version_count``."""
        return self._current.read()

    def quarantine(self) -> DataFrame:
        """Return the rows quarantined for a missing case id or requester."""
        return self._quarantine.read()

    def _merge_usable(self, valid_rows: DataFrame) -> None:
        versions = valid_rows.select(
            trimmed("case_id"), normalize_text("requester"), *_VERSION_COLUMNS
        )
        affected_buckets = self._versions.upsert(
            versions.toDF(*_KEY_COLUMNS, *_VERSION_COLUMNS)
        )
        self._current.rewrite(
            affected_buckets,
            _get_latest_versions(self._versions.read(affected_buckets)),
        )


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    return (
        versions.groupBy(*_KEY_COLUMNS)
        .agg(
            F.max_by(
                F.struct(*_VERSION_COLUMNS), F.struct("received_at", "row_no")
            ).alias("latest"),
            F.min("row_no").alias("first_row_no"),
            F.count("*").alias("version_count"),
        )
        .select(*_KEY_COLUMNS, "latest.*", "first_row_no", "version_count")
    )
