"""A persistent history of every case that has appeared in a folder's exports."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casetally.functions.text import trimmed
from casetally.operators.joins import first_per_key, lookup
from casetally.plans.drops.contents import find_unreadable_files
from casetally.sources.buckets import BY_CASE_RANGE, BucketedTable
from casetally.sources.drops import (
    FILE_COLUMNS,
    fetch_selected_files,
    newest_first_sort_key,
)
from casetally.sources.grids import parse_csv_grids, explode_grid_records
from casetally.sources.layouts import CASES
from casetally.workspace import checkpoint

_KEYS = ("folder", "case_id", "requester")
_DETAILS = ("gap", "advisor_comments")
_MONTH_PARTITION_EXPR = "left(string(modified_at), 7)"


class ExportHistory:
    """One row per folder, case id and requester, taken from the latest export that contains it.

    Weekly exports overlap and drop old cases; the history retains them. Loads are idempotent and
    order-independent. The ``sightings`` table has one row per key and file, and ``history`` is
    rebuilt from it for the buckets a load affects. Files are marked as loaded in the final step,
    so an interrupted load can simply be rerun.
    """

    def __init__(self, spark: SparkSession, folder: str, buckets: int = 256):
        make_table = partial(BucketedTable, spark, buckets=buckets)
        self._sightings = make_table(
            f"{folder}/sightings", [*_KEYS, "file_id"], BY_CASE_RANGE
        )
        self._history = self._sightings.placed_alike(f"{folder}/history", _KEYS)
        self._loaded = make_table(
            f"{folder}/loaded_files", ["file_id"], _MONTH_PARTITION_EXPR
        )

    def load(self, files: DataFrame) -> None:
        """Upsert the case exports in ``files`` that have not been loaded yet."""
        self._loaded.recover()
        file_ids = files.filter(CASES.selector()).select("file_id")
        new_files = file_ids.join(
            self._loaded.read(like=file_ids), "file_id", "left_anti"
        )
        new_files = checkpoint(new_files.withColumn("kind", F.lit(CASES.name)))
        grids = checkpoint(
            parse_csv_grids(fetch_selected_files(files, new_files, [CASES]))
        )
        affected_buckets = self._sightings.upsert(checkpoint(_sightings(grids)))
        self._history.rewrite(
            affected_buckets,
            _merge_history_records(self._sightings.read(affected_buckets)),
        )
        self._loaded.upsert(
            grids.filter("skipped = 0").select(*FILE_COLUMNS, "problem")
        )

    def history(self) -> DataFrame:
        """Return all cases; ``is_current`` flags those in their folder's latest readable export."""
        readable_files = self._loaded.read().filter("problem IS NULL")
        latest_files = readable_files.groupBy("folder").agg(
            F.min_by("file_id", newest_first_sort_key()).alias("newest")
        )
        return lookup(
            self._history.read(), latest_files, ["folder"], salt_by="*"
        ).selectExpr("* EXCEPT (newest)", "file_id = newest AS is_current")

    def unreadable_files(self) -> DataFrame:
        """Return the loaded files that could not be parsed, with the reason."""
        return find_unreadable_files(self._loaded.read())


def _sightings(grids: DataFrame) -> DataFrame:
    """Deduplicate each file by case id and requester, keeping the first record."""
    records = (
        explode_grid_records(grids, CASES.headers, FILE_COLUMNS)
        .withColumns({name: trimmed(name) for name in ("case_id", "requester")})
        .filter("case_id <> '' AND requester <> ''")
        .select(*FILE_COLUMNS, "case_id", "requester", *_DETAILS, "record_no")
    )
    return first_per_key(records, [*_KEYS, "file_id"], "record_no")


def _merge_history_records(occurrences: DataFrame) -> DataFrame:
    return (
        occurrences.groupBy(*_KEYS)
        .agg(
            F.min_by(F.struct("file_id", *_DETAILS), newest_first_sort_key()).alias(
                "newest"
            ),
            F.count("*").alias("file_count"),
            F.min("modified_at").alias("first_seen"),
            F.max("modified_at").alias("last_seen"),
        )
        .select(*_KEYS, "newest.*", "file_count", "first_seen", "last_seen")
    )
