"""Ingest case and resolution exports as they arrive in drop folders."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casetally.operators.joins import lookup
from casetally.plans.drops.contents import find_unreadable_files
from casetally.sources.drops import newest_first_sort_key
from casetally.sources.grids import parse_csv_grids, explode_grid_records
from casetally.sources.layouts import CASES, RESOLUTIONS
from casetally.sources.sinks import Tables
from casetally.streaming.live_table import BucketSpec, LiveTable
from casetally.workspace import checkpoint

_SERIES_KEYS = ("folder", "kind")


class ExportIngest(LiveTable):
    """Appends each file's records to the ``cases`` or ``resolutions`` table exactly once.

    Unreadable files go to ``quarantine``. The result is the ``ledger`` of all processed files, where
    ``is_newest`` flags the latest export per folder and kind, as tracked in the ``newest`` table.
    """

    keyed = {"newest": BucketSpec(_SERIES_KEYS, buckets=8)}

    def prepare(self, files: DataFrame) -> Tables:
        exports = files.filter(CASES.selector() | RESOLUTIONS.selector())
        latest_file_id = F.min_by("file_id", newest_first_sort_key()).alias("newest_id")
        latest_exports = exports.groupBy("folder", _export_kind()).agg(latest_file_id)
        return {"unseen": exports.dropDuplicates(["file_id"]), "newest": latest_exports}

    def apply(self, batch_id: int, unseen: DataFrame, newest: DataFrame) -> None:
        grids = checkpoint(parse_csv_grids(unseen))
        outputs = {
            kind.name: explode_grid_records(
                grids.filter(kind.selector()), kind.headers, ["file_id"]
            )
            for kind in (CASES, RESOLUTIONS)
        }
        outputs["quarantine"] = find_unreadable_files(grids)
        outputs["ledger"] = grids.filter("skipped = 0").select(
            *("file_id", "folder", _export_kind()),
            F.expr("IF(problem IS NULL, 'loaded', 'rejected') AS status"),
            F.expr("coalesce(record_count, 0L) AS record_count"),
        )
        append_jobs = (
            partial(self.append, name, batch_id, df) for name, df in outputs.items()
        )
        self.at_once(*append_jobs, partial(self.tables["newest"].upsert, newest))

    def result(self) -> DataFrame:
        ledger = lookup(
            self.read("ledger"), self.read("newest"), _SERIES_KEYS, salt_by="file_id"
        )
        return ledger.selectExpr(
            "* EXCEPT (newest_id)", "file_id <=> newest_id AS is_newest"
        )


def _export_kind() -> Column:
    return (
        F.when(CASES.selector(), CASES.name).otherwise(RESOLUTIONS.name).alias("kind")
    )
