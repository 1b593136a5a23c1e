"""Tests for tables persisted across runs: merges, replays, failed writes and partial rewrites."""

from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from casetally.errors import InputError
from casetally.operators import joins
from casetally.plans.cases.restatement import build_weekly_counts, refresh_weekly_counts
from casetally.plans.cases.versions import CaseVersions
from casetally.plans.weekly import queries as weekly
from casetally.plans.weekly.site_packs import publish_packs
from casetally.sources.buckets import BucketedTable
from tests.support.compare import (
    assert_same_rows,
    make_df,
    from_arrow,
    collect_rows,
    spark_settings,
)
from tests.support.odd_tables import to_arrow_table


@pytest.mark.parametrize("broadcast_rows", [0, 100])
def test_upserts_and_deletes_across_restarts(
    spark, tmp_path, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    expected = {}
    for run_no in range(6):
        table = BucketedTable(
            spark, str(tmp_path / "stock"), ["item"], buckets=16 + run_no
        )
        changes = [(f"item {run_no % 4}", run_no % 5), (None, run_no % 5)]
        changes_df = make_df(spark, "item amount", changes)
        table.upsert(changes_df.filter("amount > 0"), replacing=changes_df)
        expected |= dict(changes)
        assert_same_rows(table.read(), [row for row in expected.items() if row[1]])
    assert pq.read_table(tmp_path / "stock").num_rows == 3


def test_failed_upsert_leaves_table_unchanged_and_can_be_retried(spark, tmp_path):
    table = BucketedTable(spark, str(tmp_path), ["id"], buckets=4)
    with pytest.raises(InputError):
        table.read()
    table.upsert(spark.range(20).selectExpr("id", "'first' AS value"))
    failing_df = spark.range(20).selectExpr(
        "id", "IF(id < 19, 'lost', raise_error('cut')) AS value"
    )
    with pytest.raises(Exception, match="cut"):
        table.upsert(failing_df)
    assert_same_rows(table.read(), [(n, "first") for n in range(20)])
    table.upsert(spark.range(5, 25).selectExpr("id", "'second' AS value"))
    assert_same_rows(
        table.read(), [(n, "first" if n < 5 else "second") for n in range(25)]
    )


@pytest.mark.parametrize("buckets", [1, 4])
def test_crash_during_bucket_commit_loses_no_rows(spark, tmp_path, buckets):
    table = BucketedTable(spark, str(tmp_path), ["id"], buckets=buckets)
    table.upsert(spark.range(20).selectExpr("id", "'first' AS value"))
    changes_df = spark.range(15, 25).selectExpr("id", "'second' AS value")
    bucket_dir = f"key_bucket={table.upsert(changes_df)[0]}"
    # Simulate a crash after Spark deletes the old partition but before it moves the new one in.
    staging_dir = tmp_path / ".spark-staging-killed"
    staging_dir.mkdir()
    (tmp_path / bucket_dir).rename(staging_dir / bucket_dir)

    with pytest.raises(InputError, match="run its last change again"):
        table.read()
    table.upsert(changes_df)
    assert_same_rows(
        table.read(), [(n, "first" if n < 15 else "second") for n in range(25)]
    )


def test_missing_bucket_is_not_treated_as_empty(spark, tmp_path):
    table = BucketedTable(spark, str(tmp_path / "table"), ["id"], buckets=4)
    table.upsert(spark.range(20))
    (tmp_path / "table" / "key_bucket=2").rename(tmp_path / "elsewhere")
    with pytest.raises(InputError, match="key_bucket=2 is lost"):
        table.upsert(spark.range(20, 40))


def test_case_versions_handle_late_overlapping_and_replayed_batches(spark, tmp_path):
    columns = ("row_no", "case_id", "requester", "received_at", "gap")
    monday = datetime(2026, 11, 2)
    friday = datetime(2026, 11, 6)
    rows = [
        (1, "07", "Ann", friday, "Process"),
        (2, " 07", "ann", friday, None),
        (3, "07", "ANN ", monday, "Tooling"),
        (4, "07", "ann", None, "Old"),
        (5, "7", "ann", None, "Other"),
        (6, "N/A ", "ann", monday, "No id"),
    ]
    cases_df = from_arrow(
        spark, to_arrow_table("cases", [dict(zip(columns, row)) for row in rows])
    )
    for batch_row_nos in ([2, 6], [3, 4, 5, 6], [1, 2, 3], [2, 6]):
        versions = CaseVersions(spark, str(tmp_path))
        versions.merge(
            cases_df.union(cases_df.limit(3)).filter(
                F.col("row_no").isin(batch_row_nos)
            )
        )
    assert_same_rows(
        versions.current().drop("resolver", "advisor_comments"),
        [("07", "ann", 2, friday, None, 1, 4), ("7", "ann", 5, None, "Other", 5, 1)],
    )
    assert collect_rows(versions.quarantine().select("row_no")) == [(6,)]


def test_refresh_rewrites_only_affected_partitions_and_is_idempotent(spark, tmp_path):
    def make_cases_df(day, *case_dates):
        metadata = {"received_at": datetime(2026, 12, day)}
        rows = [
            {"row_no": n, "case_date": value} | metadata
            for n, value in enumerate(case_dates, 9 * day)
        ]
        return from_arrow(spark, to_arrow_table("cases", rows))

    def list_parquet_files():
        return set((tmp_path / "counts").rglob("*.parquet"))

    path = str(tmp_path / "counts")
    build_weekly_counts(make_cases_df(1, "2026-11-03", "2026-11-10", "bad"), path)
    initial_files = list_parquet_files()
    new_cases_df = make_cases_df(2, "2026-11-11", None)
    refresh_weekly_counts(new_cases_df, path)
    refreshed_files = list_parquet_files()
    assert {file.parent.name for file in initial_files & refreshed_files} == {
        "week_start=2026-11-02"
    }

    rerun_df = refresh_weekly_counts(new_cases_df, path).select(
        "week_start", "case_count"
    )
    assert_same_rows(
        rerun_df, [(date(2026, 11, 2), 1), (date(2026, 11, 9), 2), (None, 2)]
    )
    assert list_parquet_files() == refreshed_files


def test_refresh_counts_each_case_once_regardless_of_received_at(spark, tmp_path):
    timestamps = [datetime(2026, 12, 5)] * 2 + [
        datetime(2026, 12, 1),
        None,
        datetime(2026, 12, 9),
    ]
    rows = [
        {"row_no": n, "case_date": "2026-11-03", "received_at": t}
        for n, t in enumerate(timestamps)
    ]
    cases_df = from_arrow(spark, to_arrow_table("cases", rows))
    path = str(tmp_path / "counts")
    build_weekly_counts(cases_df.filter("row_no = 0"), path)
    for batch_df, previous_count in ((cases_df.filter("row_no > 0"), 1), (cases_df, 5)):
        refreshed_df = refresh_weekly_counts(batch_df, path)
        assert collect_rows(
            refreshed_df.select("case_count", "earlier_case_count")
        ) == [(5, previous_count)]


def test_backfill_removes_stale_week_partitions(spark, sample_dir, odd_dir, tmp_path):
    weekly.scorecard_backfill(spark, sample_dir, str(tmp_path))
    rerun_df = weekly.scorecard_backfill(spark, odd_dir, str(tmp_path))
    assert_same_rows(rerun_df, collect_rows(weekly.scorecard_backfill(spark, odd_dir)))


def test_small_merge_avoids_full_table_scan(spark, tmp_path):
    def merge_range(start, end):
        batch_df = spark.range(start, end, numPartitions=1).selectExpr(
            *(
                "id AS row_no",
                "string(id * 200) AS case_id",
                "sha2(string(id), 256) AS requester",
            ),
            *(f"'x' AS {name}" for name in ("gap", "resolver", "advisor_comments")),
            "TIMESTAMP_NTZ '2026-12-01' AS received_at",
        )
        CaseVersions(spark, str(tmp_path)).merge(batch_df)

    def get_bytes_read():
        fs_stats = spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
        return sum(stats.getBytesRead() for stats in fs_stats)

    # Disable vectored reads, which Hadoop's filesystem statistics do not count.
    with spark_settings(spark, {"parquet.hadoop.vectored.io.enabled": "false"}):
        merge_range(0, 200_000)
        table_bytes = sum(file.stat().st_size for file in tmp_path.rglob("*.parquet"))
        bytes_before = get_bytes_read()
        merge_range(199_000, 201_000)
        assert 0 < get_bytes_read() - bytes_before < 0.25 * table_bytes


def test_backfill_is_idempotent(spark, odd_dir, tmp_path):
    expected = collect_rows(weekly.scorecard_backfill(spark, odd_dir, str(tmp_path)))
    assert_same_rows(weekly.scorecard_backfill(spark, odd_dir, str(tmp_path)), expected)


def test_packs_preserve_special_characters_and_overwrite_previous_output(
    spark, tmp_path
):
    sites = ["a/b", "a_b", "..", "Drûm", "x" * 400, None, "UNKNOWN"]
    texts = ['"', '""', "a\r\nb\rc\n", " N/A ", "N/A", '\\"\\', "#x", "\x00", ",👍"]
    texts.append("long " * 20_000)
    rows = [(site, text) for site in sites for text in texts]
    path = str(tmp_path / "packs")
    publish_packs(make_df(spark, "site question", [("closed site", "old")]), path)
    assert_same_rows(publish_packs(make_df(spark, "site question", rows), path), rows)
    assert len(list(Path(path).glob("pack=*"))) == 6
