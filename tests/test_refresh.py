"""Test incremental report refresh against a full run. All test files are synthetic."""

import os
from pathlib import Path

import pytest

from casetally import cli, settings
from casetally.plans.drops import refresh, reports
from casetally.sources.buckets import BucketedTable
from casetally.sources.drops import scan_drop_folders
from casetally.sources.layouts import CASE_HEADERS, ENRICHED_CASES, RESOLUTION_HEADERS
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.files import csv_bytes, drop

RESOLUTIONS = csv_bytes([RESOLUTION_HEADERS.values(), ["1", "ann", "m1", "Trace"]])


def cases(row_count):
    return csv_bytes(
        [CASE_HEADERS.values(), *([n, "ann", "Skill", "m1"] for n in range(row_count))]
    )


def collect_refresh_log(tables):
    return {
        Path(row[0]).name: row[1:6]
        for row in collect_rows(tables[refresh.REFRESH_LOG_TABLE])
    }


def test_refresh_reprocesses_only_changed_folders_and_matches_full_run(spark, tmp_path):
    root = tmp_path / "drops"
    output = tmp_path / "out"

    def run_refresh():
        files_df = scan_drop_folders(spark, str(root))
        return refresh.refresh(refresh.rates(), files_df, str(output), buckets=64)

    def list_parquet_files():
        return set((output / "Source_Data").rglob("*.parquet"))

    for team in ("same", "old upload", "newer", "broken", "gone"):
        drop(root / team, "case_data_1.csv", cases(2))
        drop(root / team, "resolution_data_1.csv", RESOLUTIONS)
    drop(root / "mended", "case_data_1.csv", cases(1))
    run_refresh()
    first_run_files = list_parquet_files()

    drop(root / "old upload", "case_data_0.csv", cases(9), 1_000)
    drop(root / "newer", "case_data_2.csv", cases(3), 3_000)
    drop(root / "broken", "case_data_2.csv", b"", 3_000)
    drop(root / "mended", "resolution_data_1.csv", RESOLUTIONS)
    drop(root / "new", "notes.txt", b"hello")
    for file in (root / "gone").iterdir():
        file.unlink()
    full_run_tables = reports.rate_reports(
        scan_drop_folders(spark, str(root)), str(tmp_path / "fresh")
    )
    # Size and mtime are unchanged, so the corruption is only detected if the file is read.
    drop(root / "same", "case_data_1.csv", b"\xff" * len(cases(2)))

    tables = run_refresh()
    assert collect_refresh_log(tables) == {
        "same": (True, True, False, 2, 2),
        "old upload": (True, True, False, 2, 2),
        "newer": (True, True, True, 2, 3),
        "broken": (True, False, True, 2, 0),
        "mended": (False, True, True, 0, 1),
        "new": (False, False, False, 0, 0),
    }
    for name, expected_df in full_run_tables.items():
        assert tables[name].columns == expected_df.columns
        assert_same_rows(tables[name], collect_rows(expected_df))

    second_run_files = list_parquet_files()
    assert first_run_files & second_run_files
    assert not any(
        reprocessed
        for _, _, reprocessed, _, _ in collect_refresh_log(run_refresh()).values()
    )
    assert list_parquet_files() == second_run_files


def test_settings_change_or_interrupted_write_triggers_full_refresh(
    spark, tmp_path, monkeypatch
):
    def make_enriched_csv(case_id):
        return csv_bytes(
            [ENRICHED_CASES.headers.values(), [case_id, *[""] * 11, "Trace"]]
        )

    def simulate_failure(*args, **kwargs):
        raise OSError("power cut")

    def run_refresh(groups_df):
        files_df = scan_drop_folders(spark, str(tmp_path))
        output = f"{tmp_path}/_reports/comments"
        return refresh.refresh(refresh.comment_report_spec(groups_df), files_df, output)

    for team in ("north", "south"):
        drop(tmp_path / team, "enriched.csv", make_enriched_csv(1))
    assert cli.main(["comments", str(tmp_path), "--per-folder", "--refresh"]) == 0
    assert refresh.REFRESH_LOG_TABLE in os.listdir(tmp_path / "_reports" / "comments")

    groups_df = settings.category_groups(spark, str(tmp_path)).limit(1)
    groups_df = groups_df.selectExpr(
        "entry_no", "'Tracing' AS group_name", "'Trace' AS category"
    )
    assert (
        collect_rows(run_refresh(groups_df)["Cleaned Data"].select("category_group"))
        == [("Tracing",)] * 2
    )

    drop(tmp_path / "north", "enriched.csv", make_enriched_csv(2), 3_000)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(BucketedTable, "upsert", simulate_failure)
        run_refresh(groups_df)
    tables = run_refresh(groups_df)
    assert all(
        reprocessed for _, _, reprocessed, _, _ in collect_refresh_log(tables).values()
    )
    assert_same_rows(tables["Cleaned Data"].select("case_id"), [("1",), ("2",)])
