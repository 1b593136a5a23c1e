"""Tests for selecting and reading files from drop folders on disk, using synthetic data."""

import os
from datetime import date
from pathlib import Path

from casetally import cli
from casetally.plans.drops import changes, reports
from casetally.plans.drops.run_log import build_run_log
from casetally.sources.drops import scan_drop_folders
from casetally.sources.grids import parse_csv_grids, explode_grid_records
from casetally.sources.layouts import CASE_HEADERS, ENRICHED_CASES, RESOLUTION_HEADERS
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.files import csv_bytes, drop, workbook_bytes
from tests.support.odd_tables import SHEETS

RESOLUTIONS = csv_bytes([RESOLUTION_HEADERS.values(), ["1", "ann", "m1", "Trace"]])


def cases(*ids):
    return csv_bytes(
        [CASE_HEADERS.values(), *([case_id, "ann", "Skill"] for case_id in ids)]
    )


def make_workbook(sheet):
    return workbook_bytes(dict.fromkeys(SHEETS, []) | {sheet: [["Case ID"], ["1"]]})


def write_oversized_file(folder, name):
    """Write a backdated sparse file over Spark's 2 GB limit, so any job that opens it fails."""
    drop(folder, name, b"")
    os.truncate(folder / name, 2**31 + 1)
    os.utime(folder / name, (1, 1))


def select_with_team(df, *columns):
    return df.selectExpr("substring_index(folder, '/', -1)", *columns)


def test_superseded_files_are_never_opened(spark, tmp_path):
    team_dir = tmp_path / "drops" / "north"
    for name in (
        "case_data_0.csv",
        "resolution_data_0.csv",
        "review_queue_0.xlsx",
        "notes.txt",
    ):
        write_oversized_file(team_dir, name)
    drop(team_dir, "resolution_data_1.csv", RESOLUTIONS)
    for version, (export, workbook) in enumerate(
        [(cases(1), make_workbook(SHEETS[0])), (b'"', b"PK")], 1
    ):
        drop(team_dir, f"case_data_{version}.csv", export, 1_000 * version)
        drop(team_dir, f"review_queue_{version}.xlsx", workbook, 1_000 * version)
    drop(team_dir, "case_data_3.csv", cases(1, 2), 3_000)
    drop(team_dir, "review_queue_3.xlsx", make_workbook(SHEETS[2]), 3_000)

    files = scan_drop_folders(spark, str(team_dir.parent))
    assert (
        reports.rate_reports(files, str(tmp_path / "out"))["Source_Data"].count() == 2
    )
    assert collect_rows(
        changes.case_changes(files).select("case_id", "change_type")
    ) == [("2", "added")]
    assert collect_rows(changes.status_moves(files).drop("folder")) == [
        (SHEETS[0], SHEETS[2], 1)
    ]


def test_folder_is_rejected_when_latest_export_is_empty(spark, tmp_path):
    for team in ("a+b é", "south"):
        drop(tmp_path / team, "case_data_1.csv", cases(1))
        drop(tmp_path / team, "resolution_data_1.csv", RESOLUTIONS)
    drop(tmp_path / "a+b é", "case_data_2 %.csv", b"", 3_000)
    tables = reports.rate_reports(
        scan_drop_folders(spark, str(tmp_path)), f"{tmp_path}/_out"
    )
    rejected_df = select_with_team(tables[reports.REJECTED], "file_name", "reason")
    assert collect_rows(rejected_df) == [("a+b é", "case_data_2 %.csv", "no header")]
    assert collect_rows(select_with_team(tables["Source_Data"])) == [("south",)]


def test_100_mb_export_preserves_record_order(spark, tmp_path):
    n_records = 1_500_000
    line_template = b'%d,ann,Skill,m1,s1,r1,Process,north,2026-11-02,"a,\nb",#x,Trace\n'
    lines = (line_template % case_id for case_id in range(n_records))
    drop(tmp_path, "case_data_1.csv", body := cases() + b"".join(lines))
    records_df = explode_grid_records(
        parse_csv_grids(scan_drop_folders(spark, str(tmp_path))), CASE_HEADERS, []
    )
    match_count_df = records_df.selectExpr(
        "count_if(record_no = case_id + 1 AND category = 'Trace')"
    )
    assert len(body) > 100e6 and match_count_df.first()[0] == n_records


def test_comment_report_uses_rate_report_output_unless_newer_input_exists(
    spark, tmp_path
):
    enriched_csv = csv_bytes(
        [ENRICHED_CASES.headers.values(), ["7", *[""] * 11, "Own"]]
    )
    for team in ("chained", "overtaken", "rejected"):
        drop(tmp_path / team, "case_data_1.csv", cases(1, 2))
        drop(
            tmp_path / team,
            "resolution_data_1.csv",
            b"x" if team == "rejected" else RESOLUTIONS,
        )
        drop(tmp_path / team, "enriched_old.csv", enriched_csv, 2_500)
    assert cli.main(["rates", str(tmp_path), "--per-folder"]) == 0
    drop(tmp_path / "overtaken", "enriched_new.csv", enriched_csv, 3_000)
    assert cli.main(["comments", str(tmp_path), "--per-folder"]) == 0

    def read_output(table_name):
        return spark.read.parquet(
            str(Path(tmp_path, "_reports", "comments", table_name))
        )

    assert_same_rows(
        select_with_team(read_output("Cleaned Data"), "case_id", "enriched_category"),
        [
            ("chained", "1", "Trace"),
            ("chained", "2", "Skill"),
            ("overtaken", "7", "Own"),
        ],
    )
    assert collect_rows(select_with_team(read_output(reports.REJECTED))) == [
        ("rejected",)
    ]
    inputs = collect_rows(select_with_team(read_output(reports.INPUTS), "file_name"))
    assert ("overtaken", "enriched_new.csv") in inputs


def test_run_log_records_selected_rejected_and_stale_files(spark, tmp_path):
    rates_only_csv = (
        b"Case ID,Requester,Requester Skill,Gap,Requester Supervisor\n1\n1\n"
    )
    drop(tmp_path / "a", "case_data_2026-11-02.csv", rates_only_csv, 3_000)
    drop(tmp_path / "a", "case_data_2026-11-09.csv", cases(1))
    drop(tmp_path / "a", "resolution_data_2026-02-30.csv", RESOLUTIONS)
    drop(tmp_path / "a", "review_queue_2026-11-01.xlsx", make_workbook(SHEETS[1]))
    drop(tmp_path / "b", "review_queue_1.xlsx", b"")
    log_df = build_run_log(scan_drop_folders(spark, str(tmp_path)))
    missing_inputs = [
        (report, kind)
        for report in ("weekly", "rates")
        for kind in ("cases", "resolutions")
    ]
    assert_same_rows(
        select_with_team(
            log_df,
            "report",
            "kind",
            "status",
            "row_count",
            "accepted",
            "name_date",
            "is_stale",
        ),
        [
            (
                "a",
                "weekly",
                "cases",
                "incomplete",
                None,
                False,
                date(2026, 11, 2),
                True,
            ),
            ("a", "weekly", "resolutions", "ok", 1, False, None, False),
            ("a", "rates", "cases", "ok", 2, True, date(2026, 11, 2), True),
            ("a", "rates", "resolutions", "ok", 1, True, None, False),
            ("a", "queue", "queue", "ok", 1, True, date(2026, 11, 1), False),
            (
                "a",
                "comments",
                "any",
                "incomplete",
                None,
                False,
                date(2026, 11, 2),
                True,
            ),
            *(
                ("b", *key, "absent", None, False, None, False)
                for key in missing_inputs
            ),
            ("b", "queue", "queue", "unreadable", None, False, None, False),
            ("b", "comments", "any", "unreadable", None, False, None, False),
        ],
    )
