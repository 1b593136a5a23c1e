"""End-to-end report tests, from export files to output tables, with hand-computed results."""

import csv
import logging
import math
import os
from datetime import date
from pathlib import Path

import pytest

from casetally import cli, close, jobs
from casetally.errors import InputError
from casetally.plans.queue import report as queue_report
from casetally.presentation import format_as_sheet
from casetally.settings import DEFAULT_CATEGORY_GROUPS
from casetally.sources.inputs import Warehouse
from casetally.sources.review_sheets import build_queue_from_table
from tests.support.compare import assert_same_rows, make_df, collect_rows
from tests.support.files import RawCellXml, csv_bytes, drop, workbook_bytes

AS_OF = date(2021, 1, 4)
A = "Missing Inbound - Region A"
B = "Missing Inbound - Region B"
L = "Low Value Investigation - Regional"
Z = "Refunds"
HV = "queue-hv-review@example.com"

CASE_HEADER = [
    "Case ID",
    " Requester",
    "Requester Supervisor",
    "Requester Skill",
    "Gap",
]
CASE_HEADER += [
    "Resolver",
    "Site",
    "Date",
    "Advisor Comments",
    "Question",
    "Skip Manager",
    "No.",
]
CASES = [
    [
        "01",
        "ann",
        "m1",
        Z,
        "Invalid Andon",
        "resolver_01",
        "north",
        "2021-01-03",
        "#tool_eror",
    ],
    ["2", "BOB", "m1", Z, "invalid andon", "RESOLVER_02", "south", "2021-01-04", "N/A"],
    [
        "3",
        "ann",
        "m1",
        B,
        "Process",
        "resolver_01",
        "east",
        "2021-01-05",
        "x",
        'a,\n"b"',
        "s",
        "1",
    ],
    [
        "4",
        "cy",
        "m3",
        A,
        " Invalid Andon ",
        "resolver_03",
        "west",
        "2024-12-30",
        "#Tool_error",
    ],
    ["", "ann", "m1", A, "Process", "outsider", "north", "2021-01-06", "tool error"],
]
RESOLUTIONS = [
    ["Case ID", "Associate", "Supervisor", "Category"],
    ["01", "ann", "m1", A],
    ["01", "ann", "m2", B],
    ["2", "bob", "m1", A],
    ["3", "ann", "m1", "NULL"],
    ["3", "ann", "m1", A],
    ["6", "dee", "m2", L],
    ["7", "eve", "", A],
]
QUEUE_TABS = {
    "Unassigned Cases": [
        [
            "QUEUE",
            "In Review ",
            "Time to Close",
            "case_create_date",
            "my_transfer_date",
        ],
        [HV, -1, 1, "2021-01-01", "1/2/2021 12:00"],
        [HV, "x", 2, 44_197.5, 44_197],
        [f" {HV}", 0, 3, "soon", 44_197, None, "Average", "TP90"],
        [HV, 9.99, 4],
        [HV, 35, "10"],
        ["other", 100, "x"],
        [None, None, None, None, None, "In Review", 1.0, 2.0],
    ],
    "Unresolved Cases": [],
    "Resolved Cases": [
        ["In Review", "Note", "Note", "in review"],
        [10, "first", "second", 11],
    ],
}


@pytest.fixture
def data(tmp_path):
    folder = tmp_path / "exports [week 53]"
    drop(
        folder, "case_data_a.csv", csv_bytes([CASE_HEADER, *CASES], "\r\n", "utf-8-sig")
    )
    drop(folder, "case_data_z.csv", csv_bytes([CASE_HEADER]), modified=1_000)
    drop(folder, "resolution_data_a.csv", csv_bytes(RESOLUTIONS))
    drop(folder, "review_queue_a.xlsx", workbook_bytes(QUEUE_TABS))
    return folder


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def messages(caplog):
    caplog.set_level(logging.INFO, "casetally")
    return caplog


def test_weekly_review_output_after_rerun(spark, data, output, messages):
    jobs.run_weekly_review(spark, str(data), output, date(2020, 6, 1))
    tables = jobs.run_weekly_review(spark, str(data), output, AS_OF)

    constant_values = (
        "",
        "Investigation-Regional",
        "Investigation-Regional",
        "Production",
        "",
    )
    expected_scorecard = [
        (53, "ann", 1, 3, "m1", *constant_values, 1, "north"),
        (53, "bob", 0, 1, "m1", *constant_values, 0, "south"),
        (53, "dee", 0, 1, "m2", *constant_values, 0, None),
    ]
    sheet_df = format_as_sheet("WBR_Report", tables["WBR_Report"])
    assert collect_rows(sheet_df) == expected_scorecard
    assert sheet_df.columns[1:4] == [
        "Associate",
        "Sum of case_count",
        "Sum of resolve_count",
    ]
    for name in ("Regional_Cases", "Invalid_Cases"):
        weeks_df = tables[name].select("case_id", "week_no")
        assert_same_rows(weeks_df, [("01", 53), ("2", 1), ("4", 1)])
    for name in ("Case_Agg", "Invalid_Agg"):
        assert collect_rows(tables[name]) == [("BOB", 1), ("ann", 1), ("cy", 1)]
    assert collect_rows(tables["Resolve_Agg"]) == [("ann", 3), ("bob", 1), ("dee", 1)]
    assert sorted(os.listdir(output)) == sorted(tables) and len(tables) == 7
    assert "3 regional cases, 3 invalid, 5 kept resolutions" in messages.text


def test_rate_report_writes_to_input_folder_by_default(spark, data, messages):
    tables = jobs.run_rate_report(spark, str(data))

    expected_categories = [
        (L, 1, 0, 0, 0.0, 0.0, 1),
        (A, 4, 3, 2, 0.75, 0.6667, 2),
        (B, 1, 1, 0, 1.0, 0.0, 3),
        (Z, 0, 1, 0, math.inf, 0.0, 4),
    ]
    expected_managers = [
        ("m1", 4, 4, 1, 1.0, 0.25, 1),
        ("m2", 2, 0, 0, 0.0, 0.0, 2),
        ("m3", 0, 1, 1, math.inf, 1.0, 3),
    ]
    assert_same_rows(tables["Category_Agg"], expected_categories)
    assert_same_rows(tables["Manager_Level_Rate"], expected_managers)
    case_df = tables["Source_Data"].filter("case_id = '3'").select("question", "`No.`")
    assert collect_rows(case_df) == [('a,\n"b"', "1")]
    assert (data / "_reports" / "rates" / "Source_Data").is_dir()
    assert "case_data_a.csv, the newest of 2" in messages.text
    assert "'matched_rows': 1, 'fallback_rows': 4" in messages.text


def test_queue_report(spark, data, output, messages):
    tables = jobs.run_queue_report(spark, str(data), output)

    def filter_by_variant(table_name, variant):
        return tables[table_name].filter(f"variant = '{variant}'").drop("variant")

    expected_stats = [
        (2, "Transfer to Review", 5, 0, 0.0, 0.0, 0.0),
        (2, "In Review", 5, 4, 11.0, 27.5, 34.25),
        (2, "Time to Close", 5, 5, 4.0, 7.6, 9.76),
    ]
    age_bins = [
        ("<0 or (blank)", 2),
        ("0-10", 2),
        ("30-40", 1),
        ("100-110", 1),
        ("Grand Total", 6),
    ]
    empty_age_bins = [("<0 or (blank)", 0, 1), ("Grand Total", 0, 2)]
    assert_same_rows(
        filter_by_variant("Statistics", "Unassigned Cases (HV)"), expected_stats
    )
    assert_same_rows(
        filter_by_variant("Processing_Days", "Unassigned Cases"), [(6, 2, 0.5)]
    )
    assert_same_rows(
        filter_by_variant("Age_Groups", "Unassigned Cases"),
        [(*row, i) for i, row in enumerate(age_bins, 1)],
    )
    assert_same_rows(
        filter_by_variant("Age_Groups", "Unresolved Cases"), empty_age_bins
    )
    [row] = filter_by_variant("Rows", "Resolved Cases (LV)").collect()
    assert row.in_review == 10
    assert row.other_columns == {"Note": "first", "Note.1": "second", "in review": "11"}
    assert "Unassigned Cases (HV) keeps 5 of 6 rows" in messages.text
    assert "Resolved Cases (LV) is unfiltered" in messages.text


def test_queue_report_matches_table_columns_by_normalized_name(spark, output):
    df = make_df(spark, "row_no sheet age No.", [(1, "Unresolved Cases", 12.5, "x")])
    queue = build_queue_from_table(df.withColumnRenamed("age", " In Review "))
    tables = queue_report.publish(queue, output)
    stats_df = tables["Statistics"]
    nonzero_df = stats_df.filter("tp99 > 0").select("variant_no", "metric", "tp99")
    assert stats_df.count() == 27 and "No." in tables["Rows"].columns
    assert_same_rows(
        nonzero_df, [(variant_no, "In Review", 12.5) for variant_no in (4, 5, 6)]
    )


@pytest.mark.parametrize("suffix", ["csv", "xlsx"])
def test_comment_report_reads_csv_and_xlsx(spark, data, output, suffix):
    person_columns = ["Resolver", "Skip Manager", "Requester Supervisor"]
    rows = [
        ["Case ID", "Advisor Comments", "Enriched Category", *person_columns, "score"],
        [1, "#tool_error", "proactive cost audit ", "p", "p", "p", "high"],
        [None, "tool eror", "Proactive Cost Audit", "p", "p", "p"],
        [3, "N/A", "Proactive Cost Audit", "q", "q", "q"],
        [4, None, "Unheard of"],
    ]
    body = csv_bytes(rows) if suffix == "csv" else workbook_bytes({"Cases": rows})
    drop(data, f"enriched.{suffix}", body, modified=3_000)
    drop(data, "cleaned_report.xlsx", workbook_bytes({"Old": []}), modified=4_000)
    tables = jobs.run_comment_report(spark, str(data), output)

    columns = tables["Cleaned Data"].columns
    assert columns[2:4] + columns[-2:] == [
        "advisor_comments",
        "label",
        "score",
        "category_group",
    ]
    assert_same_rows(tables["Case Counts"], [("#Tool_error", 1, 1), ("Blanks", 2, 2)])
    pivot_columns = ["tool_error", "blanks", "grand_total", "sort_no"]
    expected_by_person = [("p", 1, 0, 1, 1), ("q", 0, 1, 1, 2)]
    assert_same_rows(
        tables["By Resolver"].select("resolver", *pivot_columns), expected_by_person
    )
    for name in ("By Manager", "By Skip Level"):
        expected_with_total = [*expected_by_person, ("Grand Total", 1, 1, 2, 3)]
        assert_same_rows(
            tables[name].select("manager", *pivot_columns), expected_with_total
        )
    sheet_df = format_as_sheet("By Category", tables["By Category"])
    assert sheet_df.columns == ["Category Group", "Case Count", "Contribution"]
    assert [row[0] for row in collect_rows(sheet_df)[::8]] == list(
        DEFAULT_CATEGORY_GROUPS
    )
    assert_same_rows(
        tables["By Category"].filter("case_count > 0").drop("group_name"),
        [
            (4, 0, "Audit", 3, ""),
            (4, 5, "#Tool_error", 2, "66.67%"),
            (4, 6, "Blanks", 1, "33.33%"),
        ],
    )


def test_chained_rate_and_comment_reports_preserve_input_columns(
    spark, data, output, messages
):
    extras = {
        "Label": "a",
        "Level": "7",
        "cross_check": "c",
        "Category_Group": "d",
        "sort_no": "e",
    }
    body = csv_bytes([[*extras, *CASE_HEADER], [*extras.values(), *CASES[0]]])
    drop(data, "case_data_b.csv", body, modified=3_000)
    source_df = jobs.run_rate_report(spark, str(data))["Source_Data"]
    cleaned_df = jobs.run_comment_report(spark, str(data), output, infer_types=True)[
        "Cleaned Data"
    ]

    assert collect_rows(format_as_sheet("Source_Data", source_df))[0][:5] == (
        "a",
        "7",
        "c",
        "d",
        "e",
    )
    sheet_df = format_as_sheet("Cleaned Data", cleaned_df)
    assert sheet_df.columns[:5] == [
        "Label_",
        "Level",
        "cross_check_",
        "Category_Group_",
        "sort_no",
    ]
    assert collect_rows(sheet_df)[0][:5] == ("a", 7, "c", "d", "e")
    assert collect_rows(cleaned_df.select("case_id", "label", "cross_check")) == [
        ("01", "#Tool_error", A)
    ]
    assert "Source_Data, which is newer than any export" in messages.text


def test_comment_report_ignores_stale_rate_report(spark, data, output):
    jobs.run_rate_report(spark, str(data))
    drop(data, "case_data_b.csv", csv_bytes([CASE_HEADER]), modified=2**32)
    with pytest.raises(InputError, match="enriched_category"):
        jobs.run_comment_report(spark, str(data), output)


def test_cleaned_data_formats_date_cells_as_dates(spark, data, output):
    header = ["Date", "Case ID", "Advisor Comments", "Enriched Category", "Resolver"]
    rows = [
        [*header, "Skip Manager", "Requester Supervisor"],
        [RawCellXml('s="1"><v>46295.5</v>'), 46295],
    ]
    drop(
        data, "enriched.xlsx", workbook_bytes({"Cases": rows}, [0, 22]), modified=3_000
    )
    cleaned_df = jobs.run_comment_report(spark, str(data), output)["Cleaned Data"]
    assert collect_rows(cleaned_df.select("case_date", "case_id")) == [
        ("2026-09-30 12:00:00", "46295")
    ]


def test_queue_variants_preserve_extra_columns_and_follow_report_order(spark, output):
    rows = [
        (1, "Resolved Cases", "", "a", "b", "c"),
        (2, "Unresolved Cases", "", "d", "e", "f"),
    ]
    df = make_df(spark, "row_no sheet queue Variant suffix absent", rows)
    tables = queue_report.publish(
        build_queue_from_table(df.withColumn("category", df.queue)), output
    )
    sheet_df = format_as_sheet("Rows", tables["Rows"]).select(
        "variant", "Variant_", "suffix", "absent_"
    )
    assert collect_rows(sheet_df) == [
        ("Unresolved Cases", *"def"),
        ("Resolved Cases", *"abc"),
    ]
    assert [
        row[:2]
        for row in collect_rows(format_as_sheet("Statistics", tables["Statistics"]))[:4]
    ] == [
        ("Unassigned Cases", "Transfer to Review"),
        ("Unassigned Cases", "In Review"),
        ("Unassigned Cases", "Time to Close"),
        ("Unassigned Cases (HV)", "Transfer to Review"),
    ]


@pytest.mark.parametrize(
    ("job", "name", "body", "complaint"),
    [
        (
            jobs.run_weekly_review,
            "case_data_b.csv",
            csv_bytes([CASE_HEADER[:6]]),
            "site",
        ),
        (
            jobs.run_rate_report,
            "resolution_data_b.csv",
            b"Case ID,associate",
            "associate",
        ),
        (jobs.run_rate_report, "case_data_b.csv", b"", "is empty"),
        (
            jobs.run_comment_report,
            "latest.csv",
            csv_bytes([CASE_HEADER]),
            "enriched_category",
        ),
        (
            jobs.run_queue_report,
            "review_queue_b.xlsx",
            b"PK",
            "not a complete workbook",
        ),
        (
            close.run_weekly_close,
            "review_queue_b.xlsx",
            workbook_bytes({"X": []}),
            "Unassigned",
        ),
    ],
    ids=["weekly", "rates", "empty file", "comments", "queue", "close"],
)
def test_invalid_input_fails_job_before_writing_output(
    spark, data, output, job, name, body, complaint
):
    drop(data, name, body, modified=5_000)
    with pytest.raises(InputError, match=complaint):
        job(spark, str(data), output)
    assert not os.path.exists(output)


def test_error_message_names_missing_input(spark, tmp_path, output):
    with pytest.raises(InputError, match=r"no case_data_\*\.csv"):
        jobs.run_weekly_review(spark, str(tmp_path), output)
    with pytest.raises(InputError, match="no table review_queue"):
        jobs.run_queue_report(spark, Warehouse(spark, str(tmp_path)), output)


def test_close_reruns_partial_report_and_skips_completed_reports(
    spark, data, output, monkeypatch
):
    def simulate_failure(*args):
        raise OSError("power cut")

    def list_parquet_files(report):
        return set(Path(output, "2021-01-04", report).rglob("*.parquet"))

    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(queue_report, "age_histogram", simulate_failure)
        close.run_weekly_close(spark, str(data), output, AS_OF)
    rate_files = list_parquet_files("rates")
    queue_files = list_parquet_files("queue")

    manifest = collect_rows(close.run_weekly_close(spark, str(data), output, AS_OF))
    assert rate_files and list_parquet_files("rates") == rate_files
    assert queue_files and not list_parquet_files("queue") & queue_files
    assert len(manifest) == 20
    for report, table, row_count in manifest:
        assert (
            spark.read.parquet(f"{output}/2021-01-04/{report}/{table}").count()
            == row_count
        )
    assert {("rates", "Source_Data", 5), ("comments", "Cleaned Data", 5)} <= set(
        manifest
    )


def test_resumed_close_matches_single_run(spark, odd_dir, output):
    single_run_df = close.run_weekly_close(
        spark, Warehouse(spark, odd_dir), output, AS_OF
    )
    assert_same_rows(
        close.weekly_close_job(spark, odd_dir), collect_rows(single_run_df)
    )


def test_cli_runs_report_per_drop_folder(spark, tmp_path):
    for team in ("north", "south"):
        drop(tmp_path / team, "case_data_a.csv", csv_bytes([CASE_HEADER, *CASES]))
    drop(tmp_path / "north", "resolution_data_a.csv", csv_bytes(RESOLUTIONS))

    def read_exported_csv(table_name):
        parts = (tmp_path / "_reports" / "rates" / "csv" / table_name).glob("*.csv")
        return [
            row
            for part in parts
            for row in csv.DictReader(part.read_text().splitlines(True))
        ]

    for _ in range(2):
        assert cli.main(["rates", str(tmp_path), "--per-folder", "--csv"]) == 0
        assert [
            Path(row["folder"]).name for row in read_exported_csv("Rejected_Folders")
        ] == ["south"]
    assert [row["Manager"] for row in read_exported_csv("Manager_Level_Rate")] == [
        "m1",
        "m2",
        "m3",
    ]
    assert '{"No.":"1"}' in [
        row["other_columns"] for row in read_exported_csv("Source_Data")
    ]
    assert cli.main(["weekly", str(tmp_path)]) == 1
