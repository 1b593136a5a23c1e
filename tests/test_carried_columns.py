"""Tests for passing extra, duplicate and unnamed columns to the reports, using synthetic files."""

import math
import random
import re
from datetime import datetime

import pytest

from casetally import cli, jobs
from casetally.functions.text import NULL_MARKERS
from casetally.operators import joins
from casetally.plans.drops import queries, reports
from casetally.sources.headers import deduplicate_names, deduplicate_names_expr
from casetally.sources.layouts import RESOLUTIONS, required_case_headers
from tests.support import slow_readers as slow
from tests.support.compare import (
    assert_same_rows,
    make_df,
    collect_rows,
    read_stored_rows,
)
from tests.support.files import RawCellXml, csv_bytes, drop, workbook_bytes

FOR_RATES, FOR_COMMENTS = map(required_case_headers, ("rates", "comments"))
REPORTED_CATEGORY = "Missing Inbound - Region A"


def resolutions(extra_headers=(), *records):
    return csv_bytes([[*RESOLUTIONS.headers.values(), *extra_headers], *records])


def read_team_table(spark, root, report, table_name, team):
    detail_table = reports.read_detail_table(
        spark, f"{root}/_reports/{report}", table_name
    )
    return detail_table.of_folder(f"file:{root}/{team}").orderBy("row_no")


def typed(df, *columns):
    """Return the data types of the given columns, followed by their rows."""
    selected_df = df.select(*(f"`{name}`" for name in columns))
    return [tuple(dtype for _, dtype in selected_df.dtypes), *collect_rows(selected_df)]


def test_column_name_deduplication_matches_in_python_and_spark(spark):
    assert deduplicate_names(["Note", "", "Note", "Note.1", None, "Note"]) == (
        ["Note", "Unnamed: 1", "Note.2", "Note.1", None, "Note.3"]
    )
    rng = random.Random(2)
    candidates = ["a", "a", "A", "a.1", "a.2", "a.1.1", "", "Unnamed: 1", None]
    headers = [rng.choices(candidates, k=rng.randint(1, 9)) for _ in range(500)]
    result_df = make_df(spark, "header", zip(headers)).select(
        "header", deduplicate_names_expr("header")
    )
    for header, names in collect_rows(result_df):
        assert names == deduplicate_names(header)
        assert len(set(names) - {None}) == len(header) - header.count(None)


def test_duplicate_and_unnamed_columns_pass_through_rate_and_comment_reports(
    spark, tmp_path
):
    header = [*FOR_RATES, "Resolver", "Skip Manager", "Advisor Comments"]
    header += ["Note", " ", "Note", "Note.1", "Gap", "Case ID", "NOTE"]
    record = ["007", "ann", "Skill", "Process", *"mrs", "#Tool_error"]
    record += ["a", 2, 3.5, "", "g", "08", "b"]
    drop(tmp_path / "north", "case_data_1.csv", csv_bytes([header, record]))
    drop(tmp_path / "north", "resolution_data_1.csv", resolutions())
    columns = ("Note", "Unnamed: 9", "Note.2", "Note.1", "Gap.1", "Case ID.1", "NOTE_")
    expected_raw = [("string",) * 7, ("a", "2", "3.5", None, "g", "08", "b")]
    expected_typed = [
        ("string", "bigint", "double", *["string"] * 4),
        ("a", 2, 3.5, None, "g", "08", "b"),
    ]

    assert cli.main(["rates", str(tmp_path), "--per-folder"]) == 0
    assert (
        typed(
            read_team_table(spark, tmp_path, "rates", "Source_Data", "north"), *columns
        )
        == expected_raw
    )
    assert (
        cli.main(["comments", str(tmp_path), "--per-folder", "--infer-types", "--csv"])
        == 0
    )
    cleaned_df = read_team_table(spark, tmp_path, "comments", "Cleaned Data", "north")
    assert typed(cleaned_df, *columns) == expected_typed
    assert collect_rows(cleaned_df.select("case_id", "Gap", "label")) == [
        ("007", "Process", "#Tool_error")
    ]

    team_dir = str(tmp_path / "north")
    assert (
        typed(jobs.run_rate_report(spark, team_dir)["Source_Data"], *columns)
        == expected_raw
    )
    company_report = jobs.run_comment_report(
        spark, team_dir, f"{team_dir}/_out", infer_types=True
    )
    assert typed(company_report["Cleaned Data"], *columns) == expected_typed


def test_column_types_are_inferred_per_folder_before_filtering(
    spark, tmp_path, monkeypatch, as_if_large
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    scores = {
        "whole": ("+7", "8"),
        "real": ("7", "1e3"),
        "text": ("7", "x"),
        "flag": ("TRUE", ""),
    }
    for team, (included, excluded) in scores.items():
        records = [
            ["01", "ann", "m", REPORTED_CATEGORY, included, "x"],
            ["2", "bob", "m", "Other", excluded],
        ]
        drop(
            tmp_path / team,
            "resolution_data_1.csv",
            resolutions(["Score", "Score"], *records),
        )
        drop(
            tmp_path / team,
            "case_data_1.csv",
            csv_bytes([required_case_headers("weekly")]),
        )
    assert cli.main(["weekly", str(tmp_path), "--per-folder", "--infer-types"]) == 0

    expected = [("bigint", 7), ("double", 7.0), ("string", "7"), ("boolean", True)]
    for team, (dtype, value) in zip(scores, expected):
        df = read_team_table(spark, tmp_path, "weekly", "Resolve_Data", team)
        actual = typed(df, "case_id", "Score", "Score.1")
        assert actual == [("string", dtype, "string"), ("01", value, "x")]


def test_workbook_cell_types_are_preserved_across_blocks(spark, tmp_path):
    columns = ("Date", "Amount", "Done", "Digits", "Mixed", "Errors")
    cells = [
        RawCellXml('s="1"><v>46295.5</v>'),
        0.1,
        True,
        "12",
        1,
        RawCellXml('t="e"><v>#N/A</v>'),
    ]
    rows = [[*FOR_COMMENTS, *columns], *[[7, *[None] * 5, *cells, "no header"]] * 2_001]
    rows.append([*[None] * 10, "one"])
    drop(tmp_path / "north", "enriched.xlsx", workbook_bytes({"Cases": rows}, [0, 22]))
    assert cli.main(["comments", str(tmp_path), "--per-folder", "--infer-types"]) == 0
    cleaned_df = read_team_table(spark, tmp_path, "comments", "Cleaned Data", "north")
    assert typed(cleaned_df, "case_id", *columns)[:2] == [
        ("string", "timestamp_ntz", "double", "boolean", "string", "string", "string"),
        ("7", datetime(2026, 9, 30, 12), 0.1, True, "12", "1", None),
    ]
    assert len(cleaned_df.columns) == 15


def test_infer_types_flag_is_rejected_for_unsupported_report(tmp_path):
    with pytest.raises(SystemExit):
        cli.main(["rates", str(tmp_path), "--infer-types"])


def csv_type(header, texts):
    patterns = {
        "boolean": "(?i)true|false",
        "long": "[+-]?[0-9]{1,18}",
        "double": slow.DECIMAL_PATTERN,
    }
    matches = [
        dtype
        for dtype, pattern in patterns.items()
        if all(re.fullmatch(pattern, t) for t in texts)
    ]
    return (
        "string"
        if header == "Case ID" or not matches
        else matches[0] if texts else "empty"
    )


def infer_column_types(file, header, records):
    """Return ``(column_index, column_type)`` for each column in the header."""
    if file["file_name"].endswith(".csv"):
        column_values = [
            [row[i] for row in records if row[i]] for i in range(len(header))
        ]
        return enumerate(map(csv_type, header, column_values), 1)
    cells = next(iter(slow.read_workbook(file["body"]).values()))
    column_types = {column: set() for column in slow.get_headers(cells)}
    for (row, column), (cell_type, value) in cells.items():
        if (
            row > 1
            and column in column_types
            and cell_type != "error"
            and value not in ("", *NULL_MARKERS)
        ):
            column_types[column].add(cell_type.replace("text", "string"))
    return [
        (i, "string" if len(types) > 1 else min(types, default="empty"))
        for i, types in column_types.items()
    ]


def expected_column_profiles(file, required, row_filter):
    header, records = slow.read_any(file)
    required_indices = {header.index(name) for name in required}
    filtered_rows = [
        row
        for row in records
        if row_filter({name: row[header.index(name)] for name in required})
    ]
    for i, (column_index, dtype) in enumerate(
        infer_column_types(file, header, records)
    ):
        values, total = [row[i] for row in filtered_rows if row[i] is not None], None
        if dtype == "boolean":
            total = float(sum(value.lower() == "true" for value in values))
        elif dtype in ("long", "double", "number"):
            total = math.fsum(filter(math.isfinite, map(float, values)))
        if i not in required_indices:
            yield column_index, header[i], dtype, len(values), total


def test_typed_extra_columns_match_per_folder_reference(spark, tables_dir):
    allow_lists = read_stored_rows(tables_dir, "allow_lists")
    allowed_categories = {
        row["entry"] for row in allow_lists if row["list_name"] == "resolution_category"
    }

    def is_reportable(row):
        supervisor, category = (
            slow.strip(row[name]) for name in ("Supervisor", "Category")
        )
        return category in allowed_categories and supervisor not in (None, "", "nan")

    expected = []
    for folder, files in slow.group_by_folder(
        read_stored_rows(tables_dir, "export_files")
    ).items():
        if slow.is_accepted(files, "weekly"):
            profiles = expected_column_profiles(
                slow.select_report_files(files, "weekly")[1],
                RESOLUTIONS.headers.values(),
                is_reportable,
            )
            expected += [(folder, "Resolve_Data", *row) for row in profiles]
        if slow.is_accepted(files, "comments"):
            profiles = expected_column_profiles(
                *slow.select_report_files(files, "comments"),
                FOR_COMMENTS,
                lambda row: True,
            )
            expected += [(folder, "Cleaned Data", *row) for row in profiles]
    assert len({row[4] for row in expected}) > 1
    assert_same_rows(queries.folder_typed_extras(spark, tables_dir), expected)
