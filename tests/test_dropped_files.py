"""Tests comparing bulk loads of drop folder files with standard-library reads of each file."""

import re
from collections import Counter

import numpy as np
import pytest

from casetally.plans.drops import queries
from casetally.sources.layouts import (
    CASE_HEADERS,
    RESOLUTION_HEADERS,
    RESOLUTION_MEASURES,
)
from tests.support import slow_readers as slow
from tests.support.compare import assert_same_rows, collect_rows, read_stored_rows
from tests.support.odd_tables import SHEETS


@pytest.fixture
def files(tables_dir):
    return read_stored_rows(tables_dir, "export_files")


def readable_case_exports(files):
    tables = [
        (f, slow.read_csv(f["body"]))
        for f in slow.find_matching_files(files, "case_data_*.csv")
    ]
    return [
        (file, slow.select_columns(table, CASE_HEADERS))
        for file, table in tables
        if table
    ]


def deduplicate_by_case_and_requester(records):
    return {
        (slow.strip(r["case_id"]), slow.strip(r["requester"])): r
        for r in reversed(records)
    }


def test_case_rows_and_unreadable_files(spark, tables_dir, files, tmp_path):
    readable_exports = readable_case_exports(files)
    expected = [
        (file["file_id"], *row.values())
        for file, rows in readable_exports
        for row in rows
    ]
    assert_same_rows(queries.csv_case_rows(spark, tables_dir, str(tmp_path)), expected)

    exports = slow.find_matching_files(files, "case_data_*.csv")
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/Unreadable_Files").select("file_id"),
        [(file["file_id"],) for file in exports if not slow.read_csv(file["body"])],
    )


def test_resolution_rows_have_inferred_types(spark, sample_dir):
    converters = {
        "touches": int,
        "handle_minutes": float,
        "reopened": lambda t: t.lower() == "true",
    }
    expected = [
        (
            file["file_id"],
            *(v and converters.get(name, lambda x: x)(v) for name, v in row.items()),
        )
        for file in slow.find_matching_files(
            read_stored_rows(sample_dir, "export_files"), "resolution_data_*.csv"
        )
        if (table := slow.read_csv(file["body"]))
        for row in slow.select_columns(table, RESOLUTION_HEADERS | RESOLUTION_MEASURES)
    ]
    assert_same_rows(queries.csv_resolution_rows(spark, sample_dir), expected)


def test_column_types(spark, tables_dir, files):
    type_checks = {
        "empty": lambda text: False,
        "boolean": lambda text: text.lower() in ("true", "false"),
        "long": lambda text: re.fullmatch("[+-]?[0-9]+", text)
        and abs(int(text)) < 2**63,
        "double": lambda text: re.fullmatch(slow.DECIMAL_PATTERN, text),
        "string": lambda text: True,
    }
    expected = []
    for file in slow.find_matching_files(files, "*.csv"):
        header, records = slow.read_csv(file["body"]) or ([], [])
        for i, name in enumerate(header):
            values = [record[i] for record in records if record[i] is not None]
            matches = [
                dtype for dtype, check in type_checks.items() if all(map(check, values))
            ]
            dtype = "string" if name == "Case ID" else matches[0]
            counts = len(values), len(records) - len(values)
            expected.append((file["file_id"], i + 1, name, dtype, *counts))
    assert_same_rows(queries.csv_column_types(spark, tables_dir), expected)


def test_header_validation(spark, tables_dir, files):
    common_headers = ["Case ID", "Requester", "Requester Skill", "Gap"]
    weekly_headers = ["Resolver", "Site", "Date", "Question", "Advisor Comments"]
    required_headers = {
        ("case_data_*.csv", "weekly"): common_headers + weekly_headers,
        ("case_data_*.csv", "rates"): [*common_headers, "Requester Supervisor"],
        ("resolution_data_*.csv", "weekly"): RESOLUTION_HEADERS.values(),
        ("resolution_data_*.csv", "rates"): RESOLUTION_HEADERS.values(),
    }
    expected = []
    for (pattern, report), names in required_headers.items():
        for file in slow.find_matching_files(files, pattern):
            result = ("unreadable", None, None)
            if table := slow.read_csv(file["body"]):
                missing = ",".join(name for name in names if name not in table[0])
                result = ("incomplete" if missing else "ok", missing, len(table[1]))
            expected.append((file["file_id"], report, *result))
    assert_same_rows(queries.csv_header_check(spark, tables_dir), expected)


def test_latest_table_of_any_format(spark, tables_dir, files):
    expected = []
    for folder, folder_files in slow.group_by_folder(files).items():
        file = slow.find_latest_table_file(folder_files)
        if not file:
            expected.append((folder, "none", *[None] * 5))
            continue
        metadata = (
            file["file_id"],
            file["file_name"],
            file["file_name"].rpartition(".")[2],
        )
        table = slow.read_any(file)
        dimensions = (
            (sum(map(bool, table[0])), len(table[1])) if table else (None, None)
        )
        expected.append(
            (folder, "ok" if table else "unreadable", *metadata, *dimensions)
        )
    assert_same_rows(queries.latest_any_format(spark, tables_dir), expected)


def test_workbook_cells(spark, tables_dir, files):
    expected = [
        (
            file["file_id"],
            sheet_no,
            sheet,
            *position,
            cell_type,
            *((None, v) if cell_type == "number" else (v, None)),
        )
        for file in slow.find_matching_files(files, "*.xlsx")
        for sheet_no, (sheet, cells) in enumerate(
            (slow.read_workbook(file["body"]) or {}).items(), 1
        )
        for position, (cell_type, v) in cells.items()
    ]
    assert_same_rows(queries.workbook_cells(spark, tables_dir), expected)


def test_sheet_validation(spark, tables_dir, files):
    expected = []
    for file in slow.find_matching_files(files, "review_queue_*.xlsx"):
        sheet_names = list(slow.read_workbook(file["body"]) or [])
        for sheet in SHEETS:
            fallback = ("missing" if sheet_names else "unreadable", None)
            result = (
                ("present", sheet_names.index(sheet) + 1)
                if sheet in sheet_names
                else fallback
            )
            is_complete = set(SHEETS) <= set(sheet_names)
            expected.append(
                (file["file_id"], file["folder"], sheet, *result, is_complete)
            )
    assert_same_rows(queries.workbook_sheet_check(spark, tables_dir), expected)


def test_column_bindings(spark, tables_dir, files):
    expected = []
    for file, sheet, cells in slow.status_sheets(files):
        for field, columns in slow.find_matching_columns(cells).items():
            first_match = (
                (columns[0], slow.text_at(cells, 1, columns[0]))
                if columns
                else (None, None)
            )
            expected.append((file["file_id"], sheet, field, len(columns), *first_match))
    assert_same_rows(queries.workbook_column_bindings(spark, tables_dir), expected)


def test_queue_rows(spark, tables_dir, files):
    expected = [
        (file["file_id"], sheet, *row)
        for file, sheet, cells in slow.status_sheets(files)
        for row in slow.listings(cells)
    ]
    assert_same_rows(queries.workbook_queue_rows(spark, tables_dir), expected)


def stated_lines(cells):
    anchors = [
        (row, column)
        for row, column in sorted(cells)
        if slow.text_at(cells, row, column).lower() == "average"
        and "tp" in slow.text_at(cells, row, column + 1).lower()
    ]
    for row, column in anchors[:1]:
        for line_no in range(1, 10):
            if not (metric := slow.text_at(cells, row + line_no, column - 1)):
                return
            stat_cells = [
                cells.get((row + line_no, column + offset), (None, None))
                for offset in range(3)
            ]
            yield line_no, metric, *(
                value if cell_type == "number" else None
                for cell_type, value in stat_cells
            )


def test_source_statistics(spark, tables_dir, files):
    expected = [
        (file["file_id"], sheet, *line)
        for file, sheet, cells in slow.status_sheets(files)
        for line in stated_lines(cells)
    ]
    assert_same_rows(queries.workbook_source_stats(spark, tables_dir), expected)


def test_statistics_drift(spark, tables_dir, files):
    metric_indices = {"Transfer to Review": 4, "In Review": 5, "Time to Close": 6}
    drift = {
        row[:3]: row[7:]
        for row in collect_rows(queries.workbook_stats_drift(spark, tables_dir))
    }
    for file, sheet, cells in slow.status_sheets(files):
        for line_no, metric, *source_stats in stated_lines(cells):
            values = [row[metric_indices[metric]] for row in slow.listings(cells)]
            values = [value for value in values if value is not None]
            expected_stats = (
                [np.mean(values), *np.percentile(values, [90, 99])]
                if values
                else [0, 0, 0]
            )
            count, *actual_stats, is_stale = drift.pop(
                (file["file_id"], sheet, line_no)
            )
            assert (count, actual_stats) == (
                len(values),
                pytest.approx(expected_stats, abs=0.00501),
            )
            assert is_stale == (
                source_stats != pytest.approx(actual_stats, abs=0.01001)
            )
    assert not drift


def test_case_changes(spark, tables_dir, files):
    value_columns = sorted(CASE_HEADERS.keys() - {"case_id", "requester"})
    expected = []
    for folder, folder_files in slow.group_by_folder(files).items():
        exports = [
            deduplicate_by_case_and_requester(records)
            for _, records in readable_case_exports(folder_files)
        ]
        if len(exports) < 2:
            continue
        new, old = exports[:2]
        for key in new.keys() | old.keys():
            row_numbers = [
                export[key]["row_no"] if key in export else None
                for export in (old, new)
            ]
            if None in row_numbers:
                change_type = "added" if key in new else "removed"
                expected.append((folder, *key, change_type, None, *row_numbers))
            elif changed_columns := [
                name for name in value_columns if old[key][name] != new[key][name]
            ]:
                expected.append(
                    (folder, *key, "changed", ",".join(changed_columns), *row_numbers)
                )
    assert_same_rows(queries.case_export_changes(spark, tables_dir), expected)


def test_history_reload_is_idempotent(spark, tables_dir, files, tmp_path):
    expected = []
    for folder, folder_files in slow.group_by_folder(files).items():
        exports = [
            (file, deduplicate_by_case_and_requester(rows))
            for file, rows in readable_case_exports(folder_files)
        ]
        for key in {
            key for _, rows_by_key in exports for key in rows_by_key if all(key)
        }:
            versions = [
                (file, rows_by_key[key])
                for file, rows_by_key in exports
                if key in rows_by_key
            ]
            latest_file, record = versions[0]
            seen_range = versions[-1][0]["modified_at"], latest_file["modified_at"]
            values = (
                latest_file["file_id"],
                record["gap"],
                record["advisor_comments"],
                len(versions),
            )
            expected.append(
                (folder, *key, *values, *seen_range, latest_file is exports[0][0])
            )
    for n_loads in (3, 1):
        history_df = queries.case_export_history(
            spark, tables_dir, str(tmp_path), n_loads
        )
        assert_same_rows(history_df, expected)


def test_status_transitions(spark, tables_dir, files):
    def get_case_statuses(sheets):
        statuses = {
            slow.strip(row[1]): name
            for name in SHEETS
            for row in slow.listings(sheets[name])
        }
        return {case_id: sheet for case_id, sheet in statuses.items() if case_id}

    transitions = Counter()
    for folder, folder_files in slow.group_by_folder(files).items():
        workbooks = [
            slow.read_workbook(f["body"])
            for f in slow.find_matching_files(folder_files, "review_queue_*.xlsx")
        ]
        snapshots = [
            get_case_statuses(sheets)
            for sheets in workbooks
            if sheets and set(SHEETS) <= set(sheets)
        ]
        if len(snapshots) >= 2:
            new, old = snapshots[:2]
            for case_id in new.keys() | old.keys():
                transitions[
                    folder, old.get(case_id, "Absent"), new.get(case_id, "Absent")
                ] += 1
    expected = [(*transition, count) for transition, count in transitions.items()]
    assert_same_rows(queries.queue_status_moves(spark, tables_dir), expected)
