"""Tests comparing reports across all drop folders with reference reports built per folder."""

import re
from collections import defaultdict

import numpy as np
import pytest

from casetally.definitions import build_sql_definition
from casetally.plans.drops import queries
from casetally.sources.layouts import (
    CASES,
    ENRICHED_CASES,
    RESOLUTION_MEASURES,
    RESOLUTIONS,
    required_case_headers,
)
from tests.support import slow_readers as slow
from tests.support.compare import (
    assert_same_rows,
    connect_duckdb,
    collect_rows,
    read_stored_rows,
)
from tests.support.odd_tables import SCHEMAS, SHEETS, write_tables

METRICS = ["Transfer to Review", "In Review", "Time to Close"]


@pytest.fixture
def folders(tables_dir):
    return slow.group_by_folder(read_stored_rows(tables_dir, "export_files"))


@pytest.fixture
def one_report(tables_dir, tmp_path_factory):
    """Return a function that runs a SQL definition on one folder's rows and the shared settings."""
    settings = {
        name: read_stored_rows(tables_dir, name)
        for name in ("allow_lists", "category_groups")
    }

    def run_query(name, **tables):
        all_tables = dict.fromkeys(SCHEMAS, []) | settings | tables
        with connect_duckdb(
            write_tables(tmp_path_factory.mktemp("folder"), all_tables)
        ) as connection:
            return connection.sql(build_sql_definition(name)).fetchall()

    return run_query


def find_usable_exports(folders, report):
    required = {
        "cases": required_case_headers(report),
        "resolutions": RESOLUTIONS.headers.values(),
    }
    usable_exports = {}
    for folder, files in folders.items():
        tables = {
            layout.name: slow.select_columns(table, layout.headers)
            for layout in (CASES, RESOLUTIONS)
            for file in slow.find_matching_files(files, layout.pattern)[:1]
            if (table := slow.read_csv(file["body"]))
            and set(required[layout.name]) <= set(table[0])
        }
        if len(tables) == 2:
            usable_exports[folder] = tables
    return usable_exports


def assert_rejected(spark, output_dir, folders):
    rejected_df = spark.read.parquet(f"{output_dir}/Rejected_Folders").filter(
        "reason <> ''"
    )
    assert {folder for folder, *_ in collect_rows(rejected_df)} == set(folders)


def test_weekly_reviews(spark, tables_dir, folders, one_report, tmp_path):
    usable_exports = find_usable_exports(folders, "weekly")
    expected = [
        (folder, *row[:5], *row[-2:])
        for folder, tables in usable_exports.items()
        for row in one_report("associate_scorecard", **tables)
    ]
    assert expected
    assert_same_rows(
        queries.folder_weekly_reviews(spark, tables_dir, str(tmp_path)), expected
    )
    assert_rejected(spark, tmp_path, folders.keys() - usable_exports.keys())


def test_rate_reports(spark, tables_dir, folders, one_report, tmp_path):
    usable_exports = find_usable_exports(folders, "rates")
    expected = [
        (folder, level, *row[:-1])
        for folder, tables in usable_exports.items()
        for level in ("category", "manager")
        for row in one_report(f"{level}_rates", **tables)
    ]
    assert expected
    assert_same_rows(
        queries.folder_rate_reports(spark, tables_dir, str(tmp_path)), expected
    )
    assert_rejected(spark, tmp_path, folders.keys() - usable_exports.keys())


def test_report_chain(spark, tables_dir, folders, one_report):
    expected = []
    for folder, tables in find_usable_exports(folders, "rates").items():
        file_names = [
            slow.find_matching_files(folders[folder], layout.pattern)[0]["file_name"]
            for layout in (CASES, RESOLUTIONS)
        ]
        labels = {
            row_no: label for row_no, label, _ in one_report("comment_labels", **tables)
        }
        for row_no, *category_fields in one_report("case_category_groups", **tables):
            case = tables["cases"][row_no - 1]
            case_fields = (
                *map(slow.strip, (case["case_id"], case["requester"])),
                case["advisor_comments"],
            )
            expected.append(
                (
                    folder,
                    row_no,
                    *file_names,
                    *case_fields,
                    labels[row_no],
                    *category_fields,
                )
            )
    assert_same_rows(queries.folder_report_chain(spark, tables_dir), expected)


def test_associate_effort(spark, tables_dir, folders, one_report):
    def cast_column(raw_values, pattern, convert):
        all_match = all(re.fullmatch(pattern, text) for text in raw_values if text)
        return [convert(text) if text and all_match else None for text in raw_values]

    expected = []
    for folder, tables in find_usable_exports(folders, "weekly").items():
        export = slow.read_csv(
            slow.find_matching_files(folders[folder], RESOLUTIONS.pattern)[0]["body"]
        )
        records = slow.select_columns(export, RESOLUTION_MEASURES)
        raw_columns = {
            name: [row[name] for row in records] for name in RESOLUTION_MEASURES
        }
        columns = [
            cast_column(raw_columns[name], slow.DECIMAL_PATTERN, float)
            for name in ("touches", "handle_minutes")
        ]
        columns.append(
            cast_column(
                raw_columns["reopened"], "(?i)true|false", lambda x: x.lower() == "true"
            )
        )
        indices_by_associate = defaultdict(list)
        for row_no, _, associate, *_ in one_report("kept_resolutions", **tables):
            indices_by_associate[associate].append(row_no - 1)
        for associate, indices in indices_by_associate.items():
            measures = [
                [column[i] for i in indices if column[i] is not None]
                for column in columns
            ]
            means = [float(np.mean(values)) if values else None for values in measures]
            expected.append((folder, associate, len(indices), len(measures[1]), *means))
    assert_same_rows(queries.associate_effort(spark, tables_dir), expected)


def test_run_log_acceptance_matches_reports(spark, tables_dir, folders):
    log_rows = queries.folder_run_log(spark, tables_dir).collect()
    assert len(log_rows) == 6 * len(folders)
    for report in ("weekly", "rates"):
        accepted_row_counts = {
            (r.folder, r.kind): r.row_count
            for r in log_rows
            if r.report == report and r.accepted
        }
        usable_exports = find_usable_exports(folders, report)
        assert accepted_row_counts == {
            (f, kind): len(rows)
            for f in usable_exports
            for kind, rows in usable_exports[f].items()
        }


def test_comment_reports(spark, tables_dir, folders, one_report, tmp_path):
    expected = []
    for folder, files in folders.items():
        table = (file := slow.find_latest_table_file(files)) and slow.read_any(file)
        if table and set(required_case_headers("comments")) <= set(table[0]):
            # With no resolutions, the SQL definition uses requester_skill as the enriched category.
            rows = slow.select_columns(table, ENRICHED_CASES.headers)
            cases = [
                row | {"requester_skill": row["enriched_category"]} for row in rows
            ]
            expected += [
                (folder, *row) for row in one_report("label_contributions", cases=cases)
            ]
    assert expected
    assert_same_rows(
        queries.folder_comment_reports(spark, tables_dir, str(tmp_path)), expected
    )
    assert_rejected(spark, tmp_path, folders.keys() - {row[0] for row in expected})


def build_sheet_variants(sheet, cells):
    """Yield ``(name, is_unfiltered, rows)`` for the full sheet and its HV and LV tiers."""
    rows = slow.listings(cells)
    yield sheet, False, rows
    field, field_index = ("category", 3) if sheet == "Resolved Cases" else ("queue", 2)
    is_unfiltered = not slow.find_matching_columns(cells)[field]
    for tier in ("HV", "LV"):
        tier_filters = {
            "queue": f"queue-{tier.lower()}-review@example.com",
            "category": f"{tier} Investigation Review - Regional",
        }
        tier_rows = [
            row
            for row in rows
            if is_unfiltered or slow.strip(row[field_index]) == tier_filters[field]
        ]
        yield f"{sheet} ({tier})", is_unfiltered, tier_rows


def test_queue_reports(spark, tables_dir, folders, tmp_path):
    expected, expected_totals = {}, []
    for folder, files in folders.items():
        latest_files = slow.find_matching_files(files, "review_queue_*.xlsx")[:1]
        sheets = {sheet: cells for _, sheet, cells in slow.status_sheets(latest_files)}
        for sheet in SHEETS if len(sheets) == 3 else []:
            for variant, is_unfiltered, rows in build_sheet_variants(
                sheet, sheets[sheet]
            ):
                elapsed_days = [
                    (r[8] - r[7]).total_seconds() / 86_400
                    for r in rows
                    if r[7] and r[8]
                ]
                has_ages = slow.find_matching_columns(sheets[sheet])["in_review"]
                expected_totals.append((folder, variant, len(rows) if has_ages else 0))
                for i, metric in enumerate(METRICS, start=4):
                    values = [row[i] for row in rows if row[i] is not None] or [0]
                    stats = (
                        np.mean(values),
                        *np.percentile(values, [90, 99]),
                        np.mean(elapsed_days or 0),
                    )
                    approx_stats = [pytest.approx(stat, abs=0.00501) for stat in stats]
                    expected[folder, variant, metric] = (
                        is_unfiltered,
                        len(rows),
                        *approx_stats,
                    )

    report_rows = collect_rows(
        queries.folder_queue_reports(spark, tables_dir, str(tmp_path))
    )
    assert len(report_rows) == len(expected) > 0
    assert {row[:3]: row[3:] for row in report_rows} == expected
    age_totals_df = spark.read.parquet(f"{tmp_path}/Age_Groups").filter(
        "age_group = 'Grand Total'"
    )
    assert_same_rows(
        age_totals_df.select("folder", "variant", "case_count"), expected_totals
    )
    assert_rejected(spark, tmp_path, folders.keys() - {key[0] for key in expected})
