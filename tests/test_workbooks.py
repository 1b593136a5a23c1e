"""Tests for workbook parsing edge cases and sheets that span multiple blocks."""

import io
import zipfile
from datetime import datetime

import pytest

from casetally.plans.drops.typed_tabs import column_summary, typed_values
from casetally.sources import workbooks
from casetally.sources.grids import parse_first_sheet_grids, explode_grid_records
from casetally.sources.review_sheets import (
    open_review_workbooks,
    build_queue_from_workbooks,
)
from casetally.sources.workbooks import BLOCK_ROWS, open_workbooks
from casetally.sources.xlsx import Workbook
from tests.support.compare import assert_same_rows, make_df, collect_rows
from tests.support.files import RawCellXml, workbook_bytes


def edit_workbook_part(body, part_name, edit):
    """Return the workbook with ``edit`` applied to one part, dropping the part if it returns None."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(io.BytesIO(body)) as source, zipfile.ZipFile(
        buffer, "w"
    ) as target:
        for part in source.namelist():
            text = source.read(part).decode()
            if (text := edit(text) if part.endswith(part_name) else text) is not None:
                target.writestr(part, text)
    return buffer.getvalue()


def make_files_df(spark, *bodies):
    rows = [
        (file_id, "review_queue_1.xlsx", body) for file_id, body in enumerate(bodies)
    ]
    return make_df(spark, "file_id file_name body", rows)


def test_parses_cell_types():
    rich_text_runs = "<r><t>bo</t></r><r><t>ld</t></r><rPh><t>hint</t></rPh>"
    cells = {
        f't="inlineStr"><is>{rich_text_runs}</is>': ("text", "bold", None),
        't="inlineStr"><is><t>a_x000D_b_x005F_x000D_</t></is>': (
            "text",
            "a\rb_x000D_",
            None,
        ),
        't="inlineStr"><is><t/></is>': ("text", "", None),
        't="str"><f>A1</f><v>result</v>': ("text", "result", None),
        't="b"><v>0</v>': ("boolean", "FALSE", None),
        't="e"><v>#N/A</v>': ("error", "#N/A", None),
        't="n"><v>1E-3</v>': ("number", None, 0.001),
        's="1">': None,
        "><f>A1</f>": None,
    }
    [(_, row)] = Workbook(workbook_bytes({"Tab": [list(map(RawCellXml, cells))]})).rows(
        0
    )
    assert row == {
        col_no: (*cell, False) for col_no, cell in enumerate(cells.values(), 1) if cell
    }


def test_infers_missing_row_and_cell_references_from_previous_position():
    rows_xml = '<row r="3"><c r="AB3"><v>1</v></c><c><v>2</v></c></row><row><c><v>3</v></c></row>'
    empty_body = workbook_bytes({"Tab": []})
    body = edit_workbook_part(
        empty_body,
        "sheet1.xml",
        lambda xml: xml.replace("</sheetD", rows_xml + "</sheetD"),
    )
    assert {row_no: list(cells) for row_no, cells in Workbook(body).rows(0)} == {
        3: [28, 29],
        4: [1],
    }


def test_any_corruption_makes_whole_file_unreadable(spark):
    # These corruption cases are synthetic.
    valid_body = workbook_bytes({"First": [["a"]], "Second": [["b", 1]]})
    corrupt_bodies = [
        b"",
        valid_body[:-30],
        workbook_bytes({}),
        edit_workbook_part(valid_body, "sheet1.xml", lambda xml: None),
        edit_workbook_part(valid_body, "sheet1.xml", lambda xml: xml[:-5]),
        edit_workbook_part(
            valid_body, "sheet1.xml", lambda xml: xml.replace("<v>1<", "<v>x<")
        ),
        edit_workbook_part(
            valid_body, "sheet1.xml", lambda xml: xml.replace('"B1"', '"ZZZZ1"')
        ),
        edit_workbook_part(
            valid_body, "sharedStrings.xml", lambda xml: xml.replace("si>", "other>")
        ),
    ]
    blocks_df = open_workbooks(make_files_df(spark, *corrupt_bodies))
    status_df = blocks_df.selectExpr("file_id", "problem IS NOT NULL", "rows")
    assert_same_rows(
        status_df, [(file_id, True, None) for file_id in range(len(corrupt_bodies))]
    )


def test_infers_dates_from_number_formats(spark):
    formats = [0, 14, "yyyy-MM-dd", '0 "days" [Red]\\h', 46]

    def styled_cell(style_id, value):
        return RawCellXml(f's="{style_id}"><v>{value}</v>')

    rows = [
        ["When", "Date", " When ", "Flag", "Nothing", None],
        [
            styled_cell(1, 46295),
            styled_cell(3, 46295),
            styled_cell(4, 46296.25),
            True,
            "N/A",
            1,
        ],
        [
            styled_cell(2, 46297),
            5,
            "2026-01-01",
            RawCellXml('t="e"><v>#REF!</v>'),
            styled_cell(1, -3),
        ],
    ]
    blocks_df = open_workbooks(
        make_files_df(spark, workbook_bytes({"Tab": rows, "Bare": []}, formats))
    )
    morning = datetime(2026, 10, 1, 6)
    assert_same_rows(
        column_summary(blocks_df, typed_values(blocks_df)).drop("file_id", "sheet_no"),
        [
            (1, "When", "date", 2, 2, datetime(2026, 9, 30), datetime(2026, 10, 2)),
            (2, "Date", "number", 2, 0, None, None),
            (3, "When", "string", 2, 1, morning, morning),
            (4, "Flag", "boolean", 1, 0, None, None),
            (5, "Nothing", "empty", 0, 0, None, None),
        ],
    )


def test_supports_1904_date_system(spark):
    body = workbook_bytes(
        {"Resolved Cases": [["case_create_date"], [0.5]]}, date1904=True
    )
    queue = build_queue_from_workbooks(
        open_review_workbooks(make_files_df(spark, body))
    )
    assert collect_rows(queue.listings.select("created_at")) == [
        (datetime(1904, 1, 1, 12),)
    ]


@pytest.fixture(params=[1, 16], ids=["streamed", "held"])
def long_sheet(spark, request, monkeypatch):
    monkeypatch.setattr(workbooks, "_HELD_BLOCKS", request.param)
    rows = [["Case ID"], *([case_id] for case_id in range(2 * BLOCK_ROWS + 5))]
    return make_files_df(spark, workbook_bytes({"Resolved Cases": rows})), [
        str(n) for n, in rows[1:]
    ]


def test_grid_preserves_row_order_across_blocks(long_sheet):
    files_df, case_ids = long_sheet
    records_df = explode_grid_records(
        parse_first_sheet_grids(files_df), {"case_id": "Case ID"}, []
    )
    assert [case_id for _, case_id in sorted(collect_rows(records_df))] == case_ids


def test_queue_treats_multi_block_sheet_as_one_sheet(long_sheet):
    files_df, case_ids = long_sheet
    queue = build_queue_from_workbooks(open_review_workbooks(files_df))
    assert queue.sheets.count() == 1
    assert_same_rows(
        queue.listings.select("row_no", "case_id"), enumerate(case_ids, start=2)
    )
