"""Standard-library reference readers for export files, used to verify Spark ingestion."""

import csv
import io
import math
import re
import zipfile
from datetime import datetime, timedelta
from decimal import Decimal
from fnmatch import fnmatchcase
from xml.dom import minidom

from casetally.functions.text import NULL_MARKERS
from casetally.sources.layouts import CASES, QUEUE, RESOLUTIONS, required_case_headers
from tests.support.odd_tables import SHEETS

FIELDS = [
    "case_id",
    "queue",
    "category",
    "transfer_to_review",
    "in_review",
    "time_to_close",
]
DATE_FIELDS = ["create_date", "transfer_date"]
DECIMAL_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def find_matching_files(files, pattern):
    """Return the files matching a glob pattern, newest first."""
    matching = [file for file in files if fnmatchcase(file["file_name"], pattern)]
    by_name = sorted(matching, key=lambda file: file["file_name"])
    return sorted(by_name, key=lambda file: file["modified_at"], reverse=True)


def find_latest_table_file(files):
    """Return the latest CSV or XLSX file, excluding the comment report's own output, or None."""
    for file in find_matching_files(files, "*"):
        name = file["file_name"]
        if name.endswith((".csv", ".xlsx")) and name != "cleaned_report.xlsx":
            return file
    return None


def select_report_files(files, report):
    """Select a report's input files from one folder, with None for each missing input."""
    if report == "comments":
        return [find_latest_table_file(files)]
    layouts = [QUEUE] if report == "queue" else [CASES, RESOLUTIONS]
    return [
        next(iter(find_matching_files(files, layout.pattern)), None)
        for layout in layouts
    ]


def is_accepted(files, report):
    """Return whether a report's inputs in one folder exist with the required sheets or headers."""
    if None in (inputs := select_report_files(files, report)):
        return False
    if report == "queue":
        return len(list(status_sheets(inputs))) == len(SHEETS)
    header_checks = zip(
        map(read_any, inputs),
        [required_case_headers(report), RESOLUTIONS.headers.values()],
    )
    return all(
        table and set(required) <= set(table[0]) for table, required in header_checks
    )


def group_by_folder(files):
    files_by_folder = {}
    for file in files:
        files_by_folder.setdefault(file["folder"], []).append(file)
    return files_by_folder


def strip(text):
    return None if text is None else text.strip()


def read_csv(body):
    """Return ``(header, records)`` with records padded to header length, or None if unreadable."""
    try:
        reader = csv.reader(
            io.StringIO(body.decode("utf-8-sig"), newline=""), strict=True
        )
        header, *records = filter(None, reader)
    except (ValueError, csv.Error):
        return None
    if any(len(record) > len(header) for record in records):
        return None
    padded = [record + [""] * (len(header) - len(record)) for record in records]
    return [name.strip() for name in header], [
        list(map(_normalize_null, row)) for row in padded
    ]


def select_columns(table, column_mapping):
    """Convert ``(header, records)`` to dictionaries keyed by target column, adding ``row_no``."""
    header, records = table
    indices = {
        target: header.index(source)
        for target, source in column_mapping.items()
        if source in header
    }
    return [
        {"row_no": row_no}
        | dict.fromkeys(column_mapping)
        | {target: row[i] for target, i in indices.items()}
        for row_no, row in enumerate(records, start=1)
    ]


def read_workbook(body):
    """Parse XLSX bytes into ``{sheet: {(row, column): (type, value)}}``, or None if not a ZIP."""
    if not zipfile.is_zipfile(io.BytesIO(body)):
        return None
    archive = zipfile.ZipFile(io.BytesIO(body))

    def find_elements(part, tag):
        if f"xl/{part}" not in archive.namelist():
            return []
        return minidom.parseString(archive.read(f"xl/{part}")).getElementsByTagName(tag)

    def get_text(element, tag):
        return "".join(
            n.data for el in element.getElementsByTagName(tag) for n in el.childNodes
        )

    shared_strings = [
        get_text(item, "t") for item in find_elements("sharedStrings.xml", "si")
    ]
    cell_parsers = {
        "s": lambda cell: ("text", shared_strings[int(get_text(cell, "v"))]),
        "inlineStr": lambda cell: ("text", get_text(cell, "t")),
        "b": lambda cell: ("boolean", ["FALSE", "TRUE"][int(get_text(cell, "v"))]),
        "e": lambda cell: ("error", get_text(cell, "v")),
        "": lambda cell: ("number", float(get_text(cell, "v"))),
    }
    relationships = find_elements("_rels/workbook.xml.rels", "Relationship")
    parts = {
        rel.getAttribute("Id"): rel.getAttribute("Target") for rel in relationships
    }
    return {
        sheet.getAttribute("name"): {
            _parse_cell_address(cell.getAttribute("r")): cell_parsers[
                cell.getAttribute("t")
            ](cell)
            for cell in find_elements(parts[sheet.getAttribute("r:id")], "c")
        }
        for sheet in find_elements("workbook.xml", "sheet")
    }


def read_any(file):
    """Read a CSV file or a workbook's first sheet as ``(header, records)``; None if unreadable."""
    if file["file_name"].endswith(".csv"):
        return read_csv(file["body"])
    if (sheets := read_workbook(file["body"])) is None:
        return None
    cells = next(iter(sheets.values()))
    header = get_headers(cells)
    return list(header.values()), [
        [_as_text(cells.get((row, column)), "boolean") for column in header]
        for row in _data_rows(cells)
    ]


def status_sheets(files):
    """Yield ``(file, sheet name, cells)`` for every status sheet of every review workbook."""
    for file in find_matching_files(files, "review_queue_*.xlsx"):
        for name, cells in (read_workbook(file["body"]) or {}).items():
            if name in SHEETS:
                yield file, name, cells


def text_at(cells, row, column):
    kind, value = cells.get((row, column), (None, None))
    return value.strip() if kind == "text" else ""


def get_headers(cells):
    return {
        c: text_at(cells, 1, c)
        for r, c in sorted(cells)
        if r == 1 and text_at(cells, 1, c)
    }


def find_matching_columns(cells):
    names = {column: name.lower() for column, name in get_headers(cells).items()}
    exact_matches = {
        f: [c for c in names if names[c] == f.replace("_", " ")] for f in FIELDS
    }
    return exact_matches | {f: [c for c in names if f in names[c]] for f in DATE_FIELDS}


def listings(cells):
    """Return a sheet's data rows as ``(row index, *typed fields)`` tuples."""
    columns = [
        matches[0] if matches else None
        for matches in find_matching_columns(cells).values()
    ]
    converters = [_as_text] * 3 + [_as_number] * 3 + [_as_time] * 2
    return [
        (
            row,
            *(
                convert(cells.get((row, column)))
                for convert, column in zip(converters, columns)
            ),
        )
        for row in _data_rows(cells)
    ]


def parse_time(text):
    date_pattern = r"([0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}/[0-9]{1,2}/[0-9]{4})"
    match = re.fullmatch(
        date_pattern + r"(?:[ T]([0-9]{1,2}(?::[0-9]{2}){1,2}))?", text.strip()
    )
    if not match:
        return None
    a, b, c = map(int, re.split("[-/]", match[1]))
    time_parts = map(int, match[2].split(":")) if match[2] else ()
    try:
        return datetime(*((c, a, b) if "/" in match[1] else (a, b, c)), *time_parts)
    except ValueError:
        return None


def _parse_cell_address(address):
    return int(address[1:]), ord(address[0]) - 64


def _data_rows(cells):
    header = get_headers(cells)
    return sorted({row for row, column in cells if row > 1 and column in header})


def _normalize_null(text):
    return None if text in ("", *NULL_MARKERS) else text


def _as_text(cell, *more_kinds):
    kind, value = cell or (None, None)
    if kind == "number":
        return format(Decimal(repr(value)).normalize(), "f")
    return _normalize_null(value) if kind in ("text", *more_kinds) else None


def _as_number(cell):
    kind, value = cell or (None, None)
    if (
        kind == "text"
        and re.fullmatch(DECIMAL_PATTERN, value.strip())
        and math.isfinite(float(value))
    ):
        return float(value)
    return value if kind == "number" else None


def _as_time(cell):
    kind, value = cell or (None, None)
    if kind == "number" and 2 <= value < 2_958_466:
        return datetime(1899, 12, 30) + timedelta(seconds=round(value * 86_400))
    return parse_time(value) if kind == "text" else None
