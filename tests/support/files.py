"""Helpers for building CSV files and XLSX workbooks."""

import csv
import io
import os
import zipfile
from xml.sax.saxutils import escape, quoteattr

_MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_OFFICE_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
_PACKAGE_NS = "http://schemas.openxmlformats.org/package/2006/relationships"


class RawCellXml(str):
    """Raw XML following a cell's address attribute, for cells that a plain value cannot express."""


def drop(folder, name, body, modified=2_000):
    folder.mkdir(parents=True, exist_ok=True)
    (folder / name).write_bytes(body)
    os.utime(folder / name, (modified, modified))


def csv_bytes(rows, line_terminator="\n", encoding="utf-8", quoting=csv.QUOTE_MINIMAL):
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_terminator, quoting=quoting).writerows(rows)
    return buffer.getvalue().encode(encoding)


def workbook_bytes(sheets, formats=(), date1904=False):
    """Build an XLSX file from ``{sheet name: rows}``. Sheet parts are numbered in reverse order.

    ``formats`` lists each cell style's number format, as a built-in ID or a custom format code.
    """
    shared_strings = []

    def render_cell(address, value):
        if isinstance(value, RawCellXml):
            return f'<c r="{address}" {value}</c>'
        if isinstance(value, bool):
            return f'<c r="{address}" t="b"><v>{int(value)}</v></c>'
        if isinstance(value, str):
            shared_strings.append(
                f'<si><t xml:space="preserve">{escape(value)}</t></si>'
            )
            return f'<c r="{address}" t="s"><v>{len(shared_strings) - 1}</v></c>'
        return "" if value is None else f'<c r="{address}"><v>{value!r}</v></c>'

    def render_sheet(rows):
        xml_rows = [
            f'<row r="{row_no}">'
            + "".join(
                render_cell(f"{chr(65 + i)}{row_no}", value)
                for i, value in enumerate(row)
            )
            + "</row>"
            for row_no, row in enumerate(rows, start=1)
            if row
        ]
        return f'<worksheet xmlns="{_MAIN_NS}"><sheetData>{"".join(xml_rows)}</sheetData></worksheet>'

    sheet_paths = {
        name: f"worksheets/sheet{len(sheets) - i}.xml" for i, name in enumerate(sheets)
    }
    sheets_xml = "".join(
        f'<sheet name={quoteattr(n)} r:id="id{i}"/>' for i, n in enumerate(sheets)
    )
    parts = {
        f"xl/{sheet_paths[name]}": render_sheet(rows) for name, rows in sheets.items()
    }
    parts["xl/sharedStrings.xml"] = (
        f'<sst xmlns="{_MAIN_NS}">{"".join(shared_strings)}</sst>'
    )
    parts["xl/workbook.xml"] = (
        f'<workbook xmlns="{_MAIN_NS}" xmlns:r="{_OFFICE_NS}"><workbookPr date1904="{int(date1904)}"/>'
        f"<sheets>{sheets_xml}</sheets></workbook>"
    )
    custom_ids = {
        code: 164 + i for i, code in enumerate(formats) if isinstance(code, str)
    }
    formats_xml = "".join(
        f'<numFmt numFmtId="{n}" formatCode={quoteattr(c)}/>'
        for c, n in custom_ids.items()
    )
    styles_xml = "".join(
        f'<xf numFmtId="{custom_ids.get(code, code)}"/>' for code in formats
    )
    parts["xl/styles.xml"] = (
        f'<styleSheet xmlns="{_MAIN_NS}"><numFmts>{formats_xml}</numFmts>'
        f"<cellXfs>{styles_xml}</cellXfs></styleSheet>"
    )
    parts["xl/_rels/workbook.xml.rels"] = _links(
        *(("worksheet", path) for path in sheet_paths.values()),
        ("sharedStrings", "/xl/sharedStrings.xml"),
        ("styles", "styles.xml"),
    )
    parts["_rels/.rels"] = _links(("officeDocument", "xl/workbook.xml"))

    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, xml in parts.items():
            archive.writestr(name, xml)
    return buffer.getvalue()


def _links(*targets):
    relationships = "".join(
        f'<Relationship Id="id{i}" Type="{_OFFICE_NS}/{rel_type}" Target="{target}"/>'
        for i, (rel_type, target) in enumerate(targets)
    )
    return f'<Relationships xmlns="{_PACKAGE_NS}">{relationships}</Relationships>'
