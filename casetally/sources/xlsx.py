"""Parse the cell values of an Office Open XML workbook inside a Spark task.

A workbook is a zip archive, so this is the one step that Spark cannot express natively. Headers,
types and dates are handled by the DataFrame code in ``workbooks`` and ``review_sheets``.
"""

import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

# Cell type, text value, numeric value, and whether the number is formatted as a date.
Cell = tuple[str, str | None, float | None, bool]

# Exceptions that reading a corrupt, truncated, encrypted or non-XLSX archive can raise.
CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)

_LAST_ROW, _LAST_COLUMN = 1_048_576, 16_384
_DAYS_TO_1904 = 1_462
_BUILT_IN_DATE_FORMATS = (*range(14, 23), *range(45, 48))
_FORMAT_LITERALS = re.compile(r'"[^"]*"|\[[^]]*]|[\\_*].')
_ESCAPED_CHARACTER = re.compile(r"_x(?!D[89A-F])([0-9A-F]{4})_")


class Workbook:
    """A workbook reader that loads shared strings up front and parses rows lazily.

    ``epoch_days`` is the offset to add to its serial dates to make them relative to 1899-12-30.
    """

    def __init__(self, body: bytes):
        self._archive = archive = zipfile.ZipFile(io.BytesIO(body))
        workbook_path = dict(_links(archive, "").values())["officeDocument"]
        relationships = _links(archive, workbook_path)
        strings_path, styles_path = map(
            dict(relationships.values()).get, ("sharedStrings", "styles")
        )
        self._shared = (
            list(map(_join_text_runs, _iter_elements(archive, strings_path, "si")))
            if strings_path
            else []
        )
        self._date_styles = _date_styles(archive, styles_path) if styles_path else set()
        date1904_flags = [
            element.get("date1904")
            for element in _iter_elements(archive, workbook_path, "workbookPr")
        ]
        self.epoch_days = _DAYS_TO_1904 if {"1", "true"} & set(date1904_flags) else 0
        self.tabs, self._paths = [], []
        for sheet in _iter_elements(archive, workbook_path, "sheet"):
            attributes = {
                name.rpartition("}")[2]: value for name, value in sheet.items()
            }
            self.tabs.append(attributes["name"])
            self._paths.append(relationships[attributes["id"]][1])
        if not self.tabs:
            raise ValueError("workbook without tabs")

    def rows(self, sheet_index: int) -> Iterator[tuple[int, dict[int, Cell]]]:
        """Yield non-empty rows. A row or cell without a reference follows the previous one."""
        row_index = 0
        for row in _iter_elements(self._archive, self._paths[sheet_index], "row"):
            namespace, cells = _namespace(row), {}
            row_index = int(row.get("r", row_index + 1))
            column_index = 0
            for element in row.findall(f"{namespace}c"):
                column_index = _column_index(element.get("r", "")) or column_index + 1
                if not (
                    0 < row_index <= _LAST_ROW and 0 < column_index <= _LAST_COLUMN
                ):
                    raise ValueError("cell outside the sheet")
                if value := _parse_cell_value(element, namespace, self._shared):
                    is_date = (
                        value[0] == "number"
                        and element.get("s", "0") in self._date_styles
                    )
                    cells[column_index] = (*value, is_date)
            if cells:
                yield row_index, cells


def _iter_elements(archive: zipfile.ZipFile, path: str, tag: str) -> Iterator[Element]:
    """Yield the ``tag`` elements of an XML part, clearing each after use to free memory."""
    tag_suffix = "}" + tag
    with archive.open(path) as part:
        for _, element in ElementTree.iterparse(part):
            if element.tag.endswith(tag_suffix):
                yield element
                element.clear()


def _namespace(element: Element) -> str:
    return element.tag[: element.tag.index("}") + 1]


def _links(archive: zipfile.ZipFile, part_path: str) -> dict[str, tuple[str, str]]:
    """Return a part's relationships as a mapping from relationship ID to (type, target path)."""
    folder, name = posixpath.split(part_path)
    rels_path = posixpath.join(folder, "_rels", f"{name}.rels")
    return {
        rel.attrib["Id"]: (
            posixpath.basename(rel.attrib["Type"]),
            posixpath.normpath(posixpath.join(folder, rel.attrib["Target"])).lstrip(
                "/"
            ),
        )
        for rel in _iter_elements(archive, rels_path, "Relationship")
    }


def _date_styles(archive: zipfile.ZipFile, path: str) -> set[str]:
    """Return the indices of the cell styles that use a date or time number format."""
    is_date_format = dict.fromkeys(map(str, _BUILT_IN_DATE_FORMATS), True)
    for formats in _iter_elements(archive, path, "numFmts"):
        for custom_format in formats:
            format_code = _FORMAT_LITERALS.sub("", custom_format.get("formatCode", ""))
            is_date_format[custom_format.get("numFmtId")] = bool(
                set(format_code.lower()) & set("dmyhs")
            )
    return {
        str(style_index)
        for styles in _iter_elements(archive, path, "cellXfs")
        for style_index, style in enumerate(styles)
        if is_date_format.get(style.get("numFmtId"))
    }


def _column_index(cell_ref: str) -> int:
    index = 0
    for letter in cell_ref.rstrip("0123456789"):
        index = 26 * index + int(letter, 36) - 9
    return index


def _parse_cell_value(
    element: Element, namespace: str, shared_strings: list[str]
) -> tuple | None:
    cell_type = element.get("t")
    raw_value = element.findtext(f"{namespace}v")
    if cell_type == "inlineStr":
        inline_string = element.find(f"{namespace}is")
        return (
            None
            if inline_string is None
            else ("text", _join_text_runs(inline_string), None)
        )
    if cell_type in ("str", "d") and raw_value is not None:
        return "text", raw_value, None
    if not raw_value:
        return None
    if cell_type == "s":
        return "text", shared_strings[int(raw_value)], None
    if cell_type == "b":
        return "boolean", "TRUE" if raw_value in ("1", "true") else "FALSE", None
    if cell_type == "e":
        return "error", raw_value, None
    return "number", None, float(raw_value)


def _join_text_runs(item: Element) -> str:
    """Concatenate and unescape a string item's rich text runs, excluding phonetic hints."""
    namespace = _namespace(item)
    text = "".join(
        run.findtext(f"{namespace}t", "")
        for run in [item, *item.findall(f"{namespace}r")]
    )
    return _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)
