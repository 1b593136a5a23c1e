"""Normalize whitespace, letter case and null markers in exported text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Unicode whitespace and the four ASCII separators. Spark's ``trim`` removes plain spaces only.
WHITE_SPACE = (
    "\t\n\v\f\r\x1c\x1d\x1e\x1f \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005"
    "\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)

# Strings that spreadsheets and databases use to represent missing values.
NULL_MARKERS = (
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

SPACE_CLASS = r"[\p{IsWhite_Space}\x1c-\x1f]"
WORD_CLASS = r"[\p{L}\p{N}_]"

_MAX_MARKER_LENGTH = max(map(len, NULL_MARKERS))
_MARKERS_AND_EMPTY = f"array{(*NULL_MARKERS, '')}"


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column; return an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def trimmed(text: ColumnOrName) -> Column:
    """Strip leading and trailing whitespace."""
    stripped = F.btrim(text, F.lit(WHITE_SPACE))
    if not isinstance(text, str) or not text.isidentifier():
        return stripped
    # Fast path: nearly all values start and end with visible ASCII, and checking for that is
    # several times faster than trimming.
    name = f"`{text}`"
    last_byte = f"substr(binary(`{text}`), -1)"
    is_trimmed = f"{name} >= '!' AND {name} < '~' AND {last_byte} > X'20' AND {last_byte} < X'7F'"
    return F.coalesce(F.expr(f"IF({is_trimmed}, {name}, NULL)"), stripped)


def normalize_text(text: ColumnOrName) -> Column:
    """Trim and lowercase text for comparison."""
    return F.lower(trimmed(text))


def empty_to_null(text: ColumnOrName) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def matches_when_trimmed(text: ColumnOrName, pattern: str) -> Column:
    """Return whether the text fully matches a regex, ignoring surrounding whitespace."""
    return F.rlike(text, F.lit(rf"^{SPACE_CLASS}*+(?:{pattern}){SPACE_CLASS}*+\z"))


def marker_to_null(text: ColumnOrName) -> Column:
    """Replace empty strings and null markers with null. Whitespace-padded markers are preserved."""
    exceeds_marker_length = F.octet_length(text) > _MAX_MARKER_LENGTH
    return F.when(exceeds_marker_length | _has_value(text), as_column(text))


def is_present(text: ColumnOrName) -> Column:
    """Return whether the trimmed text is neither empty nor a null marker. Nulls propagate."""
    return _has_value(trimmed(text))


def clean_id(text: ColumnOrName) -> Column:
    """Trim an identifier, returning null if it is missing."""
    return F.when(is_present(text), trimmed(text))


def clean_login(text: ColumnOrName) -> Column:
    """Trim and lowercase a login, returning null if it is missing."""
    return F.when(is_present(text), normalize_text(text))


def _has_value(text: ColumnOrName) -> Column:
    return ~F.array_contains(F.expr(_MARKERS_AND_EMPTY), as_column(text))
