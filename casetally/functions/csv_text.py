"""Parse CSV text stored in a column, without the up-front schema that ``from_csv`` requires.

The syntax is RFC 4180, relaxed so that a quote is special only at the start of a field. All
quantifiers are possessive, so matching takes linear time and long fields cannot overflow the stack.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from casetally.functions.text import ColumnOrName

_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_FIELD = rf'(?>"{_QUOTED_CONTENT}"|(?!"))[^,\r\n]*+'
_STRICT_FIELD = rf'(?>"{_QUOTED_CONTENT}"|[^",\r\n]*+)'


def has_balanced_quotes(text: ColumnOrName) -> Column:
    """Return whether every quoted field in the CSV text has a closing quote."""
    return F.rlike(text, F.lit(rf"^{_FIELD}(?:[,\r\n]{_FIELD})*+\z"))


def is_strict_record(text: ColumnOrName) -> Column:
    """Return whether the text is a single record with no quotes outside quoted fields."""
    return F.rlike(text, F.lit(rf"^{_STRICT_FIELD}(?:,{_STRICT_FIELD})*+\r?\z"))


def split_records(text: ColumnOrName) -> Column:
    """Split CSV text into records, skipping empty lines between them."""
    return F.regexp_extract_all(text, F.lit(rf"(?=[^\r\n]){_FIELD}(?:,{_FIELD})*+"), 0)


def split_fields(record: ColumnOrName) -> Column:
    """Split a CSV record into fields and unquote them."""
    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_FIELD})")
    )
    return F.transform(raw_fields, _unquote)


def _unquote(field: Column) -> Column:
    unquoted = F.regexp_replace(field, f'^"({_QUOTED_CONTENT})"', "$1")
    unescaped = F.replace(unquoted, F.lit('""'), F.lit('"'))
    return F.when(field.startswith('"'), unescaped).otherwise(field)
