"""Predicates on the advisor's verdict in a case's ``gap`` column. Neither returns null."""

from pyspark.sql import Column

from casetally.functions.text import ColumnOrName, normalize_text, trimmed

# The verdict for a case that should not have been raised.
INVALID_VERDICT = "Invalid Andon"


def is_invalid(gap: ColumnOrName = "gap") -> Column:
    """Match the invalid verdict case-insensitively after trimming. Used by the weekly review."""
    return normalize_text(gap).eqNullSafe(INVALID_VERDICT.lower())


def is_invalid_as_spelt(gap: ColumnOrName = "gap") -> Column:
    """Match the invalid verdict case-sensitively after trimming. Used by the rate report."""
    return trimmed(gap).eqNullSafe(INVALID_VERDICT)
