"""Deduplicate an export's column names so that no column is lost to a name collision.

A blank header becomes ``Unnamed: `` followed by its 0-based index. A duplicate gets the lowest
unused suffix (``.1``, ``.2`` and so on). For example, ``Note,,Note,Note.1`` becomes ``Note``,
``Unnamed: 1``, ``Note.2`` and ``Note.1``. A null header, which marks a workbook position outside
the table, is not a column and stays null.
"""

from collections.abc import Sequence
from itertools import count

from pyspark.sql import Column
from pyspark.sql import functions as F

from casetally.functions.text import ColumnOrName
from casetally.operators.columns import let

_UNNAMED_PREFIX = "Unnamed: "


def deduplicate_names(header: Sequence[str | None]) -> list[str | None]:
    """Return unique column names for a single file's trimmed header."""
    names = [
        f"{_UNNAMED_PREFIX}{index}" if text == "" else text
        for index, text in enumerate(header)
    ]
    used_names, seen = set(names), set()
    for index, name in enumerate(names):
        if name in seen and name is not None:
            names[index] = next(
                candidate
                for n in count(1)
                if (candidate := f"{name}.{n}") not in used_names
            )
            used_names.add(names[index])
        seen.add(name)
    return names


def deduplicate_names_expr(header: ColumnOrName) -> Column:
    """Apply the logic of :func:`deduplicate_names` to a column of header arrays."""

    def fill_blank_name(text: Column, index: Column) -> Column:
        return F.when(text == "", F.concat(F.lit(_UNNAMED_PREFIX), index)).otherwise(
            text
        )

    def deduplicate(names: Column) -> Column:
        def make_unique(name: Column, index: Column) -> Column:
            prior_count = F.size(
                F.filter(F.slice(names, 1, index), lambda other: other == name)
            )
            suffixes = F.sequence(F.lit(1), F.size(names))
            unused_names = F.array_except(
                F.transform(suffixes, lambda n: F.concat_ws(".", name, n)), names
            )
            is_duplicate = F.array_position(names, name) <= index
            return F.when(is_duplicate, F.get(unused_names, prior_count - 1)).otherwise(
                name
            )

        return F.transform(names, make_unique)

    return let(F.transform(header, fill_blank_name), deduplicate)


def reserve_unique_name(name: str, used_names: set[str]) -> str:
    """Append underscores until ``name`` is unique, record it in ``used_names`` and return it.

    Names are compared and recorded in lowercase because Spark column names are case-insensitive.
    """
    while name.lower() in used_names:
        name += "_"
    used_names.add(name.lower())
    return name
