"""Helpers for selecting, validating and reordering columns."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casetally.errors import InputError
from casetally.functions.text import marker_to_null


def quoted(name: str) -> str:
    """Quote a column name so that Spark treats any dots or backticks in it literally."""
    return "`" + name.replace("`", "``") + "`"


def text_columns(df: DataFrame) -> list[str]:
    """Return the names of all string columns."""
    return [name for name, dtype in df.dtypes if dtype == "string"]


def require_columns(df: DataFrame, names: Iterable[str], source_name: str) -> None:
    """Raise :class:`InputError` listing any required columns missing from ``df``."""
    missing = [name for name in names if name not in df.columns]
    if missing:
        raise InputError(
            f"required columns missing from {source_name}: {', '.join(missing)}"
        )


def markers_to_null(df: DataFrame) -> DataFrame:
    """Replace empty strings and null markers with null in every string column."""
    return df.withColumns(
        {name: marker_to_null(quoted(name)) for name in text_columns(df)}
    )


def rename_conflicting_columns(
    df: DataFrame, *names: str, sparing: Iterable[str] = ()
) -> DataFrame:
    """Append underscores to columns that collide with ``names``, except those in ``sparing``.

    ``names`` are reserved for derived columns and must be lowercase.
    """
    columns = df.columns
    used_names = {*names, *map(str.lower, columns)}
    excluded = set(sparing)
    for index, name in enumerate(columns):
        if name.lower() in names and name not in excluded:
            while name.lower() in used_names:
                name += "_"
            used_names.add(name.lower())
            columns[index] = name
    return df if columns == df.columns else df.toDF(*columns)


def move_after(df: DataFrame, name: str, anchor: str) -> DataFrame:
    """Move the column ``name`` directly after the column ``anchor``."""
    names = [column for column in df.columns if column != name]
    names.insert(names.index(anchor) + 1, name)
    return df.select(*map(quoted, names))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if array functions reuse it."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def computed_once(df: DataFrame, *names: str) -> DataFrame:
    """Force expensive derived columns to be evaluated here, once per row, and move them last.

    Predicate pushdown inlines a column's expression into each filter, so filtering on a parsed
    column repeats the parse. A single-row generator acts as an optimisation barrier. Filters on
    other columns are still pushed down to the scan.
    """
    other_cols = [quoted(name) for name in df.columns if name not in names]
    return df.selectExpr(
        *other_cols, f"inline(array(struct({', '.join(map(quoted, names))})))"
    )
