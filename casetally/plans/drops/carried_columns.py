"""Pass-through columns: team-specific columns that a report preserves but does not require.

One table holds the rows of all folders, so these columns are stored in the map ``other_columns``.
Its values are strings, or variants after type inference, so the same header can be a number in one
folder and a date in another. A metadata table has one row per column of each file:

``column_index``  the 1-based position in the file.
``header``        the trimmed header; ``column_name`` is its deduplicated name.
``is_required``   whether the report requires it. Only the first of duplicate headers can qualify.
``stored_as``     the top-level column that stores it, or null if it is in ``other_columns``.
``column_type``   ``string`` unless inferred. A CSV column may be ``empty``, ``boolean``, ``long``
                  or ``double``; a workbook column ``empty``, ``boolean``, ``number`` or ``date``.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casetally.operators.inference import narrowest_type
from casetally.operators.joins import size_aware_lookup
from casetally.sources.grids import explode_grid_records
from casetally.sources.headers import deduplicate_names_expr, reserve_unique_name
from casetally.sources.layouts import (
    CASES,
    ID_HEADER,
    RESOLUTION_MEASURES,
    RESOLUTIONS,
    ExportKind,
)
from casetally.workspace import checkpoint

_SPARK_TYPES = {
    "boolean": "boolean",
    "long": "long",
    "double": "double",
    "number": "double",
    "date": "timestamp_ntz",
}
_COLUMN_KEYS = ["folder", "column_name"]
_KNOWN_HEADERS = {**CASES.headers, **RESOLUTIONS.headers}


@dataclass(frozen=True)
class FolderTable:
    """The ``rows`` of one file per folder, or of a derived report, with ``columns`` metadata."""

    rows: DataFrame
    columns: DataFrame

    @staticmethod
    def of_grids(
        grids: DataFrame, kind: ExportKind, required: Sequence[str]
    ) -> "FolderTable":
        """Build a table from parsed grids, keeping every field of every record as a string."""
        grids = grids.filter(kind.selector())
        rows = explode_grid_records(grids, kind.headers, ["folder"], "other_columns")
        names = F.posexplode(deduplicate_names_expr("header")).alias(
            "place", "column_name"
        )
        header_to_column = _map_literal(
            {header: F.lit(name) for name, header in kind.headers.items()}
        )
        columns = (
            grids.filter("skipped = 0")
            .select("folder", "header", names)
            .select(
                "folder",
                F.lit(kind.name).alias("kind"),
                F.expr("place + 1L AS column_index"),
                F.expr("header[place] AS header"),
                "column_name",
                F.try_element_at(header_to_column, "column_name").alias("stored_as"),
                F.lit("string").alias("column_type"),
            )
        )
        rows = rows.withColumnRenamed("record_no", "row_no")
        return FolderTable(rows, columns.dropna(subset="header")).requiring(required)

    def requiring(self, required: Sequence[str]) -> "FolderTable":
        """Return a copy with only the given canonical columns marked as required."""
        is_required = F.col("stored_as").isin(*required).eqNullSafe(True)
        return FolderTable(
            self.rows, self.columns.withColumn("is_required", is_required)
        )

    def typed(
        self, required: Sequence[str], grids: DataFrame | None = None
    ) -> "FolderTable":
        """Store all but the ``required`` columns as variants in ``other_columns``, omitting nulls.

        A CSV column gets the narrowest type that fits all rows of its file, but case ids remain
        strings. Workbooks in ``grids`` use their cell types; text cells are not parsed.
        """
        optional = [
            name
            for name in self.rows.columns
            if name in _KNOWN_HEADERS and name not in required
        ]
        optional_map = _map_literal(
            {_KNOWN_HEADERS[name]: F.col(name) for name in optional}
        )
        rows = self.rows.withColumn(
            "other_columns", F.map_concat(optional_map, "other_columns")
        )
        rows = rows.drop(*optional)
        columns = checkpoint(_with_types(self.columns, rows, grids))

        def cast_to_variant(_: Column, text: Column, column_type: Column) -> Column:
            value = F.when(column_type == "string", text.cast("variant"))
            for name, spark_type in _SPARK_TYPES.items():
                value = value.when(
                    column_type == name, text.try_cast(spark_type).cast("variant")
                )
            return value

        types = F.map_from_arrays("_extras.column_name", "_extras.column_type")
        values = F.map_zip_with("other_columns", types, cast_to_variant)
        values = F.map_filter(values, lambda _, value: value.isNotNull())
        rows = (
            _with_extra_columns(rows, columns)
            .withColumn("other_columns", values)
            .drop("_extras")
        )
        return FolderTable(rows, columns)

    def cells(self) -> DataFrame:
        """Unpivot pass-through columns to one row per cell with a string ``value``, keeping nulls."""
        stored_values = _map_literal(
            {name: F.col(name) for name in self.rows.columns if name in _KNOWN_HEADERS}
        )
        extra_value = F.try_element_at("other_columns", "column_name").cast("string")
        value = F.nvl2(
            "stored_as", F.try_element_at(stored_values, "stored_as"), extra_value
        ).alias("value")
        cells = _with_extra_columns(self.rows, self.columns).select(
            "*", F.inline("_extras")
        )
        return cells.select("folder", "row_no", "column_index", "column_name", value)

    def summary(self) -> DataFrame:
        """Summarize each pass-through column of a typed table, including columns with no rows.

        ``value_total`` is the sum of finite numbers or the count of true values, otherwise null.
        """
        number = F.col("value").try_cast("double")
        stats = (
            _explode_other_columns(self.rows)
            .groupBy(*_COLUMN_KEYS)
            .agg(
                F.count("value").alias("values"),
                F.sum(F.when(F.abs(number) < math.inf, number)).alias("total"),
            )
        )
        is_summable = "column_type IN ('boolean', 'long', 'double', 'number')"
        return (
            self.columns.filter("NOT is_required")
            .join(stats, _COLUMN_KEYS, "left")
            .selectExpr(
                *("folder", "column_index", "header", "column_type"),
                "coalesce(values, 0) AS value_count",
                f"IF({is_summable}, coalesce(total, 0), NULL) AS value_total",
            )
        )

    def of_folder(self, folder: str) -> DataFrame:
        """Return one folder's rows as a flat table: typed source columns, then derived columns."""
        in_folder = F.col("folder") == folder
        column_metadata = (
            self.columns.filter(in_folder).orderBy("column_index").collect()
        )
        stored = [column.stored_as for column in column_metadata if column.stored_as]
        source_names = ("other_columns", *_KNOWN_HEADERS, *RESOLUTION_MEASURES, *stored)
        derived = self.rows.drop("folder", "row_no", *source_names).columns
        used_names = {"row_no", *stored, *derived}

        def extract_column(column) -> Column:
            value = F.try_element_at("other_columns", F.lit(column.column_name))
            typed = value.cast(_SPARK_TYPES.get(column.column_type, "string"))
            return typed.alias(reserve_unique_name(column.column_name, used_names))

        source_columns = (
            column.stored_as or extract_column(column) for column in column_metadata
        )
        return self.rows.filter(in_folder).select("row_no", *source_columns, *derived)


def _map_literal(entries: Mapping[str, Column]) -> Column:
    pairs = ((F.lit(key), value) for key, value in entries.items())
    return F.create_map(*chain.from_iterable(pairs)).cast("map<string, string>")


def _explode_other_columns(rows: DataFrame) -> DataFrame:
    return rows.select(
        "folder", F.explode("other_columns").alias("column_name", "value")
    )


def _with_types(
    columns: DataFrame, rows: DataFrame, grids: DataFrame | None
) -> DataFrame:
    text_types = (
        _explode_other_columns(rows)
        .groupBy(*_COLUMN_KEYS)
        .agg(narrowest_type(F.col("value")).alias("by_text"))
    )
    joined = columns.join(text_types, _COLUMN_KEYS, "left")
    inferred_type = F.when(F.col("header") == ID_HEADER, "string").otherwise(
        F.col("by_text")
    )
    if grids is not None:
        joined = joined.join(
            _infer_types_from_cells(grids), ["folder", "column_index"], "left"
        )
        inferred_type = F.coalesce("by_cells", inferred_type)
    updates = {
        "stored_as": F.when(F.col("is_required"), F.col("stored_as")),
        "column_type": F.coalesce(
            F.when(F.col("is_required"), "string"), inferred_type, F.lit("empty")
        ),
    }
    return joined.withColumns(updates).select(*columns.columns)


def _infer_types_from_cells(grids: DataFrame) -> DataFrame:
    blocks = grids.selectExpr("folder", "posexplode(cell_types) AS (place, types)")
    cell_types = blocks.selectExpr(
        "folder", "place + 1L AS column_index", "explode_outer(types) AS it"
    )
    type_expr = (
        "IF(min(it) <> max(it), 'string', coalesce(min(it), 'empty')) AS by_cells"
    )
    return cell_types.groupBy("folder", "column_index").agg(F.expr(type_expr))


def _with_extra_columns(rows: DataFrame, columns: DataFrame) -> DataFrame:
    """Add ``_extras``, an array describing the folder's pass-through columns."""
    extra_expr = (
        "IF(is_required, NULL, (column_index, column_name, stored_as, column_type))"
    )
    extras_by_folder = columns.groupBy("folder").agg(
        F.collect_list(F.expr(extra_expr)).alias("_extras")
    )
    return size_aware_lookup(
        rows, extras_by_folder, columns.count(), ["folder"], salt_by="row_no"
    )
