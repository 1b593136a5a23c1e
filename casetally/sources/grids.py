"""Parse tabular text from drop folder files, each of which has its own header.

A *grid* is a row containing a file's metadata columns plus:

``problem``   the reason the file is unreadable, or null.
``header``    the trimmed column names, by position.
``records``   the records after the header, each an array of strings. Empty fields and null
              markers become null.
``skipped``   the offset of these records within the file. Large files span multiple grids, the
              first of which has offset 0.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casetally.functions.csv_text import (
    has_balanced_quotes,
    split_fields,
    split_records,
)
from casetally.functions.text import marker_to_null, trimmed
from casetally.operators.columns import computed_once, let
from casetally.operators.joins import stack
from casetally.sources.drops import with_file_contents
from casetally.sources.headers import deduplicate_names_expr
from casetally.sources.workbooks import (
    BLOCK_ROWS,
    cell_as_shown,
    cell_values,
    data_rows,
    open_workbooks,
)


def parse_csv_grids(files: DataFrame) -> DataFrame:
    """Parse the ``body`` of each file as UTF-8 CSV, in the JVM.

    A byte order mark and empty lines are skipped, and short records are allowed. The entire file
    is marked unreadable if it has invalid UTF-8, an unclosed quote, no header, or a record with
    more fields than its header. Every grid also includes its file's ``record_count``.

    Records are chunked into blocks before being split into fields, which use far more memory.
    """
    body_without_bom = "IF(startswith(body, X'EFBBBF'), substr(body, 4), body)"
    decoded_df = with_file_contents(files).withColumn(
        "body", F.expr(f"try_validate_utf8(string({body_without_bom}))")
    )
    quote_error = F.when(~has_balanced_quotes("body"), "unclosed quote")
    parse_error = F.nvl2("body", quote_error, F.lit("invalid UTF-8"))
    lines = split_records("body")
    lines_df = computed_once(decoded_df, "body").withColumns(
        {"problem": parse_error, "lines": lines}
    )
    lines_df = computed_once(lines_df.drop("body"), "problem", "lines")

    def has_too_many_fields(line: Column, max_fields: Column) -> Column:
        comma_count = F.octet_length(line) - F.octet_length(F.replace(line, F.lit(",")))
        return (comma_count >= max_fields) & (F.size(split_fields(line)) > max_fields)

    def build_blocks(header: Column) -> Column:
        exceeds_header = F.exists(
            "lines", lambda line: has_too_many_fields(line, F.size(header))
        )
        schema_error = F.when(F.isnull(header), "no header").when(
            exceeds_header, "record longer than header"
        )
        return let(
            F.coalesce("problem", schema_error),
            lambda error: _build_line_blocks(error, header),
        )

    header = F.transform(split_fields(F.get("lines", 0)), trimmed)
    records = F.transform(
        "records", lambda line: F.transform(split_fields(line), marker_to_null)
    )
    grids = lines_df.select(
        *files.drop("body").columns, F.inline_outer(let(header, build_blocks))
    )
    return grids.withColumn("records", records)


def _build_line_blocks(error: Column, header: Column) -> Column:
    """Build the grids for one file, leaving each record as an unparsed line."""
    record_count = F.when(F.isnull(error), F.size("lines") - 1)

    def build_block(offset: Column) -> Column:
        return F.struct(
            error.alias("problem"),
            F.when(F.isnull(error), header).alias("header"),
            F.when(F.isnull(error), F.slice("lines", offset + 2, BLOCK_ROWS)).alias(
                "records"
            ),
            offset.cast("long").alias("skipped"),
            record_count.cast("long").alias("record_count"),
        )

    last_index = F.greatest(record_count - 1, F.lit(0))
    return F.transform(F.sequence(F.lit(0), last_index, F.lit(BLOCK_ROWS)), build_block)


def parse_first_sheet_grids(files: DataFrame) -> DataFrame:
    """Parse the first sheet of each workbook, reading all non-error cells as strings.

    ``cell_types`` lists the distinct value types of each column within the grid.
    """
    positions = F.sequence(F.lit(1).cast("long"), F.size("header"))

    def extract_fields(row: Column) -> Column:
        cells = F.transform(
            positions, lambda position: F.try_element_at(row["cells"], position)
        )
        return F.transform(cells, cell_as_shown)

    def get_cell_type(cell: Column) -> Column:
        return F.coalesce(
            *(
                F.when(value.isNotNull(), name)
                for name, value in cell_values(cell).items()
            )
        )

    def get_column_types(position: Column) -> Column:
        cells = F.transform(
            data_rows(), lambda row: F.try_element_at(row["cells"], position)
        )
        return F.array_distinct(F.transform(cells, get_cell_type))

    return (
        open_workbooks(files)
        .filter("sheet_no = 1")
        .select(
            *files.drop("body").columns,
            "problem",
            F.expr("IF(problem IS NULL, header, NULL) AS header"),
            F.transform(data_rows(), extract_fields).alias("records"),
            (F.col("block_no") * BLOCK_ROWS).alias("skipped"),
            F.transform(positions, get_column_types).alias("cell_types"),
        )
    )


def parse_grids(files: DataFrame) -> DataFrame:
    """Parse CSV files and workbooks into grids, choosing the parser by file extension."""
    name = F.col("file_name")
    csv_grids = parse_csv_grids(files.filter(name.endswith(".csv"))).drop(
        "record_count"
    )
    return stack(
        csv_grids, parse_first_sheet_grids(files.filter(name.endswith(".xlsx")))
    )


def missing_headers(names: Iterable[str]) -> Column:
    """Return the comma-separated names missing from a grid's header, or null if it is unreadable."""
    return F.array_join(F.array_except(F.array(*map(F.lit, names)), "header"), ",")


def explode_grid_records(
    grids: DataFrame,
    headers: Mapping[str, str],
    keep_columns: Iterable[str],
    extras_column: str | None = None,
) -> DataFrame:
    """Return one row per record with ``keep_columns``, ``record_no`` and one column per header.

    Duplicate headers resolve to the first occurrence, and missing headers yield nulls. If set,
    ``extras_column`` names a map column that holds all remaining fields under unique keys.
    """

    def find_indices(names: Column, header: Column) -> Column:
        return F.transform(
            names, lambda name: F.array_position(header, name).cast("int") - 1
        )

    def build_extra_index_map(names: Column) -> Column:
        extra_names = F.array_compact(F.array_except(names, known_headers))
        return F.map_from_arrays(extra_names, find_indices(extra_names, names))

    known_headers = F.array(*map(F.lit, headers.values()))
    index_columns = {"places": find_indices(known_headers, F.col("header"))}
    select_exprs = [
        f"get(fields, places[{index}]) AS {name}" for index, name in enumerate(headers)
    ]
    if extras_column:
        index_columns["other_places"] = let(
            deduplicate_names_expr("header"), build_extra_index_map
        )
        select_exprs.append(
            f"transform_values(other_places, (name, at) -> get(fields, at)) AS {extras_column}"
        )
    return (
        computed_once(grids.withColumns(index_columns), *index_columns)
        .selectExpr("*", "posexplode_outer(records) AS (place, fields)")
        .filter("place IS NOT NULL")
        .selectExpr(*keep_columns, "skipped + place + 1 AS record_no", *select_exprs)
    )
