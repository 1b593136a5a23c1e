"""Load review queue listings from a table or workbooks, using lenient column name matching."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casetally.functions.dates import parse_time
from casetally.functions.numbers import parse_number
from casetally.functions.text import (
    ColumnOrName,
    empty_to_null,
    normalize_text,
    trimmed,
)
from casetally.operators.columns import (
    computed_once,
    rename_conflicting_columns,
    quoted,
)
from casetally.operators.crosstab import explode_values, single_row_df
from casetally.operators.joins import first_per_key, lookup
from casetally.sources.headers import deduplicate_names_expr
from casetally.sources.layouts import QUEUE
from casetally.sources.workbooks import (
    cell_as_field,
    cell_as_shown,
    cell_text,
    cell_time,
    data_rows,
    open_workbooks,
)

# The sheets of a review export, in case lifecycle order.
STATUS_SHEETS = ("Unassigned Cases", "Unresolved Cases", "Resolved Cases")
RESOLVED_SHEET = STATUS_SHEETS[-1]

TEXT_FIELDS = ("case_id", "queue", "category")
# Duration columns mapped to their display names in reports.
METRICS = {
    "transfer_to_review": "Transfer to Review",
    "in_review": "In Review",
    "time_to_close": "Time to Close",
}
# Date column names vary, so they are matched by substring.
DATE_FIELDS = {"create_date": "created_at", "transfer_date": "transferred_at"}
FIELDS = (*TEXT_FIELDS, *METRICS, *DATE_FIELDS)
MEASURES = (*METRICS, *DATE_FIELDS.values())

_MAX_STATED_LINES = 9


@dataclass(frozen=True)
class ReviewQueue:
    """The status sheets of a single review export, or of one export per ``scope`` key.

    ``listings`` contains ``row_no``, ``sheet``, the text fields, the parsed measures and any extra
    source columns. ``sheets`` has one row per sheet, including empty sheets. In both, ``absent``
    lists the fields with no matching column in the sheet; their values are null.
    """

    listings: DataFrame
    sheets: DataFrame
    scope: Sequence[str] = ()


def find_column(columns: Sequence[str], field: str) -> str | None:
    """Return the first column matching ``field``, ignoring case and surrounding whitespace."""
    normalized = {column: column.strip().lower() for column in columns}
    if field in DATE_FIELDS:
        return next((column for column in columns if field in normalized[column]), None)
    return next(
        (column for column in columns if normalized[column].replace(" ", "_") == field),
        None,
    )


def build_queue_from_table(df: DataFrame) -> ReviewQueue:
    """Build a review queue from a table with ``row_no`` and ``sheet`` columns."""
    column_map = {field: find_column(df.columns, field) for field in FIELDS}
    missing_fields = F.array(
        *(F.lit(field) for field in FIELDS if not column_map[field])
    ).cast("array<string>")

    mapped_cols = ["row_no", "sheet", *column_map.values()]
    df = rename_conflicting_columns(
        df, "absent", "variant", *TEXT_FIELDS, *MEASURES, sparing=mapped_cols
    )
    extra_cols = [name for name in df.columns if name not in mapped_cols]

    def field_as_string(field: str) -> Column:
        return F.expr(
            f"CAST({quoted(column_map[field]) if column_map[field] else 'NULL'} AS STRING)"
        )

    listings = df.filter(F.col("sheet").isin(*STATUS_SHEETS)).select(
        "row_no",
        "sheet",
        missing_fields.alias("absent"),
        *(field_as_string(field).alias(field) for field in TEXT_FIELDS),
        *map(quoted, extra_cols),
        *(parse_number(field_as_string(field)).alias(field) for field in METRICS),
        *(
            parse_time(field_as_string(field)).alias(name)
            for field, name in DATE_FIELDS.items()
        ),
    )
    sheets = explode_values(single_row_df(df.sparkSession), "sheet", STATUS_SHEETS)
    return ReviewQueue(listings, sheets.withColumn("absent", missing_fields))


def build_queue_from_workbooks(
    blocks: DataFrame, scope: Sequence[str] = ()
) -> ReviewQueue:
    """Build a review queue from parsed workbooks, expecting one workbook per ``scope`` key."""
    missing_fields_sql = ", ".join(
        f"IF(size(fitting.{field}) = 0, '{field}', NULL)" for field in FIELDS
    )
    mapped_indices_sql = ", ".join(f"get(fitting.{field}, 0)" for field in FIELDS)
    header_indices_sql = "array_compact(transform(header, (name, place) -> nvl2(name, place + 1L, NULL)))"
    mapped_blocks = select_status_blocks(blocks).selectExpr(
        "*",
        f"array_compact(array({missing_fields_sql})) AS absent",
        f"array_except({header_indices_sql}, array({mapped_indices_sql})) AS unused",
    )
    mapped_blocks = mapped_blocks.withColumn("header", deduplicate_names_expr("header"))
    listings = extract_workbook_listings(
        mapped_blocks, *scope, "absent", _extra_columns_map()
    )
    sheets = mapped_blocks.filter("block_no = 0").select(*scope, "sheet", "absent")
    return ReviewQueue(listings.withColumnRenamed("row_index", "row_no"), sheets, scope)


def open_review_workbooks(files: DataFrame) -> DataFrame:
    """Parse the review workbooks in ``files`` into blocks, adding each file's ``missing_sheets``."""
    missing_sheets = F.array_except(F.array(*map(F.lit, STATUS_SHEETS)), "tabs")
    return open_workbooks(files.filter(QUEUE.selector())).withColumn(
        "missing_sheets", missing_sheets
    )


def workbook_rejection_reason() -> Column:
    """Return the reason a parsed review workbook is rejected, or null if it is valid."""
    message = F.concat(F.lit("missing sheets: "), F.array_join("missing_sheets", ","))
    return F.coalesce("problem", F.when(F.size("missing_sheets") > 0, message))


def select_status_blocks(blocks: DataFrame) -> DataFrame:
    """Filter to status sheet blocks and add ``fitting``, the matching column indices per field."""

    def matching_indices_sql(field: str) -> str:
        header_name = "lower(header[int(place) - 1])"
        if field in DATE_FIELDS:
            predicate = f"contains({header_name}, '{field}')"
        else:
            predicate = f"{header_name} = '{field.replace('_', ' ')}'"
        return f"filter(sequence(1L, size(header)), place -> {predicate}) AS {field}"

    status_blocks = blocks.filter(F.col("sheet").isin(*STATUS_SHEETS)).withColumn(
        "fitting", F.expr(f"struct({', '.join(map(matching_indices_sql, FIELDS))})")
    )
    return computed_once(status_blocks, "fitting")


def extract_workbook_listings(
    blocks: DataFrame, *passthrough_cols: ColumnOrName
) -> DataFrame:
    """Extract listings, with ``row_index``, from the output of :func:`select_status_blocks`.

    Each field uses its leftmost matching column. Cells in columns without a header, such as
    summary statistics, never produce a listing.
    """
    rows = blocks.select("*", F.inline(data_rows())).withColumns(
        {
            field: F.expr(f"try_element_at(cells, get(fitting.{field}, 0))")
            for field in FIELDS
        }
    )
    duration_cols = [
        F.coalesce(f"{field}.number_value", parse_number(f"{field}.text_value")).alias(
            field
        )
        for field in METRICS
    ]
    timestamp_cols = [
        F.coalesce(cell_time(F.col(field)), parse_time(f"{field}.text_value")).alias(
            name
        )
        for field, name in DATE_FIELDS.items()
    ]
    text_cols = [cell_as_field(F.col(field)).alias(field) for field in TEXT_FIELDS]
    return rows.select(
        *passthrough_cols,
        "sheet",
        "row_index",
        *text_cols,
        *duration_cols,
        *timestamp_cols,
    )


def extract_stated_statistics(blocks: DataFrame) -> DataFrame:
    """Extract the Average / TP90 / TP99 summary table shown beside a status sheet's data.

    The table is anchored at the first "Average" cell whose right neighbour contains "TP". It ends
    at the first row with no metric name in the column to the left. ``blocks`` is scanned twice.
    """
    sheet_keys = ["file_id", "sheet"]
    rows = blocks.select(*sheet_keys, F.inline("rows"))

    def get_cell(column_index: Column) -> Column:
        return F.try_element_at("cells", column_index)

    def is_anchor(column_index: Column) -> Column:
        right_text = F.lower(cell_text(get_cell(column_index + 1)))
        return (
            normalize_text(cell_text(get_cell(column_index))) == "average"
        ) & right_text.contains("tp")

    anchors = rows.select(
        *sheet_keys,
        F.col("row_index").alias("anchor_row"),
        F.array_min(F.filter(F.map_keys("cells"), is_anchor)).alias("anchor_column"),
    ).filter("anchor_column IS NOT NULL")

    anchor_index = F.col("anchor_column")
    candidate_rows = lookup(
        rows, first_per_key(anchors, sheet_keys, "anchor_row"), sheet_keys, "inner"
    ).select(
        *sheet_keys,
        F.expr("row_index - anchor_row AS line_no"),
        empty_to_null(trimmed(cell_text(get_cell(anchor_index - 1)))).alias("metric"),
        *(
            get_cell(anchor_index + offset)["number_value"].alias(name)
            for offset, name in enumerate(["average", "tp90", "tp99"])
        ),
    )
    metric_rows = candidate_rows.filter(
        f"line_no BETWEEN 1 AND {_MAX_STATED_LINES} AND metric IS NOT NULL"
    )
    row_number = F.row_number().over(Window.partitionBy(*sheet_keys).orderBy("line_no"))
    return (
        metric_rows.withColumn("place", row_number)
        .filter("place = line_no")
        .drop("place")
    )


def _extra_columns_map() -> Column:
    """Build a map from deduplicated header name to cell text for a row's ``unused`` columns."""

    def build_entry(column_index: Column) -> Column:
        text = cell_as_shown(F.try_element_at("cells", column_index))
        return F.struct(F.try_element_at("header", column_index.cast("int")), text)

    return F.map_from_entries(F.transform("unused", build_entry)).alias("other_columns")
