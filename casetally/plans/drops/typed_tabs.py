"""Convert workbook sheets to typed tables, parsing date serial numbers as dates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casetally.operators.joins import stack
from casetally.sources.workbooks import cell_values

_COLUMN_KEYS = ("file_id", "sheet_no", "column_index", "header")


def typed_values(blocks: DataFrame) -> DataFrame:
    """Return one row per data cell under a header, with its value in the column for its ``value_type``.

    Types come from the cell's type and number format, never from headers or string contents.
    Errors, empty strings, null markers and invalid dates are dropped.
    """
    values = cell_values(F.col("cell"))
    value_type = F.coalesce(
        *(F.when(F.isnotnull(f"{name}_value"), name) for name in values)
    )
    named_cells_sql = "transform_values(cells, (at, cell) -> (get(header, int(at) - 1) AS header, cell))"
    return (
        blocks.select("*", F.inline("rows"))
        .filter("row_index > 1")
        .selectExpr(
            "* EXCEPT (header)", f"explode({named_cells_sql}) AS (column_index, named)"
        )
        .select("*", "named.*")
        .select(
            *_COLUMN_KEYS,
            "row_index",
            *(value.alias(f"{name}_value") for name, value in values.items()),
        )
        .withColumn("value_type", value_type)
        .dropna(subset=["header", "value_type"])
    )


def column_summary(blocks: DataFrame, values: DataFrame) -> DataFrame:
    """Return each named column's type, counts and date range. Mixed types fall back to ``string``."""
    headers = blocks.filter("block_no = 0").selectExpr(
        "file_id", "sheet_no", "posexplode(header) AS (place, header)"
    )
    columns = (
        headers.withColumn("column_index", F.expr("place + 1L"))
        .select(*_COLUMN_KEYS)
        .dropna()
    )
    column_type_sql = """CASE WHEN count(value_type) = 0 THEN 'empty'
                          WHEN min(value_type) = max(value_type) THEN min(value_type)
                          ELSE 'string' END AS column_type"""
    return (
        stack(columns, values)
        .groupBy(*_COLUMN_KEYS)
        .agg(
            F.expr(column_type_sql),
            F.count("value_type").alias("value_count"),
            F.count("date_value").alias("date_count"),
            F.min("date_value").alias("earliest"),
            F.max("date_value").alias("latest"),
        )
    )
