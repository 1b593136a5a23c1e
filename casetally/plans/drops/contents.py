"""Profiling and validation of the files in drop folders."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casetally.functions.numbers import round_two_decimals
from casetally.operators.crosstab import explode_values
from casetally.operators.inference import narrowest_type, with_inferred_types
from casetally.operators.joins import lookup
from casetally.operators.percentiles import exact_percentiles
from casetally.plans.queue.variants import unpivot_durations
from casetally.sources.drops import FILE_COLUMNS, fetch_selected_files, get_latest_files
from casetally.sources.grids import (
    parse_grids,
    parse_csv_grids,
    explode_grid_records,
    missing_headers,
)
from casetally.sources.layouts import (
    CASES,
    ENRICHED_CASES,
    RESOLUTION_MEASURES,
    RESOLUTIONS,
    required_case_headers,
)
from casetally.sources.review_sheets import (
    FIELDS,
    STATUS_SHEETS,
    extract_stated_statistics,
    extract_workbook_listings,
)
from casetally.workspace import checkpoint


def find_unreadable_files(parsed: DataFrame) -> DataFrame:
    """Return the unreadable files in parsed grids or workbook blocks, with their ``problem``."""
    return parsed.filter("problem IS NOT NULL").select(*FILE_COLUMNS, "problem")


def latest_table_sizes(files: DataFrame) -> DataFrame:
    """Return the row and column counts of each folder's latest CSV file or workbook."""
    latest_files = checkpoint(get_latest_files(files, [ENRICHED_CASES]))
    sizes = (
        parse_grids(fetch_selected_files(files, latest_files, [ENRICHED_CASES]))
        .filter("problem IS NULL")
        .groupBy("file_id")
        .agg(
            F.expr(
                "max(bigint(size(filter(header, name -> name <> '')))) AS column_count"
            ),
            F.sum(F.size("records")).alias("row_count"),
        )
    )
    status = F.when(F.isnull("file_id"), "none").when(
        F.isnull("row_count"), "unreadable"
    )
    return lookup(latest_files, sizes, ["file_id"]).select(
        "folder",
        status.otherwise("ok").alias("status"),
        "file_id",
        "file_name",
        F.substring_index("file_name", ".", -1).alias("file_format"),
        "column_count",
        "row_count",
    )


def column_types(files: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits each column of each CSV file. Ids remain strings."""
    grids = parse_csv_grids(files.filter(F.col("file_name").endswith(".csv")))
    values = (
        grids.selectExpr("file_id", "header", "explode_outer(records) AS fields")
        .selectExpr("file_id", "fields", "posexplode(header) AS (place, header)")
        .withColumn("value", F.expr("get(fields, place)"))
    )
    value = F.col("value")
    is_id = F.col("header") == CASES.headers["case_id"]
    return values.groupBy(
        "file_id", F.expr("place + 1L AS column_index"), "header"
    ).agg(
        F.when(is_id, "string").otherwise(narrowest_type(value)).alias("inferred_type"),
        F.count(value).alias("value_count"),
        (F.count("fields") - F.count(value)).alias("null_count"),
    )


def typed_resolutions(files: DataFrame) -> DataFrame:
    """Return all resolution export records, with optional measures cast to their inferred types."""
    grids = parse_csv_grids(files.filter(RESOLUTIONS.selector()))
    records = explode_grid_records(
        grids, {**RESOLUTIONS.headers, **RESOLUTION_MEASURES}, ["file_id"]
    )
    return with_inferred_types(checkpoint(records), list(RESOLUTION_MEASURES))


def with_measures(resolutions: DataFrame) -> DataFrame:
    """Extract the optional measures from the typed ``other_columns`` as doubles and booleans.

    A measure is null for every row of a folder whose export has an incompatible type for it.
    """

    def extract_measure(name: str) -> Column:
        value = F.try_element_at("other_columns", F.lit(RESOLUTION_MEASURES[name]))
        allowed_types = ["BOOLEAN"] if name == "reopened" else ["BIGINT", "DOUBLE"]
        return F.when(
            F.schema_of_variant(value).isin(allowed_types),
            value.try_cast(allowed_types[-1]),
        )

    return resolutions.withColumns(
        {name: extract_measure(name) for name in RESOLUTION_MEASURES}
    )


def missing_for(report: str) -> Column:
    """Return the report's required headers that are missing from a case or resolution grid."""
    missing_case_headers = F.when(
        CASES.selector(), missing_headers(required_case_headers(report))
    )
    return missing_case_headers.otherwise(missing_headers(RESOLUTIONS.headers.values()))


def check_headers(files: DataFrame) -> DataFrame:
    """Check that each case or resolution export has the columns required by each report."""
    checks = [
        F.struct(F.lit(report), missing_for(report)) for report in ("weekly", "rates")
    ]
    status = F.when(F.isnotnull("problem"), "unreadable").when(
        F.expr("missing_columns = ''"), "ok"
    )
    return (
        parse_csv_grids(files.filter(CASES.selector() | RESOLUTIONS.selector()))
        .filter("skipped = 0")
        .select("*", F.inline(F.array(*checks)).alias("report", "missing_columns"))
        .withColumn("status", status.otherwise("incomplete"))
        .select("file_id", "report", "status", "missing_columns", "record_count")
    )


def extract_cells(blocks: DataFrame) -> DataFrame:
    """Return one row per populated cell of the parsed workbooks."""
    sheet_keys = ["file_id", "sheet_no", "sheet"]
    return (
        blocks.select(*sheet_keys, F.inline("rows"))
        .selectExpr(*sheet_keys, "row_index", "explode(cells) AS (column_index, cell)")
        .select(*sheet_keys, "row_index", "column_index", "cell.*")
        .drop("is_date")
    )


def check_status_sheets(blocks: DataFrame) -> DataFrame:
    """Report the presence and position of the three status sheets in each review workbook."""
    workbooks = blocks.filter("sheet_no = 1 AND block_no = 0").drop("sheet", "sheet_no")
    position = F.expr("nullif(array_position(tabs, sheet), 0)")
    status = F.when(F.isnotnull("problem"), "unreadable").when(
        F.isnull(position), "missing"
    )
    return explode_values(workbooks, "sheet", STATUS_SHEETS).select(
        "file_id",
        "folder",
        "sheet",
        status.otherwise("present").alias("status"),
        position.alias("sheet_no"),
        F.expr("array_size(missing_sheets) <=> 0 AS file_complete"),
    )


def column_bindings(status_blocks: DataFrame) -> DataFrame:
    """Return the number of matching headers and the one selected, per status sheet and field."""
    map_entries = ", ".join(f"'{field}', fitting.{field}" for field in FIELDS)
    return (
        status_blocks.filter("block_no = 0")
        .selectExpr(
            "file_id",
            "sheet",
            "header",
            f"explode(map({map_entries})) AS (field, places)",
        )
        .selectExpr(
            "file_id",
            "sheet",
            "field",
            "bigint(size(places)) AS candidates",
            "get(places, 0) AS column_index",
            "get(header, int(get(places, 0)) - 1) AS header",
        )
    )


def statistics_drift(status_blocks: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Compare each status sheet's stated statistics with those recomputed from its rows.

    A row ``is_stale`` if any of its statistics is missing or differs by more than the tolerance.
    """
    blocks = checkpoint(status_blocks)
    sheet_keys = ["file_id", "sheet"]
    durations = unpivot_durations(
        extract_workbook_listings(blocks, "file_id"), *sheet_keys
    )
    durations = durations.withColumn("name", F.lower("metric"))
    computed = exact_percentiles(durations, [*sheet_keys, "name"], "duration")

    stat_columns = ("average", "tp90", "tp99")
    stated = extract_stated_statistics(blocks).withColumnsRenamed(
        {n: f"stated_{n}" for n in stat_columns}
    )
    joined = stated.withColumn("name", F.lower("metric")).join(
        computed, [*sheet_keys, "name"], "left"
    )
    within_tolerance = " AND ".join(
        f"abs(stated_{n} - {n}) < {tolerance + 1e-9}D" for n in stat_columns
    )
    return joined.select(
        *stated.columns,
        F.expr("coalesce(value_count, 0) AS value_count"),
        *(round_two_decimals(name).alias(name) for name in stat_columns),
    ).withColumn("is_stale", ~F.expr(within_tolerance).eqNullSafe(True))
