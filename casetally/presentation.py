"""Display formatting for report tables: sort order and user-facing column headings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casetally.operators.columns import quoted
from casetally.plans.comments.labels import LABEL_COLUMNS
from casetally.plans.queue.variants import VARIANTS
from casetally.sources.layouts import ENRICHED_CASES, RESOLUTIONS
from casetally.sources.review_sheets import METRICS
from casetally.sources.sinks import CSV_OPTIONS, Tables

# Default column headings, followed by per-table overrides.
HEADINGS = {
    **ENRICHED_CASES.headers,
    **RESOLUTIONS.headers,
    **METRICS,
    **{column: label for label, column in LABEL_COLUMNS.items()},
    "cross_check": "Cross Check",
    "case_time": "Date",
    "skill": "Skill",
    "manager": "Manager",
    "current_skill": "Current Skill",
    "role": "Role",
    "tenure": "Tenure",
    "resolve_count": "Resolve Count",
    "case_count": "Case Count",
    "invalid_case_count": "Invalid Case Count",
    "case_rate": "Case Rate",
    "invalid_rate": "Invalid Rate",
    "label": "Cleaned_Comments",
    "category_group": "Category_Group",
    "grand_total": "Grand Total",
    "contribution": "Contribution",
    "average": "Average",
    "tp90": "TP90",
    "tp99": "TP99",
    "avg_processing_days": "Avg Processing Days",
    "age_group": "Age Group",
}
TABLE_HEADINGS = {
    "Case_Agg": {"case_count": "Case_Count"},
    "Invalid_Agg": {"invalid_case_count": "Invalid_Case_Count"},
    "Resolve_Agg": {"resolve_count": "Resolve_Count"},
    "WBR_Report": {
        "case_count": "Sum of case_count",
        "resolve_count": "Sum of resolve_count",
    },
    "Category_Agg": {"resolve_count": "Resolve"},
    "By Skip Level": {"manager": "Skip Manager"},
    "By Manager": {"manager": "Requester Supervisor"},
    "By Category": {"label": "Category Group"},
    "Age_Groups": {"case_count": "Count"},
}

# Detail tables pass through arbitrary input columns, so only these keys are safe to sort or hide.
_DETAIL_SORT_KEYS = {
    **dict.fromkeys(["Source_Data", "Resolve_Data", "Cleaned Data"], ["row_no"]),
    "Rows": ["variant", "row_no"],
}
_SORT_KEYS = (
    "variant metric group_no line_no sort_no row_no associate kind column_index".split()
)
_CUSTOM_SORT_ORDERS = {"variant": VARIANTS, "metric": tuple(METRICS.values())}
# These columns are hidden because row position in the sheet conveys the same information.
_HIDDEN_COLUMNS = (
    "row_no",
    "sort_no",
    "variant_no",
    "group_name",
    "group_no",
    "line_no",
    "level",
)
_FLAG_COLUMNS = ("is_total", "is_invalid")


def format_as_sheet(name: str, df: DataFrame) -> DataFrame:
    """Sort the named report table, apply its headings, and serialize maps and arrays as JSON."""
    headings = HEADINGS | TABLE_HEADINGS.get(name, {})
    report_columns = _DETAIL_SORT_KEYS.get(name, df.columns)
    sort_keys = ["folder"] * (df.columns[0] == "folder") + [
        key for key in _SORT_KEYS if key in report_columns
    ]
    display_df = df.orderBy(*map(_sort_key, sort_keys)) if sort_keys else df
    display_df = display_df.drop(
        *(
            column
            for column in report_columns
            if column in _HIDDEN_COLUMNS + _FLAG_COLUMNS
        )
    )
    complex_columns = [
        column
        for column, dtype in display_df.dtypes
        if dtype.startswith(("map", "array"))
    ]
    flat_df = display_df.withColumns(
        {column: F.to_json(quoted(column)) for column in complex_columns}
    )

    def resolve_heading(column: str) -> str:
        heading = headings.get(column, column)
        has_collision = any(
            heading.lower() == other.lower()
            for other in flat_df.columns
            if other != column
        )
        return column if has_collision else heading

    return flat_df.toDF(*map(resolve_heading, flat_df.columns))


def _sort_key(name: str) -> Column:
    if name in _CUSTOM_SORT_ORDERS:
        return F.array_position(F.lit(list(_CUSTOM_SORT_ORDERS[name])), F.col(name))
    return F.col(name)


def write_csv_copies(tables: Tables, output_dir: str) -> None:
    """Export each table as formatted CSV to ``output_dir/<name>``, for spreadsheet users."""
    for name, df in tables.items():
        format_as_sheet(name, df).write.options(**CSV_OPTIONS).csv(
            f"{output_dir}/{name}", mode="overwrite"
        )
