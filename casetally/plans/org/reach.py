"""Approximate distinct counts of cases and associates by category and week."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casetally.functions.dates import week_start
from casetally.functions.text import empty_to_null, normalize_text, trimmed
from casetally.operators.crosstab import single_row_df
from casetally.operators.joins import stack

# 2^14 registers: at most 16 KB per sketch, and a standard error below 1%.
_REGISTER_BITS = 14


def build_weekly_sketches(resolutions: DataFrame) -> DataFrame:
    """Return row counts and HyperLogLog sketches of case IDs and logins per category and week."""
    return resolutions.groupBy(
        empty_to_null(trimmed("category")).alias("category"),
        week_start("resolved_at").alias("week_start"),
    ).agg(
        F.count("*").alias("resolution_count"),
        F.hll_sketch_agg(empty_to_null(trimmed("case_id")), _REGISTER_BITS).alias(
            "cases"
        ),
        F.hll_sketch_agg(
            empty_to_null(normalize_text("associate")), _REGISTER_BITS
        ).alias("associates"),
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Merge the sketches to estimate distinct cases and associates at all four cube levels."""
    # A cube of empty input has no grand total. Add an all-null row, which the aggregates ignore.
    cube = stack(sketches, single_row_df(sketches.sparkSession)).cube(
        "category", "week_start"
    )
    totals = cube.agg(
        F.expr(
            "array('category_week', 'category', 'week', 'all')[int(grouping_id())] AS level"
        ),
        F.expr("coalesce(sum(resolution_count), 0) AS resolution_count"),
        F.hll_sketch_estimate(F.hll_union_agg("cases", True)).alias("approx_cases"),
        F.hll_sketch_estimate(F.hll_union_agg("associates", True)).alias(
            "approx_associates"
        ),
    )
    estimates = totals.filter("level = 'all' OR resolution_count > 0")
    return estimates.selectExpr("level", "* EXCEPT (level)")
