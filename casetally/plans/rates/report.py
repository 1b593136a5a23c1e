"""Rate report: case rates and invalid rates by category and by manager."""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casetally.functions.numbers import rate
from casetally.functions.verdicts import is_invalid_as_spelt
from casetally.operators.joins import sum_by_key
from casetally.operators.ordered import with_row_number
from casetally.plans.cases.enrichment import enrich_exact
from casetally.sources.sinks import ReportWriter, Tables
from casetally.workspace import checkpoint

log = logging.getLogger(__name__)

COUNT_COLUMNS = ("resolve_count", "case_count", "invalid_case_count")
LEVEL_TABLES = {"category": "Category_Agg", "manager": "Manager_Level_Rate"}


def count_cases_and_resolutions(
    cases: DataFrame,
    resolutions: DataFrame,
    keys: Sequence[str],
    **case_predicates: Column,
) -> DataFrame:
    """Count resolutions, cases and invalid cases for each key present in either input.

    Supports batch and streaming DataFrames. Each entry in ``case_predicates`` adds a column
    counting the cases that satisfy it.
    """
    predicates = {
        "case_count": F.lit(True),
        "invalid_case_count": is_invalid_as_spelt(),
        **case_predicates,
    }
    return sum_by_key(
        keys,
        resolutions.selectExpr(*keys, "1 AS resolve_count"),
        cases.select(
            *keys,
            *(
                predicate.cast("int").alias(name)
                for name, predicate in predicates.items()
            ),
        ),
    )


def with_rates(counts: DataFrame) -> DataFrame:
    """Add ``case_rate`` (cases per resolution) and ``invalid_rate`` (invalid cases per case)."""
    return counts.withColumns(
        {
            "case_rate": rate("case_count", "resolve_count"),
            "invalid_rate": rate("invalid_case_count", "case_count"),
        }
    )


def count_by_manager(cases: DataFrame, resolutions: DataFrame) -> DataFrame:
    """Apply :func:`count_cases_and_resolutions` per raw ``manager`` name, excluding nulls."""
    return count_cases_and_resolutions(
        cases.selectExpr("requester_supervisor AS manager", "gap").filter(
            "manager IS NOT NULL"
        ),
        resolutions.selectExpr("supervisor AS manager").filter("manager IS NOT NULL"),
        ["manager"],
    )


def build_rate_table(
    counts: DataFrame, key_column: str, scope: Sequence[str] = ()
) -> DataFrame:
    """Build a report table of counts and rates, with row numbers ordered by ``key_column``."""
    return with_row_number(
        with_rates(counts.select(*scope, key_column, *COUNT_COLUMNS)),
        scope,
        [key_column],
    )


def count_by_level(
    enriched_df: DataFrame, resolutions: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Aggregate counts by ``level`` (category or manager) and ``name`` in a single pass."""

    def unpivot_levels(category_column: str, manager_column: str) -> str:
        return f"stack(2, 'category', {category_column}, 'manager', {manager_column}) AS (level, name)"

    case_levels_expr = unpivot_levels("enriched_category", "requester_supervisor")
    return count_cases_and_resolutions(
        enriched_df.selectExpr(*scope, "gap", "cross_check", case_levels_expr),
        resolutions.selectExpr(*scope, unpivot_levels("category", "supervisor")),
        [*scope, "level", "name"],
        matched_count=F.isnotnull("cross_check"),
    )


def level_table(counts: DataFrame, level: str, scope: Sequence[str] = ()) -> DataFrame:
    """Apply :func:`build_rate_table` to one level of the :func:`count_by_level` output."""
    level_df = counts.filter((F.col("level") == level) & F.isnotnull("name"))
    return build_rate_table(level_df.withColumnRenamed("name", level), level, scope)


def summarize_coverage(counts: DataFrame) -> DataFrame:
    """Summarize the :func:`count_by_level` output as a single row of audit metrics."""

    def build_total_expr(count_expr: str) -> str:
        return f"coalesce(sum({count_expr}) FILTER (WHERE level = 'category'), 0)"

    return counts.selectExpr(
        f"{build_total_expr('case_count')} AS case_rows",
        f"{build_total_expr('resolve_count')} AS resolution_rows",
        f"{build_total_expr('matched_count')} AS matched_rows",
        f"{build_total_expr('case_count - matched_count')} AS fallback_rows",
        "count(name) FILTER (WHERE level = 'category') AS category_count",
        "count(name) FILTER (WHERE level = 'manager') AS manager_count",
    )


def publish(
    cases: DataFrame, resolutions: DataFrame, output_dir: str, scope: Sequence[str] = ()
) -> Tables:
    """Write the report's three tables, computed independently for each ``scope`` value."""
    writer = ReportWriter(cases.sparkSession, output_dir, scope)
    enriched_df = writer.write("Source_Data", enrich_exact(cases, resolutions, scope))
    counts = checkpoint(count_by_level(enriched_df, resolutions, scope))
    writer.write_all(
        {
            table: partial(level_table, counts, level, scope)
            for level, table in LEVEL_TABLES.items()
        }
    )
    log.info("rate report: %s", summarize_coverage(counts).first().asDict())
    return writer.tables
