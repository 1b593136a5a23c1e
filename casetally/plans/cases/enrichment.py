"""Enrich each case with the category of its requester's first resolution.

A case only records its requester's usual skill; the resolution records the actual work category.
The rate report and the weekly review use slightly different rules, and both keep every case.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casetally.functions.text import normalize_text, trimmed
from casetally.operators.columns import rename_conflicting_columns
from casetally.operators.joins import lookup_first_match


def match_exact(
    cases: DataFrame, resolutions: DataFrame, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Trim ``case_id`` and ``requester``, and add ``resolution_row_no`` and ``cross_check``.

    The match is the first resolution of the same case by the same login, and ``cross_check`` is
    its category. ``extra_keys`` lists additional join keys.
    """
    return _join_first_resolution(
        cases, resolutions, extra_keys, F.col("requester"), trimmed("associate")
    )


def enrich_exact(
    cases: DataFrame, resolutions: DataFrame, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Add the rate report's ``enriched_category``: ``cross_check``, falling back to the skill."""
    matched = match_exact(cases, resolutions, extra_keys).drop("resolution_row_no")
    return matched.withColumn(
        "enriched_category", F.coalesce("cross_check", "requester_skill")
    )


def enrich_ignoring_case(
    cases: DataFrame, resolutions: DataFrame, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Enrich for the weekly review: logins are case-insensitive and any match takes precedence."""
    matched = _join_first_resolution(
        cases,
        resolutions,
        extra_keys,
        F.lower("requester"),
        normalize_text("associate"),
    )
    return matched.withColumn("enriched_category", category_of_match()).drop(
        "cross_check"
    )


def category_of_match() -> Column:
    """Return the match's trimmed category, even if null. Only unmatched cases use the skill."""
    return trimmed(
        F.expr("IF(resolution_row_no IS NULL, requester_skill, cross_check)")
    )


def first_resolutions(resolutions: DataFrame) -> DataFrame:
    """Return the first row per case and associate, with row and distinct category counts.

    Where ``category_count`` exceeds 1, the assigned category depends on the export's row order.
    """
    keys = ["case_id", "associate"]
    first_row = F.min_by(
        F.struct("row_no", "supervisor", "category", "resolved_at"), "row_no"
    )
    return (
        resolutions.withColumns({name: trimmed(name) for name in keys})
        .groupBy(*keys)
        .agg(
            first_row.alias("first"),
            F.count("*").alias("resolution_count"),
            F.count_distinct("category").alias("category_count"),
        )
        .select(*keys, "first.*", "resolution_count", "category_count")
    )


def _join_first_resolution(
    cases: DataFrame,
    resolutions: DataFrame,
    extra_keys: Sequence[str],
    requester: Column,
    associate: Column,
) -> DataFrame:
    join_keys = {
        **{name: name for name in extra_keys},
        "case_id": "case_id",
        "login": requester,
    }
    lookup_df = resolutions.select(
        *extra_keys,
        trimmed("case_id").alias("case_id"),
        associate.alias("login"),
        F.col("row_no").alias("resolution_row_no"),
        F.col("category").alias("cross_check"),
    )
    trimmed_cases = rename_conflicting_columns(
        cases, "resolution_row_no", "cross_check", "enriched_category"
    ).withColumns({name: trimmed(name) for name in ("case_id", "requester")})
    return lookup_first_match(
        trimmed_cases, lookup_df, join_keys, "resolution_row_no", salt_by="row_no"
    )
