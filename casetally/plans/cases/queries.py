"""Entry points that run the case analyses on a directory of warehouse tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casetally.functions.dates import start_of_day
from casetally.plans.cases import (
    calendar,
    enrichment,
    lifecycle,
    matching,
    quality,
    restatement,
)
from casetally.sources.sinks import ReportWriter
from casetally.sources.tables import (
    read_repartitioned,
    read_table,
    read_tables,
    repartition_for_parallelism,
)
from casetally.workspace import new_scratch_path


def first_resolutions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the first resolution per case and associate, flagging order-dependent categories."""
    return enrichment.first_resolutions(read_table(spark, tables_dir, "resolutions"))


def enrich_cases_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enrich each case with its requester's first resolution category, falling back to the skill."""
    return enrichment.enrich_exact(
        *read_tables(spark, tables_dir, "cases", "resolutions")
    )


def enrich_cases_ignore_case(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each case's match and category using the weekly review's case-insensitive rule."""
    cases, resolutions = read_tables(spark, tables_dir, "cases", "resolutions")
    return enrichment.enrich_ignoring_case(cases, resolutions).select(
        "row_no", "case_id", "requester", "resolution_row_no", "enriched_category"
    )


def unmatched_case_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report why each case that fell back to the skill has no resolution category."""
    return matching.unmatched_reasons(
        *read_tables(spark, tables_dir, "cases", "resolutions")
    )


def mistyped_requesters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Suggest corrections for mistyped requester logins from the associates on the same case."""
    return matching.mistyped_requesters(
        *read_tables(spark, tables_dir, "cases", "resolutions")
    )


def closest_logins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Suggest the most similar login company-wide for each unknown requester."""
    return matching.closest_logins(
        *read_tables(spark, tables_dir, "cases", "resolutions")
    )


def skill_category_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the distribution of resolution categories for each skill."""
    return matching.skill_category_shares(enrich_cases_exact(spark, tables_dir))


def case_resolution_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each case's next resolution and the lag in hours."""
    return matching.resolution_lag(
        *read_tables(spark, tables_dir, "cases", "resolutions")
    )


def case_lifecycle(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ``Case_Lifecycle``, which tracks each case through creation, resolution and review."""
    sources = read_tables(spark, tables_dir, "cases", "resolutions", "review_queue")
    writer = ReportWriter(
        spark, output_dir or new_scratch_path(spark, "lifecycle"), ["case_id"]
    )
    return writer.write("Case_Lifecycle", lifecycle.case_lifecycle(*sources))


def case_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each case's parsed timestamp and ISO reporting week."""
    return calendar.case_weeks(read_table(spark, tables_dir, "cases"))


def case_validation(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the accepted and quarantined cases, and return each row's validation flags."""
    cases = read_table(spark, tables_dir, "cases")
    quality.split_by_validity(
        cases, output_dir or new_scratch_path(spark, "validation")
    )
    return quality.validation_flags(repartition_for_parallelism(cases, "row_no"))


def export_column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile exported text columns for nulls, blanks, null markers, padding and spelling variants."""
    table_names = ("cases", "resolutions", "review_queue")
    return quality.column_profile(
        {name: read_repartitioned(spark, tables_dir, name) for name in table_names}
    )


def late_case_restatement(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    published_on: date = date(2026, 12, 21),
) -> DataFrame:
    """Write weekly counts as first published, apply late-arriving cases and return the comparison."""
    cases = read_table(spark, tables_dir, "cases")
    path = f"{output_dir or new_scratch_path(spark, 'restatement')}/Weekly_Counts"
    is_late = F.col("received_at") >= start_of_day(published_on)
    restatement.build_weekly_counts(
        cases.filter(F.isnull("received_at") | ~is_late), path
    )
    return restatement.refresh_weekly_counts(cases.filter(is_late), path)
