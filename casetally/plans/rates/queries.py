"""Entry points for the rate report and trend queries over a directory of warehouse tables."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from casetally import jobs
from casetally.plans.cases.enrichment import enrich_exact
from casetally.plans.rates import reconciliation, report, trends
from casetally.settings import CLOSING_DATE
from casetally.sources.inputs import Warehouse
from casetally.sources.tables import read_table, read_tables
from casetally.workspace import new_scratch_path


def rate_report_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the rate report's three tables and return the rates by category.

    ``data_dir`` may also contain CSV exports, in which case the latest ones are read.
    """
    output_dir = output_dir or new_scratch_path(spark, "rate-report")
    return jobs.run_rate_report(spark, data_dir, output_dir)["Category_Agg"]


def category_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the case rate and invalid rate per raw category value, without writing a report."""
    counts = report.count_by_level(
        *_load_enriched_cases_and_resolutions(spark, tables_dir)
    )
    return report.level_table(counts, "category")


def manager_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the case rate and invalid rate per raw manager name."""
    counts = report.count_by_manager(
        *read_tables(spark, tables_dir, "cases", "resolutions")
    )
    return report.build_rate_table(counts, "manager")


def match_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return input, matched and fallback row counts, plus distinct category and manager counts."""
    return report.summarize_coverage(
        report.count_by_level(*_load_enriched_cases_and_resolutions(spark, tables_dir))
    )


def report_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reconcile invalid-case counts per manager between the rate report and weekly scorecard."""
    inputs = Warehouse(spark, tables_dir)
    allow_lists = read_table(spark, tables_dir, "allow_lists")
    return reconciliation.reconcile_invalid_cases(
        inputs.cases(), inputs.resolutions(), allow_lists
    )


def category_rate_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return weekly rates per category, with a four-week rolling case rate."""
    return trends.compute_weekly_rates(
        *_load_enriched_cases_and_resolutions(spark, tables_dir)
    )


def case_volume_forecast(
    spark: SparkSession,
    tables_dir: str,
    as_of: date = CLOSING_DATE,
    weeks: int = 26,
    horizon: int = 4,
) -> DataFrame:
    """Forecast case volume per category from the ``as_of`` week on, using prior complete weeks."""
    enriched_df, _ = _load_enriched_cases_and_resolutions(spark, tables_dir)
    first_week = as_of - timedelta(days=as_of.weekday(), weeks=weeks)
    return trends.forecast_case_volume(enriched_df, first_week, weeks, horizon)


def _load_enriched_cases_and_resolutions(
    spark: SparkSession, tables_dir: str
) -> tuple[DataFrame, DataFrame]:
    cases, resolutions = read_tables(spark, tables_dir, "cases", "resolutions")
    return enrich_exact(cases, resolutions), resolutions
