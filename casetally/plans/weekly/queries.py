"""Entry points for the weekly review and related queries over a directory of warehouse tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from casetally import jobs
from casetally.plans.weekly import review, site_packs
from casetally.settings import CLOSING_DATE
from casetally.sources.sinks import write_table
from casetally.sources.tables import read_tables
from casetally.workspace import new_scratch_path

_TABLES = ("cases", "resolutions", "allow_lists")


def weekly_review_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = CLOSING_DATE,
) -> DataFrame:
    """Write the weekly review's seven tables and return the associate scorecard.

    ``data_dir`` may also contain CSV exports, in which case the latest ones are read.
    """
    output_dir = output_dir or new_scratch_path(spark, "weekly-review")
    return jobs.run_weekly_review(spark, data_dir, output_dir, as_of)["WBR_Report"]


def regional_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the regional team's cases in allow-listed categories, with an ``is_invalid`` flag."""
    return review.regional_cases(*read_tables(spark, tables_dir, *_TABLES))


def invalid_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return regional cases that an advisor marked invalid, for follow-up with the requesters."""
    return review.invalid_cases(regional_cases(spark, tables_dir))


def kept_resolutions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the resolutions eligible for the weekly review."""
    return review.kept_resolutions(
        *read_tables(spark, tables_dir, "resolutions", "allow_lists")
    )


def associate_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count cases, invalid cases and resolutions per associate, even if not on the scorecard."""
    counts = review.count_by_associate(
        *_load_regional_cases_and_resolutions(spark, tables_dir)
    )
    return counts.drop("manager").selectExpr("*", "resolve_count > 0 AS on_scorecard")


def scorecard_backfill(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill the scorecard for every historical week, overwriting all existing scorecards."""
    scorecards = review.build_weekly_scorecards(
        *_load_regional_cases_and_resolutions(spark, tables_dir)
    )
    path = f"{output_dir or new_scratch_path(spark, 'backfill')}/Scorecards"
    return write_table(scorecards.hint("rebalance", "week_start"), path, ["week_start"])


def site_report_packs(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the regional cases as one CSV pack per site, and return the packs' manifest."""
    path = f"{output_dir or new_scratch_path(spark, 'site-packs')}/Site_Packs"
    return site_packs.build_manifest(
        site_packs.publish_packs(regional_cases(spark, tables_dir), path)
    )


def _load_regional_cases_and_resolutions(
    spark: SparkSession, tables_dir: str
) -> tuple[DataFrame, DataFrame]:
    cases, resolutions, allow_lists = read_tables(spark, tables_dir, *_TABLES)
    return (
        review.regional_cases(cases, resolutions, allow_lists),
        review.kept_resolutions(resolutions, allow_lists),
    )
