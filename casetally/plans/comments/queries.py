"""Entry points that run the comment report and analyses on a directory of warehouse tables."""

from pyspark.sql import DataFrame, SparkSession

from casetally import jobs
from casetally.operators.crosstab import single_row_df
from casetally.plans.cases.enrichment import enrich_exact
from casetally.plans.comments import new_tags, report, rule_quality
from casetally.plans.comments.labels import (
    with_category_group,
    with_label,
    with_classification,
)
from casetally.sources.tables import read_repartitioned, read_table, read_tables
from casetally.workspace import new_scratch_path

_GROUPING_TABLES = ("cases", "resolutions", "category_groups")


def comment_report_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the comment report's six tables and return each label's share per category group.

    ``data_dir`` may also contain exports of enriched cases, in which case the latest is read.
    """
    output_dir = output_dir or new_scratch_path(spark, "comment-report")
    return jobs.run_comment_report(spark, data_dir, output_dir)["By Category"]


def comment_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each comment's label and the rule that assigned it."""
    classified = with_classification(read_repartitioned(spark, tables_dir, "cases"))
    return classified.select("row_no", "_verdict.label", "_verdict.rule_name")


def case_category_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the parent group of each case's enriched category."""
    cases, resolutions, groups = read_tables(spark, tables_dir, *_GROUPING_TABLES)
    categorized = with_category_group(enrich_exact(cases, resolutions), groups)
    return categorized.select("row_no", "enriched_category", "category_group")


def cleaned_comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return all enriched case columns, plus the label after the comment and the category group."""
    cases, resolutions, groups = read_tables(spark, tables_dir, *_GROUPING_TABLES)
    return report.cleaned_data(enrich_exact(cases, resolutions), groups)


def label_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count cases per label."""
    return report.label_counts(_load_label_counts(spark, tables_dir))


def labels_by_resolver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count labels by resolving advisor."""
    return report.by_resolver(
        _load_labels_by_person(spark, tables_dir, report.RESOLVER_LEVEL)
    )


def labels_by_manager(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count labels by direct and skip-level manager, with totals."""
    return _load_labels_by_person(spark, tables_dir, report.MANAGER_LEVELS)


def label_weekly_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each label's share by week and category group, to track help tool adoption."""
    return report.weekly_shares(cleaned_comments(spark, tables_dir))


def fuzzy_tag_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each distinct comment text with its fuzzy-matched standard tag, if any."""
    return rule_quality.tag_matches(read_table(spark, tables_dir, "cases"))


def label_threshold_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare label counts across similarity thresholds."""
    return rule_quality.threshold_sweep(read_repartitioned(spark, tables_dir, "cases"))


def label_review_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute precision and recall of the labelling rules against manual reviews."""
    return rule_quality.review_agreement(
        read_table(spark, tables_dir, "comment_reviews")
    )


def unmapped_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return categories missing from the taxonomy, each with its closest taxonomy entry."""
    cases, resolutions, groups = read_tables(spark, tables_dir, *_GROUPING_TABLES)
    return rule_quality.unmapped_categories(enrich_exact(cases, resolutions), groups)


def unofficial_hashtags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the non-standard hashtags used by advisors."""
    return new_tags.unofficial_hashtags(read_repartitioned(spark, tables_dir, "cases"))


def hashtag_families(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster spelling variants of unofficial hashtags into families."""
    return new_tags.hashtag_families(read_repartitioned(spark, tables_dir, "cases"))


def approx_frequent_comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate the most frequent comment texts in bounded memory."""
    return new_tags.frequent_comments(read_table(spark, tables_dir, "cases"))


def _load_label_counts(
    spark: SparkSession, tables_dir: str, *dimensions: str
) -> DataFrame:
    return report.count_labels(
        with_label(read_repartitioned(spark, tables_dir, "cases")), dimensions
    )


def _load_labels_by_person(
    spark: SparkSession, tables_dir: str, levels: dict[str, str]
) -> DataFrame:
    return report.pivot_labels_by_person(
        _load_label_counts(spark, tables_dir, *levels.values()),
        single_row_df(spark),
        levels,
    )
