"""End-to-end jobs for the four weekly reports.

``source`` is a data folder containing either the exported files or the warehouse tables.
Each job validates its inputs before writing, overwrites the previous run's tables in
``output_dir``, and returns the written tables keyed by name. With ``infer_types``, extra export
columns that no report uses are passed through with their narrowest types instead of as strings.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from casetally import settings
from casetally.operators.columns import require_columns
from casetally.operators.crosstab import single_row_df
from casetally.plans.cases.enrichment import enrich_exact
from casetally.plans.comments import report as comment_report
from casetally.plans.queue import report as queue_report
from casetally.plans.rates import report as rate_report
from casetally.plans.weekly import review
from casetally.sources.inputs import Inputs, Warehouse, resolve_inputs
from casetally.sources.layouts import REQUIRED_CASE_COLUMNS, RESOLUTIONS
from casetally.sources.sinks import Tables


def default_output_dir(data_dir: str, report: str) -> str:
    """Return a report's default output folder.

    Spark skips folders that start with an underscore, so the output is never picked up as input.
    """
    return f"{data_dir}/_reports/{report}"


def run_weekly_review(
    spark: SparkSession,
    source: str | Inputs,
    output_dir: str,
    as_of: date | None = None,
    infer_types: bool = False,
) -> Tables:
    """Report cases, invalid cases and resolutions per associate. ``as_of`` defaults to today."""
    inputs = resolve_inputs(spark, source, infer_types)
    cases, resolutions = load_validated_exports(inputs, "weekly")
    allow_lists = settings.allow_lists(spark, inputs.folder)
    return review.publish(
        cases, resolutions, allow_lists, output_dir, as_of or date.today()
    )


def run_rate_report(
    spark: SparkSession, source: str | Inputs, output_dir: str | None = None
) -> Tables:
    """Report case and invalid rates by category and by manager.

    Output is written under the input folder by default.
    """
    inputs = resolve_inputs(spark, source)
    cases, resolutions = load_validated_exports(inputs, "rates")
    output_dir = output_dir or default_output_dir(inputs.folder, "rates")
    return rate_report.publish(cases, resolutions, output_dir)


def run_queue_report(
    spark: SparkSession, source: str | Inputs, output_dir: str
) -> Tables:
    """Report review-queue durations, processing days and ages by status and value tier."""
    return queue_report.publish(
        resolve_inputs(spark, source).review_queue(), output_dir
    )


def run_comment_report(
    spark: SparkSession,
    source: str | Inputs,
    output_dir: str,
    rates_dir: str | None = None,
    infer_types: bool = False,
) -> Tables:
    """Report comment labels by advisor, manager and category group.

    Warehouse cases are enriched here. For an export folder, enriched cases are read from the rate
    report in ``rates_dir`` (under the input folder by default) or from a newer dropped file.
    """
    inputs = resolve_inputs(spark, source, infer_types)
    if isinstance(inputs, Warehouse):
        enriched = enrich_exact(*load_validated_exports(inputs, "rates"))
    else:
        enriched = inputs.enriched_cases(
            rates_dir or default_output_dir(inputs.folder, "rates")
        )
    require_columns(enriched, REQUIRED_CASE_COLUMNS["comments"], "the enriched cases")
    category_groups = settings.category_groups(spark, inputs.folder)
    return comment_report.publish(
        enriched, category_groups, output_dir, single_row_df(spark)
    )


def load_validated_exports(
    inputs: Inputs, *reports: str
) -> tuple[DataFrame, DataFrame]:
    """Load cases and resolutions, validating that they have the columns the reports require."""
    cases = inputs.cases()
    resolutions = inputs.resolutions()
    for report in reports:
        require_columns(cases, ["row_no", *REQUIRED_CASE_COLUMNS[report]], "the cases")
    require_columns(resolutions, ["row_no", *RESOLUTIONS.headers], "the resolutions")
    return cases, resolutions
