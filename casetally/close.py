"""The weekly close: run all four reports as a single resumable job.

Each close is written to ``<output_dir>/<as-of date>``, so it never reuses another week's output.
A report's completion marker is created only after its tables and manifest partition are written.
A restart skips completed reports and rewrites the rest.
"""

import logging
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casetally import settings
from casetally.jobs import load_validated_exports
from casetally.operators.columns import require_columns
from casetally.operators.crosstab import single_row_df
from casetally.operators.joins import stack
from casetally.plans.comments import report as comment_report
from casetally.plans.queue import report as queue_report
from casetally.plans.rates import report as rate_report
from casetally.plans.weekly import review
from casetally.sources import filesystem
from casetally.sources.inputs import Inputs, resolve_inputs
from casetally.sources.layouts import REQUIRED_CASE_COLUMNS
from casetally.sources.sinks import Tables, run_concurrently, write_table
from casetally.workspace import new_scratch_path

log = logging.getLogger(__name__)

Publisher = Callable[[str], Tables]

# Reports within a stage run concurrently. The comment report depends on the rate report's output.
STAGES = (("weekly", "rates"), ("queue", "comments"))


def run_weekly_close(
    spark: SparkSession,
    source: str | Inputs,
    output_dir: str,
    as_of: date | None = None,
    stop_after: str | None = None,
) -> DataFrame:
    """Write any incomplete reports and return the manifest of written tables.

    All inputs are validated first. ``stop_after`` ends the run after the stage containing that
    report, so that the first reports can be signed off before the rest are generated.
    """
    as_of = as_of or date.today()
    folder = f"{output_dir}/{as_of.isoformat()}"
    publishers = _build_publishers(spark, resolve_inputs(spark, source), folder, as_of)
    completed_reports: list[str] = []
    for stage in STAGES:
        tasks = {
            name: partial(_publish_report, spark, folder, name, publishers[name])
            for name in stage
        }
        run_concurrently(spark, tasks)
        completed_reports += stage
        if stop_after in stage:
            break
    return _build_manifest(spark, folder, completed_reports)


def weekly_close_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = settings.CLOSING_DATE,
) -> DataFrame:
    """Run the close through the rate report's stage, then resume it for the remaining reports."""
    output_dir = output_dir or new_scratch_path(spark, "close")
    run_weekly_close(spark, data_dir, output_dir, as_of, stop_after="rates")
    return run_weekly_close(spark, data_dir, output_dir, as_of)


def _build_publishers(
    spark: SparkSession, inputs: Inputs, folder: str, as_of: date
) -> dict[str, Publisher]:
    """Validate all inputs and map each report to a function that writes it to a given folder."""
    cases, resolutions = load_validated_exports(inputs, "weekly", "rates")
    comment_columns = [
        c for c in REQUIRED_CASE_COLUMNS["comments"] if c != "enriched_category"
    ]
    require_columns(cases, comment_columns, "the cases")
    allow_lists = settings.allow_lists(spark, inputs.folder)
    category_groups = settings.category_groups(spark, inputs.folder)

    def publish_comments(output_dir: str) -> Tables:
        enriched = spark.read.parquet(
            filesystem.escape_glob(f"{folder}/rates/Source_Data")
        )
        return comment_report.publish(
            enriched, category_groups, output_dir, single_row_df(spark)
        )

    return {
        "weekly": partial(review.publish, cases, resolutions, allow_lists, as_of=as_of),
        "rates": partial(rate_report.publish, cases, resolutions),
        "queue": partial(queue_report.publish, inputs.review_queue()),
        "comments": publish_comments,
    }


def _publish_report(
    spark: SparkSession, folder: str, report: str, publish: Publisher
) -> None:
    marker_path = f"{folder}/_finished/{report}"
    if filesystem.exists(spark, marker_path):
        log.info("weekly close: %s is finished already", report)
        return
    row_counts = [
        table.select(F.lit(name).alias("table_name"), F.count("*").alias("row_count"))
        for name, table in publish(f"{folder}/{report}").items()
    ]
    write_table(stack(*row_counts), f"{folder}/manifest/report={report}")
    filesystem.create_marker(spark, marker_path)


def _build_manifest(
    spark: SparkSession, folder: str, reports: Sequence[str]
) -> DataFrame:
    paths = [
        filesystem.escape_glob(f"{folder}/manifest/report={report}")
        for report in reports
    ]
    manifest = spark.read.option("basePath", f"{folder}/manifest").parquet(*paths)
    return manifest.select("report", "table_name", "row_count")
