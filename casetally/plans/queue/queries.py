"""Entry points for running the review-queue report and analyses on a directory of warehouse tables."""

from pyspark.sql import DataFrame, SparkSession

from casetally import jobs
from casetally.plans.queue import analysis, report
from casetally.plans.queue.variants import list_variants, explode_variants
from casetally.sources.inputs import Warehouse
from casetally.sources.review_sheets import METRICS
from casetally.sources.tables import read_tables
from casetally.workspace import new_scratch_path


def queue_report_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the queue report's four tables and return mean, TP90 and TP99 durations.

    ``data_dir`` may also contain review workbooks, in which case the latest one is read.
    """
    output_dir = output_dir or new_scratch_path(spark, "queue-report")
    return jobs.run_queue_report(spark, data_dir, output_dir)["Statistics"]


def queue_variant_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the listings of all nine variants, with durations and dates parsed."""
    return explode_variants(Warehouse(spark, tables_dir).review_queue())


def queue_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the mean and exact TP90 and TP99 per variant and metric, without writing a report."""
    queue = Warehouse(spark, tables_dir).review_queue()
    return report.statistics(
        explode_variants(queue, list(METRICS)), list_variants(queue)
    )


def queue_processing_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the mean days from case creation to transfer per variant."""
    queue = Warehouse(spark, tables_dir).review_queue()
    rows = explode_variants(queue, ["created_at", "transferred_at"])
    return report.processing_days(rows, list_variants(queue))


def queue_age_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count cases per variant in review-age buckets of width ten, plus a blank bucket and a total."""
    queue = Warehouse(spark, tables_dir).review_queue()
    return report.age_histogram(
        explode_variants(queue, ["in_review"]), list_variants(queue)
    )


def queue_tail_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return cases above TP90 for follow-up, ranked by duration and flagged if above TP99."""
    return analysis.tail_cases(Warehouse(spark, tables_dir).review_queue())


def queue_weekly_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return mean, TP90 and TP99 durations by case creation week."""
    return analysis.weekly_percentiles(Warehouse(spark, tables_dir).review_queue())


def approx_queue_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate TP90 and TP99 per variant in a single pass with bounded memory."""
    return analysis.approx_percentiles(Warehouse(spark, tables_dir).review_queue())


def queue_daily_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the cases awaiting transfer in each queue at the end of each day."""
    return analysis.daily_backlog(Warehouse(spark, tables_dir).review_queue())


def queue_close_time_by_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return time-to-close statistics by comment label and category group."""
    tables = read_tables(spark, tables_dir, "cases", "resolutions", "category_groups")
    return analysis.close_time_by_label(
        Warehouse(spark, tables_dir).review_queue(), *tables
    )
