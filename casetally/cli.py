"""Run a weekly report from the command line, or through ``spark-submit``."""

import argparse
import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import SparkSession

from casetally import jobs, settings
from casetally.close import run_weekly_close
from casetally.errors import InputError
from casetally.plans.drops import refresh, reports
from casetally.presentation import write_csv_copies
from casetally.session import build_session
from casetally.sources.drops import scan_drop_folders
from casetally.sources.sinks import Tables

log = logging.getLogger("casetally")


def main(argv: Sequence[str] | None = None) -> int:
    """Run the requested report. Return 0 on success, or 1 if an input is missing or invalid."""
    options = _parse(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    spark = build_session()
    try:
        run = (
            _run_refresh
            if options.refresh
            else _run_folder_reports if options.per_folder else _run
        )
        tables = run(spark, options)
    except InputError as error:
        log.error("%s", error)
        return 1
    if options.csv:
        write_csv_copies(tables, f"{options.output}/csv")
    log.info("wrote %s to %s", ", ".join(sorted(tables)), options.output)
    return 0


def _parse(argv: Sequence[str] | None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(
        prog="casetally", description="Write a weekly report."
    )
    parser.add_argument(
        "report", choices=["weekly", "rates", "queue", "comments", "close"]
    )
    parser.add_argument(
        "data_dir", help="a folder of export files or of warehouse tables"
    )
    parser.add_argument(
        "--per-folder",
        action="store_true",
        help="one report for each drop folder below data_dir",
    )
    parser.add_argument(
        "--refresh",
        action="store_true",
        help="with --per-folder: redo only folders that changed",
    )
    parser.add_argument("--output", help="default: <data_dir>/_reports/<report>")
    parser.add_argument(
        "--as-of", type=date.fromisoformat, default=date.today(), help="default: today"
    )
    parser.add_argument(
        "--csv", action="store_true", help="also write every table as CSV"
    )
    parser.add_argument(
        "--rates", help="for comments: the --output that the rate report was given"
    )
    parser.add_argument(
        "--infer-types",
        action="store_true",
        help="for weekly and comments: type the extra columns",
    )
    options = parser.parse_args(argv)
    if options.report == "close" and options.per_folder:
        parser.error(
            "the close is company-wide; run the reports one by one for drop folders"
        )
    if options.refresh and not options.per_folder:
        parser.error("--refresh needs --per-folder")
    if options.refresh and options.rates:
        parser.error("a refresh reads dropped files only, and no rate report")
    if options.infer_types and options.report not in ("weekly", "comments"):
        parser.error("--infer-types is for the weekly review and the comment report")
    options.output = options.output or jobs.default_output_dir(
        options.data_dir, options.report
    )
    options.rates = options.rates or jobs.default_output_dir(options.data_dir, "rates")
    return options


def _run(spark: SparkSession, options: argparse.Namespace) -> Tables:
    source = options.data_dir
    output_dir = options.output
    match options.report:
        case "weekly":
            return jobs.run_weekly_review(
                spark, source, output_dir, options.as_of, options.infer_types
            )
        case "rates":
            return jobs.run_rate_report(spark, source, output_dir)
        case "queue":
            return jobs.run_queue_report(spark, source, output_dir)
        case "comments":
            return jobs.run_comment_report(
                spark, source, output_dir, options.rates, options.infer_types
            )
        case _:
            return {
                "manifest": run_weekly_close(spark, source, output_dir, options.as_of)
            }


def _run_folder_reports(spark: SparkSession, options: argparse.Namespace) -> Tables:
    files = scan_drop_folders(spark, options.data_dir)
    match options.report:
        case "weekly":
            allow_lists = settings.allow_lists(spark, options.data_dir)
            return reports.weekly_reviews(
                files, allow_lists, options.output, options.as_of, options.infer_types
            )
        case "rates":
            return reports.rate_reports(files, options.output)
        case "queue":
            return reports.queue_reports(files, options.output)
        case _:
            category_groups = settings.category_groups(spark, options.data_dir)
            return reports.comment_reports(
                files,
                category_groups,
                options.output,
                options.rates,
                options.infer_types,
            )


def _run_refresh(spark: SparkSession, options: argparse.Namespace) -> Tables:
    source = options.data_dir
    infer_types = options.infer_types
    match options.report:
        case "weekly":
            spec = refresh.weekly_review_spec(
                settings.allow_lists(spark, source), options.as_of, infer_types
            )
        case "rates":
            spec = refresh.rates()
        case "queue":
            spec = refresh.queue()
        case _:
            spec = refresh.comment_report_spec(
                settings.category_groups(spark, source), infer_types
            )
    return refresh.refresh(spec, scan_drop_folders(spark, source), options.output)
