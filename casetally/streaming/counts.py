"""Streaming aggregations of counts and rates."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casetally.functions.dates import calendar_day, parse_time
from casetally.functions.text import empty_to_null, normalize_text, is_present, trimmed
from casetally.functions.verdicts import is_invalid
from casetally.operators.joins import sum_by_key
from casetally.plans.comments.labels import with_label
from casetally.plans.queue.report import age_group_lower_bound, age_group
from casetally.plans.rates.report import count_by_manager, with_rates
from casetally.sources.buckets import BY_CASE_RANGE
from casetally.sources.review_sheets import build_queue_from_table
from casetally.sources.sinks import Tables
from casetally.streaming.live_table import BucketSpec, LiveTable


class LabelCounts(LiveTable):
    """Labels comments as cases arrive, appends them to ``labelled`` and counts them per advisor."""

    keyed = {"counts": BucketSpec(["resolver", "label"], buckets=4)}

    def prepare(self, cases: DataFrame) -> Tables:
        labelled = with_label(cases)
        count_exprs = F.count("*").alias("row_count"), F.count("case_id").alias(
            "case_count"
        )
        return {
            "labelled": labelled,
            "totals": labelled.groupBy("resolver", "label").agg(*count_exprs),
        }

    def apply(self, batch_id: int, labelled: DataFrame, totals: DataFrame) -> None:
        self.at_once(
            partial(self.append, "labelled", batch_id, labelled),
            partial(self.tables["counts"].upsert, totals),
        )

    def result(self) -> DataFrame:
        return self.read("counts")


class ManagerRates(LiveTable):
    """Computes each manager's case rate and invalid rate from the case and resolution streams."""

    keyed = {"rates": BucketSpec(["manager"], buckets=4)}

    def prepare(self, cases: DataFrame, resolutions: DataFrame) -> Tables:
        return {"totals": with_rates(count_by_manager(cases, resolutions))}

    def apply(self, batch_id: int, totals: DataFrame) -> None:
        self.tables["rates"].upsert(totals)

    def result(self) -> DataFrame:
        return self.read("rates")


class SiteWindows(LiveTable):
    """Computes each site's case count and invalid rate over sliding windows of ``days`` days.

    A new window starts every midnight. Cases without a valid date go to the ``undated`` table.
    """

    days = 7
    keyed = {
        "windows": BucketSpec(["site", "window_start"], "trunc(window_start, 'month')")
    }

    def prepare(self, cases: DataFrame) -> Tables:
        cases_with_day = cases.withColumn("day", calendar_day(parse_time("case_date")))
        window_starts = F.explode(F.sequence(F.date_sub("day", self.days - 1), "day"))
        site = empty_to_null(normalize_text("site")).alias("site")
        totals = (
            cases_with_day.withColumn("window_start", window_starts)
            .groupBy(site, "window_start")
            .agg(
                F.count("*").alias("case_count"),
                F.count_if(is_invalid()).alias("invalid_case_count"),
            )
        )
        return {
            "undated": cases_with_day.filter("day IS NULL").drop("day"),
            "totals": totals,
        }

    def apply(self, batch_id: int, undated: DataFrame, totals: DataFrame) -> None:
        rates = totals.withColumn(
            "invalid_rate", F.expr("invalid_case_count / case_count")
        )
        self.at_once(
            partial(self.append, "undated", batch_id, undated),
            partial(self.tables["windows"].upsert, rates),
        )

    def result(self) -> DataFrame:
        return self.read("windows")


class QueueAges(LiveTable):
    """Counts review cases by current status and age group.

    ``listings`` holds the latest listing for each case, and ``groups`` holds per-bucket counts.
    Each batch recounts the buckets it changed, so a relisted case is removed from its old group.
    """

    keyed = {
        "listings": BucketSpec(["case_id"], BY_CASE_RANGE),
        "groups": BucketSpec(["part"], buckets=1),
    }

    def prepare(self, review_queue: DataFrame) -> Tables:
        listings = build_queue_from_table(review_queue).listings.filter(
            is_present("case_id")
        )
        latest = F.max(
            F.struct(
                "row_no", "sheet", age_group(age_group_lower_bound()).alias("age_group")
            )
        )
        current = listings.groupBy(trimmed("case_id").alias("case_id")).agg(
            latest.alias("latest")
        )
        return {"current": current.select("case_id", "latest.*")}

    def apply(self, batch_id: int, current: DataFrame) -> None:
        listings = self.tables["listings"]
        affected_listings = listings.read(listings.upsert(current))
        grouped = affected_listings.groupBy(
            listings.bucket().alias("part"), "sheet", "age_group"
        )
        self.tables["groups"].upsert(grouped.agg(F.count("*").alias("case_count")))

    def result(self) -> DataFrame:
        return sum_by_key(["sheet", "age_group"], self.read("groups").drop("part"))
