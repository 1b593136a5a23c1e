"""Incremental case enrichment from the case and resolution streams."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casetally.functions.text import normalize_text, trimmed
from casetally.operators.joins import size_aware_lookup, stack
from casetally.sources.buckets import BY_ROW_RANGE
from casetally.sources.sinks import Tables
from casetally.streaming.live_table import BucketSpec, LiveTable

_JOIN_KEYS = ("case_id", "login")


class CaseEnrichment(LiveTable):
    """Categorizes each case using the weekly review's rule, updating it as resolutions arrive.

    A stream-stream join cannot retract a row when an earlier resolution arrives late. Instead, the
    state for each case ID and login holds its first resolution and the ``enriched`` buckets that
    contain its cases. A batch rewrites the buckets of its new cases and of cases for which it found
    an earlier match. The state is an aggregate, so hot keys are pre-aggregated before the shuffle.
    """

    keyed = {"enriched": BucketSpec(["row_no"], BY_ROW_RANGE)}

    def prepare(self, cases: DataFrame, resolutions: DataFrame) -> Tables:
        def normalize_columns(
            df: DataFrame, login_col: str, category_col: str
        ) -> DataFrame:
            normalized = df.select(
                "row_no",
                trimmed("case_id"),
                normalize_text(login_col),
                trimmed(category_col),
            )
            return normalized.toDF("row_no", *_JOIN_KEYS, "enriched_category")

        new_cases = normalize_columns(cases, "requester", "requester_skill")
        # In a streaming query this is the batch timestamp, which is stable across replays.
        batch_time = F.current_timestamp()
        resolution = F.struct(
            "row_no", "enriched_category", batch_time.alias("seen_at")
        ).alias("work")
        events = stack(
            new_cases.select(
                *_JOIN_KEYS, self.tables["enriched"].bucket().alias("bucket")
            ),
            normalize_columns(resolutions, "associate", "category").select(
                *_JOIN_KEYS, resolution
            ),
        )
        state = events.groupBy(*_JOIN_KEYS).agg(
            F.min("work").alias("first"), F.collect_set("bucket").alias("buckets")
        )
        stale_buckets = F.when(
            F.col("first.seen_at") == batch_time, F.col("buckets")
        ).alias("outdated")
        matches = state.filter("first IS NOT NULL AND size(buckets) > 0")
        return {
            "raised": new_cases,
            "matches": matches.select(*_JOIN_KEYS, "first", stale_buckets),
        }

    def apply(self, batch_id: int, raised: DataFrame, matches: DataFrame) -> None:
        enriched = self.tables["enriched"]
        stale_buckets = matches.select(F.explode("outdated")).distinct().collect()
        affected_buckets = {
            *enriched.buckets_of(raised),
            *(bucket for (bucket,) in stale_buckets),
        }
        new_cases = raised.withColumn("resolution_row_no", F.lit(None).cast("long"))
        existing_cases = enriched.read(affected_buckets, like=new_cases).join(
            raised, "row_no", "left_anti"
        )
        cases = stack(existing_cases, new_cases)
        first_matches = matches.drop("outdated")
        updated = size_aware_lookup(
            cases, first_matches, first_matches.count(), _JOIN_KEYS, "row_no", "left"
        ).selectExpr(
            *("row_no", *_JOIN_KEYS),
            "nvl2(first, first.enriched_category, enriched_category) AS enriched_category",
            "coalesce(first.row_no, resolution_row_no) AS resolution_row_no",
        )
        enriched.rewrite(affected_buckets, updated)

    def result(self) -> DataFrame:
        return self.read("enriched").select(
            "row_no", "resolution_row_no", "enriched_category"
        )
