"""Tests for the physical plan properties that the jobs rely on at scale."""

import re

import pytest
from pyspark.sql import functions as F

from casetally.definitions import build_sql_definition
from casetally.operators import joins
from casetally.operators.ordered import with_running_aggregates
from casetally.plans.cases.enrichment import enrich_exact
from casetally.sources.tables import read_tables
from tests.support.catalog import QUERIES
from tests.support.compare import assert_matches_sql, collect_rows, spark_settings


@pytest.fixture
def executed(capsys):
    """Return a function that executes a DataFrame and returns its physical plan as text."""

    def get_executed_plan(df):
        df.toArrow()
        df.explain()
        return capsys.readouterr().out

    return get_executed_plan


@pytest.fixture
def bulk_rows(spark, as_if_large):
    """Yield skewed rows (a third share one case ID) with enough partitions to distribute them."""
    with spark_settings(spark, {"spark.sql.shuffle.partitions": "32"}):
        yield spark.range(0, 60_000, 1, 8).selectExpr(
            "id AS row_no", "IF(id % 3 = 0, 'bulk', string(id)) AS case_id"
        )


def max_task_row_share(df, column):
    """Return the largest fraction of rows for which one final-stage task computes `column`."""
    task_counts_df = (
        df.withColumn("task", F.spark_partition_id())
        .groupBy("task")
        .agg(F.count(column))
    )
    row_counts = [count for _, count in collect_rows(task_counts_df)]
    return max(row_counts) / sum(row_counts)


@pytest.mark.parametrize("hash_limit", [0, joins.BROADCAST_HASHES])
def test_enrichment_distributes_hot_key_across_tasks(
    bulk_rows, monkeypatch, hash_limit
):
    monkeypatch.setattr(joins, "BROADCAST_HASHES", hash_limit)
    cases_df = bulk_rows.selectExpr(
        "*", "'ann' AS requester", "'skill' AS requester_skill"
    )
    resolutions_df = bulk_rows.selectExpr(
        "*", "'ann' AS associate", "string(row_no) AS category"
    )
    enriched_df = enrich_exact(cases_df, resolutions_df)
    assert max_task_row_share(enriched_df, "cross_check") < 0.15
    assert (
        enriched_df.where("cross_check = IF(case_id = 'bulk', '0', case_id)").count()
        == 60_000
    )


def test_enrichment_shuffles_each_side_once(spark, sample_dir, monkeypatch, executed):
    monkeypatch.setattr(joins, "BROADCAST_HASHES", 0)
    with spark_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = executed(
            enrich_exact(*read_tables(spark, sample_dir, "cases", "resolutions"))
        )
    assert plan.split("== Initial Plan ==")[0].count("Exchange") == 2


def test_running_aggregates_distribute_hot_key_across_tasks(bulk_rows):
    counts_df = with_running_aggregates(
        bulk_rows, ["case_id"], ["row_no"], totals={"earlier": F.lit(1)}
    )
    assert max_task_row_share(counts_df, "earlier") < 0.15
    assert (
        counts_df.where("earlier = IF(case_id = 'bulk', row_no DIV 3, 0)").count()
        == 60_000
    )


def test_aqe_splits_skewed_partitions_in_unsalted_lookup(spark, bulk_rows, executed):
    df = bulk_rows.selectExpr(
        "nullif(case_id, '') AS case_id", "md5(string(row_no)) AS text"
    )
    small_thresholds = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100KB",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100KB",
    }
    with spark_settings(spark, small_thresholds):
        joined_df = joins.lookup(df, df.groupBy("case_id").count(), ["case_id"])
        assert "skew=true" in executed(joined_df)


@pytest.mark.parametrize(
    "name",
    ["comment_labels", "case_calendar", "queue_variant_rows", "kept_resolutions"],
)
def test_row_level_queries_do_not_shuffle(spark, odd_dir, executed, name):
    assert not re.search(r"\bExchange", executed(QUERIES[name](spark, odd_dir)))


@pytest.mark.parametrize(
    "name", ["csv_header_check", "csv_column_types", "regional_cases"]
)
def test_queries_without_similarity_or_workbooks_avoid_python_udfs(
    spark, odd_dir, executed, name
):
    assert not re.search("Python|Arrow|Pandas", executed(QUERIES[name](spark, odd_dir)))


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("latest_exports", {"file_id", "folder", "file_name", "modified_at"}),
        ("label_counts", {"case_id", "advisor_comments"}),
        ("manager_invalid_outliers", {"requester_supervisor", "gap"}),
    ],
)
def test_scans_prune_unused_columns(spark, odd_dir, executed, name, columns):
    scanned_columns = re.findall(
        r"FileScan parquet \[(.*?)\]", executed(QUERIES[name](spark, odd_dir))
    )
    assert set(re.findall(r"(\w+)#", ",".join(scanned_columns))) == columns


@pytest.mark.parametrize(
    "name",
    ["label_threshold_sweep", "approx_queue_percentiles", "manager_invalid_outliers"],
)
def test_grids_and_grand_totals_avoid_cross_joins(spark, odd_dir, executed, name):
    assert not re.search(
        "Cartesian|NestedLoop", executed(QUERIES[name](spark, odd_dir))
    )


@pytest.mark.parametrize(
    "name",
    [
        "case_resolution_lag",
        "case_validation",
        "enrich_cases_ignore_case",
        "hashtag_families",
        "labels_by_manager",
        "mistyped_requesters",
        "queue_age_histogram",
        "queue_close_time_by_label",
        "queue_tail_cases",
        "skill_category_shifts",
        "supervisor_history",
        "team_handoffs",
        "unmapped_categories",
        "unmatched_case_reasons",
    ],
)
def test_results_match_sql_when_groups_span_partitions(
    spark, odd_dir, as_if_large, name
):
    assert_matches_sql(
        QUERIES[name](spark, odd_dir), build_sql_definition(name), odd_dir
    )
