"""Check each query that has a SQL definition against DuckDB's result for that SQL."""

from concurrent.futures import ThreadPoolExecutor
from itertools import product

import pytest

from casetally.definitions import build_sql_definition, find_sql_files
from tests.support.catalog import QUERIES
from tests.support.compare import assert_matches_sql

QUERIES_WITH_SQL = sorted(QUERIES.keys() & find_sql_files().keys())
FIXED_ROW_QUERIES = [
    "comment_report_job",
    "export_column_profile",
    "label_review_agreement",
    "label_threshold_sweep",
    "labels_by_manager",
    "match_coverage",
    "org_invalid_rollup",
    "queue_age_histogram",
    "queue_processing_days",
    "queue_report_job",
]
PARTITION_WRITING_QUERIES = [
    "late_case_restatement",
    "scorecard_backfill",
    "site_report_packs",
]
COMPARISONS = [
    *product(QUERIES_WITH_SQL, ["sample", "odd"]),
    *product(FIXED_ROW_QUERIES + PARTITION_WRITING_QUERIES, ["empty"]),
]


@pytest.fixture(scope="module")
def comparisons(request, spark, sample_dir, odd_dir, empty_dir):
    """Run the selected comparisons concurrently, since a single one leaves most cores idle."""
    data_dirs = {"sample": sample_dir, "odd": odd_dir, "empty": empty_dir}

    def compare(name, tables):
        result_df = QUERIES[name](spark, data_dirs[tables])
        assert_matches_sql(result_df, build_sql_definition(name), data_dirs[tables])

    selected = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (params["name"], params["tables"]): pool.submit(compare, **params)
        for params in selected
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "tables"), COMPARISONS)
def test_query_matches_sql_definition(comparisons, name, tables):
    comparisons[name, tables].result()
