"""Tests that sketch-based estimates stay within their stated error bounds."""

from collections import Counter, defaultdict
from datetime import timedelta

from casetally.definitions import build_sql_definition
from casetally.plans.comments.new_tags import frequent_comments
from casetally.plans.comments.queries import approx_frequent_comments
from casetally.plans.org.queries import approx_distinct_cases
from casetally.plans.queue.queries import approx_queue_percentiles
from tests.support.compare import connect_duckdb, collect_rows, read_stored_rows


def test_approx_percentiles_are_within_rank_error(spark, tables_dir):
    durations_sql = build_sql_definition("queue_durations")
    series_sql = (
        f"SELECT variant, metric, list(duration) FROM ({durations_sql}) GROUP BY ALL"
    )
    with connect_duckdb(tables_dir) as connection:
        series = {row[:2]: row[2] for row in connection.sql(series_sql).fetchall()}
    estimates = collect_rows(approx_queue_percentiles(spark, tables_dir))
    assert len(estimates) == 27
    for variant, metric, count, minimum, maximum, tp90, tp99 in estimates:
        values = series.get((variant, metric), [])
        assert (count, minimum, maximum) == (
            len(values),
            min(values or [0]),
            max(values or [0]),
        )
        assert minimum <= tp90 <= tp99 <= maximum
        for quantile, estimate in ((0.9, tp90), (0.99, tp99)):
            assert (
                sum(value <= estimate for value in values)
                >= (quantile - 0.001) * count - 1
            )
            assert (
                sum(value < estimate for value in values)
                <= (quantile + 0.001) * count + 1
            )


def test_approx_distinct_counts_at_every_grouping_level(spark, tables_dir):
    groups = defaultdict(list)
    for row in read_stored_rows(tables_dir, "resolutions"):
        category = (row["category"] or "").strip() or None
        resolved_at = row["resolved_at"]
        week = resolved_at and resolved_at.date() - timedelta(resolved_at.weekday())
        keys = [("category_week", category, week), ("category", category, None)]
        for key in [*keys, ("week", None, week), ("all", None, None)]:
            groups[key].append((row["case_id"] or "", (row["associate"] or "").lower()))

    estimates = collect_rows(approx_distinct_cases(spark, tables_dir))
    assert {row[:3]: row[3] for row in estimates} == {
        key: len(group) for key, group in groups.items()
    }
    for row in estimates:
        for estimate, values in zip(row[4:], zip(*groups[row[:3]])):
            exact_count = len({value.strip() for value in values} - {""})
            assert abs(estimate - exact_count) <= max(0.05 * exact_count, 2)


def assert_frequent(result_df, counts):
    total = counts.total()
    estimates = {
        text: count
        for text, count, reported_total in collect_rows(result_df)
        if reported_total == total
    }
    assert {
        text for text, count in counts.items() if count >= 0.002 * total
    } <= estimates.keys()
    for text, estimate in estimates.items():
        assert (
            counts[text] >= 0.001 * total
            and abs(estimate - counts[text]) <= 0.001 * total
        )


def test_frequent_comments(spark, tables_dir):
    comments = [
        (row["advisor_comments"] or "").lower()
        for row in read_stored_rows(tables_dir, "cases")
    ]
    counts = Counter(" ".join(text.split()) for text in comments if text.strip())
    assert_frequent(approx_frequent_comments(spark, tables_dir), counts)


def test_frequent_comments_when_cardinality_exceeds_sketch_capacity(spark):
    text = "IF(id % 500 = 0, 'often', IF(id % 1100 = 1, 'seldom', string(id)))"
    cases_df = spark.range(0, 200_000, 1, 5).selectExpr(f"{text} AS advisor_comments")
    assert_frequent(
        frequent_comments(cases_df), Counter(text for text, in collect_rows(cases_df))
    )


def test_estimates_on_empty_input(spark, empty_dir):
    assert collect_rows(approx_distinct_cases(spark, empty_dir)) == [
        ("all", None, None, 0, 0, 0)
    ]
    assert {
        row[2:] for row in collect_rows(approx_queue_percentiles(spark, empty_dir))
    } == {(0,) * 5}
    assert not collect_rows(approx_frequent_comments(spark, empty_dir))
