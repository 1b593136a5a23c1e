"""Model tests: held-out performance against baselines, data leakage and edge cases."""

import math
from datetime import date, datetime
from statistics import mean

import pytest
from pyspark.sql import functions as F

from casetally.definitions import build_sql_definition
from casetally.functions.dates import start_of_day, parse_time
from casetally.models import queries
from casetally.models.comment_tags import suggest_tags
from casetally.models.invalid_risk import score_invalid_risk
from casetally.models.naive_bayes import predict_class
from casetally.models.queries import TRAINING_CUTOFF
from casetally.models.topics import comment_topics
from casetally.sources.tables import read_table, read_tables
from tests.support.compare import (
    assert_same_rows,
    connect_duckdb,
    make_df,
    collect_rows,
    read_stored_rows,
)
from tests.support.odd_tables import write_tables

MODEL_QUERIES = [
    queries.learned_comment_tags,
    queries.learned_invalid_risk,
    queries.learned_category_fallback,
    queries.learned_close_time,
]


def test_comment_tags_are_accurate_and_ignore_post_cutoff_labels(spark, sample_dir):
    true_tags = {
        r["review_id"]: r["reviewed_tag"]
        for r in read_stored_rows(sample_dir, "comment_reviews")
    }
    rows = collect_rows(queries.learned_comment_tags(spark, sample_dir))
    assert (
        mean(
            tag == true_tags[key] for source, key, tag, _ in rows if source == "review"
        )
        >= 0.85
    )
    assert all(0 <= confidence <= 1 for *_, confidence in rows)

    reviews_df, cases_df = read_tables(spark, sample_dir, "comment_reviews", "cases")
    is_held_out = (F.col("reviewed_at") >= start_of_day(TRAINING_CUTOFF)) & F.isnotnull(
        "reviewed_tag"
    )
    new_tag = F.when(is_held_out, "#Tool_error").otherwise(F.col("reviewed_tag"))
    retagged_df = reviews_df.withColumn("reviewed_tag", new_tag)
    assert_same_rows(suggest_tags(retagged_df, cases_df, TRAINING_CUTOFF), rows)


def test_invalid_risk_meets_auc_threshold_without_leaking_advisor_columns(
    spark, sample_dir
):
    rows = collect_rows(queries.learned_invalid_risk(spark, sample_dir))
    invalid_risks, valid_risks = (
        [risk for _, label, risk in rows if label is target] for target in (True, False)
    )
    assert mean(pos > neg for pos in invalid_risks for neg in valid_risks) >= 0.72
    assert mean(invalid_risks + valid_risks) == pytest.approx(
        len(invalid_risks) / len(invalid_risks + valid_risks), abs=0.04
    )

    is_training = parse_time("case_date") < start_of_day(TRAINING_CUTOFF)
    masked_columns = {
        c: F.when(is_training, F.col(c))
        for c in ("gap", "advisor_comments", "resolver")
    }
    masked_df = read_table(spark, sample_dir, "cases").withColumns(masked_columns)
    expected = [(row_no, None, risk) for row_no, _, risk in rows]
    assert_same_rows(score_invalid_risk(masked_df, TRAINING_CUTOFF), expected)


def test_predicted_category_beats_skill_baseline(spark, sample_dir):
    rows = [
        row
        for row in collect_rows(queries.learned_category_fallback(spark, sample_dir))
        if row[2]
    ]
    baseline_accuracy = mean(skill == actual for _, skill, actual, _ in rows)
    assert (
        mean(predicted == actual for _, _, actual, predicted in rows)
        >= baseline_accuracy + 0.05
    )


def test_predict_class_handles_high_cardinality_labels(spark):
    df = spark.range(1_100).selectExpr(
        "string(id) AS kind", "array('all', 'only ' || id) AS said"
    )
    scored_df = predict_class(df, df, F.col("said"), "kind", smoothing=0.02)
    assert scored_df.filter("predicted = kind").count() == 1_100


def test_confidence_equals_naive_bayes_posterior(spark):
    train_df = make_df(
        spark, "kind said", [("a", ["x", "y"]), ("a", ["x"]), ("b", ["z"])]
    )
    test_df = make_df(spark, "said", [(["z", "z"],), ([],)])
    scored_df = predict_class(train_df, test_df, F.col("said"), "kind", smoothing=1.0)
    score_a = 2 * (0 + 1) / (3 + 4)
    score_b = 1 * (1 + 1) / (1 + 4)
    assert_same_rows(
        scored_df, [(["z", "z"], "b", score_b / (score_a + score_b)), ([], "a", 2 / 3)]
    )


def test_close_time_beats_median_baseline(spark, sample_dir):
    with connect_duckdb(sample_dir) as connection:
        [(median,)] = connection.sql(
            f"""SELECT median(time_to_close) FROM ({build_sql_definition("queue_listings")})
                WHERE sheet = 'Resolved Cases' AND time_to_close >= 0
                    AND created_at < '{TRAINING_CUTOFF}'"""
        ).fetchall()
    rows = collect_rows(queries.learned_close_time(spark, sample_dir).dropna())
    mae = mean(abs(actual - predicted) for *_, actual, predicted in rows)
    assert mae <= 0.85 * mean(abs(actual - median) for *_, actual, _ in rows)


@pytest.mark.parametrize("query", MODEL_QUERIES)
def test_all_edge_case_rows_get_predictions(spark, odd_dir, query):
    predictions = [row[-1] for row in collect_rows(query(spark, odd_dir))]
    assert predictions and all(
        isinstance(p, str) or 0 <= p < math.inf for p in predictions
    )


@pytest.mark.parametrize("query", MODEL_QUERIES)
def test_predictions_are_null_without_training_data(spark, odd_dir, query):
    assert {
        row[-1] for row in collect_rows(query(spark, odd_dir, date(1900, 1, 1)))
    } == {None}


@pytest.mark.parametrize("query", MODEL_QUERIES)
def test_models_train_on_single_row(spark, tmp_path, query):
    train_date, test_date = "2026-11-02", "2026-12-07"
    review = {"review_id": 1, "comment_text": "broken", "reviewed_tag": "#Tool_error"}
    resolved_case = {
        "sheet": "Resolved Cases",
        "time_to_close": "4",
        "case_create_date": train_date,
    }
    tables = {
        "cases": [
            {"row_no": 1, "case_id": "1", "gap": "Process", "case_date": train_date},
            {
                "row_no": 2,
                "case_id": "2",
                "advisor_comments": "hello",
                "case_date": test_date,
            },
        ],
        "resolutions": [{"row_no": 1, "case_id": "1", "category": "Trace"}],
        "review_queue": [
            {"row_no": 1, **resolved_case},
            {"row_no": 2, "sheet": "Unassigned Cases"},
        ],
        "comment_reviews": [
            review | {"reviewed_at": datetime.fromisoformat(train_date)}
        ],
    }
    [row] = collect_rows(query(spark, write_tables(tmp_path, tables)))
    assert row[-1] == "trace" or 0 <= row[-1] < math.inf


@pytest.mark.parametrize(("gap", "risk"), [("Process", 0), ("Invalid Andon", 1)])
def test_invalid_risk_handles_single_class_training_data(spark, odd_dir, gap, risk):
    cases_df = read_table(spark, odd_dir, "cases").withColumn("gap", F.lit(gap))
    risks = [
        row[-1] for row in collect_rows(score_invalid_risk(cases_df, TRAINING_CUTOFF))
    ]
    assert risks and risks == pytest.approx([risk] * len(risks), abs=0.02)


def test_topic_model_recovers_known_topics(spark):
    # Synthetic comments: three topics, each with several suffixes.
    topics = {
        "printer jammed paper tray": 5,
        "refund sent bank account": 3,
        "night shift rota": 1,
    }
    suffixes = ["", " again", " today", ", sorry", " 123"]
    comments = [
        (topic + suffix,) for topic, n in topics.items() for suffix in suffixes * n
    ]
    cases_df = make_df(
        spark, "advisor_comments", [*comments, ("#Tool_error",), (None,), ("N/A",)]
    )
    topics_df = comment_topics(cases_df, topics=3).select(
        "comment_count", "typical_words", "examples"
    )
    for (count, words, examples), topic in zip(
        sorted(collect_rows(topics_df))[::-1], topics, strict=True
    ):
        assert count == 5 * topics[topic]
        assert set(topic.split()) <= set(words.split()) and examples.startswith(topic)


def test_comments_without_content_words_are_counted_as_unassigned(spark):
    cases_df = make_df(spark, "advisor_comments", zip(["it is", "12345", "???"]))
    topics_df = comment_topics(cases_df).select(
        "topic_no", "comment_count", "proposed_tag"
    )
    assert collect_rows(topics_df) == [(0, 3, None)]


def test_high_frequency_comment_gets_topic_and_tag(spark, sample_dir):
    sample_df = read_table(spark, sample_dir, "cases").select("advisor_comments")
    repeated_df = spark.range(5_000).selectExpr("'forklift horn' AS advisor_comments")
    top_topic = (
        comment_topics(sample_df.union(repeated_df)).orderBy(F.desc("share")).first()
    )
    assert (
        top_topic.comment_count >= 5_000 and top_topic.proposed_tag == "#Forklift_horn"
    )
    assert comment_topics(repeated_df).first().proposed_tag == "#Forklift_horn"


def test_topic_model_handles_sample_and_empty_data(spark, sample_dir, empty_dir):
    shares = [
        row.share for row in queries.other_comment_topics(spark, sample_dir).collect()
    ]
    assert len(shares) >= 10 and max(shares) < 0.3 and sum(shares) == pytest.approx(1)
    assert not collect_rows(queries.other_comment_topics(spark, empty_dir))
