"""Queries that train and apply the models on a directory of warehouse tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from casetally.models.category_fallback import predict_categories
from casetally.models.close_time import predict_close_times
from casetally.models.comment_tags import suggest_tags
from casetally.models.invalid_risk import score_invalid_risk
from casetally.models.topics import comment_topics
from casetally.plans.cases.enrichment import enrich_exact
from casetally.sources.inputs import Warehouse
from casetally.sources.tables import read_repartitioned, read_table, read_tables

# Rows before this date are used for training; the rest are held out for evaluation.
TRAINING_CUTOFF = date(2026, 12, 1)


def learned_comment_tags(
    spark: SparkSession, tables_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Suggest a tag for every comment that the rules leave unclassified."""
    reviews = read_table(spark, tables_dir, "comment_reviews")
    return suggest_tags(reviews, read_repartitioned(spark, tables_dir, "cases"), cutoff)


def learned_invalid_risk(
    spark: SparkSession, tables_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the probability that each new case will be marked invalid, for triage."""
    return score_invalid_risk(read_repartitioned(spark, tables_dir, "cases"), cutoff)


def learned_category_fallback(
    spark: SparkSession, tables_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict case categories, as a better fallback than the requester's skill."""
    cases, resolutions = read_tables(spark, tables_dir, "cases", "resolutions")
    return predict_categories(enrich_exact(cases, resolutions), cutoff)


def learned_close_time(
    spark: SparkSession, tables_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the time to close for review cases that are still open."""
    return predict_close_times(Warehouse(spark, tables_dir).review_queue(), cutoff)


def other_comment_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find recurring topics in unclassified comments, as candidates for new standard tags."""
    return comment_topics(read_repartitioned(spark, tables_dir, "cases"))
