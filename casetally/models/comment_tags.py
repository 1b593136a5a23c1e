"""Suggest tags for comments that match no rule, using a model trained on manual reviews."""

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casetally.functions.dates import start_of_day
from casetally.functions.text import trimmed
from casetally.models.features import word_pairs, word_parts, words
from casetally.models.naive_bayes import predict_class
from casetally.operators.joins import stack
from casetally.plans.comments.labels import filter_unclassified
from casetally.plans.comments.rule_quality import usable_reviews
from casetally.workspace import checkpoint

log = logging.getLogger(__name__)


def suggest_tags(reviews: DataFrame, cases: DataFrame, cutoff: date) -> DataFrame:
    """Predict a tag for each review on or after ``cutoff`` and for each unclassified comment.

    Trains on the text of the earlier reviews and logs accuracy on the later ones.
    """
    valid_df = usable_reviews(reviews).filter(trimmed("comment_text") != "")
    is_train = F.col("reviewed_at") < start_of_day(cutoff)
    scoring_df = stack(
        valid_df.filter(~is_train).selectExpr(
            "'review' AS source",
            "review_id AS source_id",
            "comment_text",
            "reviewed_tag",
        ),
        filter_unclassified(cases).selectExpr(
            "'case' AS source",
            "row_no AS source_id",
            "advisor_comments AS comment_text",
        ),
    )
    tokens = F.concat(
        *(tokenizer("comment_text") for tokenizer in (words, word_pairs, word_parts))
    )
    predictions = predict_class(
        valid_df.filter(is_train), scoring_df, tokens, "reviewed_tag", smoothing=0.1
    )
    scored = checkpoint(predictions.drop("comment_text"))

    metrics = scored.selectExpr(
        "avg(int(predicted = reviewed_tag))", "count(reviewed_tag)"
    )
    log.info("comment tags: accuracy %s on %d held-out reviews", *metrics.first())
    return scored.selectExpr(
        "source", "source_id", "predicted AS predicted_tag", "confidence"
    )
