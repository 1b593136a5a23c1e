"""Predict a fallback category for cases with no matching resolution."""

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casetally.functions.dates import start_of_day, parse_time
from casetally.functions.text import empty_to_null, normalize_text
from casetally.models.features import attribute_tokens, word_pairs, words
from casetally.models.naive_bayes import predict_class
from casetally.workspace import checkpoint

log = logging.getLogger(__name__)


def predict_categories(enriched: DataFrame, cutoff: date) -> DataFrame:
    """Predict the category of each non-training case from its question and requester skill.

    Trains on matched cases raised before ``cutoff``. Logs accuracy on the remaining matched
    cases against a baseline that uses the skill as the category.
    """
    label = empty_to_null(normalize_text("cross_check"))
    is_train = F.isnotnull(label) & (parse_time("case_date") < start_of_day(cutoff))
    cases = checkpoint(
        enriched.select(
            "row_no",
            "question",
            empty_to_null(normalize_text("requester_skill")).alias("skill"),
            label.alias("known_category"),
            is_train.eqNullSafe(True).alias("trains"),
        )
    )
    tokens = F.concat(
        words("question"), word_pairs("question"), attribute_tokens("skill")
    )
    predictions = predict_class(
        cases.filter("trains"),
        cases.filter("NOT trains"),
        tokens,
        "known_category",
        smoothing=0.02,
    )
    scored = checkpoint(
        predictions.selectExpr(
            "row_no", "skill", "known_category", "predicted AS predicted_category"
        )
    )

    metrics = scored.filter("known_category IS NOT NULL").selectExpr(
        "avg(int(predicted_category = known_category))",
        "avg(int(skill <=> known_category))",
    )
    log.info(
        "category fallback: held-out accuracy %s, against %s for the skill",
        *metrics.first()
    )
    return scored
