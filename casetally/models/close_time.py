"""Predict how long review cases will take to close."""

import logging
import math
from datetime import date

from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casetally.functions.dates import MICROS_PER_DAY, elapsed, start_of_day
from casetally.functions.text import normalize_text
from casetally.sources.review_sheets import RESOLVED_SHEET, ReviewQueue
from casetally.workspace import checkpoint

log = logging.getLogger(__name__)

_FEATURES = ["queue", "category", "wait", "wait_squared", "wait_unknown"]


def predict_close_times(queue: ReviewQueue, cutoff: date) -> DataFrame:
    """Predict time to close for each non-training row from its queue, category and transfer wait.

    Trains on resolved cases created before ``cutoff``. Close times are long-tailed, so the linear
    model uses a log-transformed target and predicts a typical time rather than a mean. Logs mean
    absolute error on the remaining resolved cases against a baseline that predicts the median.
    """
    df = checkpoint(_build_examples(queue, cutoff))
    hasher = FeatureHasher(inputCols=_FEATURES, outputCol="features", numFeatures=512)
    train_df, scoring_df = (
        hasher.transform(df.filter(cond)) for cond in ("trains", "NOT trains")
    )
    median, max_time = train_df.select(
        F.percentile_approx("actual_time", 0.5), F.max("actual_time")
    ).first()
    if median is None:
        return scoring_df.selectExpr(
            "row_no", "sheet", "actual_time", "double(NULL) AS predicted_time"
        )

    model = LinearRegression(regParam=1e-3, solver="normal").fit(
        train_df.withColumn("label", F.log1p("actual_time"))
    )
    clipped_prediction = F.greatest(
        F.least("prediction", F.lit(math.log1p(max_time))), F.lit(0.0)
    )
    predicted_time = F.expm1(clipped_prediction).alias("predicted_time")
    scored = model.transform(scoring_df).select(
        "row_no", "sheet", "actual_time", predicted_time
    )

    actual = F.col("actual_time")
    metrics = scored.select(
        F.avg(F.abs(actual - F.col("predicted_time"))), F.avg(F.abs(actual - median))
    )
    log.info(
        "close time: held-out mean error %s, against %s for the median",
        *metrics.first()
    )
    return scored


def _build_examples(queue: ReviewQueue, cutoff: date) -> DataFrame:
    is_resolved = F.col("sheet") == RESOLVED_SHEET
    actual_time = F.when(
        is_resolved & (F.col("time_to_close") >= 0), F.col("time_to_close")
    )
    # If the reported wait is null or negative, approximate it from the timestamps.
    derived_wait = elapsed("created_at", "transferred_at", MICROS_PER_DAY)
    waits = [
        F.when(wait >= 0, wait) for wait in (F.col("transfer_to_review"), derived_wait)
    ]
    return queue.listings.select(
        "row_no",
        "sheet",
        actual_time.alias("actual_time"),
        (F.col("created_at") < start_of_day(cutoff)).alias("earlier"),
        normalize_text("queue").alias("queue"),
        normalize_text("category").alias("category"),
        F.log1p(F.coalesce(*waits)).alias("wait"),
    ).selectExpr(
        "*",
        "wait * wait AS wait_squared",
        "double(wait IS NULL) AS wait_unknown",
        "actual_time IS NOT NULL AND earlier <=> true AS trains",
    )
