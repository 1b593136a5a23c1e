"""Score new cases by the probability that an advisor will mark them invalid."""

import logging
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casetally.functions.dates import start_of_day, parse_time
from casetally.functions.text import trimmed
from casetally.functions.verdicts import is_invalid
from casetally.models.features import attribute_tokens, with_features, words
from casetally.workspace import checkpoint

log = logging.getLogger(__name__)

# Use only attributes known when a case is raised; advisor-entered fields would leak the target.
_ATTRIBUTES = (
    "requester",
    "requester_skill",
    "requester_supervisor",
    "site",
    "category",
)
_FEATURE_COUNT = 2**16
# Prior strength, in rows. Shrinks estimates for people with few cases towards the average.
_PRIOR_ROWS = 5.0


def score_invalid_risk(cases: DataFrame, cutoff: date) -> DataFrame:
    """Predict the ``risk`` of each case raised on or after ``cutoff``.

    Trains a logistic regression on earlier cases and logs ROC AUC on scored cases with a verdict.
    """
    tokens = F.concat(words("question"), attribute_tokens(*_ATTRIBUTES))
    label = F.when(trimmed("gap") != "", is_invalid())
    df = checkpoint(
        with_features(cases, tokens, _FEATURE_COUNT).select(
            "row_no",
            "features",
            label.alias("is_invalid"),
            label.cast("double").alias("label"),
            (parse_time("case_date") < start_of_day(cutoff)).alias("earlier"),
        )
    )
    train_df = df.filter("earlier AND label IS NOT NULL")
    scoring_df = df.filter("NOT earlier")

    train_count = train_df.count()
    if not train_count:
        return scoring_df.selectExpr("row_no", "is_invalid", "double(NULL) AS risk")
    estimator = LogisticRegression(
        family="binomial",
        regParam=_PRIOR_ROWS / train_count,
        standardization=False,
        maxIter=15,
        tol=1e-4,
    )
    # Round to six decimals to hide floating-point noise from the gradient aggregation order.
    risk = F.round(vector_to_array(F.col("probability"))[1], 6).alias("risk")
    predictions = estimator.fit(train_df).transform(scoring_df)
    scored = checkpoint(predictions.select("row_no", "is_invalid", "label", risk))

    auc = BinaryClassificationEvaluator(rawPredictionCol="risk").evaluate(
        scored.dropna()
    )
    log.info("invalid risk: area under the ROC curve %.4f on the scored cases", auc)
    return scored.drop("label")
