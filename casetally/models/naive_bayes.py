"""Naive Bayes over token sets. The model is a count table, so it supports any number of classes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casetally.operators.joins import lookup, size_aware_lookup, stack
from casetally.workspace import checkpoint


def predict_class(
    train_df: DataFrame, df: DataFrame, tokens: Column, target: str, smoothing: float
) -> DataFrame:
    """Add the ``predicted`` value of ``target`` and its probability, ``confidence``, to ``df``.

    Both are null if the training set is empty. Each distinct token set is scored once, by joining
    it to the token weights. Ties are broken by the smallest class label.
    """
    token_set = F.sort_array(F.array_distinct(tokens))
    # Append a null sentinel token to every row; its count is the number of rows in the class.
    occurrences = train_df.select(
        F.explode(F.array_append(token_set, None)).alias("token"), target
    )
    counts = checkpoint(
        occurrences.groupBy("token", F.col(target).alias("class")).count()
    )
    n_counts, vocab_size = counts.selectExpr(
        "count(*)", "count(DISTINCT token) + 1"
    ).first()
    if not n_counts:
        return df.selectExpr(
            "*", "string(NULL) AS predicted", "double(NULL) AS confidence"
        )

    df = df.withColumn("_tokens", token_set)
    df = checkpoint(df.withColumn("_set", F.xxhash64("_tokens")))
    n_partitions = df.sparkSession.sparkContext.defaultParallelism
    token_sets = checkpoint(
        df.select("_set", "_tokens").distinct().repartition(n_partitions, "_set")
    )
    weights = checkpoint(_weights(counts, token_sets, smoothing, vocab_size))
    tokens_with_size = F.array_append("_tokens", _size_token(F.size("_tokens")))
    exploded = token_sets.select("_set", F.explode(tokens_with_size).alias("token"))
    terms = size_aware_lookup(
        exploded, weights, weights.count(), ["token"], salt_by="_set"
    )
    scores = checkpoint(
        terms.groupBy("_set", "class").agg(F.sum("weight").alias("score"))
    )

    top_class = F.expr("min_by(class, struct(-round(score, 9), class)) AS predicted")
    top_scores = scores.groupBy("_set").agg(top_class, F.max("score").alias("best"))
    predictions = scores.join(top_scores, "_set").groupBy("_set", "predicted")
    predictions = predictions.agg(F.expr("1 / sum(exp(score - best)) AS confidence"))
    return lookup(df.drop("_tokens"), predictions, ["_set"], salt_by="*").drop("_set")


def _weights(
    counts: DataFrame, token_sets: DataFrame, smoothing: float, vocab_size: int
) -> DataFrame:
    """Compute the contribution of each ``token`` to the log-probability of a ``class``.

    A set's size token carries the class prior plus a baseline that treats all its tokens as
    unseen. Real tokens then only need rows for the classes in which they were observed.
    """
    token_counts = counts.filter("token IS NOT NULL")
    class_stats = counts.groupBy("class").agg(
        F.expr("ln(sum(IF(token IS NULL, count, 0))) AS prior"),
        F.expr("sum(IF(token IS NULL, 0, count)) AS total"),
    )
    unseen_log_prob = F.ln(smoothing / (F.col("total") + smoothing * vocab_size))
    sizes = token_sets.select(F.collect_set(F.size("_tokens"))).scalar()
    by_size = class_stats.withColumn("sizes", sizes).withColumn(
        "size", F.explode("sizes")
    )
    baseline = (F.col("prior") + F.col("size") * unseen_log_prob).alias("weight")
    return stack(
        token_counts.select(
            "token", "class", F.log1p(F.col("count") / smoothing).alias("weight")
        ),
        by_size.select(_size_token(F.col("size")).alias("token"), "class", baseline),
    )


def _size_token(size: Column) -> Column:
    return F.concat(F.lit("\0"), size.cast("string"))
