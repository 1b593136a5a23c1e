"""Cluster unclassified comments into topics."""

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import ElementwiseProduct, StopWordsRemover
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casetally.functions.text import is_present, trimmed
from casetally.models.features import with_features, words
from casetally.operators.joins import lookup
from casetally.plans.comments.labels import filter_unclassified
from casetally.workspace import checkpoint

NO_TOPIC = 0

_FEATURE_COUNT = 2**13


def comment_topics(cases: DataFrame, topics: int = 40, seed: int = 7) -> DataFrame:
    """Return one row per topic with its size, top words, most common comments and a proposed tag.

    After stop word removal, each distinct word set becomes one TF-IDF vector, weighted by its
    comment count and clustered by k-means with cosine distance. Comments with no remaining words
    are reported under ``topic_no`` 0, so that the shares sum to 1.
    """
    assigned = checkpoint(
        _assign_topics(checkpoint(_count_word_sets(cases)), topics, seed)
    )

    exploded = assigned.select("topic_no", "uses", F.explode("words").alias("word"))
    topic_freq = exploded.groupBy("topic_no", "word").agg(F.sum("uses").alias("inside"))
    corpus_freq = exploded.groupBy("word").agg(F.sum("uses").alias("overall"))
    # Favour words that are frequent within a topic and rare outside it.
    score = F.expr("inside / overall * inside")
    top_words = _top_items_per_topic(
        lookup(topic_freq, corpus_freq, ["word"]), "word", score, 5
    )
    examples = _top_items_per_topic(assigned, "example", F.col("uses"), 3)

    total = assigned.select(F.sum("uses")).scalar()
    tag = F.concat(F.lit("#"), F.initcap(F.array_join(F.slice("word", 1, 2), "_")))
    return (
        assigned.groupBy("topic_no")
        .agg(F.sum("uses").alias("comment_count"), F.count("*").alias("wording_count"))
        .join(top_words, "topic_no", "left")
        .join(examples, "topic_no")
        .select(
            F.col("topic_no").cast("long"),
            "comment_count",
            (F.col("comment_count") / total).alias("share"),
            "wording_count",
            F.concat_ws(" ", "word").alias("typical_words"),
            F.concat_ws(" | ", "example").alias("examples"),
            F.when(F.col("topic_no") != NO_TOPIC, tag).alias("proposed_tag"),
        )
    )


def _count_word_sets(cases: DataFrame) -> DataFrame:
    comments = filter_unclassified(cases.filter(is_present("advisor_comments"))).select(
        trimmed("advisor_comments").alias("text"),
        words("advisor_comments").alias("all_words"),
    )
    remover = StopWordsRemover(
        inputCol="all_words", outputCol="words", caseSensitive=True
    )
    shortest_text = F.min(F.struct(F.length("text"), "text"))["text"]
    return (
        remover.transform(comments)
        .groupBy(F.sort_array(F.array_distinct("words")).alias("words"))
        .agg(F.count("*").alias("uses"), shortest_text.alias("example"))
    )


def _assign_topics(word_sets: DataFrame, topics: int, seed: int) -> DataFrame:
    empty_sets = word_sets.filter("size(words) = 0").withColumn(
        "topic_no", F.lit(NO_TOPIC)
    )
    hashed = with_features(
        word_sets.filter("size(words) > 0"), F.col("words"), _FEATURE_COUNT
    )
    if hashed.isEmpty():
        return empty_sets
    doc_freq, n_docs = hashed.select(
        Summarizer.sum(hashed.features, hashed.uses), F.sum("uses")
    ).first()
    doc_freq = np.maximum(doc_freq.toArray(), 1)
    # Down-weight uninformative common words, and very rare ones, which are mostly typos and names.
    weights = np.log1p(n_docs / doc_freq) * doc_freq / (doc_freq + np.sqrt(n_docs))
    scaler = ElementwiseProduct(
        scalingVec=weights, inputCol="features", outputCol="point"
    )
    points = scaler.transform(hashed)
    kmeans = KMeans(
        k=topics, distanceMeasure="cosine", weightCol="uses", maxIter=10, seed=seed
    )
    clustered = kmeans.setFeaturesCol("point").fit(points).transform(points)
    return clustered.selectExpr(
        *word_sets.columns, "prediction + 1 AS topic_no"
    ).unionByName(empty_sets)


def _top_items_per_topic(
    df: DataFrame, item_col: str, score: Column, n: int
) -> DataFrame:
    """Return the top ``n`` items per topic by ``score``, as a ranked array named ``item_col``."""
    rank = F.row_number().over(
        Window.partitionBy("topic_no").orderBy(score.desc(), item_col)
    )
    top_items = df.withColumn("place", rank).filter(F.col("place") <= n)
    sorted_items = F.sort_array(F.collect_list(F.struct("place", item_col)))
    return top_items.groupBy("topic_no").agg(sorted_items[item_col].alias(item_col))
