"""Candidates for new standard tags: unofficial hashtags and frequent comments."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casetally.functions.text import (
    SPACE_CLASS,
    WORD_CLASS,
    empty_to_null,
    normalize_text,
)
from casetally.operators.components import connected_components
from casetally.operators.crosstab import single_row_df
from casetally.operators.joins import lookup, stack
from casetally.operators.ordered import with_rank
from casetally.operators.similarity_join import single_edit_edges
from casetally.plans.comments.labels import filter_unclassified
from casetally.settings import STANDARD_TAGS
from casetally.workspace import checkpoint

_MERGE_BITS = 9


def unofficial_hashtags(cases: DataFrame) -> DataFrame:
    """Rank the non-standard hashtags in unclassified comments by frequency."""
    counts = (
        _explode_hashtags(cases)
        .groupBy("hashtag")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct(empty_to_null(normalize_text("resolver"))).alias(
                "resolver_count"
            ),
            F.min("row_no").alias("first_row_no"),
        )
    )
    return with_rank(counts, [], "row_count", "use_rank", salt_by="hashtag")


def hashtag_families(cases: DataFrame) -> DataFrame:
    """Cluster unofficial hashtags into connected components, linking those one edit apart.

    Each ``family`` is named after its most frequent spelling.
    """
    occurrences = _explode_hashtags(cases)
    hashtags = checkpoint(
        occurrences.groupBy("hashtag").agg(F.count("*").alias("row_count"))
    )
    components = connected_components(single_edit_edges(hashtags, "hashtag"))
    members = lookup(hashtags, components, {"node": "hashtag"})
    members = checkpoint(
        members.withColumn("component", F.coalesce("component", "hashtag"))
    )
    families = members.groupBy("component").agg(
        F.expr("min_by(hashtag, struct(-row_count, hashtag)) AS family"),
        F.count("*").alias("family_size"),
        F.sum("row_count").alias("family_uses"),
    )
    return lookup(members, families, ["component"], salt_by="hashtag").drop("component")


def frequent_comments(cases: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find texts that make up at least ``min_share`` of comments, using a bounded-memory sketch.

    A frequent-items sketch of size ``m`` overestimates a count by at most ``3.5 / m`` of the rows.
    At size ``16 / min_share`` the error is under a quarter of ``min_share``, so no text that
    reaches ``min_share`` is missed, and none below half of it is reported.
    """
    sketch_size = int(16 / min_share)
    top_k = int(2 / min_share)
    text = F.regexp_replace(
        empty_to_null(normalize_text("advisor_comments")), f"{SPACE_CLASS}+", " "
    )
    # Add a null row so that empty input still produces a sketch. Merge in two stages so that no
    # single task receives the sketches of every partition.
    sketches = (
        stack(cases.select(text.alias("text")), single_row_df(cases.sparkSession))
        .groupBy(F.shiftright(F.spark_partition_id(), _MERGE_BITS))
        .agg(
            F.expr(f"approx_top_k_accumulate(text, {sketch_size}) AS part"),
            F.count("text").alias("n"),
        )
    )
    top_k_expr = (
        f"approx_top_k_estimate(approx_top_k_combine(part, {sketch_size}), {top_k})"
    )
    return (
        sketches.selectExpr(f"{top_k_expr} AS top", "sum(n) AS total_comments")
        .selectExpr("inline(top) AS (comment_text, approx_count)", "total_comments")
        .filter(
            f"comment_text IS NOT NULL AND approx_count >= total_comments * {0.75 * min_share}"
        )
    )


def _explode_hashtags(cases: DataFrame) -> DataFrame:
    """Return one row per distinct unofficial ``hashtag`` in each unclassified comment."""
    hashtags = F.regexp_extract_all("advisor_comments", F.lit(f"#{WORD_CLASS}+"), 0)
    standard_tags = F.array(*(F.lit(tag.lower()) for tag in STANDARD_TAGS))
    unofficial_tags = F.array_except(
        F.transform(hashtags, lambda hashtag: F.lower(hashtag)), standard_tags
    )
    candidates = cases.filter(F.col("advisor_comments").contains("#"))
    return filter_unclassified(candidates).withColumn(
        "hashtag", F.explode(unofficial_tags)
    )
