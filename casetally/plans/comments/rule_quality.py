"""Evaluate labelling rule accuracy and taxonomy coverage."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casetally.functions.similarity import closest_entry, could_match
from casetally.functions.text import normalize_text
from casetally.operators.classify import OTHER_LABEL, spellings
from casetally.operators.columns import computed_once
from casetally.operators.crosstab import explode_values, single_row_df
from casetally.operators.joins import sum_by_key, lookup
from casetally.operators.similarity_join import best_matches
from casetally.plans.comments.labels import (
    LABELS,
    build_taxonomy,
    with_label,
    with_classification,
)
from casetally.settings import SIMILARITY_THRESHOLD, STANDARD_TAGS
from casetally.workspace import checkpoint


def tag_matches(cases: DataFrame, threshold: float = SIMILARITY_THRESHOLD) -> DataFrame:
    """Return each distinct comment with its most similar standard tag, if it meets the threshold."""
    lowercase_tags = [tag.lower() for tag in STANDARD_TAGS]
    text = F.col("comment_text")
    match = closest_entry(
        F.when(could_match(text, lowercase_tags, threshold), text),
        lowercase_tags,
        threshold,
    )
    tag = F.try_element_at(spellings(STANDARD_TAGS), "match.entry")
    return (
        cases.select(normalize_text("advisor_comments").alias("comment_text"))
        .transform(computed_once, "comment_text")
        .filter(text != "")
        .groupBy(text)
        .agg(F.count("*").alias("row_count"))
        .withColumn("match", match)
        .select(text, "row_count", tag.alias("tag"), "match.score")
    )


def threshold_sweep(
    cases: DataFrame, threshold_pcts: Sequence[int] = (70, 75, 80, 85, 90)
) -> DataFrame:
    """Count labels at each threshold, and the rows labelled differently than at the current one.

    The closest tag does not depend on the threshold, so comments are scored once and each
    threshold is applied to the counts per label and score.
    """
    classified = with_classification(
        cases, threshold=min(min(threshold_pcts) / 100, SIMILARITY_THRESHOLD)
    )
    score_counts = classified.groupBy("_verdict.label", "_verdict.score").count()

    def build_label_expr(threshold: str) -> str:
        return f"IF(score < {threshold}, '{OTHER_LABEL}', label)"

    candidate_label = build_label_expr("threshold_pct / 100D")
    baseline_label = build_label_expr(f"{SIMILARITY_THRESHOLD}D")
    counts = explode_values(score_counts, "threshold_pct", threshold_pcts).selectExpr(
        "bigint(threshold_pct)",
        f"{candidate_label} AS label",
        "count AS row_count",
        f"IF({candidate_label} = {baseline_label}, 0, count) AS changed_count",
    )
    grid = explode_values(_all_labels_df(cases), "threshold_pct", threshold_pcts)
    return sum_by_key(["threshold_pct", "label"], counts, grid)


def usable_reviews(reviews: DataFrame) -> DataFrame:
    """Return deduplicated reviews labelled with a standard tag or ``Other comments``."""
    valid_reviews = reviews.filter(
        F.col("reviewed_tag").isin(*STANDARD_TAGS, OTHER_LABEL)
    )
    return valid_reviews.select(
        "review_id", "comment_text", "reviewed_tag", "reviewed_at"
    ).distinct()


def review_agreement(reviews: DataFrame) -> DataFrame:
    """Compute the rules' precision and recall per label, using manual reviews as ground truth."""
    counts = with_label(usable_reviews(reviews), "comment_text").selectExpr(
        """stack(2, label, 1, 0, int(label = reviewed_tag), reviewed_tag, 0, 1, 0)
           AS (label, rule_count, reviewed_count, agreed_count)"""
    )
    return sum_by_key(["label"], counts, _all_labels_df(reviews)).withColumns(
        {
            "rule_precision": F.try_divide("agreed_count", "rule_count"),
            "rule_recall": F.try_divide("agreed_count", "reviewed_count"),
        }
    )


def unmapped_categories(enriched: DataFrame, category_groups: DataFrame) -> DataFrame:
    """Return categories missing from the taxonomy, with case counts and the closest entry, if any."""
    taxonomy = build_taxonomy(category_groups)
    counts = (
        enriched.groupBy(normalize_text("enriched_category").alias("text"))
        .count()
        .filter("text <> ''")
    )
    unmapped = checkpoint(counts.join(taxonomy, F.expr("text = member"), "left_anti"))
    matches = best_matches(
        unmapped.selectExpr("0 AS taxonomy", "text"),
        taxonomy.selectExpr("0 AS taxonomy", "member AS entry", "-entry_no AS age"),
        ["taxonomy"],
        SIMILARITY_THRESHOLD,
        preference="age",
    )
    suggestions = unmapped.join(matches, "text", "left")
    return lookup(suggestions, taxonomy, {"member": "entry"}).selectExpr(
        "text AS category",
        "count AS case_count",
        "category AS suggested_category",
        "group_name AS suggested_group",
        "score",
    )


def _all_labels_df(df: DataFrame) -> DataFrame:
    return explode_values(single_row_df(df.sparkSession), "label", LABELS)
