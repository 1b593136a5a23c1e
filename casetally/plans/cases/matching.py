"""Match quality between cases and resolutions, and diagnostics for unmatched cases."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casetally.functions.dates import MICROS_PER_HOUR, epoch_micros, parse_time
from casetally.functions.text import (
    clean_id,
    empty_to_null,
    normalize_text,
    is_present,
    trimmed,
)
from casetally.operators.columns import computed_once
from casetally.operators.joins import distinct_semi_join, lookup, stack
from casetally.operators.ordered import with_running_aggregates, with_rank
from casetally.operators.similarity_join import best_matches
from casetally.plans.cases.enrichment import match_exact
from casetally.settings import SIMILARITY_THRESHOLD
from casetally.workspace import checkpoint


def unmatched_reasons(cases: DataFrame, resolutions: DataFrame) -> DataFrame:
    """Return the first applicable ``reason`` for each case whose category falls back to the skill.

    ``null_category``    the matched resolution has no category.
    ``missing_key``      the case id or requester is missing.
    ``letter_case``      the case would match if logins were compared case-insensitively.
    ``other_associate``  the case only has resolutions by other associates.
    ``leading_zeros``    the case id matches after stripping leading zeros from both sides.
    ``no_resolution``    the case has no resolution.
    """
    matched = match_exact(cases.select("row_no", "case_id", "requester"), resolutions)
    fallback_cases = checkpoint(matched.filter("cross_check IS NULL"))

    def normalize_keys(df: DataFrame, login_col: str, *extra_cols: str) -> DataFrame:
        keyed = df.select(
            *extra_cols,
            trimmed("case_id").alias("id"),
            normalize_text(login_col).alias("login"),
        )
        return keyed.withColumn("digits", F.ltrim("id", F.lit("0")))

    # Three relaxed join keys, numbered from strictest to loosest.
    join_keys = ["way", "clue_id", "clue_login"]
    keys_expr = (
        f"stack(3, 1, id, login, 2, id, '', 3, digits, '') AS ({', '.join(join_keys)})"
    )
    keyed_cases = normalize_keys(fallback_cases, "requester", "row_no")
    candidates = distinct_semi_join(
        normalize_keys(resolutions, "associate"), keyed_cases.select("digits")
    )
    case_keys = keyed_cases.selectExpr("row_no", keys_expr)
    resolution_keys = candidates.selectExpr(keys_expr).distinct()
    relaxed_matches = lookup(
        case_keys, resolution_keys, join_keys, "left_semi", salt_by="row_no"
    )
    strictest_matches = relaxed_matches.groupBy("row_no").agg(F.min("way").alias("way"))
    return fallback_cases.join(strictest_matches, "row_no", "left").selectExpr(
        "row_no",
        "case_id",
        "requester",
        """CASE WHEN resolution_row_no IS NOT NULL THEN 'null_category'
                WHEN coalesce(case_id, '') = '' OR coalesce(requester, '') = '' THEN 'missing_key'
                WHEN way IS NULL THEN 'no_resolution'
                ELSE elt(way, 'letter_case', 'other_associate', 'leading_zeros') END AS reason""",
    )


def mistyped_requesters(
    cases: DataFrame, resolutions: DataFrame, threshold: float = SIMILARITY_THRESHOLD
) -> DataFrame:
    """Suggest the most similar login on the same case for each requester with no resolutions."""
    associates = _normalized_logins(resolutions, "associate", "entry", "case_id")
    requester_counts = (
        _normalized_logins(cases, "requester", "text", "case_id")
        .groupBy("case_id", "text")
        .count()
    )
    known_logins = associates.select("entry").distinct()
    unmatched = lookup(
        requester_counts,
        known_logins,
        {"entry": "text"},
        "left_anti",
        salt_by="case_id",
    )
    return best_matches(unmatched, associates, ["case_id"], threshold).selectExpr(
        "case_id",
        "text AS requester",
        "entry AS suggested_associate",
        "score",
        "count AS row_count",
    )


def closest_logins(
    cases: DataFrame, resolutions: DataFrame, threshold: float = SIMILARITY_THRESHOLD
) -> DataFrame:
    """Suggest the most similar login company-wide for each requester with no resolutions.

    This also covers cases with no resolution. The suggestion is null if no login matches.
    """
    known_logins = _normalized_logins(resolutions, "associate", "entry").distinct()
    requester_counts = (
        _normalized_logins(cases, "requester", "text").groupBy("text").count()
    )
    unmatched = checkpoint(
        lookup(requester_counts, known_logins, {"entry": "text"}, "left_anti")
    )
    join_inputs = (
        df.withColumn("company", F.lit(0))
        for df in (unmatched.drop("count"), known_logins)
    )
    return unmatched.join(
        best_matches(*join_inputs, ["company"], threshold), "text", "left"
    ).selectExpr(
        "text AS requester",
        "entry AS suggested_associate",
        "score",
        "count AS row_count",
    )


def _normalized_logins(
    df: DataFrame, login_col: str, output_col: str, *keys: str
) -> DataFrame:
    """Select the trimmed ``keys`` and the normalized login, dropping rows where any is blank."""
    keyed = df.select(
        *(trimmed(key).alias(key) for key in keys),
        normalize_text(login_col).alias(output_col),
    )
    all_non_blank = " AND ".join(f"{column} <> ''" for column in keyed.columns)
    return computed_once(keyed, *keyed.columns).filter(all_non_blank)


def skill_category_shares(enriched: DataFrame) -> DataFrame:
    """Return each resolution category's count and share of the matched cases for each skill."""
    counts = (
        enriched.groupBy(
            empty_to_null(normalize_text("requester_skill")).alias("skill"),
            normalize_text("cross_check").alias("category"),
        )
        .agg(F.count("*").alias("case_count"))
        .filter("category <> ''")
    )
    ranked = with_rank(
        counts, ["skill"], "case_count", "share_rank", salt_by="category"
    )
    ranked = checkpoint(ranked)
    totals = ranked.groupBy("skill").agg(F.sum("case_count").alias("total"))
    return lookup(ranked, totals, ["skill"], salt_by="category").selectExpr(
        "skill",
        "category",
        "case_count",
        "case_count / total AS share",
        "skill <=> category AS is_same",
        "share_rank",
    )


def resolution_lag(cases: DataFrame, resolutions: DataFrame) -> DataFrame:
    """Return each case's next resolution by any associate, and the lag in hours.

    This is an as-of join: both tables are unioned into one timeline per case id, newest first, and
    each case takes the last resolution seen. This avoids a many-to-many join on skewed case ids.
    """
    case_events = cases.select(
        "row_no",
        clean_id("case_id").alias("case_id"),
        parse_time("case_date").alias("case_time"),
    )
    case_events = case_events.withColumns(
        {"moment": epoch_micros("case_time"), "is_case": F.lit(True)}
    )
    resolution_events = resolutions.filter(
        is_present("case_id") & F.isnotnull("resolved_at")
    ).select(
        "row_no",
        trimmed("case_id").alias("case_id"),
        "associate",
        epoch_micros("resolved_at").alias("moment"),
        F.lit(False).alias("is_case"),
    )
    timeline = with_running_aggregates(
        stack(case_events, resolution_events),
        ["case_id"],
        # Cases with a null timestamp sort first, so they match no resolution.
        [-F.col("moment"), "is_case", -F.col("row_no")],
        latest={"next": F.expr("IF(is_case, NULL, struct(row_no, associate, moment))")},
    )
    return timeline.filter("is_case").selectExpr(
        "row_no",
        "case_time",
        "next.row_no AS resolution_row_no",
        "next.associate",
        f"(next.moment - moment) / {MICROS_PER_HOUR} AS lag_hours",
    )
