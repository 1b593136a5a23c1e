"""Invalid case metrics by organisation level, manager and requester."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casetally.functions.text import clean_id, clean_login, normalize_text, is_present
from casetally.functions.verdicts import is_invalid
from casetally.operators.columns import computed_once
from casetally.operators.crosstab import single_row_df
from casetally.operators.joins import stack
from casetally.plans.comments.labels import with_label


def invalid_rollup(cases: DataFrame) -> DataFrame:
    """Roll up invalid rates at ``depth`` 0 (total), 1 (skip manager), 2 (manager) and 3 (requester)."""
    levels = ["skip_manager", "manager", "requester"]
    rows = cases.select(
        clean_login("skip_manager").alias("skip_manager"),
        clean_login("requester_supervisor").alias("manager"),
        clean_login("requester").alias("requester"),
        clean_id("case_id").alias("case_id"),
        is_invalid().alias("is_invalid"),
    )
    # A rollup of empty input has no grand total. Add an all-null row, which the counts ignore.
    totals = (
        stack(rows, single_row_df(cases.sparkSession))
        .rollup(*levels)
        .agg(
            F.expr(f"{len(levels)}L - bit_count(grouping_id()) AS depth"),
            F.count("is_invalid").alias("case_count"),
            F.count_if("is_invalid").alias("invalid_case_count"),
            F.expr("coalesce(avg(int(is_invalid)), 0D) AS invalid_rate"),
            F.count_distinct("case_id").alias("distinct_cases"),
        )
    )
    return totals.filter("depth = 0 OR case_count > 0").selectExpr(
        "depth", "* EXCEPT (depth)"
    )


def coaching_list(cases: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each manager's top requesters by invalid cases, with those cases' most frequent label."""
    keys = ["manager", "requester"]
    rows = cases.select(
        clean_login("requester_supervisor").alias("manager"),
        clean_login("requester").alias("requester"),
        is_invalid().alias("is_invalid"),
        "advisor_comments",
    )
    attributed_cases = computed_once(rows, *keys, "is_invalid").dropna(subset=keys)
    per_label = (
        with_label(attributed_cases, F.expr("IF(is_invalid, advisor_comments, NULL)"))
        .groupBy(*keys, "label")
        .agg(F.count("*").alias("cases"), F.count_if("is_invalid").alias("invalid"))
    )
    per_requester = per_label.groupBy(*keys).agg(
        F.sum("invalid").alias("invalid_case_count"),
        F.sum("cases").alias("case_count"),
        F.expr("min_by(label, struct(-invalid, label)) AS top_label"),
    )
    # Spark applies the limit in every task before the shuffle, so a large team does not cause skew.
    rank_order = [F.desc("invalid_case_count"), "case_count", "requester"]
    rank = F.row_number().over(Window.partitionBy("manager").orderBy(*rank_order))
    return (
        per_requester.filter("invalid_case_count > 0")
        .withColumn("place", rank)
        .filter(F.col("place") <= top_n)
        .selectExpr("manager", "bigint(place)", "* EXCEPT (manager, place)")
    )


def invalid_outliers(cases: DataFrame, z_threshold: float = 3.0) -> DataFrame:
    """Classify each manager's invalid rate by its binomial z-score against the overall rate."""
    managers = (
        cases.filter(is_present("requester_supervisor"))
        .groupBy(normalize_text("requester_supervisor").alias("manager"))
        .agg(
            F.count("*").alias("case_count"),
            F.count_if(is_invalid()).alias("invalid_case_count"),
        )
    )
    overall_rate = managers.selectExpr(
        "sum(invalid_case_count) / sum(case_count)"
    ).scalar()
    residual = F.expr("invalid_case_count - case_count * overall_rate")
    stddev = F.expr("sqrt(case_count * overall_rate * (1 - overall_rate))")
    verdict = F.when(F.col("z_score") > z_threshold, "high").when(
        F.col("z_score") < -z_threshold, "low"
    )
    return (
        managers.withColumn("invalid_rate", F.expr("invalid_case_count / case_count"))
        .withColumn("overall_rate", overall_rate)
        .withColumn("z_score", F.zeroifnull(F.try_divide(residual, stddev)))
        .withColumn("verdict", verdict.otherwise("usual"))
    )
