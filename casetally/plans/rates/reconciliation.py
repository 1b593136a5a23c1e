"""Reconciliation of invalid-case counts per manager between the rate report and weekly scorecard."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casetally.functions.verdicts import is_invalid, is_invalid_as_spelt
from casetally.operators.joins import lookup_first_match
from casetally.plans.weekly import review
from casetally.workspace import checkpoint


def reconcile_invalid_cases(
    cases: DataFrame, resolutions: DataFrame, allow_lists: DataFrame
) -> DataFrame:
    """Count invalid cases by the manager each report assigns and the first matching ``reason``:

    ``other_team``        the case was not answered by the regional team.
    ``other_category``    the category is excluded from the weekly review.
    ``not_on_scorecard``  the requester has no resolution eligible for the weekly review.
    ``verdict_spelling``  the rate report does not recognize the verdict's spelling.
    ``no_manager``        the case has no supervisor.
    ``other_manager``     the case's supervisor differs from the one on the requester's first
                          eligible resolution.
    ``agreed``            both reports attribute the case to the same manager.
    """
    invalid_df = checkpoint(cases.filter(is_invalid()))
    team_cases_df = review.filter_answered_by_team(invalid_df, allow_lists).selectExpr(
        "row_no", "true AS in_team"
    )
    managers_df = review.kept_resolutions(resolutions, allow_lists).selectExpr(
        "associate", "supervisor AS weekly_manager", "row_no AS kept_no"
    )
    regional_df = review.regional_cases(invalid_df, resolutions, allow_lists)
    regional_df = checkpoint(
        regional_df.selectExpr("row_no", "requester AS login", "true AS reviewed")
    )
    attributed_df = lookup_first_match(
        regional_df, managers_df, {"associate": "login"}, "kept_no", salt_by="row_no"
    )

    reason = (
        F.when(F.isnull("in_team"), "other_team")
        .when(F.isnull("reviewed"), "other_category")
        .when(F.isnull("weekly_manager"), "not_on_scorecard")
        .when(~is_invalid_as_spelt(), "verdict_spelling")
        .when(F.isnull("rates_manager"), "no_manager")
        .when(F.expr("rates_manager <> weekly_manager"), "other_manager")
        .otherwise("agreed")
    )
    rates_manager = F.when(is_invalid_as_spelt(), F.col("requester_supervisor"))
    return (
        invalid_df.select("row_no", "gap", rates_manager.alias("rates_manager"))
        .join(team_cases_df, "row_no", "left")
        .join(attributed_df, "row_no", "left")
        .groupBy("rates_manager", "weekly_manager", reason.alias("reason"))
        .agg(F.count("*").alias("case_count"))
    )
