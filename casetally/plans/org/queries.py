"""Entry points for running the organisation analyses on a directory of warehouse tables."""

from pyspark.sql import DataFrame, SparkSession

from casetally.plans.org import coaching, movements, reach, reporting_lines
from casetally.sources.sinks import write_table
from casetally.sources.tables import read_repartitioned, read_table, read_tables
from casetally.workspace import new_scratch_path


def org_invalid_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Roll up invalid rates from individual requesters to the whole organisation, with subtotals."""
    return coaching.invalid_rollup(read_repartitioned(spark, tables_dir, "cases"))


def top_invalid_requesters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each manager's coaching list: the three requesters with the most invalid cases."""
    return coaching.coaching_list(read_repartitioned(spark, tables_dir, "cases"))


def manager_invalid_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flag managers whose invalid rate differs significantly from the overall rate."""
    return coaching.invalid_outliers(read_table(spark, tables_dir, "cases"))


def management_chains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each person's management chain up to the top manager, flagging cycles."""
    return reporting_lines.management_chains(
        read_table(spark, tables_dir, "resolutions")
    )


def org_subtree_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return case and invalid rates aggregated over each manager's subtree."""
    cases, resolutions = read_tables(spark, tables_dir, "cases", "resolutions")
    return reporting_lines.organisation_rates(cases, resolutions)


def supervisor_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each associate's periods under each supervisor."""
    return movements.supervisor_periods(read_table(spark, tables_dir, "resolutions"))


def team_handoffs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return case handoff counts and the mean handoff time for each pair of teams."""
    return movements.team_handoffs(read_table(spark, tables_dir, "resolutions"))


def approx_distinct_cases(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write sketches per category and week, and use them to estimate distinct cases and associates."""
    sketches = reach.build_weekly_sketches(read_table(spark, tables_dir, "resolutions"))
    path = f"{output_dir or new_scratch_path(spark, 'sketches')}/Weekly_Sketches"
    return reach.estimate_distinct_counts(write_table(sketches, path))
