"""Derive the reporting hierarchy from resolutions and aggregate metrics over its subtrees."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casetally.functions.text import clean_login, normalize_text
from casetally.operators.columns import computed_once
from casetally.operators.hierarchy import find_roots, sum_descendants
from casetally.operators.joins import lookup
from casetally.plans.rates.report import (
    COUNT_COLUMNS,
    with_rates,
    count_cases_and_resolutions,
)
from casetally.workspace import checkpoint


def reporting_lines(resolutions: DataFrame) -> DataFrame:
    """Return one ``node`` per person, with the supervisor on their first resolution as ``parent``."""
    login_columns = ["associate", "supervisor"]
    candidate_edges = (
        resolutions.groupBy(*login_columns)
        .agg(F.min("row_no").alias("row_no"))
        .withColumns({name: clean_login(name) for name in login_columns})
        .transform(computed_once, *login_columns)
        .dropna()
        .selectExpr("stack(2, associate, supervisor, row_no, supervisor, NULL, NULL)")
        .toDF("node", "parent", "row_no")
    )
    return candidate_edges.groupBy("node").agg(
        F.min_by("parent", "row_no").alias("parent")
    )


def management_chains(resolutions: DataFrame) -> DataFrame:
    """Return each person's direct, skip and top manager. ``in_loop`` flags chains with no root."""
    edges = checkpoint(reporting_lines(resolutions))
    parent_edges = edges.selectExpr("node AS parent", "parent AS skip_manager")
    with_skip_manager = lookup(edges, parent_edges, ["parent"], salt_by="node")
    return with_skip_manager.join(find_roots(edges), "node").selectExpr(
        "node AS person",
        "parent AS manager",
        "skip_manager",
        "root AS top_manager",
        "depth",
        "root IS NULL AS in_loop",
    )


def organisation_rates(cases: DataFrame, resolutions: DataFrame) -> DataFrame:
    """Aggregate headcount, counts and rates over each manager's direct and indirect reports."""
    counts = count_cases_and_resolutions(
        cases.withColumn("node", normalize_text("requester")),
        resolutions.withColumn("node", normalize_text("associate")),
        ["node"],
    )
    nodes = reporting_lines(resolutions).withColumn("headcount", F.lit(1))
    totals = sum_descendants(
        checkpoint(nodes.join(counts, "node", "left")), ["headcount", *COUNT_COLUMNS]
    )
    return with_rates(totals.withColumnRenamed("node", "manager"))
