"""The comment report: label counts overall and by advisor, manager and category group.

Several tables must have rows even when there are no cases. They are built from ``runs``, a
DataFrame with one row per report: one per drop folder, or a single row with no columns.
"""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casetally.functions.numbers import format_percent
from casetally.operators.columns import move_after
from casetally.operators.crosstab import crosstab, explode_values, with_total_row
from casetally.operators.joins import sum_by_key
from casetally.operators.ordered import lag_one_week, with_row_number
from casetally.plans.cases.calendar import with_week_start
from casetally.plans.comments.labels import (
    LABEL_COLUMNS,
    LABELS,
    with_category_group,
    with_label,
)
from casetally.sources.sinks import ReportWriter, Tables, run_concurrently
from casetally.workspace import checkpoint

RESOLVER_LEVEL = {"By Resolver": "resolver"}
MANAGER_LEVELS = {"By Manager": "requester_supervisor", "By Skip Level": "skip_manager"}


def cleaned_data(enriched: DataFrame, category_groups: DataFrame) -> DataFrame:
    """Return all input columns, with ``label`` right after the comment and ``category_group`` last."""
    labelled = move_after(with_label(enriched), "label", "advisor_comments")
    return with_category_group(labelled, category_groups)


def count_labels(
    labelled: DataFrame, dimensions: Sequence[str], scope: Sequence[str] = ()
) -> DataFrame:
    """Count rows and non-null case ids per label, overall and by each of the ``dimensions``.

    All summary tables are derived from this single pass over the cases.
    """
    keys = [*scope, "label"]
    grouping_sets = [keys, *([*keys, dimension] for dimension in dimensions)]
    return labelled.groupingSets(grouping_sets, *keys, *dimensions).agg(
        F.count("*").alias("row_count"),
        F.count("case_id").alias("case_count"),
        (F.grouping_id() == 2 ** len(dimensions) - 1).alias("is_overall"),
    )


def label_counts(tallied: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Return the count of rows with a case id for each observed label, numbered in label order."""
    counts = tallied.filter("is_overall")
    sorted_counts = F.sort_array(
        F.collect_list(F.struct("label", "case_count"))
    )  # At most seven labels.
    return (
        counts.groupBy(*scope)
        .agg(sorted_counts.alias("lines"))
        .selectExpr(*scope, "posexplode(lines) AS (place, line)")
        .selectExpr(*scope, "line.*", "place + 1L AS sort_no")
    )


def pivot_labels_by_person(
    tallied: DataFrame, runs: DataFrame, levels: Mapping[str, str]
) -> DataFrame:
    """Pivot label counts by person, with a total column and a final total row per ``level``."""
    sections = explode_values(runs, "level", list(levels))
    person_cols = [F.col(column).alias(level) for level, column in levels.items()]
    unpivoted = tallied.unpivot(
        [*runs.columns, "case_count", "label"], person_cols, "level", "manager"
    )
    keys = [*sections.columns, "manager"]
    pivoted = crosstab(
        unpivoted.dropna(subset="manager"), keys, "label", "case_count", LABEL_COLUMNS
    )
    pivoted = with_total_row(pivoted, "manager", sections)
    return with_row_number(pivoted, sections.columns, ["is_total", "manager"])


def by_resolver(people: DataFrame) -> DataFrame:
    """Select the resolver rows from :func:`pivot_labels_by_person`, excluding the total row."""
    resolvers = people.filter(F.col("level").isin(*RESOLVER_LEVEL) & ~F.col("is_total"))
    return resolvers.drop("level", "is_total").withColumnRenamed("manager", "resolver")


def by_category(
    tallied: DataFrame, category_groups: DataFrame, runs: DataFrame
) -> DataFrame:
    """Return a subtotal row and each label's count and share for every taxonomy group."""
    keys = [*runs.columns, "group_name"]
    first_entries = category_groups.groupBy("group_name").agg(
        F.min("entry_no").alias("entry_no")
    )
    ordered_groups = first_entries.selectExpr(
        "sort_array(collect_list((entry_no, group_name))).group_name"
    )
    grid = (
        runs.withColumn("groups", ordered_groups.scalar())
        .selectExpr(*runs.columns, "posexplode(groups) AS (place, group_name)")
        .selectExpr(*keys, "place + 1L AS group_no")
    )

    group_counts = tallied.withColumnRenamed("category_group", "group_name").dropna(
        subset="group_name"
    )
    pivoted = crosstab(group_counts, keys, "label", "row_count", LABEL_COLUMNS)
    report_lines = F.arrays_zip(
        F.array("group_name", *map(F.lit, LABELS)).alias("label"),
        F.array("grand_total", *LABEL_COLUMNS.values()).alias("case_count"),
    )
    share = F.when(
        F.col("line_no") > 0, format_percent("line.case_count", "grand_total")
    )
    return (
        grid.join(pivoted, keys, "left")
        .fillna(0)
        .select("*", F.posexplode(report_lines).alias("line_no", "line"))
        .withColumn("contribution", share.otherwise(""))
        .select(
            *keys, "group_no", F.col("line_no").cast("long"), "line.*", "contribution"
        )
    )


def weekly_shares(categorized: DataFrame) -> DataFrame:
    """Return each label's share of cases per week and category group, with the prior week's share."""
    keys = ["week_start", "category_group"]
    observed_counts = (
        with_week_start(categorized)
        .groupBy(*keys, F.col("label").alias("found"))
        .count()
    )
    zero_filled = explode_values(observed_counts, "label", LABELS).selectExpr(
        *keys, "label", "IF(label = found, count, 0) AS case_count"
    )
    share = F.col("case_count") / F.sum("case_count").over(Window.partitionBy(*keys))
    shares = sum_by_key([*keys, "label"], zero_filled).withColumn("share", share)
    return shares.withColumn(
        "previous_share", lag_one_week("share", ["category_group", "label"])
    )


def publish(
    enriched: DataFrame, category_groups: DataFrame, output_dir: str, runs: DataFrame
) -> Tables:
    """Write the report's six tables. Comments are labelled once, for ``Cleaned Data``."""
    scope = runs.columns
    writer = ReportWriter(enriched.sparkSession, output_dir, scope)
    cleaned = writer.write("Cleaned Data", cleaned_data(enriched, category_groups))
    levels = RESOLVER_LEVEL | MANAGER_LEVELS
    counts = checkpoint(
        count_labels(cleaned, [*levels.values(), "category_group"], scope)
    )

    def write_label_tables() -> Tables:
        build_shares = partial(by_category, counts, category_groups, runs)
        build_counts = partial(label_counts, counts, scope)
        return writer.write_all(
            {"Case Counts": build_counts, "By Category": build_shares}
        )

    def write_person_tables() -> Tables:
        pivoted = pivot_labels_by_person(counts, runs, levels)
        manager_builders = {
            name: partial(pivoted.where, pivoted.level == name)
            for name in MANAGER_LEVELS
        }
        return writer.write_all(
            {"By Resolver": partial(by_resolver, pivoted), **manager_builders}
        )

    run_concurrently(
        enriched.sparkSession,
        {"labels": write_label_tables, "people": write_person_tables},
    )
    return writer.tables
