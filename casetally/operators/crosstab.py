"""Build crosstabs and dense grids of counts."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casetally.operators.joins import sum_by_key, stack

TOTAL_LABEL = "Grand Total"


def single_row_df(spark: SparkSession) -> DataFrame:
    """Return one row with no columns, to generate rows that must exist even for empty input."""
    return spark.sql("VALUES (0)").select()


def explode_values(df: DataFrame, output_col: str, values: Sequence) -> DataFrame:
    """Repeat each row for each value in a short list of literals, stored in ``output_col``."""
    return df.withColumn(output_col, F.explode(F.array(*map(F.lit, values))))


def crosstab(
    df: DataFrame,
    keys: Sequence[str],
    label_col: str,
    count_col: str,
    columns: Mapping[str, str],
) -> DataFrame:
    """Sum ``count_col`` by key, with one column per label and their sum as ``grand_total``.

    ``columns`` maps labels to column names. Supplying them avoids the extra pass and second
    shuffle that ``pivot`` needs, and keeps the schema stable from week to week.
    """
    agg_exprs = [
        F.sum(F.when(F.col(label_col) == value, F.col(count_col)).otherwise(0)).alias(
            name
        )
        for value, name in columns.items()
    ]
    total = F.expr(" + ".join(columns.values()))
    return df.groupBy(*keys).agg(*agg_exprs).withColumn("grand_total", total)


def with_total_row(df: DataFrame, key: str, sections: DataFrame) -> DataFrame:
    """Append the column sums as a row with ``is_total`` set and ``Grand Total`` as its key.

    Adds one total row per row of ``sections``, even for sections with no data in ``df``.
    """
    expanded = explode_values(df, "is_total", [False, True])
    combined = stack(expanded, explode_values(sections, "is_total", [True]))
    row_label = F.when(F.col("is_total"), TOTAL_LABEL).otherwise(F.col(key))
    return sum_by_key(
        [*sections.columns, key, "is_total"], combined.withColumn(key, row_label)
    )
