"""Weekly rate trends and case volume forecasts."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casetally.functions.dates import week_start
from casetally.functions.numbers import rate
from casetally.functions.text import normalize_text
from casetally.operators.crosstab import explode_values
from casetally.plans.cases.calendar import with_week_start
from casetally.plans.rates.report import with_rates, count_cases_and_resolutions


def compute_weekly_rates(enriched_df: DataFrame, resolutions: DataFrame) -> DataFrame:
    """Compute counts and rates per category and week, with a four-week rolling case rate."""
    keys = ["category", "week_start"]
    counts = count_cases_and_resolutions(
        with_week_start(enriched_df).withColumn("category", F.col("enriched_category")),
        resolutions.withColumn("week_start", week_start("resolved_at")),
        keys,
    ).dropna(subset=keys)
    # Window partitions stay small: one row per calendar week, regardless of case volume.
    window = (
        Window.partitionBy("category")
        .orderBy(F.unix_date("week_start"))
        .rangeBetween(-21, 0)
    )
    rolling_rate = rate(
        F.sum("case_count").over(window), F.sum("resolve_count").over(window)
    )
    return with_rates(counts).withColumn("case_rate_4w", rolling_rate)


def forecast_case_volume(
    enriched_df: DataFrame, first_week: date, weeks: int, horizon: int
) -> DataFrame:
    """Forecast weekly case counts per category using least-squares linear regression.

    The history spans ``weeks`` weeks, indexed from 0, starting on the Monday ``first_week``. The
    fit needs only the case count and the sum of the cases' week indices, so weeks without cases
    count as 0 without gap filling.
    """
    if weeks < 2 or first_week.weekday():
        raise ValueError(
            "the history must start on a Monday and span at least two weeks"
        )
    cases = with_week_start(enriched_df).select(
        normalize_text("enriched_category").alias("category"),
        F.floor(F.datediff("week_start", F.lit(first_week)) / 7).alias("week"),
    )
    mean_week = (weeks - 1) / 2
    sum_of_squares = sum((week - mean_week) ** 2 for week in range(weeks))
    slope = (F.sum("week") - F.count("*") * mean_week) / sum_of_squares
    coefficients_df = (
        cases.filter(f"category <> '' AND week BETWEEN 0 AND {weeks - 1}")
        .groupBy("category")
        .agg(
            slope.alias("slope"),
            (F.count("*") / weeks - slope * mean_week).alias("intercept"),
        )
    )
    return explode_values(
        coefficients_df, "week", range(weeks, weeks + horizon)
    ).select(
        "category",
        F.date_add(F.lit(first_week), F.col("week") * 7).alias("week_start"),
        "slope",
        F.expr("IF(abs(intercept) > 1e-9, intercept, 0D) AS intercept"),
        F.expr(
            "IF(intercept + slope * week > 1e-9, intercept + slope * week, 0D) AS forecast"
        ),
    )
