"""Exact percentiles for groups of any size.

Spark's ``percentile`` holds all distinct values of a group in one task. This module builds a
histogram instead, finds the few bins that contain the target ranks, and expands only those into
individual values. The data is scanned twice, but never fully sorted or shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casetally.operators.joins import broadcast_if_small, lookup
from casetally.workspace import checkpoint

# Initial bins are about 1.6% wide, giving fewer than 100,000 over the range of a double.
_BINS_PER_LOG_UNIT = 64
_PARTS_PER_SPLIT = 4096


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percents: Sequence[int] = (90, 99),
    max_bin_rows: int = 2_000_000,
) -> DataFrame:
    """Compute ``value_count``, ``average`` and percentiles per group of finite, non-null values.

    For a percent such as 90, ``tp90`` is interpolated at the zero-based rank ``0.9 (n - 1)``.
    ``tp90_floor`` is the value at the floor of that rank. A value exceeds the percentile if and
    only if it exceeds ``tp90_floor``, which avoids floating-point error in comparisons.

    A target bin with more than ``max_bin_rows`` rows is split again before it is expanded, so
    tightly clustered values cost an extra scan rather than a straggler task.
    """
    values = df.filter(F.isnotnull(value_col)).selectExpr(
        *keys,
        f"{value_col} + 0D AS _value",
        f"floor(signum({value_col}) * log1p(abs({value_col})) * {_BINS_PER_LOG_UNIT}) AS _bin",
    )
    is_target_bin = " OR ".join(
        _bin_contains_rank(rank)
        for percent in percents
        for rank in _bounding_ranks(percent)
    )
    sub_bin = F.expr(
        f"floor(try_divide(_value - low, high - low) * {_PARTS_PER_SPLIT})"
    )

    bins = _build_initial_bins(values, keys)
    while True:
        bins = checkpoint(bins.filter(is_target_bin))
        bin_count, oversized_count = bins.selectExpr(
            "count(*)", f"count_if(size > {max_bin_rows} AND low < high)"
        ).first()
        binned = lookup(
            values, broadcast_if_small(bins, bin_count), [*keys, "_bin"], "inner"
        )
        bins = _split(binned, keys, sub_bin if oversized_count else F.col("_value"))
        if not oversized_count:
            return _interpolate(bins, keys, percents)


def _bounding_ranks(percent: int) -> tuple[str, str]:
    """Return SQL for the floor and ceiling of a percentile's rank, using integer arithmetic."""
    scaled_rank = f"{percent} * (value_count - 1)"
    return f"({scaled_rank}) DIV 100", f"({scaled_rank} + 99) DIV 100"


def _bin_contains_rank(rank: str) -> str:
    return f"{rank} BETWEEN below AND below + size - 1"


def _bin_aggregates() -> list[Column]:
    return [
        F.expr(e)
        for e in ("count(*) AS size", "min(_value) AS low", "max(_value) AS high")
    ]


def _count_preceding_rows(*keys: str) -> Column:
    return F.sum("size").over(Window.partitionBy(*keys).orderBy("low")) - F.col("size")


def _build_initial_bins(values: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build log-scale bins, each with its bounds and the number of values ``below`` it."""
    window = Window.partitionBy(*keys)
    bins = values.groupBy(*keys, "_bin").agg(
        *_bin_aggregates(), F.sum("_value").alias("total")
    )
    return bins.withColumns(
        {
            "value_count": F.sum("size").over(window),
            "average": F.sum("total").over(window) / F.sum("size").over(window),
            "below": _count_preceding_rows(*keys),
        }
    ).drop("total")


def _split(binned: DataFrame, keys: Sequence[str], sub_bin: Column) -> DataFrame:
    """Split each bin into finer bins, one per distinct value of ``sub_bin``."""
    return (
        binned.filter("_value BETWEEN low AND high")
        .groupBy(
            *keys, "_bin", "value_count", "average", "below", sub_bin.alias("_part")
        )
        .agg(*_bin_aggregates())
        .withColumn("below", F.col("below") + _count_preceding_rows(*keys, "below"))
        .drop("_part")
    )


def _interpolate(
    bins: DataFrame, keys: Sequence[str], percents: Sequence[int]
) -> DataFrame:
    """Interpolate percentiles from bins that each contain a single distinct value."""
    agg_exprs = []
    for percent in percents:
        lower, upper = (
            f"max(IF({_bin_contains_rank(rank)}, low, NULL))"
            for rank in _bounding_ranks(percent)
        )
        fraction = f"{percent} * (value_count - 1) % 100 / 100D"
        agg_exprs += [
            f"{lower} + ({upper} - {lower}) * ({fraction}) AS tp{percent}",
            f"{lower} AS tp{percent}_floor",
        ]
    return bins.groupBy(*keys, "value_count", "average").agg(*map(F.expr, agg_exprs))
