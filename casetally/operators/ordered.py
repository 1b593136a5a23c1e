"""Window calculations over groups that may be too large for one task.

A standard window processes each group in one task, which is fine except for hot keys. Those groups
are range-partitioned into slices of roughly equal size. The window runs within each slice, and the
carry-over from preceding slices is joined in from a summary table with a few rows per slice.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casetally.functions.text import ColumnOrName, as_column
from casetally.operators.joins import lookup
from casetally.operators.skew import measure_key_distribution
from casetally.workspace import checkpoint


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    *,
    totals: Mapping[str, ColumnOrName] | None = None,
    latest: Mapping[str, ColumnOrName] | None = None,
    slice_by: str | None = None,
) -> DataFrame:
    """Add running aggregates over the preceding rows of each group, excluding the current row.

    ``order_by`` is ascending and must be unique within a group. ``totals`` maps output columns to
    counts to sum (0 on a group's first row), and ``latest`` to expressions whose last non-null
    value is carried forward. ``df`` is read several times, so pass a scan or a checkpoint.

    ``slice_by`` names a column that already splits the order into slices, one per input task.
    """
    aggregates = _RunningAggregates(totals or {}, latest or {})
    sort_keys = {f"_order_{i}": as_column(key) for i, key in enumerate(order_by)}
    rows = df.withColumns(sort_keys)
    if slice_by:
        sliced = rows.withColumn("_slice", F.col(slice_by))
        return _accumulate_across_slices(
            sliced, keys, list(sort_keys), aggregates
        ).drop(*sort_keys)

    key_stats = measure_key_distribution(df, keys)
    if not key_stats.pieces:
        return rows.withColumns(aggregates.over(keys, sort_keys)).drop(*sort_keys)

    is_hot = key_stats.is_hot()
    regular_groups = rows.filter(~is_hot).withColumns(aggregates.over(keys, sort_keys))
    sliced = _assign_slices(rows.filter(is_hot), keys, list(sort_keys))
    hot_groups = _accumulate_across_slices(sliced, keys, list(sort_keys), aggregates)
    return regular_groups.unionByName(hot_groups).drop(*sort_keys)


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    output_col: str = "sort_no",
) -> DataFrame:
    """Add a 1-based row number per group, or across the whole table if ``keys`` is empty."""
    return _with_rank_from_counts(df, keys, order_by, F.lit(1), output_col)


def with_rank(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str, salt_by: str
) -> DataFrame:
    """Rank the rows of each group by descending ``value_col``, like SQL ``rank``.

    Ties are aggregated before sorting, so even a very frequent value adds only one row to the sort.
    ``salt_by`` names a column that distinguishes tied rows.
    """
    rows = checkpoint(df)
    counts = rows.groupBy(*keys, value_col).count()
    ranks = _with_rank_from_counts(
        counts, keys, [-F.col(value_col)], F.col("count"), output_col
    )
    return lookup(rows, ranks.drop("count"), [*keys, value_col], salt_by=salt_by)


def lag_one_week(value_col: str, keys: Sequence[str]) -> Column:
    """Return the value exactly one week earlier, given one row per key and ``week_start``.

    Group size is bounded by the number of weeks, so a standard window is sufficient.
    """
    window = Window.partitionBy(*keys).orderBy("week_start")
    is_consecutive = F.datediff("week_start", F.lag("week_start").over(window)) == 7
    return F.when(is_consecutive, F.lag(value_col).over(window))


def split_by_range(df: DataFrame, order_by: str, num_splits: int) -> list[DataFrame]:
    """Split ``df`` into consecutive ``order_by`` ranges of roughly equal size, nulls first."""
    if num_splits < 2:
        return [df]
    quantiles = [i / num_splits for i in range(1, num_splits)]
    dtype = df.schema[order_by].dataType
    raw_bounds = df.select(
        F.percentile_approx(order_by, quantiles).cast("array<string>")
    ).first()[0]
    bounds = [
        F.lit(bound).cast(dtype) for bound in raw_bounds or [None] * len(quantiles)
    ]
    key = F.col(order_by)
    inner_ranges = [(key > low) & (key <= high) for low, high in pairwise(bounds)]
    return [
        df.filter(cond)
        for cond in [key.isNull() | (key <= bounds[0]), *inner_ranges, key > bounds[-1]]
    ]


def _with_rank_from_counts(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    count: Column,
    output_col: str,
) -> DataFrame:
    rows = checkpoint(df.withColumn("_table", F.lit(0)))
    counted = with_running_aggregates(
        rows, keys or ["_table"], order_by, totals={output_col: count}
    )
    return counted.withColumn(output_col, F.col(output_col) + 1).drop("_table")


@dataclass(frozen=True)
class _RunningAggregates:
    """The running totals and last non-null values to compute within each group."""

    totals: Mapping[str, ColumnOrName]
    latest: Mapping[str, ColumnOrName]

    def over(self, keys: Sequence[str], order_by: Iterable[str]) -> dict[str, Column]:
        """Return window expressions over the preceding rows, keyed by output column."""
        window = (
            Window.partitionBy(*keys)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        totals = {
            n: F.coalesce(F.sum(col).over(window), F.lit(0))
            for n, col in self.totals.items()
        }
        latest = {
            n: F.last(col, ignorenulls=True).over(window)
            for n, col in self.latest.items()
        }
        return totals | latest

    def summary(self, order_by: Sequence[str]) -> list[Column]:
        """Return the equivalent aggregate expressions over all rows of a group."""
        sort_key = F.struct(*order_by)
        totals = [F.sum(col).alias(name) for name, col in self.totals.items()]
        return totals + [
            F.max_by(col, F.when(F.isnotnull(col), sort_key)).alias(name)
            for name, col in self.latest.items()
        ]


def _assign_slices(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add ``_slice``. Range boundaries are sampled, so checkpoint to keep the assignment stable."""
    return checkpoint(
        df.withColumn("_group", F.xxhash64(*keys))
        .repartitionByRange("_group", *order_by)
        .withColumn("_slice", F.spark_partition_id())
        .drop("_group")
    )


def _accumulate_across_slices(
    sliced: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: _RunningAggregates,
) -> DataFrame:
    slice_keys = ["_slice", *keys]
    summaries = sliced.groupBy(*slice_keys).agg(*aggregates.summary(order_by))
    slice_aggs = _RunningAggregates(
        {n: n for n in aggregates.totals}, {n: n for n in aggregates.latest}
    )
    carry = F.struct(
        *(col.alias(name) for name, col in slice_aggs.over(keys, ["_slice"]).items())
    )
    first_slice = F.min("_slice").over(Window.partitionBy(*keys).orderBy("_slice"))
    carry_df = summaries.select(
        *slice_keys, carry.alias("_handed"), first_slice.alias("_first")
    )
    # Only a slice's first group can continue from an earlier slice: at most one row per task.
    carry_df = F.broadcast(carry_df.filter("_slice > _first").drop("_first"))

    joined = lookup(
        sliced.withColumns(aggregates.over(slice_keys, order_by)), carry_df, slice_keys
    )
    return joined.withColumns(
        {
            name: F.expr(f"{name} + coalesce(_handed.{name}, 0)")
            for name in aggregates.totals
        }
        | {name: F.coalesce(name, f"_handed.{name}") for name in aggregates.latest}
    ).drop("_slice", "_handed")
