"""Rank the top N rows of a table too large to sort, for arbitrarily large N.

Count jobs binary-search each integer sort key in turn until the cutoff is exact. Only rows up to
the cutoff are shuffled: they are range-partitioned, and each partition is numbered in its own task.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casetally.llm.frames import stored

# A single job computes counts for every midpoint that this many bisection steps could visit.
_BISECTIONS_PER_JOB = 4
_ROW_BITS = 33


def rank_top_n(df: DataFrame, sort_keys: Sequence[str], limit: int) -> DataFrame:
    """Return all rows, with a 1-based ``rank`` for the first ``limit`` and null for the rest.

    ``sort_keys`` are non-null integer columns, sorted ascending, that together form a unique key.
    ``df`` is scanned many times, so it should be materialized.
    """
    is_top_n = top_n_condition(df, sort_keys, limit)
    unranked_df = df.filter(~is_top_n).withColumn("rank", F.lit(None).cast("long"))
    return _with_global_rank(df.filter(is_top_n), sort_keys).unionByName(unranked_df)


def top_n_condition(df: DataFrame, sort_keys: Sequence[str], limit: int) -> Column:
    """Return a predicate matching exactly the first ``limit`` rows, or all rows if fewer exist."""
    key = F.col(sort_keys[0])
    low, high, n_through_high = df.agg(F.min(key), F.max(key), F.count("*")).first()
    if not 0 < limit < n_through_high:
        return F.lit(limit > 0)

    n_below_low, n_splits = 0, 2**_BISECTIONS_PER_JOB
    while low < high and n_through_high > limit:
        midpoints = sorted(
            {low + (high - low) * i // n_splits for i in range(1, n_splits)}
        )
        counts_df = df.filter(key.between(low, high)).agg(
            *(F.count_if(key <= m) for m in midpoints)
        )
        for midpoint, cumulative_count in zip(
            midpoints, [n_below_low + n for n in counts_df.first()]
        ):
            if cumulative_count >= limit:
                high, n_through_high = midpoint, cumulative_count
                break
            low, n_below_low = midpoint + 1, cumulative_count
    if n_through_high == limit:
        return key <= high
    tiebreaker = top_n_condition(
        df.filter(key == high), sort_keys[1:], limit - n_below_low
    )
    return (key < high) | (key == high) & tiebreaker


def _with_global_rank(df: DataFrame, sort_keys: Sequence[str]) -> DataFrame:
    """Add a global ``rank``. Range bounds are sampled, so materialize before sizing partitions."""
    sorted_df = df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    numbered_df = stored(
        sorted_df.withColumn("rank", F.monotonically_increasing_id()), "ranked-rows"
    )
    partition_id = F.shiftright("rank", _ROW_BITS).cast("int")
    row_index = F.col("rank") % 2**_ROW_BITS
    sizes = dict(numbered_df.groupBy(partition_id).count().collect())
    start_ranks = accumulate(
        (sizes.get(n, 0) for n in range(max(sizes, default=0))), initial=1
    )
    start_rank = F.expr(f"array({', '.join(f'{start}L' for start in start_ranks)})")[
        partition_id
    ]
    return numbered_df.withColumn("rank", start_rank + row_index)
