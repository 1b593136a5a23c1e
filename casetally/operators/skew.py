"""Skew detection: find keys with too many rows for one task.

Rows are counted per hash bucket rather than per key. A hot key makes its bucket hot, and the
number of counters depends only on the number of shuffle partitions, not on the data.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Session config: buckets up to this many rows are too small to slow a task and are never split.
MIN_ROWS_SETTING = "spark.casetally.minRowsPerPiece"
_DEFAULT_MIN_ROWS = "25000"
_BUCKETS_PER_PARTITION = 16


@dataclass(frozen=True)
class KeyDistribution:
    """The distribution of a table's rows across key hash buckets.

    ``pieces`` maps each hot bucket (one with more rows than an average partition) to the number
    of splits it needs. There cannot be more hot buckets than partitions.
    """

    row_count: int
    bucket: str
    pieces: Mapping[int, int]

    def is_hot(self) -> Column:
        """Return whether a row's key is in a hot bucket."""
        return F.expr(f"{self.bucket} IN ({', '.join(map(str, self.pieces))})")

    def piece_count(self) -> Column:
        """Return the number of splits for a row's key, or 1 if it is not hot."""
        entries = ", ".join(
            f"{bucket}L, {count}L" for bucket, count in self.pieces.items()
        )
        return F.expr(f"coalesce(try_element_at(map({entries}), {self.bucket}), 1L)")


def measure_key_distribution(df: DataFrame, keys: Sequence[str]) -> KeyDistribution:
    """Eagerly count the rows per bucket in a single scan of the key columns."""
    conf = df.sparkSession.conf
    num_partitions = int(conf.get("spark.sql.shuffle.partitions"))
    bucket_sql = (
        f"pmod(xxhash64({', '.join(keys)}), {_BUCKETS_PER_PARTITION * num_partitions})"
    )
    counts = dict(df.groupBy(F.expr(bucket_sql)).count().collect())

    row_count = sum(counts.values())
    target_size = max(
        row_count / num_partitions, int(conf.get(MIN_ROWS_SETTING, _DEFAULT_MIN_ROWS))
    )
    splits = {
        bucket: math.ceil(n / target_size)
        for bucket, n in counts.items()
        if n > target_size
    }
    return KeyDistribution(row_count, bucket_sql, splits)
