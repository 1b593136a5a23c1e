"""Skew-tolerant lookups, first-match joins and per-key aggregation."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casetally.functions.text import ColumnOrName, as_column
from casetally.operators.columns import computed_once
from casetally.operators.skew import KeyDistribution, measure_key_distribution

Keys = Sequence[str] | Mapping[str, ColumnOrName]

# Row limits for explicit broadcasts of narrow tables and of 8-byte hashes, respectively.
BROADCAST_ROWS = 200_000
BROADCAST_HASHES = 1_000_000


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: ColumnOrName
) -> DataFrame:
    """Return the full row with the lowest ``order_by`` per key, keeping null values and null keys.

    Partial aggregation means each task shuffles only one row per key, however many it reads.
    """
    value_cols = [name for name in df.columns if name not in keys]
    first_row = F.min_by(F.struct(*value_cols), order_by).alias("_first")
    return df.groupBy(*keys).agg(first_row).select(*keys, "_first.*")


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: Keys,
    how: str = "left",
    salt_by: str | None = None,
) -> DataFrame:
    """Join ``rows`` to a lookup table with one or a few rows per key, using null-safe equality.

    ``on`` lists join keys present on both sides, or maps the table's keys to expressions over
    ``rows``. The result has the columns of ``rows`` and the table's non-key columns.

    If ``rows`` may be skewed, set ``salt_by`` to a column that distinguishes rows within a key.
    The keys, which must have the same types on both sides, are then counted first. A hot key's
    rows are spread across tasks, and its lookup row is replicated to each of them.

    With or without salting, a null-safe key makes Spark shuffle both sides directly below the join.
    That plan lets adaptive query execution split a skewed partition, or broadcast a table that
    turns out to be small at runtime.
    """
    rows, table, keys = _with_join_keys(rows, table, on)
    if salt_by:
        return _salted_join(
            rows, table, keys, how, measure_key_distribution(rows, keys), salt_by
        )
    return _join(rows, table, keys, how)


def size_aware_lookup(
    rows: DataFrame,
    table: DataFrame,
    table_row_count: int,
    on: Keys,
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Run a :func:`lookup` as a broadcast join if the table is small, else as a salted join."""
    if table_row_count <= BROADCAST_ROWS:
        return lookup(rows, F.broadcast(table), on, how)
    return lookup(rows, table, on, how, salt_by)


def lookup_first_match(
    rows: DataFrame, table: DataFrame, on: Keys, order_by: str, salt_by: str
) -> DataFrame:
    """Run a left :func:`lookup` against the first row per key of a table with duplicate keys.

    The table is deduplicated and joined on the same non-null struct key, so it is shuffled once.
    Only hot keys go through a separate salted join. If ``rows`` is small enough, its key hashes
    are broadcast so that unmatched table rows are filtered out during the scan.
    """
    rows, table, keys = _with_join_keys(rows, table, on)
    key_stats = measure_key_distribution(rows, keys)
    rows = computed_once(rows, *keys)
    table = computed_once(table, *keys)
    if key_stats.row_count <= BROADCAST_HASHES:
        key_hashes = F.broadcast(rows.select(F.xxhash64(*keys).alias("_asked")))
        table = table.join(
            key_hashes, F.xxhash64(*keys) == F.col("_asked"), "left_semi"
        )
    if not key_stats.pieces:
        return _join_first(rows, table, keys, order_by)
    is_hot = key_stats.is_hot()
    hot_lookup = first_per_key(table.filter(is_hot), keys, order_by)
    return stack(
        _join_first(rows.filter(~is_hot), table.filter(~is_hot), keys, order_by),
        _salted_join(rows.filter(is_hot), hot_lookup, keys, "left", key_stats, salt_by),
    )


def distinct_semi_join(rows: DataFrame, filter_df: DataFrame) -> DataFrame:
    """Return the distinct ``rows`` that match a row of ``filter_df``, which is read twice.

    A small key set is broadcast to filter the scan. Otherwise, duplicates are dropped pre-shuffle.
    """
    keys = broadcast_if_small(filter_df.distinct(), filter_df.count())
    return lookup(rows.distinct(), keys, filter_df.columns, "left_semi")


def stack(*frames: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), frames)


def sum_by_key(keys: Sequence[str], *frames: DataFrame) -> DataFrame:
    """Sum all non-key columns per key across DataFrames. Missing counts default to 0.

    This aligns counts from several tables as a full outer join would, in a single shuffle.
    """
    rows = stack(*frames)
    count_cols = [name for name in rows.columns if name not in keys]
    return rows.groupBy(*keys).agg(
        *(F.expr(f"coalesce(sum({c}), 0) AS {c}") for c in count_cols)
    )


def broadcast_if_small(table: DataFrame, row_count: int) -> DataFrame:
    """Broadcast a narrow table if ``row_count`` is within the limit, else return it unchanged.

    Intended for checkpoints, whose size Spark does not know when it plans a join.
    """
    return F.broadcast(table) if row_count <= BROADCAST_ROWS else table


def _with_join_keys(
    rows: DataFrame, table: DataFrame, on: Keys
) -> tuple[DataFrame, DataFrame, list]:
    """Return both sides with matching internal join key columns, plus those column names."""
    key_exprs = on if isinstance(on, Mapping) else {name: name for name in on}
    aliases = {name: f"_key_{name}" for name in key_exprs}
    keyed = rows.withColumns(
        {aliases[name]: as_column(expr) for name, expr in key_exprs.items()}
    )
    return keyed, table.withColumnsRenamed(aliases), list(aliases.values())


def _join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    aliases = {key: f"_table{key}" for key in keys}
    condition = F.expr(" AND ".join(f"{key} <=> {aliases[key]}" for key in keys))
    return rows.join(table.withColumnsRenamed(aliases), condition, how).drop(
        *keys, *aliases.values()
    )


def _join_first(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], order_by: str
) -> DataFrame:
    # The hash comes first because Spark sorts by a number much faster than by a struct.
    join_keys = {"_hash": F.xxhash64(*keys), "_key": F.struct(*keys)}
    rows, table = (df.withColumns(join_keys).drop(*keys) for df in (rows, table))
    return rows.join(
        first_per_key(table, list(join_keys), order_by), list(join_keys), "left"
    ).drop(*join_keys)


def _salted_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str,
    key_stats: KeyDistribution,
    salt_by: str,
) -> DataFrame:
    if not key_stats.pieces:
        return _join(rows, table, keys, how)
    # Use a hashed salt rather than a random one so partitioning is stable across task retries.
    salted = rows.withColumn(
        "_piece", F.pmod(F.xxhash64(salt_by), key_stats.piece_count())
    )
    replicated = table.withColumn(
        "_piece", F.explode(F.sequence(F.lit(0), key_stats.piece_count() - 1))
    )
    return _join(salted, replicated, [*keys, "_piece"], how)
