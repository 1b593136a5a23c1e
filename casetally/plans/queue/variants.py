"""The nine review-queue variants: all rows, high value (HV) and low value (LV) per status sheet."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casetally.functions.text import trimmed
from casetally.operators.columns import computed_once, quoted
from casetally.sources.review_sheets import (
    MEASURES,
    METRICS,
    RESOLVED_SHEET,
    STATUS_SHEETS,
    ReviewQueue,
)

# Filter values for each value tier: (queue address for open cases, category for resolved cases).
TIERS = {
    " (HV)": ("queue-hv-review@example.com", "HV Investigation Review - Regional"),
    " (LV)": ("queue-lv-review@example.com", "LV Investigation Review - Regional"),
}
_SUFFIXES = ("", *TIERS)
VARIANTS = tuple(sheet + suffix for sheet in STATUS_SHEETS for suffix in _SUFFIXES)


def list_variants(queue: ReviewQueue) -> DataFrame:
    """Return every ``variant``, including empty ones, with its ``variant_no`` and ``sheet``.

    A tier is ``unfiltered`` if its sheet is missing the tier filter column, and
    ``has_ages`` indicates whether the sheet has the age column (``in_review``).
    """
    sheet_index = (
        F.array_position(F.array(*map(F.lit, STATUS_SHEETS)), F.col("sheet")) - 1
    )
    return queue.sheets.select(
        "*", F.posexplode(_all_suffixes()).alias("tier", "suffix")
    ).select(
        *queue.scope,
        F.concat("sheet", "suffix").alias("variant"),
        (sheet_index * len(_SUFFIXES) + F.col("tier") + 1).alias("variant_no"),
        "sheet",
        (F.expr("tier > 0") & _lacks_tier_column()).alias("unfiltered"),
        F.expr("NOT array_contains(absent, 'in_review') AS has_ages"),
    )


def explode_variants(
    queue: ReviewQueue, measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Explode each listing into one row per matching variant. Only ``measures`` are parsed."""
    is_resolved = F.col("sheet") == RESOLVED_SHEET
    tier_key = trimmed(F.when(is_resolved, F.col("category")).otherwise(F.col("queue")))
    suffixes = F.when(_lacks_tier_column(), _all_suffixes())
    for suffix, (address, category) in TIERS.items():
        in_tier = F.col("_mark") == F.when(is_resolved, category).otherwise(address)
        suffixes = suffixes.when(in_tier, F.array(F.lit(""), F.lit(suffix)))

    passthrough_columns = map(
        quoted, queue.listings.drop(*queue.scope, "sheet", "absent", *MEASURES).columns
    )
    return (
        computed_once(queue.listings.withColumn("_mark", tier_key), "_mark", *measures)
        .withColumn("_tier", F.explode(suffixes.otherwise(F.array(F.lit("")))))
        .select(
            *queue.scope,
            F.concat("sheet", "_tier").alias("variant"),
            *passthrough_columns,
            *measures,
        )
    )


def unpivot_durations(df: DataFrame, *id_columns: str) -> DataFrame:
    """Unpivot the three duration columns into ``metric`` and ``duration`` rows, dropping nulls."""
    metrics = [F.col(column).alias(name) for column, name in METRICS.items()]
    return df.unpivot(list(id_columns), metrics, "metric", "duration").filter(
        "duration IS NOT NULL"
    )


def _all_suffixes() -> Column:
    return F.array(*map(F.lit, _SUFFIXES))


def _lacks_tier_column() -> Column:
    return F.expr(
        f"array_contains(absent, IF(sheet = '{RESOLVED_SHEET}', 'category', 'queue'))"
    )
