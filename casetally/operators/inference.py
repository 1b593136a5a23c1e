"""Type inference for string columns, based on all of their values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casetally.functions.numbers import DECIMAL_NUMBER, WHOLE_NUMBER
from casetally.operators.columns import quoted


def narrowest_type(text: Column) -> Column:
    """Aggregate to the first of empty, boolean, long, double and string that fits every value.

    Nulls fit any type. Whitespace is not trimmed, and dates remain strings.
    """
    type_checks = {
        "boolean": text.rlike(r"(?i)^(?:true|false)\z"),
        "long": text.rlike(rf"^{WHOLE_NUMBER}\z") & F.isnotnull(text.try_cast("long")),
        "double": text.rlike(rf"^{DECIMAL_NUMBER}\z"),
    }
    non_null_count = F.count(text)
    inferred = F.when(non_null_count == 0, "empty")
    for dtype, matches_type in type_checks.items():
        inferred = inferred.when(F.count_if(matches_type) == non_null_count, dtype)
    return inferred.otherwise("string")


def with_inferred_types(df: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Cast the given string columns to their narrowest types, inferred in a single scan."""
    if not column_names:
        return df
    columns = [F.col(quoted(name)) for name in column_names]
    types = df.select(*map(narrowest_type, columns)).first()
    inferred = zip(column_names, columns, types)
    return df.withColumns(
        {name: col.cast(dtype) for name, col, dtype in inferred if dtype != "empty"}
    )
