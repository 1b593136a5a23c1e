"""Read a single CSV file of any size in parallel, with support for multiline fields.

Spark's multiline CSV reader processes each file in a single task. This module reads the file as
text lines instead, which is splittable. A line starts inside a quoted field if it is preceded by
an odd number of quotes, so a running count identifies the lines that belong to the same record.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casetally.errors import InputError
from casetally.functions.csv_text import (
    is_strict_record,
    has_balanced_quotes,
    split_fields,
    split_records,
)
from casetally.operators.ordered import with_running_aggregates
from casetally.sources import filesystem
from casetally.workspace import checkpoint


def read_csv(spark: SparkSession, path: str) -> tuple[list[str | None], DataFrame]:
    """Return the header and a DataFrame of ``row_no`` (increasing in file order) and ``fields``.

    Raises :class:`InputError` for invalid UTF-8, an unclosed quote, a missing header or a record
    with more fields than the header.
    """
    records = checkpoint(_read_records(spark, path))
    header, header_row_no, max_field_count = records.selectExpr(
        "min_by(fields, row_no)", "min(row_no)", "max(size(fields))"
    ).first()
    if header is None:
        raise InputError(f"{path}: no header")
    if max_field_count > len(header):
        raise InputError(f"{path}: record longer than header")
    return header, records.filter(F.col("row_no") > header_row_no)


def _read_records(spark: SparkSession, path: str) -> DataFrame:
    lines = _read_lines(spark, path)
    invalid_utf8_count, incomplete_count = lines.select(
        F.count_if(~F.is_valid_utf8("value")), F.count_if(~is_strict_record("value"))
    ).first()
    if invalid_utf8_count:
        raise InputError(f"{path}: invalid UTF-8")
    # No shuffle is needed when every line is a complete record.
    raw_records = (
        _merge_multiline_records(_with_quote_toggles(lines, path))
        if incomplete_count
        else lines
    )
    non_empty_records = raw_records.filter(~F.col("value").isin("", "\r"))
    return non_empty_records.select("row_no", split_fields("value").alias("fields"))


def _read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines with an increasing ``row_no``: the split's byte offset plus the index within it."""
    return spark.read.text(filesystem.escape_glob(path), lineSep="\n").selectExpr(
        "value",
        "xxhash64(_metadata.file_path) AS file",
        "_metadata.file_block_start AS split",
        f"_metadata.file_block_start + monotonically_increasing_id() % {2**33} AS row_no",
    )


def _with_quote_toggles(lines: DataFrame, path: str) -> DataFrame:
    """Add ``turns`` (1 if the line toggles the quote state) and its sum over preceding lines."""
    quote_parity = F.expr(
        """(octet_length(value) - octet_length(replace(value, '"'))) % 2"""
    )
    toggles_df = _checkpoint_look_back(
        lines.withColumn("turns", quote_parity), totals={"turns_before": "turns"}
    )
    opening_quote = F.when(F.expr("turns_before % 2 = 1"), '"')
    closing_quote = F.when(F.expr("(turns_before + turns) % 2 = 1"), '"')
    balanced_line = F.concat_ws("", opening_quote, "value", closing_quote)
    toggle_parity = F.sum("turns") % 2

    non_strict_count, is_unclosed = toggles_df.select(
        F.count_if(~is_strict_record(balanced_line)), toggle_parity
    ).first()
    if non_strict_count:
        toggles_df = _checkpoint_look_back(
            _with_lenient_quote_toggles(lines), totals={"turns_before": "turns"}
        )
        has_multiple_records = F.size(split_records(balanced_line)) > 1
        unsplit_count, is_unclosed = toggles_df.select(
            F.count_if(has_multiple_records), toggle_parity
        ).first()
        if unsplit_count:
            raise InputError(f"{path}: lines must end in LF or CRLF")
    if is_unclosed:
        raise InputError(f"{path}: unclosed quote")
    return toggles_df


def _merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Merge lines into one row per record. Only lines of multiline records are shuffled."""
    is_multiline = F.expr("turns_before % 2 = 1 OR turns = 1")
    merged_records = (
        lines.filter(is_multiline)
        .groupBy(F.expr("turns_before DIV 2"))
        .agg(F.sort_array(F.collect_list(F.struct("row_no", "value"))).alias("parts"))
        .selectExpr(
            "parts[0].row_no AS row_no", r"array_join(parts.value, '\n') AS value"
        )
    )
    return (
        lines.filter(~is_multiline)
        .select("row_no", "value")
        .unionByName(merged_records)
    )


def _with_lenient_quote_toggles(lines: DataFrame) -> DataFrame:
    """Add ``turns`` for a file that also contains literal quotes, such as ``5" pipe``.

    Each line is parsed twice, starting outside and inside a quoted field. If both parses end in
    the same quote state, the line resets the state regardless of preceding lines. Any other line
    either preserves or flips it.
    """
    end_states_df = lines.withColumns(
        {
            "from_outside": ~has_balanced_quotes("value"),
            "from_inside": ~has_balanced_quotes(F.concat(F.lit('"'), "value")),
        }
    )
    flips_state = F.expr("int(from_outside AND NOT from_inside)")
    flip_counts_df = _checkpoint_look_back(end_states_df, totals={"swaps": flips_state})
    reset_state = F.expr(
        "IF(from_outside = from_inside, int(from_outside) + swaps, NULL)"
    )
    starts_in_quotes = "(coalesce(settled, 0) + swaps) % 2 = 1"
    toggle = F.expr(
        f"int(IF({starts_in_quotes}, NOT from_inside, from_outside))"
    ).alias("turns")
    return _checkpoint_look_back(
        flip_counts_df, latest={"settled": reset_state}
    ).select(*lines.columns, toggle)


def _checkpoint_look_back(lines: DataFrame, **aggregates) -> DataFrame:
    return checkpoint(
        with_running_aggregates(
            lines, ["file"], ["row_no"], slice_by="split", **aggregates
        )
    )
