"""Data quality checks to run on the exports before reporting."""

import math
from collections.abc import Iterator, Mapping, Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casetally.functions.dates import parse_time
from casetally.functions.text import NULL_MARKERS, normalize_text, is_present, trimmed
from casetally.operators.columns import (
    computed_once,
    quoted,
    require_columns,
    text_columns,
)
from casetally.operators.crosstab import explode_values, single_row_df
from casetally.operators.joins import lookup, stack
from casetally.sources.layouts import CASE_HEADERS
from casetally.sources.sinks import ReportWriter, Tables
from casetally.workspace import checkpoint

DEFECTS = ("missing_case_id", "missing_requester", "bad_date")

# Profiling targets: bytes per pre-aggregation batch before the shuffle, and cells per task after it.
BATCH_BYTES = 16 * 2**20
CELLS_PER_TASK = 2_000_000


def validation_flags(cases: DataFrame) -> DataFrame:
    """Return each row's defect flags, ``accepted`` status and the earlier row it duplicates, if any.

    Rows are compared by a SHA-256 digest of their text, so that free text is never shuffled.
    """
    digest = F.unhex(F.sha2(F.to_json(F.array(*CASE_HEADERS)), 256)).alias("digest")
    output_cols = ["row_no", *DEFECTS, "accepted"]
    hashed = checkpoint(_with_defects(cases).select(*output_cols, digest))
    duplicate_groups = (
        hashed.groupBy("digest")
        .agg(F.min("row_no").alias("original"), F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    joined = lookup(hashed, duplicate_groups, ["digest"], salt_by="row_no")
    return joined.selectExpr(*output_cols, "nullif(original, row_no) AS repeat_of")


def split_by_validity(cases: DataFrame, output_dir: str) -> Tables:
    """Write valid rows to ``Accepted`` and invalid rows, with ``reasons``, to ``Quarantine``."""
    validated = _with_defects(cases)
    columns = list(map(quoted, cases.columns))
    reasons = F.concat_ws(",", *(F.when(F.col(name), name) for name in DEFECTS)).alias(
        "reasons"
    )
    return ReportWriter(cases.sparkSession, output_dir).write_all(
        {
            "Accepted": lambda: validated.filter("accepted").select(*columns),
            "Quarantine": lambda: validated.filter("NOT accepted").select(
                *columns, reasons
            ),
        }
    )


def column_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Profile each text column for nulls, blanks, null markers, padding and spelling variants.

    Values are aggregated first, so each distinct value is checked once. Rows are counted eagerly
    to scale the number of partitions with the input size.
    """
    text_tables = [
        table.select(*map(quoted, text_columns(table))) for table in tables.values()
    ]
    column_ids = [
        F.struct(F.lit(name).alias("table_name"), F.lit(column).alias("column_name"))
        for name, table in zip(tables, text_tables)
        for column in table.columns
    ]
    conditions = {
        "row_count": F.lit(True),
        "null_count": F.isnull("value"),
        "blank_count": F.expr("bare = ''"),
        "padded_count": F.expr("bare NOT IN ('', value)"),
        "marker_count": F.col("value").isin(*NULL_MARKERS),
    }
    frequency = F.col("uses")
    raw_value = F.when(frequency > 0, F.col("value"))
    profile = (
        _count_distinct_values(text_tables)
        .withColumn("bare", trimmed("value"))
        .groupBy("column_no")
        .agg(
            *(
                F.sum(F.when(condition, frequency).otherwise(0)).alias(name)
                for name, condition in conditions.items()
            ),
            F.count(raw_value).alias("distinct_count"),
            F.count(F.when(F.col("is_folded"), F.col("value"))).alias("folded_count"),
            F.max(F.length(raw_value)).cast("long").alias("max_length"),
        )
    )
    column_id = F.array(*column_ids)[F.col("column_no")]
    return profile.withColumn("heading", column_id).select(
        "heading.*", *profile.columns[1:]
    )


def _count_distinct_values(text_tables: Sequence[DataFrame]) -> DataFrame:
    """Count each distinct ``value`` per ``column_no``, flagging normalized forms as ``is_folded``.

    Normalized forms absent from the raw data get ``uses = 0``, so one shuffle covers both raw and
    normalized values. Each column also gets a zero-count null, so empty columns still appear.
    """
    spark = text_tables[0].sparkSession
    num_cells = sum(table.count() * len(table.columns) for table in text_tables)
    num_partitions = max(
        math.ceil(num_cells / CELLS_PER_TASK), spark.sparkContext.defaultParallelism
    )

    *offsets, num_columns = accumulate(
        (len(table.columns) for table in text_tables), initial=0
    )
    placeholders = explode_values(single_row_df(spark), "column_no", range(num_columns))
    counts = stack(
        *map(_count_values_per_batch, text_tables, offsets),
        placeholders.withColumn("uses", F.lit(0)),
    )
    variants = counts.withColumn("folded", normalize_text("value")).selectExpr(
        "*", "explode(IF(value <=> folded, array(value), array(value, folded))) AS form"
    )
    variant_counts = variants.selectExpr(
        "column_no",
        "form AS value",
        "IF(form <=> value, uses, 0) AS uses",
        "form <=> folded AS is_folded",
    )
    return (
        variant_counts.repartition(num_partitions, "column_no", "value")
        .groupBy("column_no", "value")
        .agg(F.sum("uses").alias("uses"), F.bool_or("is_folded").alias("is_folded"))
    )


def _count_values_per_batch(table: DataFrame, first_column_no: int) -> DataFrame:
    """Pre-aggregate each column's value counts (``uses``) within each batch of rows.

    A frequent value is shuffled only once per batch. ``groupBy`` also pre-aggregates, but it
    holds all of a task's distinct values and does not accept a partition count.
    """

    def count_values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for arrow_table in _coalesce_batches(batches):
            for column_no, column in enumerate(arrow_table.columns, first_column_no):
                values, counts = column.value_counts().flatten()
                column_nos = pa.repeat(pa.scalar(column_no, pa.int32()), len(values))
                yield pa.record_batch(
                    {"column_no": column_nos, "value": values, "uses": counts}
                )

    # ``mapInArrow`` cannot resolve column names containing dots or backticks.
    renamed = table.toDF(*(f"_{index}" for index in range(len(table.columns))))
    return renamed.mapInArrow(count_values, "column_no int, value string, uses long")


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Combine consecutive batches into tables of at least ``BATCH_BYTES``; the last may be smaller."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= BATCH_BYTES:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _with_defects(cases: DataFrame) -> DataFrame:
    require_columns(cases, ["row_no", *CASE_HEADERS], "the cases")
    flagged = cases.withColumns(
        {
            "missing_case_id": ~is_present("case_id").eqNullSafe(True),
            "missing_requester": ~is_present("requester").eqNullSafe(True),
            "bad_date": F.isnull(parse_time("case_date")),
        }
    )
    return computed_once(flagged, *DEFECTS).withColumn(
        "accepted", ~F.expr(" OR ".join(DEFECTS))
    )
