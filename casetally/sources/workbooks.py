"""Bulk-load workbooks from a DataFrame of binary file contents."""

from collections.abc import Iterable, Iterator
from itertools import chain, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructField, StructType

from casetally.functions.dates import serial_to_time
from casetally.functions.numbers import plain_decimals
from casetally.functions.text import empty_to_null, marker_to_null, trimmed
from casetally.operators.columns import computed_once
from casetally.sources.drops import with_file_contents
from casetally.sources.xlsx import CORRUPT_FILE_ERRORS, Workbook

BLOCK_ROWS = 2_000

_HELD_BLOCKS = 16
_CELL_TYPE = pa.struct(
    {
        "cell_type": pa.string(),
        "text_value": pa.string(),
        "number_value": pa.float64(),
        "is_date": pa.bool_(),
    }
)
_CELL_MAP_TYPE = pa.map_(pa.int64(), _CELL_TYPE)
_BLOCK_TYPE = pa.struct(
    {
        "problem": pa.string(),
        "tabs": pa.list_(pa.string()),
        "epoch_days": pa.int64(),
        "sheet_no": pa.int64(),
        "sheet": pa.string(),
        "block_no": pa.int64(),
        "header": _CELL_MAP_TYPE,
        "rows": pa.list_(pa.struct({"row_index": pa.int64(), "cells": _CELL_MAP_TYPE})),
    }
)


def open_workbooks(files: DataFrame) -> DataFrame:
    """Replace ``body`` with the parsed workbook, as one row per sheet and block of sheet rows.

    Every block includes all sheet names in ``tabs`` and its own sheet's ``header`` (the trimmed
    text of row 1 by position, null where missing), so validating a file or resolving a column
    needs no join. An empty sheet yields block 0 with no rows. An unreadable file yields only
    block 0 of sheet 1, with the error message in ``problem``.
    """
    schema = StructType(
        [*files.drop("body").schema, StructField("block", from_arrow_type(_BLOCK_TYPE))]
    )
    blocks = (
        with_file_contents(files)
        .mapInArrow(_parse_workbook_batches, schema)
        .select("*", "block.*")
        .drop("block")
    )
    last_column = F.coalesce(F.array_max(F.map_keys("header")), F.lit(1))
    header_names = F.transform(
        F.sequence(F.lit(1), last_column),
        lambda index: empty_to_null(
            trimmed(cell_text(F.try_element_at("header", index)))
        ),
    )
    return computed_once(blocks.withColumn("header", header_names), "header")


def data_rows() -> Column:
    """Return a block's rows that are below the header and have a cell in a named column."""
    return F.expr(
        """filter(rows, line -> line.row_index > 1 AND exists(
               map_keys(line.cells), place -> get(header, int(place) - 1) IS NOT NULL))"""
    )


def cell_text(cell: Column) -> Column:
    """Return the value of a text cell, or null for other cell types."""
    return F.when(cell["cell_type"] == "text", cell["text_value"])


def cell_time(cell: Column) -> Column:
    """Convert a cell's serial date to a timestamp using its block's ``epoch_days`` offset."""
    return serial_to_time(cell["number_value"], F.col("epoch_days"))


def cell_values(cell: Column) -> dict[str, Column]:
    """Return one column per type, holding the cell's value for its own type and null otherwise.

    Errors, empty strings, null markers and invalid dates are treated as null.
    """
    return {
        "date": F.when(cell["is_date"], cell_time(cell)),
        "number": F.when(~cell["is_date"], cell["number_value"]),
        "boolean": F.when(cell["cell_type"] == "boolean", cell["text_value"] == "TRUE"),
        "string": marker_to_null(cell_text(cell)),
    }


def cell_as_shown(cell: Column) -> Column:
    """Format any non-error cell as a string, with dates as ``2026-09-30 10:06:00``."""
    date_string = F.when(cell["is_date"], cell_time(cell).cast("string"))
    return date_string.otherwise(cell_as_field(cell, ("text", "boolean")))


def cell_as_field(cell: Column, cell_types: tuple[str, ...] = ("text",)) -> Column:
    """Format a cell as a CSV export field; null unless it is numeric or one of ``cell_types``."""
    text = F.when(
        cell["cell_type"].isin(*cell_types), marker_to_null(cell["text_value"])
    )
    return F.coalesce(text, plain_decimals(cell["number_value"]))


def _parse_workbook_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield parsed blocks a few thousand sheet rows at a time, regardless of input batch size."""
    for batch in batches:
        metadata = batch.drop_columns("body")
        file_indices, blocks, pending_rows = [], [], 0
        for file_index, body in enumerate(batch["body"]):
            for block in _read_validated_blocks(body.as_py()):
                file_indices.append(file_index)
                blocks.append(block)
                pending_rows += len(block.get("rows", ()))
                if pending_rows >= BLOCK_ROWS:
                    yield metadata.take(file_indices).append_column(
                        "block", pa.array(blocks, _BLOCK_TYPE)
                    )
                    file_indices, blocks, pending_rows = [], [], 0
        if blocks:
            yield metadata.take(file_indices).append_column(
                "block", pa.array(blocks, _BLOCK_TYPE)
            )


def _read_validated_blocks(body: bytes) -> Iterable[dict]:
    """Return a workbook's blocks, or a single error block if any part of the file is corrupt.

    A workbook too large to buffer is validated in full first and then parsed again lazily.
    """
    try:
        blocks = _parse_blocks(body)
        buffered_blocks = list(islice(blocks, _HELD_BLOCKS))
        return _parse_blocks(body) if sum(1 for _ in blocks) else buffered_blocks
    except CORRUPT_FILE_ERRORS as error:
        return [
            {
                "problem": f"not a complete workbook: {error}",
                "sheet_no": 1,
                "block_no": 0,
            }
        ]


def _parse_blocks(body: bytes) -> Iterator[dict]:
    workbook = Workbook(body)
    for index, name in enumerate(workbook.tabs):
        rows = workbook.rows(index)
        first_block = list(islice(rows, BLOCK_ROWS))
        sheet_metadata = {
            "sheet_no": index + 1,
            "sheet": name,
            "header": dict(first_block).get(1, {}),
        }
        sheet_metadata |= {"tabs": workbook.tabs, "epoch_days": workbook.epoch_days}
        remaining_blocks = iter(lambda: list(islice(rows, BLOCK_ROWS)), [])
        for block_no, block_rows in enumerate(chain([first_block], remaining_blocks)):
            yield {**sheet_metadata, "block_no": block_no, "rows": block_rows}
