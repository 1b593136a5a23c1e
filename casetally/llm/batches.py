"""Apply vectorised Python functions to a column in size-bounded Arrow batches.

Strings are stored as one flat array plus *offsets*: item ``i`` is ``offsets[i]:offsets[i+1]``.
"""

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import StructType

from casetally.llm.frames import passthrough_columns, column

SLICE_BYTES = 2 * 2**20

Worker = Callable[[pa.Array], Sequence]
Batches = Iterable[pa.RecordBatch]
Rows = Iterable[tuple]


def map_column(
    df: DataFrame,
    source: Column,
    keep_columns: Sequence[str],
    fields_ddl: str,
    worker_factory: Callable[[], Worker],
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Return ``keep_columns`` followed by ``fields_ddl`` columns computed per row from ``source``.

    ``worker_factory`` is called once per task. The worker it creates receives slices of the
    string or binary column and returns one array or list per field. A computed field replaces a
    passthrough column of the same name.
    """
    new_fields = StructType.fromDDL(fields_ddl)
    input_df = df.select(
        *passthrough_columns(keep_columns, new_fields.names),
        source.alias(new_fields.names[0]),
    )
    schema = StructType([*input_df.schema.fields[:-1], *new_fields.fields])
    names = schema.names
    types = [to_arrow_type(field.dataType) for field in new_fields]

    def run(batches: Batches) -> Batches:
        worker = worker_factory()
        for batch in slice_batches(batches, slice_bytes):
            *passthrough, values = batch.columns
            computed = [
                pa.array(result, dtype) for result, dtype in zip(worker(values), types)
            ]
            yield pa.record_batch([*passthrough, *computed], names)

    return map_batches(input_df, run, schema)


def slice_batches(batches: Batches, slice_bytes: int = SLICE_BYTES) -> Batches:
    """Split batches by row so the last column holds at most ``slice_bytes`` bytes plus one row."""
    for batch in batches:
        lengths = pc.binary_length(batch.columns[-1]).fill_null(0).to_numpy()
        starts = run_starts(lengths_to_offsets(lengths)[:-1] // slice_bytes)
        for start, end in zip(starts, [*starts[1:], batch.num_rows]):
            yield batch.slice(start, end - start)


def map_rows(
    df: DataFrame,
    transform: Callable[[Rows], Rows],
    keys: Sequence[str],
    fields_ddl: str,
) -> DataFrame:
    """Stream each partition's rows through ``transform``.

    Output rows contain ``keys`` followed by the ``fields_ddl`` columns. Both input and output rows
    must end with a text value, whose length is used for batching.
    """
    key_fields = df.select(*map(column, keys)).schema.fields
    schema = StructType([*key_fields, *StructType.fromDDL(fields_ddl).fields])
    arrow_schema = to_arrow_schema(schema)

    def run(batches: Batches) -> Batches:
        rows = (
            row
            for batch in slice_batches(batches)
            for row in zip(*batch.to_pydict().values())
        )
        for chunk in chunk_rows(transform(rows), SLICE_BYTES):
            yield pa.record_batch(list(map(list, zip(*chunk))), schema=arrow_schema)

    return map_batches(df, run, schema)


def map_batches(
    df: DataFrame, run: Callable[[Batches], Batches], schema: StructType
) -> DataFrame:
    """Apply ``mapInArrow`` with positional column names, as it cannot resolve names with dots."""
    positional_df = df.toDF(*(f"_{i}" for i in range(len(df.columns))))
    return positional_df.mapInArrow(releasing(run), schema)


def releasing(run: Callable[[Batches], Batches]) -> Callable[[Batches], Batches]:
    """Wrap ``run`` to release unused memory to the OS when it finishes.

    Python workers are reused across tasks. Their allocators would otherwise retain peak memory,
    even during later stages when the executor's JVM needs it.
    """

    def run_and_release(batches: Batches) -> Batches:
        yield from run(batches)
        pa.default_memory_pool().release_unused()
        if sys.platform == "linux" and hasattr(
            libc := ctypes.CDLL(None), "malloc_trim"
        ):
            libc.malloc_trim(0)

    return run_and_release


def chunk_rows(rows: Rows, target_chars: int) -> Iterator[list[tuple]]:
    """Yield row chunks, flushing when the last column's total length reaches ``target_chars``."""
    chunk, size = [], 0
    for row in rows:
        chunk.append(row)
        size += len(row[-1]) or 64
        if size >= target_chars:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


def to_python_strings(values: pa.Array) -> list[str]:
    """Decode to Python strings. Nulls become empty strings and invalid UTF-8 becomes U+FFFD."""
    return [
        (text or b"").decode("utf-8", "replace")
        for text in values.cast("binary").to_pylist()
    ]


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flatten string or binary values into a byte array and offsets, treating nulls as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from a flat array and offsets, without copying the data."""
    byte_offsets = pa.py_buffer(offsets.astype(np.int64) * data.itemsize)
    buffers = [None, byte_offsets, pa.py_buffer(np.ascontiguousarray(data))]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from a flat array and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert item lengths to cumulative offsets starting at 0."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the parent item index for each element of a flat array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the indices where any column changes value, including index 0."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_start)


def true_runs(mask: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and exclusive ends of maximal runs of true values within each item."""
    continues = np.zeros(len(mask) + 1, bool)
    continues[1:-1] = mask[1:] & mask[:-1]
    continues[offsets] = False
    return (
        np.flatnonzero(mask & ~continues[:-1]),
        np.flatnonzero(mask & ~continues[1:]) + 1,
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit values with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))
