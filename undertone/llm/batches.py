"""Helpers for passing text between Spark and NumPy in slices of bounded size."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from undertone.llm.columns import columns_except

# Intermediate arrays use about ten times the memory of a slice.
SLICE_BYTES = 4 << 20


def with_computed_columns(
    rows: DataFrame,
    source: Column,
    compute: Callable[[pa.Array], Sequence],
    schema: str,
    consumed: str,
) -> DataFrame:
    """Replace the ``consumed`` column with the ``schema`` columns by applying ``compute`` to slices of ``source``.

    Intended for outputs as large as their input: each slice is yielded before the next is processed.
    """
    added_schema = StructType.fromDDL(schema)
    arrow_types = [to_arrow_type(field.dataType) for field in added_schema]
    input_df = rows.select(
        *columns_except(rows, [consumed, *added_schema.names]),
        source.alias(added_schema.names[0]),
    )
    # ``mapInArrow`` cannot resolve column names containing dots, so use positional names.
    positional_df = input_df.toDF(*(f"_{i}" for i in range(len(input_df.columns))))
    output_schema = StructType(positional_df.schema.fields[:-1] + added_schema.fields)
    output_names = output_schema.names

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in slice_bounds(batch.columns[-1]):
                *passthrough_cols, values = batch.slice(start, stop - start).columns
                computed_cols = [
                    pa.array(column, dtype)
                    for column, dtype in zip(compute(values), arrow_types, strict=True)
                ]
                yield pa.record_batch(passthrough_cols + computed_cols, output_names)
            _release_unused_memory()

    return positional_df.mapInArrow(process_batches, output_schema).toDF(
        *input_df.columns[:-1], *added_schema.names
    )


def with_summary_columns(
    rows: DataFrame,
    source: Column,
    summarize: Callable[[pa.Array], Sequence],
    schema: str,
) -> DataFrame:
    """Add the ``schema`` columns by applying ``summarize`` to slices of ``source``.

    Intended for small outputs. Only ``source`` is sent to Python, so Spark can still prune the other columns.
    """
    added_schema = StructType.fromDDL(schema)
    fields = list(to_arrow_type(added_schema))

    @arrow_udf(added_schema)
    def summary_udf(values: pa.Array) -> pa.Array:
        chunks = []
        for start, stop in slice_bounds(values):
            columns = [
                pa.array(data, field.type)
                for data, field in zip(summarize(values[start:stop]), fields)
            ]
            chunks.append(pa.StructArray.from_arrays(columns, fields=fields))
        _release_unused_memory()
        return pa.concat_arrays(chunks)

    struct_name = added_schema.names[0]
    passthrough_cols = columns_except(rows, added_schema.names)
    return rows.select(
        *passthrough_cols, summary_udf(source).alias(struct_name)
    ).select(*passthrough_cols, f"{struct_name}.*")


def slice_bounds(values: pa.Array) -> list[tuple[int, int]]:
    """Return row ranges containing at most ``SLICE_BYTES`` plus one value. Values are never split."""
    _, offsets = get_bytes_and_offsets(values)
    starts = np.flatnonzero(np.diff(offsets[:-1] // SLICE_BYTES, prepend=-1)).tolist()
    return list(zip(starts, [*starts[1:], len(values)]))


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and the value offsets of a string or binary array."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(items: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array by splitting ``items`` at ``offsets``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * items.itemsize),
        pa.py_buffer(items),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def _release_unused_memory() -> None:
    """Release unused Arrow memory. Workers are reused across tasks and would otherwise keep their peak allocation."""
    pa.default_memory_pool().release_unused()
