"""Distributed products of sparse matrices in coordinate (COO) format and dense vector tables."""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lit, pmod, xxhash64

from undertone.limits import BROADCAST_BYTES, TASK_ROWS, estimate_row_bytes
from undertone.linalg.arrays import (
    factorize_keys,
    lookup_indices,
    to_matrix,
    to_vectors,
)
from undertone.linalg.sparse import SparseRows
from undertone.sources.scratch import materialize, scratch_scope, shuffle_cleanup

# Blocks with fewer entries than this do not justify the overhead of a separate task.
MIN_ENTRIES_PER_BLOCK = 250_000

# Each entry may require a full vector in its block. When sizing blocks, this many vector values count as one entry.
VALUES_PER_ENTRY = 16

# Dense partial sums are shuffled in slices of SLICE_VALUES values, and each task merges up to FAN_IN slices.
SLICE_VALUES = 1 << 17
FAN_IN = 64


def get_column_type(df: DataFrame, column: str) -> str:
    return df.schema[column].dataType.simpleString()


def block_count(spark: SparkSession, entries: int) -> int:
    """Return a block count that fits each block in one task and uses the cluster's parallelism where worthwhile."""
    parallelism = min(
        spark.sparkContext.defaultParallelism,
        math.ceil(entries / MIN_ENTRIES_PER_BLOCK),
    )
    return max(2, parallelism, math.ceil(entries / TASK_ROWS.of(spark)))


def hash_to_block(key: str, blocks: int) -> Column:
    return pmod(xxhash64(key), lit(blocks)).cast("int")


def group_by_block(df: DataFrame, blocks: int) -> GroupedData:
    """Group by the ``block`` column, with exactly one block per partition.

    Columns are re-aliased so that a DataFrame can be cogrouped with one derived from it without ambiguous references.
    """
    return df.toDF(*df.columns).repartitionById(blocks, "block").groupBy("block")


def mean_vector(vector: Column) -> Column:
    """Return an aggregate expression for the element-wise mean of a group's vectors."""
    return vector_to_array(Summarizer.mean(array_to_vector(vector)))


def weighted_sums(
    entries: DataFrame, vectors_df: DataFrame, row: str, column: str, width: int
) -> DataFrame:
    """Compute a sparse-dense product: for each ``row``, the sum of ``weight`` times the ``vector`` of ``column``.

    Returns ``(row, vector, matched)``, with vectors of length ``width``. ``matched`` is the total weight of the
    entries that have a matching vector; rows with no match are dropped. Each vector is shuffled once per row block
    that needs it, not once per entry, so very frequent columns cause neither skew nor extra shuffle traffic.
    """
    entries = materialize(entries.select(row, column, col("weight").cast("double")))
    counts_df = entries.groupBy(column).count()
    num_entries, key_bytes = (
        total or 0
        for total in counts_df.agg(
            F.sum("count"), F.sum(estimate_row_bytes(counts_df))
        ).first()
    )
    if key_bytes <= BROADCAST_BYTES.of(entries.sparkSession):
        # Drop unreferenced vectors with a broadcast semi-join to keep them out of the shuffle.
        vectors_df = vectors_df.join(
            broadcast(counts_df.select(column)), column, "left_semi"
        )
    num_blocks = block_count(
        entries.sparkSession, num_entries * max(1, width // VALUES_PER_ENTRY)
    )
    entries = entries.withColumn("block", hash_to_block(row, num_blocks))
    block_vectors_df = (
        entries.select("block", column)
        .distinct()
        .join(vectors_df.select(column, "vector"), column)
    )

    def multiply(block: pa.Table, block_vectors: pa.Table) -> pa.Table:
        block_vectors = block_vectors.sort_by(column)
        block = block.filter(
            pc.is_in(block[column], block_vectors[column].combine_chunks())
        )
        keys, rows = factorize_keys(block[row])
        weights = block["weight"].to_numpy()
        sparse = SparseRows.of(
            rows, lookup_indices(block[column], block_vectors[column]), weights
        )
        sums = to_vectors(sparse @ to_matrix(block_vectors["vector"]))
        return pa.table(
            {
                row: keys,
                "vector": sums,
                "matched": pa.array(np.bincount(rows, weights), pa.float64()),
            }
        )

    schema = (
        f"`{row}` {get_column_type(entries, row)}, vector array<double>, matched double"
    )
    return (
        group_by_block(entries, num_blocks)
        .cogroup(group_by_block(block_vectors_df, num_blocks))
        .applyInArrow(multiply, schema)
    )


def sum_batch_matrices(
    rows: DataFrame,
    batch_to_matrix: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum ``batch_to_matrix`` over all record batches of a DataFrame, for results of a bounded ``shape``.

    Each task sums its own batches and emits the non-zero rows of its partial sum. The partial sums are then
    tree-aggregated, slice by slice, until they are small enough to collect to the driver.
    """
    height, width = math.prod(shape[:-1]), shape[-1]
    slice_height = max(1, SLICE_VALUES // max(width, 1))

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            total = (
                batch_to_matrix(batch)
                if total is None
                else total + batch_to_matrix(batch)
            )
        if total is not None:
            partition_id = TaskContext.get().partitionId()
            total = total.reshape(height, width)
            for start in range(0, height, slice_height):
                yield _pack_slice(
                    partition_id, start, total[start : start + slice_height]
                )

    def merge_slices(key: tuple[pa.Scalar, ...], slices: pa.Table) -> pa.Table:
        part, start = (value.as_py() for value in key)
        return pa.table(
            _pack_slice(part, start, _sum_slices(slices, start, slice_height, width))
        )

    schema = "part bigint, start bigint, rows binary, values binary"
    with scratch_scope(), shuffle_cleanup(rows.sparkSession):
        # Derive the partition count from the materialized sums; getting it from the input would rerun its shuffles.
        sums_df = materialize(rows.mapInArrow(sum_partition, schema))
        num_parts = (sums_df.agg(F.max("part")).first()[0] or 0) + 1
        while num_parts > 1 and num_parts * 8 * height * width > BROADCAST_BYTES.of(
            rows.sparkSession
        ):
            merged_df = sums_df.withColumn("merged", expr(f"part div {FAN_IN}"))
            sums_df = merged_df.groupBy("merged", "start").applyInArrow(
                merge_slices, schema
            )
            num_parts = math.ceil(num_parts / FAN_IN)
        return _sum_slices(sums_df.toArrow(), 0, height, width).reshape(shape)


def _pack_slice(part: int, start: int, matrix: np.ndarray) -> pa.RecordBatch:
    nonzero = np.flatnonzero(matrix.any(axis=1))
    values = [matrix[nonzero].tobytes()]
    return pa.record_batch(
        {
            "part": [part],
            "start": [start],
            "rows": [(start + nonzero).tobytes()],
            "values": values,
        }
    )


def _sum_slices(slices: pa.Table, start: int, height: int, width: int) -> np.ndarray:
    """Sum slices in ``part`` order, so that the floating-point result is deterministic."""
    total = np.zeros((height, width))
    for index in pc.sort_indices(slices["part"]).to_pylist():
        rows = np.frombuffer(slices["rows"][index].as_buffer(), np.int64) - start
        total[rows] += np.frombuffer(slices["values"][index].as_buffer()).reshape(
            len(rows), width
        )
    return total
