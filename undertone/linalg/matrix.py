"""Sparse matrices partitioned into row blocks and materialised for iterative jobs."""

import math
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    col,
    expr,
    get,
    inline,
    lit,
    pmod,
    xxhash64,
)

from undertone.linalg.arrays import (
    factorize_keys,
    lookup_indices,
    group_indices_by_value,
)
from undertone.linalg.products import get_column_type
from undertone.linalg.sparse import Block, build_block
from undertone.sources.files import FileSystem, open_folder
from undertone.sources.scratch import SHUFFLE_CLEANUP, ScratchTable, shuffle_cleanup

# A sweep has one large row per partition. Adaptive query execution and compressing floating-point data would
# only add overhead, and a static plan lets Spark recognise that cached tables are already partitioned by slot.
SWEEP_SETTINGS = {
    "spark.sql.adaptive.enabled": "false",
    SHUFFLE_CLEANUP: "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    "spark.sql.constraintPropagation.enabled": "false",
    "spark.sql.parquet.compression.codec": "none",
    "spark.sql.ui.explainMode": "simple",
    "parquet.enable.dictionary": "false",
}

# Shuffled entries take about twice the space of packed ones, so blocks are packed in up to MAX_PASSES passes. Each
# pass rescans the entries and shuffles only its own blocks. Up to BLOCKS_PER_CORE blocks per core need just one pass.
MAX_PASSES = 4
BLOCKS_PER_CORE = 2


class Bundle:
    """Executor-side reader for the blocks of one slot. ``shards`` holds the shard of each column they use."""

    def __init__(self, layouts_path: str, blocks: str, slot: int):
        self._layout = read_row(
            layouts_path, f"slot={slot}", "shards", "blocks", "places"
        )
        self._blocks = blocks
        self.shards = self._layout["shards"].values.to_numpy()

    def blocks(self) -> Iterator[tuple[pa.Array, np.ndarray, Block]]:
        """Yield each block's row keys, column indices within the bundle, and entries, one block at a time."""
        for block_id, col_indices in zip(
            self._layout["blocks"].as_py(), self._layout["places"].values, strict=True
        ):
            packed = read_row(self._blocks, f"block={block_id}", "row_keys", "entries")
            block = Block.from_bytes(packed["entries"].as_buffer())
            yield packed["row_keys"].values, np.frombuffer(
                col_indices.as_buffer(), np.int32
            ), block

    def products(
        self, load_shard: Callable[[int], np.ndarray], width: int, max_bytes: int
    ) -> Iterator[tuple[pa.Array, np.ndarray]]:
        """Yield each block's row keys and its product with a panel.

        ``load_shard(shard)`` returns the panel rows this bundle uses from that shard. About ``max_bytes`` of
        blocks and products are buffered at a time, while shards are loaded one by one.
        """
        index_in_shard = np.empty(len(self.shards), np.int32)
        for _, columns in group_indices_by_value(self.shards):
            index_in_shard[columns] = np.arange(len(columns))

        def multiply_and_flush() -> Iterator[tuple[pa.Array, np.ndarray]]:
            for shard in sorted(
                {shard for *_, submatrices in buffer for shard in submatrices}
            ):
                vectors = load_shard(shard)
                for _, product, submatrices in buffer:
                    if shard in submatrices:
                        rows, submatrix = submatrices.pop(shard)
                        product[rows] += submatrix @ vectors
            while buffer:
                yield buffer.pop(0)[:2]

        buffer, buffered_bytes = [], 0
        for keys, col_indices, block in self.blocks():
            submatrices = block.by_row.split(
                self.shards[col_indices], index_in_shard[col_indices]
            )
            buffer.append((keys, np.zeros((len(keys), width)), submatrices))
            buffered_bytes += 8 * len(keys) * width + sum(
                array.nbytes
                for rows, submatrix in submatrices.values()
                for array in (rows, *submatrix)
            )
            if buffered_bytes >= max_bytes:
                yield from multiply_and_flush()
                buffered_bytes = 0
        yield from multiply_and_flush()


class BlockedMatrices:
    """Block-partitioned matrices built from ``(group, row, column, weight)`` entries, one per zero-based ``group``.

    The rows of matrix ``g`` are hash-partitioned by key into ``blocks[g]`` blocks, and its columns into
    ``shards[g]`` shards. Blocks are grouped evenly into ``bundles[g]`` bundles, each sharing one copy of the data
    for its columns. A *slot* is a partition with at most one bundle and one shard. Keys may be of any sortable
    type. Each block depends only on its entries and is written to shared storage, so it survives executor loss.
    """

    def __init__(
        self,
        entries: DataFrame,
        blocks: Sequence[int],
        bundles: Sequence[int],
        shards: Sequence[int],
    ):
        self.spark = entries.sparkSession
        *slot_offsets, self.slot_count = accumulate(
            map(max, bundles, shards), initial=0
        )
        self.bundle_slots, self.shard_slots = (
            [
                offset + i
                for offset, count in zip(slot_offsets, counts)
                for i in range(count)
            ]
            for counts in (bundles, shards)
        )
        *block_offsets, block_count = accumulate(blocks, initial=0)
        self.row_type = get_column_type(entries, "row")
        self.column_type = get_column_type(entries, "column")
        self._sweeping = self.spark.newSession()
        for name, value in SWEEP_SETTINGS.items():
            self._sweeping.conf.set(name, value)

        fields = f"slot int, group int, column_keys array<{self.column_type}>, shards array<int>"
        schema = f"{fields}, block int, row_keys array<{self.row_type}>, entries binary"
        block_entries = entries.withColumn(
            "block", _hash_partition("row", block_offsets, blocks)
        )
        slot_columns = {
            "slot": _hash_partition("row", slot_offsets, bundles),
            "shard": _hash_partition("column", slot_offsets, shards),
        }
        passes = (
            df.withColumns(slot_columns).mapInArrow(_pack_block, schema)
            for df in _iter_block_passes(block_entries, blocks)
        )
        packed_blocks = self.save(next(passes), ("block",))
        with shuffle_cleanup(self.spark):
            for pass_blocks in passes:
                packed_blocks.append(pass_blocks)
        blocks_by_slot = self.to_slots(
            packed_blocks.rows.drop("row_keys", "entries")
        ).groupBy("slot")
        layouts = self.save(
            blocks_by_slot.applyInArrow(
                _build_bundle, f"{fields}, blocks array<int>, places array<binary>"
            )
        )
        self._layouts = self.spark.read.schema(fields).parquet(layouts.path)
        self._tables = packed_blocks, layouts
        self.bundles = self.to_slots(layouts.rows.select("slot", "group")).persist()
        self.open_bundle = partial(
            Bundle, self.location(layouts), self.location(packed_blocks)
        )

    def to_slots(self, df: DataFrame) -> DataFrame:
        """Repartition by ``slot``. Columns get new expression IDs to avoid ambiguity in self-joins."""
        return df.toDF(*df.columns).repartitionById(self.slot_count, "slot")

    def save(
        self, df: DataFrame, partition_by: tuple[str, ...] = ("slot",)
    ) -> ScratchTable:
        """Write ``df`` to shared storage, with one partition directory per row, for the sweep jobs to read."""
        with shuffle_cleanup(df.sparkSession):
            return ScratchTable(df, partition_by, self._sweeping)

    def location(self, table: ScratchTable) -> str:
        """Return the fully qualified path that tasks use to read a saved table."""
        return FileSystem(self.spark, table.path).qualified(table.path)

    def column_uses(self) -> DataFrame:
        """Return ``(group, bundle, slot, column)`` for each column a bundle uses, where ``slot`` locates its shard."""
        used_columns = inline(arrays_zip("shards", "column_keys")).alias(
            "slot", "column"
        )
        return self._layouts.select("group", col("slot").alias("bundle"), used_columns)

    def release(self) -> None:
        self.bundles.unpersist()
        for table in self._tables:
            table.discard()


def read_row(location: str, partition: str, *columns: str) -> dict[str, pa.Scalar]:
    """Read the single row in one partition directory of a saved table. Intended for use inside tasks."""
    fs, table_path = open_folder(location)
    table = pq.read_table(
        f"{table_path}/{partition}",
        columns=list(columns),
        filesystem=fs,
        use_threads=False,
    )
    return {column: table[column][0] for column in columns}


def to_single_list_array(values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays([0, len(values)], values)


def _hash_partition(key: str, offsets: Sequence[int], counts: Sequence[int]) -> Column:
    offset, count = (get(lit(list(values)), "group") for values in (offsets, counts))
    return (offset + pmod(xxhash64(key), count)).cast("int")


def _iter_block_passes(
    entries: DataFrame, block_counts: Sequence[int]
) -> Iterator[DataFrame]:
    """Yield the entries for each packing pass, with one partition per ``block``.

    The largest matrix determines the number of passes, so adding matrices does not add Spark jobs.
    """
    num_cores = entries.sparkSession.sparkContext.defaultParallelism
    block = col("block")
    num_blocks = sum(block_counts)
    num_passes = min(
        math.ceil(max(block_counts) / num_cores / BLOCKS_PER_CORE), MAX_PASSES
    )
    pass_size = num_cores * math.ceil(num_blocks / num_cores / num_passes)
    for start in range(0, num_blocks, pass_size):
        pass_entries = (
            entries.filter(expr(f"block div {pass_size}") == start // pass_size)
            if num_blocks > pass_size
            else entries
        )
        yield pass_entries.repartitionById(
            min(pass_size, num_blocks - start), block - start
        )


def _build_bundle(blocks: pa.Table) -> pa.Table:
    blocks = blocks.sort_by("block")
    keys, col_indices = factorize_keys(pc.list_flatten(blocks["column_keys"]))
    shards = np.empty(len(keys), np.int32)
    shards[col_indices] = pc.list_flatten(blocks["shards"]).to_numpy()
    end_offsets = pc.list_value_length(blocks["shards"]).to_numpy().cumsum()
    return pa.table(
        {
            "slot": blocks["slot"][:1],
            "group": blocks["group"][:1],
            "column_keys": to_single_list_array(keys),
            "shards": to_single_list_array(pa.array(shards)),
            "blocks": to_single_list_array(blocks["block"].combine_chunks()),
            "places": [
                [
                    indices.tobytes()
                    for indices in np.split(col_indices, end_offsets[:-1])
                ]
            ],
        }
    )


def _pack_block(partition: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if batches := list(partition):
        entries = pa.Table.from_batches(batches)
        row_keys, column_keys, block = build_block(entries)
        shards = np.asarray(entries["shard"])[
            lookup_indices(column_keys, entries["column"])
        ]
        yield pa.record_batch(
            {
                "slot": batches[0]["slot"][:1],
                "group": batches[0]["group"][:1],
                "column_keys": to_single_list_array(column_keys),
                "shards": to_single_list_array(pa.array(shards)),
                "block": batches[0]["block"][:1],
                "row_keys": to_single_list_array(row_keys),
                "entries": [block.to_bytes()],
            }
        )
