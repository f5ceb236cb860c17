"""Pack tokenized documents into training sequences using best-fit decreasing bin packing.

A document is split only if it exceeds the context window, and then into full windows plus a remainder (Ding et al.
2024, "Fewer Truncations Improve Language Modeling"). The chunks are hash-partitioned into shards and sorted by Spark,
longest first. Each task streams through its shards and assigns each chunk to the fullest window that can hold it.
"""

from collections.abc import Iterator
from functools import partial
from math import ceil

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    greatest,
    inline,
    least,
    lit,
    pmod,
    repeat,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    unhex,
    xxhash64,
)
from pyspark.sql.types import StructType

from undertone.llm.bpe import ID_BYTES, id_to_bytes, id_count
from undertone.llm.columns import let, named, columns_except

WINDOW = 2048

# Large enough to fill nearly every gap, while keeping a shard's open windows within a few megabytes.
DOCUMENTS_PER_SHARD = 20_000

PLACEMENT_SCHEMA = "sequence_id bigint, offset bigint"


def chunk_documents(
    documents: DataFrame,
    eos_id: int | None,
    window: int = WINDOW,
    doc_id: str = "doc_id",
    ids: str = "ids",
) -> DataFrame:
    """Append ``eos_id`` to each document and split it into ``(doc_id, start, length, ids, doc_tokens)`` chunks.

    Null ``ids`` are treated as empty, so the document yields only ``eos_id``, or no chunk if ``eos_id`` is ``None``.
    Duplicate rows and rows with a null ``doc_id`` are chunked like any other.
    """
    if window < 1:
        raise ValueError("a window must hold at least one token")
    token_ids = concat(
        coalesce(named(ids), lit(b"")),
        lit(b"") if eos_id is None else id_to_bytes(eos_id),
    )

    def split_chunks(tokens: Column) -> Column:
        def build_chunk(start: Column) -> Column:
            return struct(
                start.alias("start"),
                least(id_count(tokens) - start, lit(window)).alias("length"),
                substring(
                    tokens, (start * ID_BYTES + 1).cast("int"), window * ID_BYTES
                ).alias("ids"),
                id_count(tokens).alias("doc_tokens"),
            )

        return transform(
            sequence(lit(0), greatest(id_count(tokens) - 1, lit(0)), lit(window)),
            build_chunk,
        )

    return documents.select(
        named(doc_id).alias("doc_id"), inline(let(token_ids, split_chunks))
    ).filter("length > 0")


def compute_shard_count(num_documents: int) -> int:
    return max(ceil(num_documents / DOCUMENTS_PER_SHARD), 1)


def pack_pieces(chunks: DataFrame, shards: int, window: int = WINDOW) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``(doc_id, start, length, ...)`` rows; other columns pass through.

    The chunks of a sequence are contiguous from offset 0. Sequence ids are unique but not consecutive. Chunks of
    equal length are placed in order of ``doc_id`` and ``start``, so the result does not depend on partitioning.
    Chunks with null or zero length are dropped; a chunk longer than the window raises an error.
    """
    placement_schema = StructType.fromDDL(PLACEMENT_SCHEMA)
    chunks = chunks.select(*columns_except(chunks, placement_schema.names)).filter(
        "length > 0"
    )
    # Until a chunk is packed, ``sequence_id`` holds its shard index.
    sharded = chunks.withColumn(
        "sequence_id", pmod(xxhash64("doc_id", "start", "length"), lit(shards))
    )
    sortable_columns = [
        named(name)
        for name, dtype in chunks.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    ordered = sharded.repartition("sequence_id").sortWithinPartitions(
        "sequence_id", desc("length"), "doc_id", "start", *sortable_columns
    )
    # ``mapInArrow`` cannot resolve names with dots, so the pass-through columns get positional aliases.
    aliases = [
        "length" if name.lower() == "length" else f"_{index}"
        for index, name in enumerate(chunks.columns)
    ]
    schema = StructType(chunks.toDF(*aliases).schema.fields + placement_schema.fields)
    packed = ordered.toDF(*aliases, "sequence_id").mapInArrow(
        partial(_pack_partition, window, shards), schema
    )
    return packed.toDF(*chunks.columns, *placement_schema.names)


def assemble_sequences(
    packed: DataFrame, pad_id: int, window: int = WINDOW
) -> DataFrame:
    """Return padded sequences as ``(sequence_id, ids, length, pieces)``, with document boundaries for masking."""
    chunks = sort_array(
        collect_list(struct("offset", "length", "doc_id", "start", "ids"))
    )
    sequences = packed.groupBy("sequence_id").agg(
        chunks.alias("parts"), F.sum("length").alias("length")
    )
    padding = unhex(
        repeat(F.hex(id_to_bytes(pad_id)), (window - col("length")).cast("int"))
    )
    content = aggregate("parts.ids", lit(b""), lambda acc, x: concat(acc, x))
    boundaries = transform("parts", lambda chunk: chunk.dropFields("ids"))
    return sequences.select(
        "sequence_id",
        concat(content, padding).alias("ids"),
        "length",
        boundaries.alias("pieces"),
    )


class OpenWindows:
    """The open windows of one shard, indexed by remaining capacity in a segment tree.

    Each node stores the maximum remaining capacity in its subtree, so the best fit is found in one descent.
    """

    def __init__(self, window: int):
        self._window, self._opened = window, 0
        self._leaves = 1 << (window - 1).bit_length()
        self._most_room = [0] * (2 * self._leaves)
        self._with_room = [[] for _ in range(window)]

    def place(self, length: int) -> tuple[int, int]:
        """Allocate ``length`` tokens in the best-fit window, or in a new one; return the window index and offset."""
        if length > self._window:
            raise ValueError(
                f"a piece of {length} tokens does not fit a window of {self._window}"
            )
        if self._most_room[1] >= length:
            capacity = self._tightest(length)
            window_idx = self._with_room[capacity].pop()
            self._refresh(capacity)
        else:
            capacity, window_idx = self._window, self._opened
            self._opened += 1
        if capacity > length:
            self._with_room[capacity - length].append(window_idx)
            self._refresh(capacity - length)
        return window_idx, self._window - capacity

    def _tightest(self, length: int) -> int:
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._most_room[2 * node] < length)
        return node - self._leaves

    def _refresh(self, capacity: int) -> None:
        node = self._leaves + capacity
        max_capacity = capacity if self._with_room[capacity] else 0
        while node and self._most_room[node] != max_capacity:
            self._most_room[node] = max_capacity
            node, max_capacity = node // 2, max(max_capacity, self._most_room[node ^ 1])


def _pack_partition(
    window: int, shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    current_shard, windows = None, None
    for batch in batches:
        sequence_ids, offsets = [], []
        for shard, length in zip(
            batch["sequence_id"].to_pylist(), batch["length"].to_pylist()
        ):
            if shard != current_shard:
                current_shard = shard
                windows = OpenWindows(window)
            window_idx, offset = windows.place(length)
            sequence_ids.append(window_idx * shards + shard)
            offsets.append(offset)
        packed = batch.drop_columns("sequence_id").append_column(
            "sequence_id", pa.array(sequence_ids, pa.int64())
        )
        yield packed.append_column("offset", pa.array(offsets, pa.int64()))
