"""Exact cosine similarity between a table of query vectors and a table of item vectors.

``queries`` has a ``vector`` and any number of key columns; ``items`` has a single key and a ``vector``.
All pairs are scored within tasks, and the items are scanned once without a shuffle. Queries are broadcast if they
fit the broadcast limit; otherwise they are written to the shared folder, and tasks read them in blocks.
"""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.dataset as ds
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    desc,
    explode,
    greatest,
    lit,
    pmod,
    rint,
    sequence,
    struct,
    when,
    xxhash64,
)

from undertone.limits import BROADCAST_BYTES, estimate_row_bytes
from undertone.linalg.cosines import (
    HISTOGRAM_BINS,
    NO_SCORE,
    SCORE_DECIMALS,
    TIE_SLACK,
    top_k_pairs,
    pairs_above_threshold,
    score_histograms,
)
from undertone.linalg.products import get_column_type
from undertone.operators.ranking import (
    SHALLOW_DEPTH,
    Order,
    score_desc,
    number_rows,
    top_n_per_group,
)
from undertone.sources.files import FileSystem, open_folder
from undertone.sources.scratch import ScratchTable, materialize, scratch_broadcast

Kernel = Callable[[pa.Table, Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]

# Columns that are used for scoring and are not part of a query or item key.
NON_KEY_COLUMNS = ("vector", "depth", "floor", "cell", "bytes")

# Task memory required per buffered hit.
HIT_BYTES = 24

READ_ROWS = 1024


def key_columns(df: DataFrame) -> list[str]:
    return [column for column in df.columns if column not in NON_KEY_COLUMNS]


def hit_order(item_key: str) -> Order:
    """Order by rounded score descending, breaking ties (such as between duplicates) by item key."""
    return [score_desc("score", SCORE_DECIMALS), item_key]


def cosine_scores(
    queries: DataFrame, items: DataFrame, min_score: float | None = None
) -> DataFrame:
    """Return the cosine ``score`` of every query-item pair, or null where either vector is near zero.

    If ``min_score`` is set, return only the pairs whose rounded score reaches it.
    """
    threshold = NO_SCORE if min_score is None else min_score - TIE_SLACK
    pairs = _score_pairs(
        _with_estimated_bytes(materialize(queries).withColumn("floor", lit(threshold))),
        items,
        pairs_above_threshold,
    )
    if min_score is None:
        return pairs
    return pairs.filter(
        rint(col("score") * 10.0**SCORE_DECIMALS)
        >= round(min_score * 10**SCORE_DECIMALS)
    )


def find_nearest_neighbors(queries: DataFrame, items: DataFrame) -> DataFrame:
    """Return the ``depth`` nearest items for each query, with ``score`` and ``rank``.

    If both tables have a ``cell`` column, a query is compared only with the items in its assigned cells.
    """
    query_keys, (item_key,) = key_columns(queries), key_columns(items)
    depth = col("depth")
    is_shallow = col("depth") <= SHALLOW_DEPTH
    queries = materialize(
        queries.filter(depth >= 1).withColumn("depth", depth.cast("bigint"))
    )
    # "wanted" is a copy of the depth that is treated as a key column, so it propagates to every scored pair.
    queries = _with_estimated_bytes(
        queries.withColumn("wanted", depth),
        when(is_shallow, HIT_BYTES * depth).otherwise(0),
    )
    max_depth, query_bytes = queries.agg(F.max(depth), F.sum("bytes")).first()

    pairs = _score_pairs(queries.filter(is_shallow), items, top_k_pairs, query_bytes)
    hits = top_n_per_group(
        pairs, query_keys, hit_order(item_key), min(max_depth or 1, SHALLOW_DEPTH)
    )
    if max_depth and max_depth > SHALLOW_DEPTH:
        pairs = _score_pairs(
            _with_score_thresholds(queries.filter(~is_shallow), items),
            items,
            pairs_above_threshold,
            query_bytes,
        )
        hits = hits.unionByName(
            number_rows(materialize(pairs), hit_order(item_key), query_keys)
        )
    return hits.filter("rank <= wanted").select(
        *query_keys, col("rank").cast("int"), item_key, "score"
    )


def _with_estimated_bytes(df: DataFrame, state_bytes: Column | int = 0) -> DataFrame:
    """Add ``bytes``, the estimated task memory for each row and its kernel state."""
    return df.withColumn("bytes", estimate_row_bytes(df) + state_bytes)


def _with_score_thresholds(queries: DataFrame, items: DataFrame) -> DataFrame:
    """Add ``floor``, a histogram-based score threshold that retains enough items for each query.

    Used when a query's hits are too many to buffer in a task.
    """
    query_keys = key_columns(queries)
    bins = _apply_kernel(
        _with_estimated_bytes(queries, 8 * HISTOGRAM_BINS),
        items,
        score_histograms,
        "floor double, items bigint",
    )
    bins = bins.groupBy(*query_keys, "floor").agg(F.sum("items").alias("items"))
    count_above = F.sum("items").over(
        Window.partitionBy(*query_keys).orderBy(desc("floor"))
    ) - col("items")
    top_bins = bins.withColumn("better", count_above).filter("better < wanted")
    return queries.join(
        top_bins.groupBy(*query_keys).agg((F.min("floor") - TIE_SLACK).alias("floor")),
        query_keys,
    )


def _score_pairs(
    queries: DataFrame, items: DataFrame, kernel: Kernel, query_bytes: int | None = None
) -> DataFrame:
    (item_key,) = key_columns(items)
    pairs = _apply_kernel(
        queries,
        items,
        kernel,
        f"item {get_column_type(items, item_key)}, score double",
        query_bytes,
    )
    return pairs.withColumnRenamed("item", item_key)


def _apply_kernel(
    queries: DataFrame,
    items: DataFrame,
    kernel: Kernel,
    output_fields: str,
    query_bytes: int | None = None,
) -> DataFrame:
    """Apply a kernel to every query-item pair exactly once.

    ``query_bytes`` is an upper bound on the sum of the queries' ``bytes``; it is computed if not provided.
    """
    spark = queries.sparkSession
    max_bytes = BROADCAST_BYTES.of(queries.sparkSession)
    query_keys = key_columns(queries)
    queries = queries.select(
        struct(*query_keys).alias("query"), *queries.drop(*query_keys).columns
    )
    items = items.withColumnRenamed(key_columns(items)[0], "item")
    schema = f"query {get_column_type(queries, 'query')}, {output_fields}"
    num_blocks = greatest(ceil(F.sum("bytes") / max_bytes), lit(1))

    if "cell" in queries.columns:
        query_blocks = queries.groupBy("cell").agg(num_blocks.alias("query_blocks"))
        block_counts = materialize(
            query_blocks.join(
                _with_estimated_bytes(items)
                .groupBy("cell")
                .agg(num_blocks.alias("item_blocks")),
                "cell",
            )
        )
        results = _apply_kernel_in_blocks(
            queries.join(block_counts, "cell"),
            items.join(block_counts, "cell"),
            kernel,
            schema,
        )
    elif (query_bytes or queries.agg(F.sum("bytes")).first()[0] or 0) > max_bytes:
        results = _apply_kernel_map_side(queries, items, kernel, schema)
    else:
        broadcast_queries = scratch_broadcast(spark, queries.toArrow().combine_chunks())
        results = items.mapInArrow(
            lambda batches: kernel(broadcast_queries.value, batches), schema
        )
    return results.select("query.*", *results.columns[1:])


def _apply_kernel_map_side(
    queries: DataFrame, items: DataFrame, kernel: Kernel, schema: str
) -> DataFrame:
    """Apply a kernel as a block nested loop: each task buffers one item block at a time and streams the queries."""
    max_bytes = BROADCAST_BYTES.of(queries.sparkSession)
    path = ScratchTable(queries).path
    qualified_path = FileSystem(queries.sparkSession, path).qualified(path)

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, folder = open_folder(qualified_path)
        query_dataset = ds.dataset(folder, filesystem=filesystem)
        for item_block in _blocks(batches, max_bytes, lambda batch: batch.nbytes):
            query_batches = query_dataset.to_batches(
                batch_size=READ_ROWS, use_threads=False, fragment_readahead=1
            )
            for query_block in _blocks(
                query_batches, max_bytes, lambda batch: pc.sum(batch["bytes"]).as_py()
            ):
                yield from kernel(
                    pa.Table.from_batches(query_block).combine_chunks(), item_block
                )

    return items.mapInArrow(score_partition, schema)


def _blocks(
    batches: Iterable[pa.RecordBatch],
    target_bytes: int,
    size_of: Callable[[pa.RecordBatch], int],
) -> Iterator[list[pa.RecordBatch]]:
    block, block_bytes = [], 0
    for batch in filter(len, batches):
        block.append(batch)
        if (block_bytes := block_bytes + size_of(batch)) >= target_bytes:
            yield block
            block, block_bytes = [], 0
    if block:
        yield block


def _apply_kernel_in_blocks(
    queries: DataFrame, items: DataFrame, kernel: Kernel, schema: str
) -> DataFrame:
    """Apply a kernel to every pair of query and item blocks within each ``cell``.

    Both tables must have ``query_blocks`` and ``item_blocks``, the block counts for the row's cell.
    """

    def score_block_pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches)
        is_item = pc.is_valid(table["item"])
        yield from kernel(
            table.filter(pc.invert(is_item)),
            table.filter(is_item).combine_chunks().to_batches(10_000),
        )

    def replicate_across_blocks(df: DataFrame, side: str, other_side: str) -> DataFrame:
        block_id = pmod(xxhash64(side), col(f"{side}_blocks")).alias(f"{side}_block")
        other_block_ids = explode(
            sequence(lit(0), col(f"{other_side}_blocks") - 1)
        ).alias(f"{other_side}_block")
        return df.select("*", block_id, other_block_ids).drop(
            "bytes", "query_blocks", "item_blocks"
        )

    combined = replicate_across_blocks(queries, "query", "item").unionByName(
        replicate_across_blocks(items, "item", "query"), allowMissingColumns=True
    )
    return combined.groupBy("cell", "query_block", "item_block").applyInArrow(
        score_block_pair, schema
    )
