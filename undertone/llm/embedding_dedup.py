"""Near-duplicate embedding detection using product quantisation.

1. Identical vectors are deduplicated. Each distinct vector is indexed as a *member* of its nearest inverted list.
2. Its compact code, rather than the full vector, is sent as a query (*visitor*) to each list it probes, where table
   lookups estimate its cosine similarity to the members. The estimate is accurate to within the code's quantisation
   error, so pairs that fall below the threshold by more than that can be pruned without losing matches.
3. Full vectors are fetched only for shortlisted candidates and reranked by exact cosine similarity. Each task
   returns link counts and a spanning forest instead of the matching pairs.

Each list's members and visitors are hash-partitioned into blocks. Blocks are compared in pairs (*tiles*), whose size
stays bounded even when the lists are skewed.
"""

from collections.abc import Iterator
from functools import partial, reduce
from math import isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count_if,
    exists,
    explode,
    first,
    forall,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    struct,
    xxhash64,
)

from undertone.linalg.arrays import to_matrix
from undertone.linalg.products import get_column_type
from undertone.llm.batches import (
    to_binary_array,
    get_bytes_and_offsets,
    lengths_to_offsets,
)
from undertone.llm.columns import named
from undertone.llm.components import union_components, with_component_ids
from undertone.llm.quantizer import ROUNDING, Quantizer, unit_rows
from undertone.sources.scratch import materialize
from undertone.sources.tables import create_small_table

THRESHOLD = 0.9
TARGET_RECALL = 0.99
SAMPLE_SIZE = 32_768
BLOCK_ROWS = 2048

# Approximate number of sampled vectors needed to fit each centroid reliably.
SAMPLE_PER_LIST = 8

TILE_KEYS = ["list", "member_block", "visitor_block"]
SHORTLIST_SCHEMA = (
    "list int, member_block int, visitor_block int, node bigint, is_member boolean"
)
LINKS_SCHEMA = "node bigint, links bigint, reaches bigint"


def embedding_components(
    embeddings: DataFrame,
    threshold: float = THRESHOLD,
    recall: float = TARGET_RECALL,
    sample_size: int = SAMPLE_SIZE,
    block_rows: int = BLOCK_ROWS,
    vec_id: str = "vec_id",
    embedding: str = "embedding",
) -> DataFrame:
    """Return ``(vec_id, n_links, component_id, kept)`` per row, linking rows with cosine similarity >= ``threshold``.

    There are no false positives. ``recall`` is the target for pairs exactly at the threshold and is exceeded for more
    similar pairs; a recall of 1 probes every list. The quantiser is fitted on at most ``sample_size`` distinct vectors,
    sampled by hash, but all rows are indexed. Above 16 million vectors, increase ``sample_size`` to keep lists short.

    Vectors that are null, empty or zero, or contain null or non-finite values, are never linked. Neither are vectors
    of different dimensions. Duplicate rows count as separate vectors linked to each other. A row with a null id counts
    towards links, but ``component_id`` is null only if the component has no other id.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    # Upcast float32 inside the tasks rather than here, to halve the bytes stored and shuffled.
    is_float32 = embeddings.select(named(embedding)).dtypes[0][1] == "array<float>"
    spark = embeddings.sparkSession
    vector = named(embedding).cast("array<float>" if is_float32 else "array<double>")
    input_df = embeddings.select(
        named(vec_id).alias("vec_id"),
        vector.alias("vector"),
        _is_valid_vector(vector).alias("usable"),
    )
    valid_df = input_df.filter("usable").withColumn(
        "digest", struct(xxhash64("vector"), F.hash("vector"))
    )
    distinct_df = valid_df.groupBy("digest").agg(
        first("vector").alias("vector"),
        F.min("vec_id").alias("first_id"),
        F.count("*").alias("copies"),
    )
    nodes = materialize(distinct_df.withColumn("node", monotonically_increasing_id()))

    link_dfs = [create_small_table(spark, [], LINKS_SCHEMA)]
    for dim, count in (
        nodes.groupBy(size("vector")).count().filter("count > 1").collect()
    ):
        same_dim_nodes = nodes.filter(size("vector") == dim)
        sample = _to_unit_matrix(
            same_dim_nodes.orderBy("digest")
            .select("vector")
            .limit(sample_size)
            .toArrow()
        )
        num_lists = max(min(isqrt(count), len(sample) // SAMPLE_PER_LIST), 1)
        link_dfs.append(
            _find_links(
                same_dim_nodes,
                Quantizer.fit(sample, num_lists, threshold, recall),
                threshold,
                block_rows,
            )
        )
    links = materialize(reduce(DataFrame.union, link_dfs))

    link_counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    components = with_component_ids(
        nodes.drop("vector").join(link_counts, "node", "left"),
        links.select("node", "reaches"),
    )
    n_links = coalesce("links", lit(0)) + col("copies") - 1
    labelled_df = valid_df.join(components, "digest").select(
        "vec_id", n_links.alias("n_links"), "component_id"
    )
    result_df = labelled_df.union(
        input_df.filter("NOT usable").select("vec_id", lit(0), "vec_id")
    )
    return result_df.withColumn("kept", col("vec_id").eqNullSafe(col("component_id")))


def _is_valid_vector(vector: Column) -> Column:
    is_finite = forall(vector, lambda x: F.abs(x) < float("inf"))
    return coalesce(is_finite & exists(vector, lambda x: x != 0), lit(False))


def _find_links(
    nodes: DataFrame, quantizer: Quantizer, threshold: float, block_rows: int
) -> DataFrame:
    """Return ``LINKS_SCHEMA`` rows with each node's link count and local component root per tile."""
    vector_type = get_column_type(nodes, "vector")
    schema = f"node bigint, vector {vector_type}, copies bigint, home int, probed array<int>, code binary, error float"
    index = materialize(
        nodes.select("node", "vector", "copies").mapInArrow(
            partial(_index_batches, quantizer), schema
        )
    )
    members = index.select(col("home").alias("list"), "node", "vector")
    visitors = index.select(
        explode("probed").alias("list"), "node", "home", "code", "error"
    )

    # Small enough to broadcast: at most one row per quantiser centroid.
    block_counts = visitors.groupBy("list").agg(
        ceil(count_if(col("home") == col("list")) / block_rows)
        .cast("int")
        .alias("member_blocks"),
        ceil(F.count("*") / block_rows).cast("int").alias("visitor_blocks"),
    )
    block_counts = broadcast(block_counts.filter("member_blocks > 0"))

    def assign_tiles(df: DataFrame, hash_col: str, explode_col: str) -> DataFrame:
        bucketed_df = df.join(block_counts, "list").withColumn(
            hash_col, pmod(F.hash("node"), col(f"{hash_col}s"))
        )
        replicated_df = bucketed_df.withColumn(
            explode_col, explode(sequence(lit(0), col(f"{explode_col}s") - 1))
        )
        return replicated_df.drop("member_blocks", "visitor_blocks")

    def shortlist(tile: pa.Table) -> pa.Table:
        return _shortlist_candidates(tile, quantizer, threshold)

    def rerank(tile: pa.Table) -> pa.Table:
        return _rerank(tile, threshold)

    members = assign_tiles(
        members.withColumn("is_member", lit(True)), "member_block", "visitor_block"
    )
    visitors = assign_tiles(
        visitors.withColumn("is_member", lit(False)), "visitor_block", "member_block"
    )
    tiles = members.unionByName(visitors, allowMissingColumns=True).groupBy(*TILE_KEYS)
    candidates = tiles.applyInArrow(shortlist, SHORTLIST_SCHEMA).join(
        index.drop("code", "error"), "node"
    )
    return candidates.groupBy(*TILE_KEYS).applyInArrow(rerank, LINKS_SCHEMA)


def _index_batches(
    quantizer: Quantizer, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in (
        batch[start : start + BLOCK_ROWS]
        for batch in batches
        for start in range(0, len(batch), BLOCK_ROWS)
    ):
        vectors = _to_unit_matrix(pa.table(chunk))
        (list_ids, codes, errors), probe_mask = quantizer.encode(
            vectors
        ), quantizer.probes(vectors)
        index_cols = {
            "home": list_ids.astype(np.int32),
            "probed": pa.ListArray.from_arrays(
                lengths_to_offsets(probe_mask.sum(axis=1)),
                probe_mask.nonzero()[1].astype(np.int32),
            ),
            "code": to_binary_array(
                codes, np.arange(len(codes) + 1) * codes.shape[1]
            ).cast(pa.binary()),
            "error": errors,
        }
        yield pa.record_batch(
            [*chunk.columns, *index_cols.values()], [*chunk.schema.names, *index_cols]
        )


def _shortlist_candidates(
    tile: pa.Table, quantizer: Quantizer, threshold: float
) -> pa.Table:
    """Return the visitors and members that may have a match in this tile, based on estimated similarity."""
    visitors, members = _split_visitors_and_members(tile)
    is_candidate = np.zeros((len(visitors), len(members)), bool)
    if is_candidate.size:
        codes = get_bytes_and_offsets(visitors["code"].combine_chunks())[0].reshape(
            len(visitors), -1
        )
        estimates = quantizer.estimate(
            visitors["home"].to_numpy(), codes, _to_unit_matrix(members)
        )
        is_candidate = (
            estimates >= threshold - ROUNDING - visitors["error"].to_numpy()[:, None]
        )
        is_candidate &= (
            visitors["node"].to_numpy()[:, None] != members["node"].to_numpy()
        )
    candidates = pa.concat_tables(
        [
            visitors.filter(is_candidate.any(axis=1)),
            members.filter(is_candidate.any(axis=0)),
        ]
    )
    return candidates.select([*TILE_KEYS, "node", "is_member"])


def _rerank(tile: pa.Table, threshold: float) -> pa.Table:
    """Link candidates by exact cosine similarity.

    If two vectors probe each other's lists, the pair is counted only where the visitor has the lower node id.
    """
    visitors, members = _split_visitors_and_members(tile)
    visitor_nodes = visitors["node"].to_numpy()
    member_nodes = members["node"].to_numpy()
    visitor_list_ids = visitors["home"].to_numpy()
    member_probes = pc.list_flatten(members["probed"]).to_numpy()
    probed_by = np.zeros(
        (max(visitor_list_ids.max(), member_probes.max()) + 1, len(members)), bool
    )
    probed_by[member_probes, pc.list_parent_indices(members["probed"]).to_numpy()] = (
        True
    )
    is_canonical_pair = (visitor_nodes[:, None] < member_nodes) | ~probed_by[
        visitor_list_ids
    ]
    is_linked = is_canonical_pair & (
        _to_unit_matrix(visitors) @ _to_unit_matrix(members).T >= threshold
    )

    nodes = np.concatenate([visitor_nodes, member_nodes])
    link_counts = np.concatenate(
        [
            is_linked @ members["copies"].to_numpy(),
            visitors["copies"].to_numpy() @ is_linked,
        ]
    )
    visitor_indices, member_indices = np.nonzero(is_linked)
    roots = nodes[
        union_components(
            np.arange(len(nodes)), visitor_indices, len(visitors) + member_indices
        )
    ]
    return pa.table({"node": nodes, "links": link_counts, "reaches": roots}).filter(
        link_counts > 0
    )


def _split_visitors_and_members(tile: pa.Table) -> tuple[pa.Table, pa.Table]:
    is_member = tile["is_member"].to_numpy()
    return tile.filter(~is_member), tile.filter(is_member)


def _to_unit_matrix(table: pa.Table) -> np.ndarray:
    return unit_rows(to_matrix(table["vector"]).astype(np.float64))
