"""Near-duplicate document detection using SimHash (Charikar 2002) and Golay-code fuzzy keys.

Fingerprints are deduplicated first, so exact duplicates collapse to one row. Distinct fingerprints are joined on
their bucket keys (see ``golay``), which finds every pair within the maximum distance. Hamming distance is verified
inside each bucket, and each task emits only a spanning forest of the verified edges. Skewed buckets are split into
tiles of bounded size.
"""

from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    lower,
    lpad,
    pmod,
    sequence,
    struct,
    to_json,
    xxhash64,
)

from undertone.llm.batches import with_summary_columns
from undertone.llm.columns import named
from undertone.llm.components import union_components, with_component_ids
from undertone.llm.golay import MAX_DISTANCE, GolayCode
from undertone.sources.scratch import materialize

SHINGLE_WORDS = 3
HASH_SEED = 42

# Larger buckets are hash-partitioned into blocks of about this size, and each pair of blocks is compared as one tile.
BLOCK_ROWS = 1000

BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)


def simhash_components(
    documents: DataFrame,
    shingle_size: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id)`` per row, labeling each component with its smallest ``doc_id``.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text shorter than ``shingle_size`` words
    forms a single shingle. Null or blank text has fingerprint 0 and is matched like any other; tied bits are set to 0.
    Duplicate rows are preserved. A component whose ids are all null has a null ``component_id``.
    """
    texts_df = documents.select(
        named(id_col).alias("doc_id"), named(text_col).alias("text")
    )
    hashed_df = materialize(
        with_simhash(texts_df, shingle_size).select(
            "doc_id", col("simhash").alias("node")
        )
    )
    nodes_df = materialize(
        hashed_df.groupBy("node").agg(F.min("doc_id").alias("first_id"))
    )
    components_df = with_component_ids(
        nodes_df, find_near_duplicate_edges(nodes_df.select("node"), max_distance)
    )
    hex_fingerprint = lower(lpad(F.hex("node"), 16, "0")).alias("fingerprint")
    return hashed_df.join(components_df, "node").select(
        "doc_id", hex_fingerprint, "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_size: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one row per connected component: the one with the smallest id, with nulls first.

    Ties are broken by a hash of the text, then a hash of the remaining columns. Exact duplicates collapse to one row.
    """
    row_struct = struct(*map(named, documents.columns))
    metadata_json = to_json(
        struct(*(named(name) for name in documents.columns if name != text_col))
    )
    row_key = struct(
        named(id_col).alias("id"),
        xxhash64(named(text_col)).alias("text"),
        F.hash(metadata_json).alias("row"),
    )
    keyed_df = documents.select(
        row_key.alias("doc_id"), named(text_col).alias("text"), row_struct.alias("row")
    )
    components_df = simhash_components(keyed_df, shingle_size, max_distance)
    representatives_df = materialize(
        components_df.filter("doc_id = component_id").groupBy("doc_id").count()
    )

    deduplicated_df = keyed_df.join(
        representatives_df.filter("count = 1"), "doc_id", "left_semi"
    ).select("row")
    if not representatives_df.filter("count > 1").isEmpty():
        duplicates_df = keyed_df.join(
            representatives_df.filter("count > 1"), "doc_id", "left_semi"
        )
        deduplicated_df = deduplicated_df.union(
            materialize(duplicates_df).dropDuplicates(["doc_id"]).select("row")
        )
    return deduplicated_df.select("row.*")


def with_simhash(
    documents: DataFrame, shingle_size: int = SHINGLE_WORDS, text_col: str = "text"
) -> DataFrame:
    """Add a ``simhash`` column holding the fingerprint of the full text as a signed integer."""
    if shingle_size < 1:
        raise ValueError("a shingle needs at least one word")

    def compute_fingerprints(texts: pa.Array) -> list:
        return [[_compute_simhash(text, shingle_size) for text in texts.to_pylist()]]

    text_bytes = coalesce(named(text_col).cast("string").cast("binary"), lit(b""))
    return with_summary_columns(
        documents, text_bytes, compute_fingerprints, "simhash bigint"
    )


def find_near_duplicate_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return edges between distinct fingerprints that yield the same components as all pairs within ``max_distance``."""
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"Golay keys cover distances from 0 to {MAX_DISTANCE}")
    keyed_df = fingerprints.mapInArrow(
        partial(_emit_bucket_keys, GolayCode()), "key bigint, fingerprint bigint"
    )
    shared_keys_df = keyed_df.groupBy("key").count().filter("count > 1")
    buckets_df = materialize(
        shared_keys_df.select("key", ceil(col("count") / block_rows).alias("blocks"))
    )

    block_id = pmod(xxhash64("fingerprint"), col("blocks"))
    other_block_id = col("other")
    tile_id = xxhash64(
        "key", least(block_id, other_block_id), greatest(block_id, other_block_id)
    )
    replicated_df = keyed_df.join(buckets_df, "key").withColumn(
        "other", explode(sequence(lit(0), col("blocks") - 1))
    )
    tiles_df = (
        replicated_df.groupBy(tile_id)
        .agg(collect_list("fingerprint").alias("members"))
        .select("members")
    )
    return tiles_df.mapInArrow(
        partial(_verify_candidate_pairs, max_distance), "first bigint, second bigint"
    ).distinct()


def _compute_simhash(text: bytes, shingle_size: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_size, len(words))))),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
    )
    # Building a histogram per byte position takes an eighth of the work of counting individual bits.
    bin_indices = hashes.view(np.uint8).reshape(-1, 8) + 256 * np.arange(8)
    bit_counts = (
        np.bincount(bin_indices.ravel(), minlength=8 * 256).reshape(8, 256)
        @ BYTE_TO_BITS
    )
    return (
        np.packbits(2 * bit_counts > len(hashes), bitorder="little").view("<i8").item()
    )


def _emit_bucket_keys(
    code: GolayCode, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        fingerprints = batch.column(0).to_numpy()
        keys, row_indices = code.keys(fingerprints)
        yield pa.record_batch([keys, fingerprints[row_indices]], ["key", "fingerprint"])


def _verify_candidate_pairs(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compare all pairs in each tile, vectorized across tiles, and yield a spanning forest of the matches per batch."""
    for batch in batches:
        tiles = batch.column(0)
        members = tiles.flatten().to_numpy()
        tile_sizes = tiles.value_lengths().to_numpy()
        nodes, node_indices = np.unique(members, return_inverse=True)
        bits = members.view(np.uint64)
        labels = np.arange(len(nodes))
        tile_ends = np.repeat(np.cumsum(tile_sizes), tile_sizes)
        positions = np.arange(len(members))
        offset = 1
        while (positions := positions[positions + offset < tile_ends[positions]]).size:
            matches = positions[
                np.bitwise_count(bits[positions] ^ bits[positions + offset])
                <= max_distance
            ]
            labels = union_components(
                labels, node_indices[matches], node_indices[matches + offset]
            )
            offset += 1
        has_parent = labels != np.arange(len(nodes))
        yield pa.record_batch(
            [nodes[has_parent], nodes[labels[has_parent]]], ["first", "second"]
        )
