import re
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tests.helpers import assert_rows_equal, collect_sorted_rows
from tests.llm.samples import DOCUMENTS_SCHEMA, reference_components
from undertone.llm import queries
from undertone.llm.golay import ABSENT, GolayCode
from undertone.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicate_edges,
    simhash_components,
)
from undertone.sources.tables import create_small_table


def reference_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingle_starts = range(max(len(words) - 2, 1) if words else 0)
    hashes = [
        xxh64_intdigest(" ".join(words[start : start + 3]).encode(), 42)
        for start in shingle_starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def test_words_have_one_or_six_nearby_codewords():
    counts = (GolayCode().nearby(np.arange(2048)) != ABSENT).sum(axis=1)
    assert np.bincount(counts).tolist() == [0, 1 + 23 + 253, 0, 0, 0, 0, 1771]


def test_fingerprints_within_hamming_distance_three_share_a_key():
    code = GolayCode()
    flip_masks = [
        sum(1 << bit for bit in bits)
        for count in range(4)
        for bits in combinations(range(64), count)
    ]
    flip_masks = np.array(flip_masks, np.uint64).view(np.int64)
    for fingerprint in [0, -1, *np.random.default_rng(0).integers(-(2**63), 2**63, 14)]:
        keys, row_indices = code.keys(fingerprint ^ flip_masks)
        assert len(
            np.unique(row_indices[np.isin(keys, keys[row_indices == 0])])
        ) == len(flip_masks)


def test_key_collisions_are_rare_for_random_fingerprints():
    keys, _ = GolayCode().keys(
        np.random.default_rng(0).integers(-(2**63), 2**63, 20_000)
    )
    assert len(keys) - len(np.unique(keys)) < 100


@pytest.mark.parametrize(("max_distance", "block_rows"), [(3, 1000), (3, 4), (1, 1000)])
def test_edges_yield_same_connected_components_as_brute_force(
    spark, max_distance, block_rows
):
    rng = np.random.default_rng(1)
    flip_masks = (
        np.packbits(rng.random((600, 64)) < 0.05, axis=1).view(np.int64).ravel()
    )
    nodes = np.unique(
        rng.choice(rng.integers(-(2**63), 2**63, 3), 600) ^ flip_masks
    ).tolist()
    edges = collect_sorted_rows(
        find_near_duplicate_edges(
            create_small_table(spark, zip(nodes), "node bigint"),
            max_distance,
            block_rows,
        )
    )
    reference_edges = [
        pair for pair in combinations(nodes, 2) if distance(*pair) <= max_distance
    ]
    assert reference_edges and reference_components(
        nodes, edges
    ) == reference_components(nodes, reference_edges)


def test_corpus_dedup_matches_brute_force(spark, corpus, texts):
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in texts.items()}
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if distance(fingerprints[a], fingerprints[b]) <= 3
    ]
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", component_id)
        for doc_id, component_id in reference_components(fingerprints, edges).items()
    ]
    assert_rows_equal(queries.deduplicate_by_simhash(spark, corpus), expected)


def test_keeps_one_row_per_component_regardless_of_ids_and_extra_columns(spark):
    rows = [
        *[(5, "a b c d", "x")] * 3,
        (6, "A  b c d", "y"),
        (7, None, "z"),
        (8, "", "z"),
        (None, "e f g h", None),
        (9, "e f g h", "w"),
        (9, "the same id on another text", "v"),
    ]
    documents = create_small_table(spark, rows, f"{DOCUMENTS_SCHEMA}, simhash string")
    assert_rows_equal(
        drop_near_duplicates(documents), [rows[0], rows[4], rows[6], rows[8]]
    )
    expected = [(5, 5)] * 3 + [(6, 5), (7, 7), (8, 7), (None, 9), (9, 9), (9, 9)]
    assert_rows_equal(simhash_components(documents).drop("fingerprint"), expected)
