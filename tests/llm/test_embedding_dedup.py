import numpy as np
import pytest

from tests.helpers import assert_rows_equal, rows
from tests.llm.samples import reference_components
from undertone.llm.embedding_dedup import embedding_components
from undertone.llm.quantizer import Quantizer, unit_rows
from undertone.sources.tables import create_small_table

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<double>"


def make_similar_vectors(
    vectors: np.ndarray, cosines: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    noise = rng.standard_normal(vectors.shape)
    orthogonal = unit_rows(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosines[:, None] * vectors + np.sqrt(1 - cosines**2)[:, None] * orthogonal


def brute_force_adjacency(vectors: np.ndarray) -> np.ndarray:
    return (unit_rows(vectors) @ unit_rows(vectors).T >= 0.9) & ~np.eye(
        len(vectors), dtype=bool
    )


def test_estimates_stay_within_quantization_error_and_prune_most_pairs():
    vectors = unit_rows(np.random.default_rng(0).standard_normal((3000, 62)))
    quantizer = Quantizer.fit(vectors[:2000], lists=50, threshold=0.9, recall=0.99)
    list_ids, codes, errors = quantizer.encode(vectors)
    estimates = quantizer.estimate(list_ids, codes, vectors)
    assert quantizer.probes(vectors).sum(axis=1).mean() < 15 and codes.shape == (
        3000,
        16,
    )
    assert (np.abs(estimates - vectors @ vectors.T) <= errors[:, None] + 1e-5).all()
    assert np.mean(estimates + errors[:, None] >= 0.9) < 0.001


def test_high_recall_and_no_false_positives_near_threshold(spark):
    rng = np.random.default_rng(1)
    base_vectors = unit_rows(rng.standard_normal((2000, 64)))
    vectors = np.vstack(
        [
            base_vectors,
            3 * make_similar_vectors(base_vectors, rng.uniform(0.895, 0.91, 2000), rng),
        ]
    )
    components = rows(
        embedding_components(
            create_small_table(spark, enumerate(vectors.tolist()), EMBEDDINGS_SCHEMA),
            sample_size=2000,
        )
    )
    link_counts = np.array(
        [row["n_links"] for row in sorted(components, key=lambda row: row["vec_id"])]
    )
    exact_counts = brute_force_adjacency(vectors).sum(axis=1)
    assert (
        link_counts <= exact_counts
    ).all() and link_counts.sum() >= 0.97 * exact_counts.sum()


@pytest.mark.parametrize("shape", ["a third in one crowd", "few true dimensions"])
def test_recall_on_skewed_vector_distributions(spark, shape):
    rng = np.random.default_rng(3)
    vectors = rng.standard_normal((3000, 64))
    if shape == "a third in one crowd":
        vectors[:1000] = vectors[-1] + 0.02 * vectors[:1000]
    else:
        vectors = vectors[:, :5] @ vectors[:5]
    components = embedding_components(
        create_small_table(
            spark, enumerate(vectors.tolist()), "vec_id int, embedding array<float>"
        )
    )
    assert (
        0.99
        <= sum(row["n_links"] for row in rows(components))
        / brute_force_adjacency(vectors.astype("f4").astype("f8")).sum()
        <= 1
    )


@pytest.mark.parametrize("block_rows", [2048, 64])
def test_exhaustive_probing_matches_brute_force_on_clusters_and_chains(
    spark, block_rows
):
    rng = np.random.default_rng(2)
    chain = [unit_rows(rng.standard_normal((1, 16)))]
    for _ in range(40):
        chain.append(make_similar_vectors(chain[-1], np.array([0.92]), rng))
    cluster = rng.standard_normal(16) + 0.3 * rng.standard_normal((150, 16))
    vectors = rng.permutation(
        np.vstack(
            [*chain, cluster, cluster[:5].repeat(20, 0), rng.standard_normal((50, 16))]
        )
    )
    adjacency = brute_force_adjacency(vectors)
    component_ids = reference_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    embeddings = create_small_table(
        spark, enumerate(vectors.tolist()), EMBEDDINGS_SCHEMA
    )
    expected = [
        (vec_id, adjacency[vec_id].sum(), component_id, vec_id == component_id)
        for vec_id, component_id in component_ids.items()
    ]
    assert_rows_equal(
        embedding_components(embeddings, recall=1, block_rows=block_rows), expected
    )


def test_handles_invalid_vectors_mixed_dimensions_null_ids_and_duplicates(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ] * 2
    valid_2d_rows = [
        (20, [1e300, 0.0]),
        (21, [1e-300, 1e-301]),
        (21, [1e-300, 1e-301]),
        (None, [2.0, 0.0]),
        (22, [-1.0, 0.0]),
    ]
    valid_3d_rows = [(30, [1.0, 0.0, 0.0]), (31, [1.0, 0.1, 0.0])]
    embeddings = create_small_table(
        spark,
        [*enumerate(invalid_vectors), *valid_2d_rows, *valid_3d_rows],
        EMBEDDINGS_SCHEMA,
    )
    expected = [(vec_id, 0, vec_id, True) for vec_id in range(len(invalid_vectors))] + [
        (22, 0, 22, True),
        (30, 1, 30, True),
    ]
    expected += [
        (20, 3, 20, True),
        (21, 3, 20, False),
        (21, 3, 20, False),
        (None, 3, 20, False),
        (31, 1, 30, False),
    ]
    assert_rows_equal(
        embedding_components(
            embeddings.selectExpr("*", "0 AS vector", "0 AS node", "0 AS kept")
        ),
        expected,
    )
