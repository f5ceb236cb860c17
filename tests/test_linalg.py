import time
from functools import reduce
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import DataFrame

from tests.helpers import assert_rows_equal, get_query_plan, rows
from undertone.limits import BROADCAST_BYTES, TASK_ROWS
from undertone.linalg import panels, products
from undertone.linalg.arrays import to_matrix
from undertone.linalg.lanczos import (
    Projection,
    gram_product,
    leading_eigenpairs,
    panel_width,
)
from undertone.linalg.matrix import BlockedMatrices
from undertone.linalg.panels import Panels, MatrixSize, open_panels, random_vector
from undertone.linalg.products import sum_batch_matrices, weighted_sums
from undertone.linalg.sparse import Block, SparseRows, build_block
from undertone.linalg.svd import (
    CONVERGED_TOLERANCE,
    Factors,
    MatrixShape,
    should_iterate_on_documents,
    may_miss_repeated_singular_values,
    singular_triplets,
    choose_basis_capacity,
    truncated_svd,
)
from undertone.sources.scratch import ScratchTable, materialize
from undertone.sources.tables import create_small_table


class DensePanels:
    """In-memory fake of the sharded panels, for testing the solver quickly on many matrices."""

    def __init__(self, matrix: np.ndarray, width: int):
        self.block = Block(matrix, matrix.T)
        self.panels = [
            np.random.default_rng(0).uniform(-1, 1, (matrix.shape[1], width))
        ]

    def sweep(self, step, kernel, measure, replace):
        new_panels = step(0, self.panels)
        self.panels = [
            *([] if replace else self.panels[:-1]),
            np.hstack(new_panels),
            kernel(self.block, new_panels[-1]),
        ]
        return {0: measure(self.panels)}


def lanczos_svd(
    matrix: np.ndarray, rank: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    for width in (panel_width(rank), rank):
        dense = DensePanels(matrix, width)
        projection = Projection(matrix.shape[1], np.full(width, matrix.shape[1] ** 0.5))
        (eigenpairs,) = leading_eigenpairs(
            dense, [projection], rank, width, CONVERGED_TOLERANCE
        )
        sigma, column_coeffs, row_coeffs = singular_triplets(
            eigenpairs, by_document=True
        )
        if not may_miss_repeated_singular_values(sigma, rank, width):
            break
    return (
        sigma,
        matrix @ (np.hstack(dense.panels) @ row_coeffs),
        np.hstack(dense.panels) @ column_coeffs,
    )


def make_sparse_matrix(num_terms: int, num_documents: int, seed: int = 0) -> np.ndarray:
    rng = np.random.default_rng(seed)
    return rng.poisson(0.3, (num_terms, num_documents)) * rng.random((num_terms, 1))


def to_coo_table(matrix: np.ndarray) -> pa.Table:
    """Convert a matrix to a COO table with non-contiguous IDs. Explicit zeros preserve empty rows and columns."""
    mask = matrix != 0
    mask[0, :] = mask[:, 0] = True
    term_indices, doc_indices = np.nonzero(mask)
    terms = [f"term{index:04d}" for index in term_indices]
    return pa.table(
        {
            "term": terms,
            "doc_id": 10**12 + 7 * doc_indices,
            "weight": matrix[mask].astype(float),
        }
    )


def assert_is_svd(
    matrix: np.ndarray, rank: int, sigma: np.ndarray, u: np.ndarray, v: np.ndarray
) -> None:
    expected = np.linalg.svd(matrix, compute_uv=False)[:rank]
    np.testing.assert_allclose(
        sigma, expected[expected > 1e-6 * expected[0]], rtol=1e-7
    )
    for factor in (u, v):
        np.testing.assert_allclose(factor.T @ factor, np.eye(len(sigma)), atol=1e-7)
    np.testing.assert_allclose(matrix @ v / sigma, u, atol=1e-6)
    np.testing.assert_allclose(matrix.T @ u / sigma, v, atol=1e-6)


def svd_to_arrays(svd: Factors) -> list[np.ndarray]:
    tables = svd.term_vectors.toArrow(), svd.document_vectors.toArrow()
    return [
        svd.sigma,
        *(
            to_matrix(table.sort_by(table.column_names[0])["vector"])
            for table in tables
        ),
    ]


def assert_distributed_svd(spark, matrix: np.ndarray, rank: int) -> None:
    with truncated_svd(spark.createDataFrame(to_coo_table(matrix)), rank) as svd:
        assert_is_svd(matrix, rank, *svd_to_arrays(svd))


EDGE_CASE_MATRICES = {
    "rank below the one asked for": (np.array([[1, 1, 0, 0], [0, 0, 0, 2]]), 3),
    "many copies of few columns": (np.tile(make_sparse_matrix(300, 5), 80), 40),
    "all values equal": (np.eye(150), 100),
    "a value repeated more often than a panel is wide": (
        np.diag([*range(1, 300), *[290] * 60]),
        100,
    ),
    "values over four orders of magnitude": (
        make_sparse_matrix(200, 120) * np.logspace(0, -4, 120),
        110,
    ),
    "restarts": (make_sparse_matrix(900, 700), 30),
    "one entry": (np.array([[3]]), 5),
    "only zeros": (np.zeros((4, 3)), 2),
}


@pytest.mark.parametrize("case", EDGE_CASE_MATRICES)
def test_lanczos_svd_handles_edge_cases(case):
    matrix, rank = EDGE_CASE_MATRICES[case]
    assert_is_svd(matrix, rank, *lanczos_svd(matrix, rank))


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(
    st.integers(1, 150), st.integers(1, 150), st.integers(1, 60), st.integers(0, 1000)
)
def test_lanczos_svd_handles_arbitrary_shapes(terms, documents, rank, seed):
    matrix = np.ceil(make_sparse_matrix(terms, documents, seed))
    assert_is_svd(matrix, rank, *lanczos_svd(matrix, rank))


def test_svd_rejects_nan_weights(spark):
    with pytest.raises(ValueError, match="NaN"):
        assert_distributed_svd(spark, np.array([[1, np.nan]]), 1)


@pytest.mark.parametrize("shape", [(300, 40), (40, 300)])
def test_distributed_svd_handles_tall_and_wide_matrices(spark, shape):
    assert_distributed_svd(spark, make_sparse_matrix(*shape), 6)


@pytest.mark.parametrize("case", ["restarts", "only zeros"])
def test_distributed_svd_handles_edge_cases(spark, case):
    assert_distributed_svd(spark, *EDGE_CASE_MATRICES[case])


def test_svd_recovers_from_cache_eviction(spark, monkeypatch):
    original_sweep = Panels.sweep

    def clear_cache_and_sweep(*args):
        spark.catalog.clearCache()
        return original_sweep(*args)

    monkeypatch.setattr(Panels, "sweep", clear_cache_and_sweep)
    assert_distributed_svd(spark, make_sparse_matrix(300, 80), 6)


def test_stored_panels_are_not_reshuffled(spark):
    with truncated_svd(
        spark.createDataFrame(to_coo_table(make_sparse_matrix(300, 100))), 6
    ) as svd:
        plan = get_query_plan(svd.term_vectors).split("\n\n")[0]
    # Each cached table includes the Exchange that populated it; the only other one sends the result to the blocks.
    assert (plan.count("InMemoryRelation"), plan.count("Exchange")) == (2, 3)


def test_sweeps_clean_up_stale_products_and_shuffle_files(spark):
    matrix = make_sparse_matrix(60, 50)
    entries = (
        spark.createDataFrame(to_coo_table(matrix))
        .toDF("row", "column", "weight")
        .selectExpr("0 AS group", "*")
    )
    disk_manager = spark._jsc.sc().env().blockManager().diskBlockManager()
    local_dirs = [Path(local_dir.toString()) for local_dir in disk_manager.localDirs()]

    def init_vectors(keys):
        return keys.withColumn("vector", random_vector(2, 0))

    def run_sweep(panel_store: Panels) -> None:
        panel_store.sweep(
            lambda group, arrays: arrays[-1:],
            gram_product,
            lambda arrays: arrays[-1].T @ arrays[-1],
        )

    def list_shuffle_files() -> set[Path]:
        return {
            file
            for local_dir in local_dirs
            for file in local_dir.glob("*/shuffle_*.data")
        }

    with open_panels(
        entries, [MatrixSize(matrix.size, 50)], init_vectors, 2, 8
    ) as panel_store:
        run_sweep(panel_store)
        files_before = list_shuffle_files()
        run_sweep(panel_store)
        run_sweep(panel_store)
        deadline = time.monotonic() + 5
        while list_shuffle_files() - files_before and time.monotonic() < deadline:
            time.sleep(0.05)
        assert not list_shuffle_files() - files_before
        part_counts = [
            spark.read.parquet(table.path).select("part").distinct().count()
            for table in panel_store._stored
        ]
        assert part_counts == [1, 1, 2]


def test_svd_is_correct_with_narrow_panels_and_bundled_blocks(
    spark, configure, monkeypatch
):
    monkeypatch.setattr("undertone.linalg.svd.MANY_ENTRIES", 1000)
    configure({TASK_ROWS.setting: 500})
    assert_distributed_svd(spark, make_sparse_matrix(40, 300), 6)


def test_large_corpus_iterates_on_terms_unless_it_has_far_fewer_documents():
    assert not should_iterate_on_documents(
        [MatrixShape(terms=300_000, documents=200_000, entries=9_000_000, term_bytes=0)]
    )
    assert should_iterate_on_documents(
        [MatrixShape(terms=300_000, documents=2000, entries=9_000_000, term_bytes=0)]
    )


def test_loose_tolerance_and_warm_start_results_are_independent_of_limits(
    spark, configure, monkeypatch
):
    initial_df, updated_df = (
        spark.createDataFrame(to_coo_table(make_sparse_matrix(500, 400, seed)))
        for seed in (0, 1)
    )

    def run_fits() -> list[np.ndarray]:
        with truncated_svd(initial_df, 4, tolerance=0.1) as svd:
            initial_svd = Factors(
                svd.sigma,
                materialize(svd.term_vectors),
                materialize(svd.document_vectors),
            )
        with truncated_svd(
            updated_df, 4, tolerance=0.1, start=initial_svd
        ) as warm_start_svd:
            return svd_to_arrays(initial_svd) + svd_to_arrays(warm_start_svd)

    baseline = run_fits()
    configure({BROADCAST_BYTES.setting: 1000, TASK_ROWS.setting: 15_000})
    monkeypatch.setattr(panels, "FAN_IN", 2)
    for expected, actual in zip(baseline, run_fits()):
        np.testing.assert_allclose(actual, expected, atol=1e-9)


def test_svd_is_independent_of_row_order_and_partitioning(spark):
    entries = spark.createDataFrame(to_coo_table(make_sparse_matrix(60, 50)))
    results = []
    for input_df in (entries, entries.repartition(7).sortWithinPartitions("weight")):
        with truncated_svd(input_df, 4, tolerance=0.1, seed=3) as svd:
            results.append((svd.sigma.tolist(), rows(svd.term_vectors.orderBy("term"))))
    assert results[0] == results[1]


def test_sparse_products_match_dense_after_serialization_round_trip():
    matrix = make_sparse_matrix(50, 30) + np.eye(50, 30)[::-1]
    rng = np.random.default_rng(1)
    row_factors = rng.random((50, 4))
    column_factors = rng.random((30, 4))
    sparse = SparseRows.from_bytes(
        SparseRows.of(*np.nonzero(matrix), matrix[matrix != 0]).to_bytes()
    )
    np.testing.assert_allclose(sparse @ column_factors, matrix @ column_factors)
    np.testing.assert_allclose(
        sparse.ratio_product(row_factors, column_factors),
        matrix / (row_factors @ column_factors.T) @ column_factors,
    )


def test_weighted_sums_skip_unknown_columns(spark):
    counts = [(1, "a", 2), (1, "b", 1), (1, "?", 5), (2, "?", 1)]
    entries = create_small_table(spark, counts, "id int, term string, weight int")
    vectors = create_small_table(
        spark,
        [("a", [1.0, 0.5]), ("b", [0.0, 3.0])],
        "term string, vector array<double>",
    )
    assert_rows_equal(
        weighted_sums(entries, vectors, "id", "term", 2), [(1, [2.0, 4.0], 3.0)]
    )
    assert_rows_equal(
        weighted_sums(entries.filter("id = 2"), vectors, "id", "term", 2), []
    )


def test_matrix_sums_use_tree_aggregation_when_too_large_to_collect(
    spark, configure, monkeypatch
):
    configure({BROADCAST_BYTES.setting: 1})
    monkeypatch.setattr(products, "FAN_IN", 2)
    monkeypatch.setattr(products, "SLICE_VALUES", 4)
    base_matrix = np.arange(6.0).reshape(2, 3)
    total = sum_batch_matrices(
        spark.range(0, 100, 1, 5),
        lambda batch: batch["id"].to_numpy().sum() * base_matrix,
        (2, 3),
    )
    np.testing.assert_array_equal(total, 4950 * base_matrix)


@pytest.fixture
def many_slots(configure, monkeypatch):
    """Lower the limits so a small matrix has more shards and bundles than the session has cores."""
    configure({TASK_ROWS.setting: 400})
    monkeypatch.setattr(panels, "BUNDLE_BYTES", 1000)


@pytest.mark.parametrize("shape", [(200, 40), (40, 200)])
def test_factors_computed_in_batches_are_complete(spark, many_slots, shape):
    matrix = make_sparse_matrix(*shape)
    with truncated_svd(spark.createDataFrame(to_coo_table(matrix)), 6) as svd:
        assert len(svd.term_portions) + len(svd.document_portions) > 2
        factor_dfs = (
            reduce(DataFrame.union, batches)
            for batches in (svd.term_portions, svd.document_portions)
        )
        assert_is_svd(matrix, 6, *svd_to_arrays(Factors(svd.sigma, *factor_dfs)))


def test_restart_deletes_old_panels_before_all_new_panels_are_written(
    spark, many_slots, monkeypatch
):
    matrix = make_sparse_matrix(200, 40)
    old_shard_counts = []
    entries = (
        spark.createDataFrame(to_coo_table(matrix))
        .toDF("row", "column", "weight")
        .selectExpr("0 AS group", "*")
    )
    original_append = ScratchTable.append

    def init_vectors(keys):
        return keys.withColumn("vector", random_vector(2, 0))

    def compute_gram_matrix(arrays: list[np.ndarray]) -> np.ndarray:
        return np.hstack(arrays).T @ np.hstack(arrays)

    def append_spy(table: ScratchTable, df: DataFrame) -> None:
        old_shard_counts.append(
            spark.read.parquet(panel_store._stored[0].path)
            .select("slot")
            .distinct()
            .count()
        )
        original_append(table, df)

    monkeypatch.setattr(ScratchTable, "append", append_spy)
    monkeypatch.setattr(panels, "SHARD_BYTES", 450)
    with open_panels(entries, [MatrixSize(400, 40)], init_vectors, 2, 8) as panel_store:
        panel_store.sweep(
            lambda group, arrays: arrays[-1:], gram_product, compute_gram_matrix
        )
        first_panel = to_matrix(
            panel_store.column_vectors(lambda group, arrays: arrays[:1])
            .toArrow()
            .sort_by("key")["vector"]
        )
        actual = panel_store.sweep(
            lambda group, arrays: [2 * arrays[0], arrays[1]],
            gram_product,
            compute_gram_matrix,
            True,
        )[0]
    gram = matrix.T @ matrix
    np.testing.assert_allclose(
        actual,
        compute_gram_matrix(
            [2 * first_panel, gram @ first_panel, gram @ gram @ first_panel]
        ),
    )
    assert old_shard_counts == [2]


@pytest.mark.parametrize(
    "distinct, columns, entry_bytes",
    [(3, 200, 2), (1000, 70_000, 6), (70_001, 1000, 14)],
)
def test_sparse_rows_serialization_is_compact_and_lossless(
    distinct, columns, entry_bytes
):
    indices = np.arange(70_001)
    sparse = SparseRows.of(indices % 7, indices % columns, np.sqrt(indices % distinct))
    serialized = sparse.to_bytes()
    assert len(serialized) < (entry_bytes + 0.2) * len(indices)
    for actual, expected in zip(SparseRows.from_bytes(serialized), sparse):
        np.testing.assert_array_equal(actual, expected)


def test_first_sweep_deletes_initial_vectors(spark, scratch_bytes):
    matrix = make_sparse_matrix(5, 500)
    entries = (
        spark.createDataFrame(to_coo_table(matrix))
        .toDF("row", "column", "weight")
        .selectExpr("0 AS group", "*")
    )

    def init_vectors(keys):
        return keys.withColumn("vector", random_vector(100, 0))

    with open_panels(
        entries, [MatrixSize(matrix.size, 500)], init_vectors, 100, 100
    ) as panel_store:
        panel_store.advance(
            lambda group, arrays: arrays[-1:],
            gram_product,
            lambda arrays: arrays[-1].sum(0, keepdims=True),
        )
        assert 8 * 500 * 100 < scratch_bytes() < 1.5 * 8 * 500 * 100
    assert scratch_bytes() == 0


@pytest.mark.parametrize(
    "shape, bundle_bytes", [((200, 40), 1 << 20), ((40, 200), 12_000)]
)
def test_large_factor_is_multiplied_without_extra_shuffle(
    spark, configure, monkeypatch, shape, bundle_bytes
):
    configure({TASK_ROWS.setting: 200})
    monkeypatch.setattr("undertone.linalg.svd.COPIED_BYTES", 0)
    monkeypatch.setattr(panels, "BUNDLE_BYTES", bundle_bytes)
    matrix = make_sparse_matrix(*shape)
    with truncated_svd(spark.createDataFrame(to_coo_table(matrix)), 6) as svd:
        assert_is_svd(matrix, 6, *svd_to_arrays(svd))
        for batch_df in (*svd.term_portions, *svd.document_portions):
            plan = get_query_plan(batch_df).split("\n\n")[0]
            assert (plan.count("InMemoryRelation"), plan.count("Exchange")) == (1, 1)


@pytest.mark.parametrize(
    "terms, documents", [(3_000_000, 500_000), (6_000_000, 1_500_000)]
)
def test_long_document_corpus_iterates_on_documents_regardless_of_entry_count(
    terms, documents
):
    assert should_iterate_on_documents(
        [MatrixShape(terms, documents, entries=280 * documents, term_bytes=0)]
    )


def test_large_converged_fit_is_correct_with_reduced_basis_capacity():
    matrix = make_sparse_matrix(900, 700)
    rank = 60
    width = 10
    basis_sizes = []

    class CountingPanels(DensePanels):
        def sweep(self, *args):
            result = super().sweep(*args)
            basis_sizes.append(sum(panel.shape[1] for panel in self.panels[:-1]))
            return result

    capacity = choose_basis_capacity(
        [MatrixSize(entries=10**8, columns=10**6)], rank, width, CONVERGED_TOLERANCE
    )
    dense = CountingPanels(matrix, width)
    projection = Projection(700, np.full(width, 700**0.5))
    (eigenpairs,) = leading_eigenpairs(
        dense, [projection], rank, width, CONVERGED_TOLERANCE, capacity=capacity
    )
    sigma, column_coeffs, row_coeffs = singular_triplets(eigenpairs, by_document=True)
    basis = np.hstack(dense.panels)
    assert_is_svd(
        matrix, rank, sigma, matrix @ (basis @ row_coeffs), basis @ column_coeffs
    )
    assert max(basis_sizes) < 2.5 * rank


def test_blocks_are_packed_in_batches_without_data_loss(spark, monkeypatch):
    coo_table = to_coo_table(make_sparse_matrix(300, 20))
    original_append = ScratchTable.append
    block_counts = []
    entries = (
        spark.createDataFrame(coo_table)
        .toDF("row", "column", "weight")
        .selectExpr("0 AS group", "*")
    )

    def append_spy(table: ScratchTable, df: DataFrame) -> None:
        block_counts.append(table.rows.count())
        original_append(table, df)

    monkeypatch.setattr(ScratchTable, "append", append_spy)
    matrices = BlockedMatrices(entries, blocks=[18], bundles=[2], shards=[2])
    weights = [
        block.by_row.weights
        for slot in (0, 1)
        for *_, block in matrices.open_bundle(slot).blocks()
    ]
    matrices.release()
    assert block_counts == [8, 16]
    np.testing.assert_array_equal(
        np.sort(np.concatenate(weights)), np.sort(coo_table["weight"])
    )


@pytest.mark.parametrize("shape, frees", [((30, 400), True), ((400, 30), False)])
def test_release_documents_frees_only_scratch_data_unused_by_term_vectors(
    spark, scratch_bytes, shape, frees
):
    matrix = make_sparse_matrix(*shape)
    with truncated_svd(spark.createDataFrame(to_coo_table(matrix)), 4) as svd:
        document_vectors = spark.createDataFrame(svd.document_vectors.toArrow())
        bytes_before = scratch_bytes()
        svd.release_documents()
        assert (scratch_bytes() < bytes_before) == frees
        spark.catalog.clearCache()
        assert_is_svd(
            matrix,
            4,
            *svd_to_arrays(Factors(svd.sigma, svd.term_vectors, document_vectors)),
        )


@pytest.mark.parametrize("sides", [("row", "column"), ("column", "row")])
def test_stored_matrix_is_lossless_and_uses_under_two_bytes_per_entry(
    spark, scratch_bytes, sides
):
    cells = spark.range(600_000).filter("pmod(xxhash64(id), 6) = 0")
    weights = cells.selectExpr(
        "0", "id div 300", "id % 300", "ln(2 + id % 300) * IF(id % 11 = 0, 2, 1)"
    )
    entries = weights.toDF("group", *sides, "weight")
    matrices = BlockedMatrices(entries, blocks=[1], bundles=[1], shards=[1])
    ((*_, block),), size_bytes = matrices.open_bundle(0).blocks(), scratch_bytes()
    matrices.release()
    np.testing.assert_equal(block, build_block(entries.toArrow())[2])
    assert size_bytes < 2 * entries.count()


@pytest.mark.parametrize("last_column", [9, 1 << 61])
def test_sparse_rows_are_sorted_by_length_and_column_for_any_index_width(last_column):
    sparse = SparseRows.of(
        np.array([0, 1, 0, 0]), np.array([last_column, 5, 2, 7]), np.arange(4.0)
    )
    assert [array.tolist() for array in sparse] == [
        [1, 0],
        [1, 3],
        [5, 2, 7, last_column],
        [1, 2, 3, 0],
    ]


def test_large_sweep_does_not_retain_stale_product_or_panel_copies(
    spark, scratch_bytes, monkeypatch
):
    matrix = make_sparse_matrix(5, 500)
    original_save = BlockedMatrices.save
    writes = []
    entries = (
        spark.createDataFrame(to_coo_table(matrix))
        .toDF("row", "column", "weight")
        .selectExpr("0 AS group", "*")
    )

    def init_vectors(keys):
        return keys.withColumn("vector", random_vector(100, 0))

    def sum_columns(arrays: list[np.ndarray]) -> np.ndarray:
        return np.hstack(arrays).sum(0, keepdims=True)

    def save_spy(matrices: BlockedMatrices, df: DataFrame, *args) -> ScratchTable:
        writes.append((scratch_bytes(), get_query_plan(df).split("\n\n")[0]))
        return original_save(matrices, df, *args)

    monkeypatch.setattr(panels, "SHARD_BYTES", 70_000)
    with open_panels(
        entries, [MatrixSize(matrix.size, 500)], init_vectors, 100, 100
    ) as panel_store:
        first_panel = to_matrix(
            panel_store.column_vectors(lambda group, arrays: arrays)
            .toArrow()
            .sort_by("key")["vector"]
        )
        monkeypatch.setattr(BlockedMatrices, "save", save_spy)
        actual = panel_store.sweep(
            lambda group, arrays: [arrays[0][:, :3], 2 * arrays[0]],
            gram_product,
            sum_columns,
        )[0]
    np.testing.assert_allclose(
        actual,
        sum_columns(
            [first_panel[:, :3], 2 * first_panel, 2 * matrix.T @ matrix @ first_panel]
        ),
    )
    assert all(size_bytes < 1.5 * first_panel.nbytes for size_bytes, _ in writes)
    assert (
        sum(
            plan.count("Exchange") - plan.count("InMemoryRelation")
            for _, plan in writes
        )
        == 1
    )
