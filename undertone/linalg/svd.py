"""Truncated singular value decomposition A ≈ UΣVᵀ of a term-document matrix."""

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, lit, octet_length

from undertone.functions.vectors import zeros
from undertone.linalg.lanczos import (
    Eigenpairs,
    Projection,
    basis_capacity,
    combine_panels,
    leading_eigenpairs,
    narrow_panel_width,
    panel_width,
)
from undertone.linalg.panels import MatrixSize, Step, open_panels, random_vector
from undertone.linalg.sparse import Block

# Relative residuals at which iteration stops. Cosines are sensitive to where the rank cuts the
# spectrum, so a converged fit needs far more digits than its scores show.
CONVERGED_TOLERANCE = 1e-9
APPROXIMATE_TOLERANCE = 0.1

# Singular values up to this share of the largest count as zero.
MIN_SIGMA = 1e-6

# With more documents than this, the row of a common term would be too long for one block.
MAX_ROW_ENTRIES = 2_000_000

# With more entries than this, moving the vectors costs more than starting a sweep.
MANY_ENTRIES = 2_000_000

# Blocks share their vectors in bundles, about one for each core, so further entries make no further copies. A fixed
# number stands in for the cores, because the side that is iterated on must not depend on the session.
TYPICAL_BUNDLE_COUNT = 9

# A factor larger than this is not copied to the bundles that multiply by it; they read it where it is stored.
COPIED_BYTES = 64 << 20

# Blocks of documents read all of U again for every few hundred megabytes of them, but use only a part of it. Once
# they and V take more than this, sending each bundle its part, in waves, is cheaper.
REREAD_BYTES = 16 << 30

# Working vectors that would take more than this are the bulk of a fit's disk, which is worth more restarts.
BASIS_BUDGET_BYTES = 512 << 20

# Beside an earlier model's vectors, this many random ones get this many sweeps to find what is new.
EXPLORATION_VECTORS = 16
EXPLORATION_SWEEPS = 3


@dataclass(frozen=True)
class MatrixShape:
    terms: int
    documents: int
    entries: int
    term_bytes: int

    @classmethod
    def of(cls, weights: DataFrame) -> "MatrixShape":
        per_term = weights.groupBy("term").count()
        totals = per_term.agg(
            F.count("*"), F.sum("count"), F.sum(octet_length("term"))
        ).first()
        return cls(
            totals[0],
            weights.select("doc_id").distinct().count(),
            totals[1] or 0,
            totals[2] or 0,
        )


@dataclass(frozen=True)
class Factors:
    """Singular values in descending order, U as ``(term, vector)`` and V as ``(doc_id, vector)``.

    A fit also gives the rows of each factor in portions. Writing those in turn takes far less disk.
    Once V is written, ``release_documents`` frees the working data that U does not need.
    """

    sigma: np.ndarray
    term_vectors: DataFrame
    document_vectors: DataFrame
    term_portions: Sequence[DataFrame] = ()
    document_portions: Sequence[DataFrame] = ()
    release_documents: Callable[[], None] = lambda: None
    release_terms: Callable[[int], None] = lambda number: None

    def drain_terms(self) -> Iterator[DataFrame]:
        """The portions of U, to be written after V. Going on from one frees the working data behind it."""
        for number, portion in enumerate(self.term_portions):
            yield portion
            self.release_terms(number)


@dataclass(frozen=True)
class GroupFactors:
    """The ``Factors`` of several matrices. All tables start with ``group``."""

    sigmas: list[np.ndarray]
    term_vectors: DataFrame
    document_vectors: DataFrame
    term_portions: Sequence[DataFrame]
    document_portions: Sequence[DataFrame]
    release_documents: Callable[[], None]
    release_terms: Callable[[int], None]


@contextmanager
def truncated_svd(
    weights: DataFrame,
    rank: int,
    shape: MatrixShape | None = None,
    tolerance: float = CONVERGED_TOLERANCE,
    seed: int = 0,
    start: Factors | None = None,
) -> Iterator[Factors]:
    """Factorise a ``(term, doc_id, weight)`` table. Write the factors before the block ends.

    ``start`` gives factors of a similar matrix to begin from. At any tolerance both factors are orthonormal and
    V = AᵀUΣ⁻¹, which folding in relies on. Session limits decide where the data lives, never the numbers.
    """
    validate_rank(rank)
    shape = shape or MatrixShape.of(weights)
    if shape.entries == 0:
        empty = weights.withColumn("vector", zeros(0))
        terms = empty.select("term", "vector")
        documents = empty.select("doc_id", "vector")
        yield Factors(np.zeros(0), terms, documents, [terms], [documents])
        return
    with grouped_svd(
        weights.withColumn("group", lit(0)), rank, [shape], tolerance, seed, start
    ) as svd:
        portions = (
            [portion.drop("group") for portion in side]
            for side in (svd.term_portions, svd.document_portions)
        )
        terms, documents = svd.term_vectors.drop("group"), svd.document_vectors.drop(
            "group"
        )
        yield Factors(
            svd.sigmas[0],
            terms,
            documents,
            *portions,
            svd.release_documents,
            svd.release_terms,
        )


@contextmanager
def grouped_svd(
    weights: DataFrame,
    rank: int,
    shapes: Sequence[MatrixShape],
    tolerance: float = CONVERGED_TOLERANCE,
    seed: int = 0,
    start: Factors | None = None,
) -> Iterator[GroupFactors]:
    """``truncated_svd`` of each ``group``, numbered like its non-empty shape, with all groups in the same jobs.

    Iteration runs on the side of the matrices that is cheaper to move, and the other side takes one more product.
    """
    by_document = should_iterate_on_documents(shapes)
    row, column = ("term", "doc_id") if by_document else ("doc_id", "term")
    entries = weights.select("group", row, column, col("weight").cast("double"))
    entries = entries.toDF("group", "row", "column", "weight")
    sizes = [
        MatrixSize(shape.entries, shape.documents if by_document else shape.terms)
        for shape in shapes
    ]

    known = len(start.sigma) if start else 0
    earlier = (
        (start.document_vectors if by_document else start.term_vectors)
        if known
        else None
    )
    usual = known + EXPLORATION_VECTORS if known else default_panel_width(shapes, rank)
    in_place = should_multiply_in_place(shapes, rank, by_document)
    # A panel as wide as the rank is safe however often a singular value repeats.
    for width in (usual, max(usual, rank)):
        first_panel = partial(_build_initial_panel, earlier, known, width, seed)
        capacity = choose_basis_capacity(sizes, rank, width, tolerance)
        least_sweeps = EXPLORATION_SWEEPS if known else 1
        with open_panels(
            entries, sizes, first_panel, width, capacity, rank, in_place
        ) as panels:
            projections = [
                Projection(size.columns, _estimate_initial_norms(size, known, width))
                for size in sizes
            ]
            pairs = leading_eigenpairs(
                panels, projections, rank, width, tolerance, least_sweeps, capacity
            )
            sigmas, column_sides, row_sides = zip(
                *(singular_triplets(own, by_document) for own in pairs)
            )
            if any(
                may_miss_repeated_singular_values(sigma, rank, width)
                for sigma in sigmas
            ):
                continue

            # After iterating on terms, the two sides differ only by Σ, so one of them is enough.
            sides = [
                [*pair] if by_document else [pair[0]]
                for pair in zip(column_sides, row_sides)
            ]
            result = panels.conclude(partial(combine_panels, sides), in_place)
            skews = panels.total(result, lambda own: skew(own[0]))
            signs = [canonical_signs(skews[group]) for group in range(len(sigmas))]
            row_scales = (
                signs
                if by_document
                else [sign / sigma for sign, sigma in zip(signs, sigmas)]
            )
            column_step, row_step = partial(
                _scale_step_panel, result, 0, signs
            ), partial(_scale_step_panel, result, -1, row_scales)
            whole = panels.column_vectors(column_step)
            columns = (
                [whole, whole]
                if by_document
                else [whole, *panels.column_portions(column_step)]
            )
            if in_place:
                rows = [panels.image_products(row_scales)] * 2
            else:
                rows = [
                    panels.row_vectors(row_step, _row_product),
                    *panels.row_portions(row_step, _row_product),
                ]
            left, right = (rows, columns) if by_document else (columns, rows)
            terms, *term_portions = (
                table.toDF("group", "term", "vector") for table in left
            )
            documents, *document_portions = (
                table.toDF("group", "doc_id", "vector") for table in right
            )
            release = (lambda: None) if by_document else panels.release_matrices
            release_terms = (
                (lambda number: None) if by_document else panels.release_portion
            )
            yield GroupFactors(
                [*sigmas],
                terms,
                documents,
                term_portions,
                document_portions,
                release,
                release_terms,
            )
            return


def should_iterate_on_documents(shapes: Sequence[MatrixShape]) -> bool:
    """Of n parts of a matrix, one cut by term meets nearly all documents, but one cut by document 1/√n of the terms."""
    parts = [
        min(max(1, shape.entries / MANY_ENTRIES), TYPICAL_BUNDLE_COUNT)
        for shape in shapes
    ]
    documents = sum(shape.documents * count for shape, count in zip(shapes, parts))
    terms = sum(shape.terms * math.sqrt(count) for shape, count in zip(shapes, parts))
    return (
        documents < terms
        and max(shape.documents for shape in shapes) <= MAX_ROW_ENTRIES
    )


def should_multiply_in_place(
    shapes: Sequence[MatrixShape], rank: int, by_document: bool
) -> bool:
    """Whether the last product reads the iterated factor from storage. Blocks of terms use nearly all of V."""
    factor_bytes = (
        8
        * rank
        * max(shape.documents if by_document else shape.terms for shape in shapes)
    )
    block_bytes = max(
        12 * shape.entries + 8 * rank * shape.documents for shape in shapes
    )
    return factor_bytes > COPIED_BYTES and (by_document or block_bytes <= REREAD_BYTES)


def choose_basis_capacity(
    sizes: Sequence[MatrixSize], rank: int, width: int, tolerance: float
) -> int:
    """A converged fit ends at the same factors whenever it restarts, so a large one does that sooner."""
    size = 8 * basis_capacity(rank, width) * sum(size.columns for size in sizes)
    return basis_capacity(
        rank, width, roomy=size <= BASIS_BUDGET_BYTES or tolerance > CONVERGED_TOLERANCE
    )


def default_panel_width(shapes: Sequence[MatrixShape], rank: int) -> int:
    return (
        narrow_panel_width(rank)
        if sum(shape.entries for shape in shapes) > MANY_ENTRIES
        else panel_width(rank)
    )


def singular_triplets(
    pairs: Eigenpairs, by_document: bool
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Σ, the coefficients of the iterated side's vectors, and those of what the matrix maps to the other side's."""
    kept = pairs.values > MIN_SIGMA**2 * pairs.values[0]
    sigma = np.sqrt(pairs.values[kept])
    column_side = pairs.vectors[:, kept]
    row_side = column_side / sigma
    if by_document and len(sigma):
        column_side, sigma, rotation = np.linalg.svd(
            pairs.images[:, kept] / sigma, full_matrices=False
        )
        row_side = row_side @ rotation.T
    return sigma, pairs.basis @ column_side, pairs.basis @ row_side


def skew(vectors: np.ndarray) -> np.ndarray:
    return (vectors * np.square(vectors)).sum(axis=0, keepdims=True)


def canonical_signs(skews: np.ndarray) -> np.ndarray:
    """A component's sign is arbitrary; pointing its heavier tail upwards makes fits repeatable."""
    return np.where(skews < 0, -1.0, 1.0)


def validate_rank(rank: int) -> None:
    if rank < 1:
        raise ValueError(f"the rank must be at least 1, not {rank}")


def may_miss_repeated_singular_values(sigma: np.ndarray, rank: int, width: int) -> bool:
    """A panel finds at most as many copies of a repeated singular value as it is wide."""
    if width >= rank or len(sigma) < width:
        return False
    return bool(
        (sigma[width - 1 :] > (1 - 1e-7) * sigma[: len(sigma) - width + 1]).any()
    )


def _build_initial_panel(
    earlier: DataFrame | None, known: int, width: int, seed: int, keys: DataFrame
) -> DataFrame:
    if earlier is None:
        return keys.withColumn("vector", random_vector(width, seed))
    vector = concat(
        coalesce("vector", zeros(known)), random_vector(width - known, seed)
    )
    return keys.join(earlier.toDF("column", "vector"), "column", "left").withColumn(
        "vector", vector
    )


def _estimate_initial_norms(size: MatrixSize, known: int, width: int) -> np.ndarray:
    """About how long the vectors of the first panel are."""
    return np.where(np.arange(width) < known, 1.0, np.sqrt(size.columns / 3))


def _scale_step_panel(
    step: Step,
    place: int,
    scales: Sequence[np.ndarray],
    group: int,
    panels: list[np.ndarray],
) -> list[np.ndarray]:
    """One of the panels of ``step``, with a factor for each of its vectors."""
    return [step(group, panels)[place] * scales[group]]


def _row_product(block: Block, panel: np.ndarray) -> np.ndarray:
    return block.by_row @ panel
