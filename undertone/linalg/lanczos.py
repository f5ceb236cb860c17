"""Thick-restart block Lanczos solver for the leading eigenvectors of M^T M.

Each sweep over the matrix multiplies a whole panel of vectors, so a fit takes about 15 sweeps where a
single-vector solver takes hundreds. The vectors remain sharded. The solver uses only their inner products,
whose size depends on the rank rather than the corpus, to compute the coefficients of the next panel.

See Wu and Simon (2000), "Thick-Restart Lanczos Method for Large Symmetric Eigenvalue Problems", and Musco and
Musco (2015), "Randomized Block Krylov Methods for Stronger and Faster Approximate Singular Value Decomposition".
"""

# The iteration also runs in tasks. Defer annotation evaluation so the annotated types are not pickled with it.
from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np

from undertone.linalg.panels import Panels
from undertone.linalg.sparse import Block

# Values below this fraction of the largest value are numerically indistinguishable from zero.
NOISE_FLOOR = 1e-13

# New vectors are scaled to unit length, so a measured squared norm below this indicates rounding noise.
BREAKDOWN_TOLERANCE = 1e-7

MAX_SWEEPS = 2000

# A sweep rarely gains more digits of accuracy than this. Used to skip convergence checks unlikely to pass.
DIGITS_PER_SWEEP = 2


@dataclass(frozen=True)
class Eigenpairs:
    """Eigenvalues in descending order, their eigenvectors X, and the ``images`` M^T M X.

    ``vectors`` and ``images`` are coordinates in the orthonormal basis given by
    ``hstack([*panels, latest_image]) @ basis``.
    """

    values: np.ndarray
    vectors: np.ndarray
    images: np.ndarray
    basis: np.ndarray


def panel_width(rank: int) -> int:
    """Return the panel width for ``rank``. Wider panels need fewer sweeps but more computation."""
    return max(32, min(rank, 64 + rank // 5))


def narrow_panel_width(rank: int) -> int:
    """Return a smaller width that about doubles the sweeps but multiplies, transfers and stores far fewer vectors."""
    return max(4, rank // 6)


def basis_capacity(rank: int, width: int, roomy: bool = True) -> int:
    """Return the maximum number of basis vectors to store between restarts.

    If ``roomy`` is set, narrow panels get a larger basis, because every restart rewrites the leading vectors.
    """
    return rank + (16 if roomy and width <= narrow_panel_width(rank) else 8) * width


def leading_eigenpairs(
    panels: Panels,
    projections: Sequence["Projection"],
    rank: int,
    width: int,
    tolerance: float,
    min_sweeps: int = 1,
    capacity: int | None = None,
) -> list[Eigenpairs]:
    """Compute the leading ``rank`` eigenpairs for each group's matrix.

    Iterates until every pair satisfies ``|M^T M x - lambda * x| <= tolerance * lambda``. Returns fewer pairs if
    a matrix has fewer than ``rank``. At most ``capacity`` vectors are stored between restarts.
    """
    capacity, basis_size, next_check, needs_restart = (
        capacity or basis_capacity(rank, width),
        0,
        min_sweeps,
        False,
    )
    coefficients = [[projection.upcoming] for projection in projections]
    for num_sweeps in range(1, MAX_SWEEPS):
        products = panels.sweep(
            partial(combine_panels, coefficients),
            gram_product,
            _inner_products,
            needs_restart,
        )
        for group, projection in enumerate(projections):
            projection.extend(products[group])
        basis_size += width
        needs_restart = basis_size + width > capacity
        exhausted = all(projection.exhausted for projection in projections)
        if (
            needs_restart
            or exhausted
            or basis_size >= rank
            and num_sweeps >= next_check
        ):
            pairs = [projection.eigenpairs() for projection in projections]
            residual_ratio = max(
                projection.excess(p, rank, tolerance)
                for projection, p in zip(projections, pairs)
            )
            if exhausted or residual_ratio <= 1 and num_sweeps >= min_sweeps:
                return [
                    Eigenpairs(
                        p.values[:rank],
                        p.vectors[:, :rank],
                        p.images[:, :rank],
                        p.basis,
                    )
                    for p in pairs
                ]
            next_check = (
                num_sweeps
                + np.log10(np.clip(residual_ratio, 1, 1 / NOISE_FLOOR))
                // DIGITS_PER_SWEEP
            )
        if needs_restart:
            basis_size = rank + 2 * width
            coefficients = [
                projection.restart(p, basis_size)
                for projection, p in zip(projections, pairs)
            ]
        else:
            coefficients = [[projection.upcoming] for projection in projections]
    raise ArithmeticError(f"the factorisation did not converge in {MAX_SWEEPS} sweeps")


class Projection:
    """Projection of M^T M onto the span of the panels, for a matrix M with ``dimension`` columns.

    Each panel is orthonormalised against the previous ones once, before its sweep. The remaining error is
    measured in the same sweep and corrected through ``_basis``, avoiding a separate reorthogonalisation pass.
    """

    def __init__(self, dimension: int, initial_norms: np.ndarray):
        self._dimension = dimension
        # The stacked panels times _basis give an orthonormal Q. _projected is Q^T M^T M Q.
        self._basis = np.zeros((0, 0))
        self._projected = np.zeros((0, 0))
        # Coefficients that combine the panels and their image into the next panel.
        self.upcoming = np.diag(1 / initial_norms)
        # Residual: the part of M^T M times the newest vectors of Q that is orthogonal to Q, in the next panel's basis.
        self._remainder = np.zeros((0, 0))

    @property
    def exhausted(self) -> bool:
        return self.upcoming.shape[1] == 0

    def extend(self, products: np.ndarray) -> None:
        """Extend the projection using the inner products of ``[all panels, image]`` with ``[latest panel, image]``."""
        if not np.isfinite(products).all():
            raise ValueError("the matrix has a weight that is null, NaN or infinite")
        previous_rows, panel_rows, image_rows = np.vsplit(
            products, [len(self._basis), len(products) - products.shape[1] // 2]
        )
        overlap, coupling = np.hsplit(self._basis.T @ previous_rows, 2)
        panel_gram, panel_coupling = np.hsplit(panel_rows, 2)

        eigvals, eigvecs = np.linalg.eigh(panel_gram - overlap.T @ overlap)
        whitening = eigvecs[:, eigvals > BREAKDOWN_TOLERANCE] / np.sqrt(
            eigvals[eigvals > BREAKDOWN_TOLERANCE]
        )
        off_diagonal = coupling - self._projected @ overlap
        diagonal_block = (
            whitening.T
            @ (panel_coupling - overlap.T @ off_diagonal - coupling.T @ overlap)
            @ whitening
        )
        self._projected = np.block(
            [
                [self._projected, off_diagonal @ whitening],
                [(off_diagonal @ whitening).T, diagonal_block],
            ]
        )
        self._basis = _pad_and_hstack(
            self._basis, np.vstack([-self._basis @ (overlap @ whitening), whitening])
        )

        image_coords = self._basis.T @ (
            np.hsplit(np.vstack([previous_rows, panel_rows]), 2)[1] @ whitening
        )
        image_gram = whitening.T @ np.hsplit(image_rows, 2)[1] @ whitening
        eigvals, eigvecs = np.linalg.eigh(image_gram - image_coords.T @ image_coords)
        if len(self._projected) >= self._dimension:
            eigvals, eigvecs = eigvals[:0], eigvecs[:, :0]
        norms = np.sqrt(
            np.maximum(eigvals, max(NOISE_FLOOR * image_gram.max(initial=0), 1e-200))
        )
        self.upcoming = np.vstack([-self._basis @ image_coords, whitening]) @ (
            eigvecs / norms
        )
        self._remainder = (eigvecs * norms).T

    def eigenpairs(self) -> Eigenpairs:
        values, vectors = np.linalg.eigh(self._projected)
        values, vectors = values[::-1], vectors[:, ::-1]
        residuals = (
            self._remainder @ vectors[len(vectors) - self._remainder.shape[1] :].copy()
        )
        padded = np.vstack([vectors, np.zeros_like(residuals)])
        images = np.vstack([vectors * values, residuals])
        return Eigenpairs(
            values, padded, images, _pad_and_hstack(self._basis, self.upcoming)
        )

    def excess(self, pairs: Eigenpairs, rank: int, tolerance: float) -> float:
        """Return the largest ratio of residual norm to convergence threshold among the leading eigenpairs."""
        if self.exhausted or len(pairs.values) < rank:
            return 0.0 if self.exhausted else np.inf
        thresholds = np.maximum(
            tolerance * pairs.values[:rank], max(NOISE_FLOOR * pairs.values[0], 1e-200)
        )
        return (
            np.linalg.norm(pairs.images[len(pairs.values) :, :rank], axis=0)
            / thresholds
        ).max()

    def restart(self, pairs: Eigenpairs, basis_size: int) -> list[np.ndarray]:
        """Truncate the basis to the leading eigenvectors. Return their coefficients and those of the next panel."""
        self._projected = np.diag(pairs.values[:basis_size])
        self._basis = np.eye(len(self._projected))
        return [pairs.basis @ pairs.vectors[:, :basis_size], self.upcoming]


def combine_panels(
    coefficients: Sequence[list[np.ndarray]], group: int, panels: list[np.ndarray]
) -> list[np.ndarray]:
    """Multiply the horizontally stacked panels by each of the group's coefficient matrices."""
    stacked = np.hstack(panels)
    return [stacked @ matrix for matrix in coefficients[group]]


def gram_product(block: Block, panel: np.ndarray) -> np.ndarray:
    return block.by_column @ (block.by_row @ panel)


def _inner_products(panels: list[np.ndarray]) -> np.ndarray:
    stacked = np.hstack(panels)
    return stacked.T @ stacked[:, stacked.shape[1] - 2 * panels[-1].shape[1] :]


def _pad_and_hstack(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.hstack([np.pad(left, [(0, len(right) - len(left)), (0, 0)]), right])
