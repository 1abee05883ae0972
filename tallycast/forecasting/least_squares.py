"""Batched least squares for equal-length series, for use inside Spark tasks.

The first axis of every array indexes the series, and each series' result is independent of the others. Design matrices
and bases have shape ``(series, term, month)``.
"""

import numpy as np
from numpy.typing import NDArray

# Relative tolerance below which values are treated as floating-point noise.
EPSILON = 1e-9

# Cosine and sine of the yearly harmonics by calendar month. The sixth sine is omitted, as it is zero at integer months.
FOURIER_BASIS = np.array(
    [
        trig_fn(np.arange(12) * order * np.pi / 6)
        for order in range(1, 7)
        for trig_fn in (np.cos, np.sin)
    ]
)[:-1]


def matvec(matrices: NDArray, vectors: NDArray) -> NDArray:
    """Compute the matrix-vector product for each series."""
    return (matrices @ vectors[..., None])[..., 0]


def norm(vectors: NDArray) -> NDArray:
    """Compute the Euclidean norm along the last axis."""
    return np.linalg.norm(vectors, axis=-1)


def months_since_last(months: NDArray) -> NDArray:
    """Return month offsets relative to each series' last month."""
    return (months - months[:, -1:]).astype(float)


def fourier_terms(months: NDArray, order: int) -> NDArray:
    """Return the Fourier terms for the first ``order`` yearly harmonics."""
    return FOURIER_BASIS[: 2 * order, months % 12].swapaxes(0, 1)


def hinge_terms(time: NDArray, knots: NDArray) -> NDArray:
    """Return one hinge term per knot. Each is zero from its knot onwards, so its coefficient is the slope change."""
    return np.maximum(knots[:, :, None] - time[:, None], 0.0)


def build_design_matrix(time: NDArray, *terms: NDArray) -> NDArray:
    """Build a design matrix with an intercept, a linear trend and any additional terms."""
    return np.hstack([np.stack([np.ones_like(time), time], axis=1), *terms])


def compute_residuals(basis: NDArray, values: NDArray) -> NDArray:
    """Return the least-squares residuals after projecting ``values`` onto an orthonormal basis."""
    return values - matvec(basis.mT, matvec(basis, values))


def orthonormalise(design: NDArray, start: int = 0) -> NDArray:
    """Apply Gram-Schmidt to the terms from index ``start``. Terms linearly dependent on earlier ones become zero."""
    basis = design.copy()
    for term in range(start, design.shape[1]):
        # Reorthogonalise to remove the rounding errors of the first projection.
        residual = compute_residuals(
            basis[:, :term], compute_residuals(basis[:, :term], basis[:, term])
        )
        residual_norm = norm(residual)
        basis[:, term] = (
            residual
            / np.where(
                residual_norm > EPSILON * (1 + norm(basis[:, term])),
                residual_norm,
                np.inf,
            )[:, None]
        )
    return basis


def pseudo_inverse(design: NDArray, basis: NDArray) -> NDArray:
    """Return the matrix mapping values to least-squares coefficients. Zero basis terms get a zero coefficient."""
    is_dropped = ~basis.any(-1, keepdims=True)
    return np.linalg.solve(
        basis @ design.mT + np.eye(design.shape[1]) * is_dropped, basis
    )


def knot_gains(
    basis: NDArray, residuals: NDArray, time: NDArray, used: NDArray
) -> NDArray:
    """Return the reduction in squared error over the ``used`` months from adding a knot at each month.

    A double cumulative sum gives a vector's dot product with every hinge term, so all months are evaluated in one pass.
    """
    time_deltas = np.diff(time, prepend=time[:, :1])[:, None]
    vectors = np.hstack([np.stack([residuals, used, used * time], axis=1), basis])
    dot_products = (time_deltas * (vectors.cumsum(-1) - vectors)).cumsum(-1)
    hinge_sq_norms = time * dot_products[:, 1] - dot_products[:, 2]
    orthogonal_sq_norms = hinge_sq_norms - (dot_products[:, 3:] ** 2).sum(1)
    return dot_products[:, 0] ** 2 / np.where(
        orthogonal_sq_norms > 1e-12 * hinge_sq_norms, orthogonal_sq_norms, np.inf
    )
