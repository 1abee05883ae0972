"""Fit the :mod:`tallycast.forecasting.additive` model to each series.

The same procedure applies to series of any length. Each gets a level and, given at least two months, a slope that is
shrunk towards zero according to its uncertainty. Changepoints and yearly harmonics are added as far as information
criteria and residual degrees of freedom allow. A noise-free signal with enough observations is extrapolated exactly.
"""

from typing import NamedTuple

import numpy as np
from numpy.typing import NDArray
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallycast.forecasting.least_squares import (
    EPSILON,
    FOURIER_BASIS,
    fourier_terms,
    knot_gains,
    build_design_matrix,
    matvec,
    norm,
    orthonormalise,
    pseudo_inverse,
    hinge_terms,
    months_since_last,
    compute_residuals,
)
from tallycast.forecasting.per_series import pack, apply_solver
from tallycast.operators.series import PRODUCT_KEYS, Keys
from tallycast.schemas import COEFFICIENTS

# Minimum degrees of freedom for prediction intervals. A linear fit reaches this with four months.
_MIN_DOF_FOR_BOUNDS = 2

# Assumed squared amplitude of seasonality that a series is too short to reveal, as a multiple of its observed variance.
_SEASONAL_VARIANCE = 4.0

# Position of the seasonal terms in the design matrix.
_SEASONAL_TERMS = slice(-len(FOURIER_BASIS), None)


def fit(series_df: DataFrame, keys: Keys = PRODUCT_KEYS) -> DataFrame:
    """Fit each series and return one row with its keys, packed history and :data:`~tallycast.schemas.MODEL` columns."""
    return fit_packed(pack(series_df, keys))


def fit_packed(packed_df: DataFrame) -> DataFrame:
    """Add the :data:`~tallycast.schemas.MODEL` columns to a DataFrame with ``months`` and ``values`` arrays."""
    return packed_df.withColumn(
        "fit", apply_solver(solve_additive, COEFFICIENTS)
    ).select(
        *packed_df.columns,
        F.element_at("months", 1).alias("first_month"),
        F.element_at("months", -1).alias("last_month"),
        F.size("months").alias("observed_months"),
        "fit.*",
    )


class _FitResult(NamedTuple):
    used: NDArray
    knots: NDArray
    term_count: NDArray
    degrees: NDArray
    inverse: NDArray
    weights: NDArray
    residuals: NDArray


def solve_additive(months: NDArray, values: NDArray) -> dict[str, NDArray]:
    """Estimate the :data:`~tallycast.schemas.COEFFICIENTS` for a batch of series."""
    n_months = months.shape[1]
    centre = np.median(values, axis=1, keepdims=True)
    scale = np.abs(values - centre).max(1, keepdims=True)
    best_fit = _fit_without_outliers(
        months, (values - centre) / np.where(scale > 0, scale, 1.0)
    )

    weights = scale * best_fit.weights
    n_obs = best_fit.used.sum(1)
    # Each knot needs two observations. Pad to that limit so a series' result doesn't depend on the rest of its batch.
    pad_width = ((0, 0), (n_months // 2 - best_fit.knots.shape[1], 0))
    knots = np.pad(best_fit.knots, pad_width, constant_values=-np.inf)
    is_padding = np.isinf(knots)
    dof = best_fit.degrees * (best_fit.degrees >= _MIN_DOF_FOR_BOUNDS)
    noise_sd = (
        scale[:, 0]
        * norm(best_fit.residuals * best_fit.used)
        / np.sqrt(np.maximum(dof, 1))
    )
    level_map = (
        best_fit.inverse[:, :1] + FOURIER_BASIS.T @ best_fit.inverse[:, _SEASONAL_TERMS]
    )
    slope_map = best_fit.inverse[:, 1]
    return {
        "level": centre[:, 0] + weights[:, 0],
        "slope": weights[:, 1],
        "knots": np.ma.array(np.where(is_padding, 0, knots), np.int32, mask=is_padding),
        "slope_changes": np.ma.array(
            np.pad(weights[:, 2 : _SEASONAL_TERMS.start], pad_width), mask=is_padding
        ),
        "seasonal": matvec(FOURIER_BASIS.T, weights[:, _SEASONAL_TERMS]),
        "degrees_of_freedom": dof.astype(np.int32),
        "noise_sd": np.ma.array(noise_sd, mask=dof < 1),
        "past_leverage": best_fit.term_count / n_obs,
        "leverage_constant": norm(level_map) ** 2,
        # Model the level as a random walk to account for the part of the year not yet observed.
        "leverage_linear": 2 * matvec(level_map, slope_map)
        + max(12 / n_months - 1, 0.0),
        "leverage_quadratic": norm(slope_map) ** 2,
    }


def _fit_without_outliers(months: NDArray, values: NDArray) -> _FitResult:
    """Fit each series, excluding outliers only if the refit's error on all values is at most 2% above a linear fit's."""
    best_fit = _fit_months(months, values, np.full(months.shape, True))

    # Outliers exceed six median absolute residuals (about four sigma), adjusted since low dof shrinks the residuals.
    abs_residuals = np.abs(best_fit.residuals)
    threshold = (
        6
        * np.median(abs_residuals, axis=1)
        * np.sqrt(months.shape[1] / np.maximum(best_fit.degrees, 1))
    )
    is_inlier = abs_residuals <= threshold.clip(EPSILON)[:, None]
    if len(refit_idx := np.flatnonzero(~is_inlier.all(1))):
        refit = _fit_months(months[refit_idx], values[refit_idx], is_inlier[refit_idx])
        linear_error = norm(
            compute_residuals(
                orthonormalise(
                    build_design_matrix(months_since_last(months[refit_idx]))
                ),
                values[refit_idx],
            )
        )
        is_accepted = (norm(refit.residuals) <= 1.02 * linear_error) & (
            refit.degrees >= _MIN_DOF_FOR_BOUNDS
        )
        best_fit, refit = _pad_knots(refit, best_fit), _pad_knots(best_fit, refit)
        for best_field, refit_field in zip(best_fit, refit):
            best_field[refit_idx[is_accepted]] = refit_field[is_accepted]
    return best_fit


def _pad_knots(reference: _FitResult, result: _FitResult) -> _FitResult:
    """Pad ``result`` with placeholder knots until it has at least as many as ``reference``."""
    n_padding = max(reference.knots.shape[1] - result.knots.shape[1], 0)
    return result._replace(
        knots=np.insert(result.knots, [0] * n_padding, -np.inf, axis=1),
        inverse=np.insert(result.inverse, [2] * n_padding, 0.0, axis=1),
        weights=np.insert(result.weights, [2] * n_padding, 0.0, axis=1),
    )


def _fit_months(months: NDArray, values: NDArray, used: NDArray) -> _FitResult:
    """Fit the ``used`` months, grouping series by knot count because padding would affect floating-point rounding."""
    time = months_since_last(months)
    max_order = _max_harmonic_order(months, used)
    harmonics = (
        fourier_terms(months, 6)
        * (np.arange(len(FOURIER_BASIS)) < 2 * max_order[:, None])[:, :, None]
    )
    knots = _select_knots(time, harmonics[:, :6], values, used)
    padding_counts, fits = np.isinf(knots).sum(1), []
    for n_padding in np.unique(padding_counts):
        in_group = padding_counts == n_padding
        fits.append(
            _fit_terms(
                time[in_group],
                knots[in_group, n_padding:],
                harmonics[in_group],
                max_order[in_group],
                values[in_group],
                used[in_group],
            )
        )
    unsort_idx = np.argsort(np.argsort(padding_counts, kind="stable"))
    return _FitResult(
        *(
            np.concatenate(arrays)[unsort_idx]
            for arrays in zip(*(_pad_knots(fits[0], group_fit) for group_fit in fits))
        )
    )


def _fit_terms(
    time: NDArray,
    knots: NDArray,
    harmonics: NDArray,
    max_order: NDArray,
    values: NDArray,
    used: NDArray,
) -> _FitResult:
    """Fit a piecewise linear trend with the given knots and the harmonic order that minimises the corrected AIC."""
    n_obs = used.sum(1, keepdims=True)
    orders = np.arange(7)
    exceeds_order = np.arange(len(FOURIER_BASIS)) >= 2 * orders[:, None]
    design = build_design_matrix(time, hinge_terms(time, knots), harmonics)
    basis = orthonormalise(design * used[:, None])

    min_sse = (
        norm(compute_residuals(basis, values * used))[:, None] ** 2 + n_obs * EPSILON**2
    )
    sse = min_sse + (
        matvec(basis[:, _SEASONAL_TERMS], values)[:, None] ** 2 * exceeds_order
    ).sum(-1)
    n_params = 2 + np.isfinite(knots).sum(1, keepdims=True) + (~exceeds_order).sum(1)
    aicc = np.log(sse) + 2 * n_params / np.maximum(n_obs - n_params - 1, 1)
    best_order = np.where(orders <= max_order[:, None], aicc, np.inf).argmin(1)
    basis[:, _SEASONAL_TERMS][exceeds_order[best_order]] = 0.0

    inverse = pseudo_inverse(design, basis)
    term_count = np.minimum(n_params[np.arange(len(time)), best_order], n_obs[:, 0])
    # Selecting each knot's location uses an additional degree of freedom.
    dof = n_obs[:, 0] - term_count - np.isfinite(knots).sum(1)
    # A close fit with few degrees of freedom may be due to chance. Add a variance penalty that quarters with each one.
    variance = values.var(1, where=used) + EPSILON**2
    noise_variance = (
        sse[np.arange(len(time)), best_order] / np.maximum(dof, 1)
        + variance * 0.25**dof
    )
    # Undetected seasonality could also explain the slope, unless its curvature would have been visible above the noise.
    sinusoid = (
        np.sin((time - time.mean(1, where=used, keepdims=True)) * np.pi / 6) * used
    )
    seasonal_variance = 1 / (
        1 / (_SEASONAL_VARIANCE * variance)
        + norm(compute_residuals(basis, sinusoid)) ** 2 / noise_variance
    )
    slope_variance = (
        noise_variance * norm(inverse[:, 1]) ** 2
        + seasonal_variance * matvec(inverse, sinusoid)[:, 1] ** 2
    )
    weights = _shrink_slope(matvec(inverse, values), inverse, slope_variance)
    return _FitResult(
        used,
        knots,
        term_count,
        dof,
        inverse,
        weights,
        values - matvec(design.mT, weights),
    )


def _shrink_slope(
    weights: NDArray, inverse: NDArray, slope_variance: NDArray
) -> NDArray:
    """Scale the slope by t^2 / (1 + t^2), where t is its t-statistic, and refit the other terms given that slope."""
    slope = weights[:, 1]
    covariances = matvec(inverse, inverse[:, 1])
    shrinkage = (
        slope
        * slope_variance
        / np.maximum(
            (slope**2 + slope_variance) * covariances[:, 1], np.finfo(float).tiny
        )
    )
    return weights - covariances * shrinkage[:, None]


def _max_harmonic_order(months: NDArray, used: NDArray) -> NDArray:
    """Return the highest harmonic order identifiable from the observed calendar months. Wider gaps need more data."""
    is_observed = (
        (months[:, None] % 12 == np.arange(12)[:, None]) & used[:, None]
    ).any(-1)
    last_observed = np.maximum.accumulate(
        np.tile(is_observed, 2) * np.arange(24), axis=1
    )
    max_gap = (np.arange(24) - last_observed)[:, 12:].max(1) + 1
    identifiable_order = np.where(
        max_gap == 1,
        6,
        np.minimum((is_observed.sum(1) - 1) // 2, np.maximum(1, 6 // max_gap)),
    )
    return np.minimum(identifiable_order, (used.sum(1) - 5 - max_gap) // 2).clip(0)


def _select_knots(
    time: NDArray, harmonics: NDArray, values: NDArray, used: NDArray
) -> NDArray:
    """Add knots by forward selection while each passes a BIC test. Unused slots are padded with ``-inf``.

    A knot's gain counts only in excess of the best single-outlier gain, so an outlier near the end of a series
    isn't mistaken for a trend change.
    """
    n_obs = used.sum(1)
    knots = np.zeros((len(time), 0))
    basis = orthonormalise(build_design_matrix(time, harmonics) * used[:, None])
    is_active = np.full(len(time), True)
    dof = n_obs - basis.any(-1).sum(1)
    while True:
        residuals = compute_residuals(basis, values * used)
        dof = dof - 2
        gains = knot_gains(basis, residuals, time, used) * used
        outlier_gain = (
            residuals**2 / np.maximum(1 - (basis**2).sum(1), EPSILON)
        ).max(1)
        sse = norm(residuals) ** 2 + n_obs * EPSILON**2
        min_gain = (
            outlier_gain
            + (sse - outlier_gain) * (1 - n_obs ** (-2 / np.maximum(dof, 1)))
            + EPSILON * sse
        )
        is_active &= (dof >= len(FOURIER_BASIS)) & (gains.max(1) > min_gain)
        if not is_active.any():
            return np.sort(knots)
        new_knots = np.where(
            is_active, time[np.arange(len(time)), gains.argmax(1)], -np.inf
        )[:, None]
        knots = np.hstack([knots, new_knots])
        basis = orthonormalise(
            np.hstack([basis, hinge_terms(time, new_knots) * used[:, None]]),
            basis.shape[1],
        )
