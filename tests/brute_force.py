"""Brute-force reference implementations used to verify the production numerical methods."""

import math
from functools import cache
from itertools import combinations

import numpy as np


@cache
def t_critical(dof: int, confidence: float) -> float:
    """Find the t critical value by bisection on the integrated density, substituting ``t = sqrt(dof) * tan(angle)``."""
    nodes, weights = np.polynomial.legendre.leggauss(300)

    def integrate_pdf(angle: float) -> float:
        return angle * weights @ np.cos((nodes + 1) * angle / 2) ** (dof - 1)

    low, high = 0.0, math.pi / 2
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if integrate_pdf(middle) < confidence * integrate_pdf(math.pi / 2)
            else (low, middle)
        )
    return math.sqrt(dof) * math.tan(low)


def build_fourier_terms(months: np.ndarray) -> list[np.ndarray]:
    return [
        trig_fn(2 * np.pi * (months % 12) / period)
        for period in (12, 6, 4)
        for trig_fn in (np.sin, np.cos)
    ]


def linear_forecast(
    months: np.ndarray, values: np.ndarray, horizon: int = 6
) -> dict[int, tuple]:
    """Return the estimate and 95% prediction interval for each month, using the standard OLS matrix formulas."""
    is_seasonal = len(months) >= 14 and len(set(months % 12)) == 12
    all_months = np.concatenate([months, months[-1] + np.arange(1, horizon + 1)])
    intercept_terms = (
        np.eye(12)[all_months % 12] if is_seasonal else np.ones((len(all_months), 1))
    )
    full_design = np.column_stack(
        [intercept_terms, (all_months - months[-1]) * (len(months) > 1)]
    )
    design = full_design[: len(months)]
    estimates = full_design @ np.linalg.lstsq(design, values)[0]
    dof = len(months) - design.shape[1]
    if dof < 1:
        return {
            month: (estimate, None, None)
            for month, estimate in zip(all_months, estimates)
        }
    variance = ((values - estimates[: len(months)]) ** 2).sum() / dof
    leverage = np.diag(full_design @ np.linalg.inv(design.T @ design) @ full_design.T)
    margins = t_critical(dof, 0.95) * np.sqrt(variance * (1 + leverage))
    return dict(
        zip(all_months, zip(estimates, estimates - margins, estimates + margins))
    )


def find_best_changepoint(months: np.ndarray, values: np.ndarray) -> tuple:
    """Fit every candidate changepoint and return ``(month, slope before, slope after, RMSE)`` for the best one."""
    fits = []
    for knot in months[6:-6]:
        time = months - knot
        design = np.column_stack(
            [
                np.minimum(time, 0),
                np.maximum(time, 0),
                months**0,
                *build_fourier_terms(months),
            ]
        )
        weights = np.linalg.lstsq(design, values, rcond=1e-11)[0]
        fits.append(
            (
                knot,
                weights[0],
                weights[1],
                math.sqrt(np.mean((values - design @ weights) ** 2)),
            )
        )
    return min(fits, key=lambda fit: (round(fit[3], 2), fit[0]))


def fit_sparse_admm(months: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return fitted values from the alternating direction method of multipliers (ADMM), run well past convergence."""
    scale = np.abs(values).max()
    time = (months - months[0]) / (months[-1] - months[0])
    design = np.column_stack(
        [
            time**0,
            time,
            *build_fourier_terms(months),
            *(np.maximum(time - knot, 0) for knot in time[2::3]),
        ]
    )
    num_knots, rho = design.shape[1] - 8, 0.02
    inverse = np.linalg.inv(
        design.T @ design + np.diag([0, 0, *[0.02] * 6, *[rho] * num_knots])
    )
    rhs = design.T @ values / scale
    sparse_weights = np.zeros(num_knots)
    dual = np.zeros(num_knots)
    for _ in range(8000):
        weights = inverse @ rhs + rho * inverse[:, 8:] @ (sparse_weights - dual)
        shifted = weights[8:] + dual
        dual = np.clip(shifted, -0.01 / rho, 0.01 / rho)
        sparse_weights = shifted - dual
    return design @ weights * scale


def least_absolute_error(months: np.ndarray, values: np.ndarray) -> float:
    """Return the minimum L1 error of a linear fit. Some optimal line passes through two points, so try every pair."""
    errors = (
        np.abs(
            values
            - values[i]
            - (values[j] - values[i]) / (months[j] - months[i]) * (months - months[i])
        ).sum()
        for i, j in combinations(range(len(months)), 2)
    )
    return min(errors, default=0.0)


def linear_fit_sse(months: np.ndarray, values: np.ndarray) -> float:
    time = months - months[0]
    return ((values - np.polyval(np.polyfit(time, values, 1), time)) ** 2).sum()
