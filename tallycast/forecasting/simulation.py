"""Monte Carlo prediction intervals that assume future trend changes resemble historical ones.

Taylor and Letham, *Forecasting at Scale*, 2018, section 3.1.4.
"""

import numpy as np
from numpy.typing import NDArray
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallycast.forecasting import additive, fitting
from tallycast.forecasting.per_series import apply_solver
from tallycast.functions.money import round_cents
from tallycast.operators.series import (
    HORIZON,
    CONFIDENCE_LEVEL,
    PRODUCT_KEYS,
    Keys,
    horizon_steps,
)

# Number of simulated values held in memory at once, across all series, months and paths.
_MAX_DRAWS_PER_BATCH = 2**20


def forecast(
    series: DataFrame,
    keys: Keys = PRODUCT_KEYS,
    horizon: int = HORIZON,
    level: float = CONFIDENCE_LEVEL,
    *,
    paths: int = 1000,
    seed: int = 0,
) -> DataFrame:
    """Forecast like :func:`tallycast.forecasting.additive.forecast`, with simulated intervals for future months.

    Each path samples slope changes with the rate and mean magnitude of the fitted ones, plus noise. Rare, large
    changes give heavier tails than the analytic interval assumes. ``trend_lower`` and ``trend_upper`` bound the trend
    component, and ``trend_changes`` counts the fitted changepoints. The same seed gives the same bounds on any cluster.
    """
    num_changes = F.size("slope_changes")
    deviations = apply_solver(
        _simulate_deviations,
        {"trend": "array<double>", "total": "array<double>"},
        F.transform(horizon_steps(horizon), additive.error_scale),
        "degrees_of_freedom",
        F.zeroifnull(F.try_divide(num_changes, additive.history_span_months())),
        F.aggregate(
            "slope_changes",
            F.lit(0.0),
            lambda acc, change: acc + F.abs(change) / num_changes,
        ),
        level=level,
        paths=paths,
        seed=seed,
    )
    models = fitting.fit(series, keys).withColumn("deviations", deviations)
    predictions = additive.predict(models, additive.all_points(horizon), level)

    step = F.col("horizon") - 1
    trend = F.col("trend_revenue")
    trend_margin = F.zeroifnull(F.get("deviations.trend", step))
    return additive.with_bounds(
        predictions, F.coalesce(F.get("deviations.total", step), "margin")
    ).select(
        *additive.forecast_columns(keys),
        round_cents(trend).alias("trend_revenue"),
        round_cents(trend - trend_margin).alias("trend_lower"),
        round_cents(trend + trend_margin).alias("trend_upper"),
        num_changes.alias("trend_changes"),
    )


def _simulate_deviations(
    noise_scales: NDArray,
    degrees: NDArray,
    rates: NDArray,
    sizes: NDArray,
    level: float,
    paths: int,
    seed: int,
) -> dict[str, NDArray]:
    """Estimate the ``level`` quantile of the absolute deviation from the forecast, per series and month.

    Each month, the slope changes with the probability in ``rates`` by a Laplace-distributed amount with the mean
    magnitude in ``sizes``. The underlying random draws are shared and scaled per series.
    """
    shape = (noise_scales.shape[1], paths)
    quantile_index = round(level * (paths - 1))
    uniforms = np.random.default_rng([seed, 1]).random(shape)
    deltas = np.random.default_rng([seed, 2]).laplace(size=shape)
    trend_margins = np.ma.masked_all(noise_scales.shape)
    total_margins = np.ma.masked_all(noise_scales.shape)
    for dof in np.unique(degrees[degrees > 0]):
        noise = np.random.default_rng([seed, 3, dof]).standard_t(dof, shape)
        dof_indices = np.flatnonzero(degrees == dof)
        for rows in np.array_split(
            dof_indices, 1 + len(dof_indices) * noise.size // _MAX_DRAWS_PER_BATCH
        ):
            slope_changes = np.where(uniforms < rates[rows, None, None], deltas, 0.0)
            trend = sizes[rows, None, None] * slope_changes.cumsum(1).cumsum(1)
            deviations = np.abs([trend, trend + noise_scales[rows, :, None] * noise])
            trend_margins[rows], total_margins[rows] = np.partition(
                deviations, quantile_index
            )[..., quantile_index]
    return {"trend": trend_margins, "total": total_margins}
