"""The default forecaster: a piecewise linear trend plus yearly seasonality, with prediction intervals.

:mod:`~tallycast.forecasting.fitting` produces one row of numeric parameters per series, which can be stored as a table.
With ``t`` in months since the series' last observation, the model is::

    trend(t)  = level + slope * t + sum(slope_changes[j] * max(knots[j] - t, 0))
    season(t) = seasonal[month of the year]

Predictions are column expressions over that row. The intervals use Student's t and account for noise, coefficient
uncertainty (the ``leverage`` fields) and future slope changes with the same frequency and magnitude as the fitted ones.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallycast.forecasting.fitting import fit
from tallycast.functions.dates import month_from_number
from tallycast.functions.money import round_columns
from tallycast.functions.student_t import t_critical
from tallycast.operators.series import (
    HORIZON,
    CONFIDENCE_LEVEL,
    PRODUCT_KEYS,
    Keys,
    horizon_steps,
)
from tallycast.schemas import ESTIMATES


def observed_points() -> Column:
    """Build :func:`predict` points from the months and actual values of a packed history."""
    return F.arrays_zip(
        F.col("months").alias("month"), F.col("values").alias("actual_revenue")
    )


def unobserved_points(months: Column) -> Column:
    """Build :func:`predict` points with null actuals from an array of month numbers."""
    null_revenue = F.lit(None).cast("double").alias("actual_revenue")
    return F.transform(
        months, lambda month: F.struct(month.alias("month"), null_revenue)
    )


def future_points(horizon: int) -> Column:
    """Build :func:`predict` points for the ``horizon`` months after each series' last observation."""
    return unobserved_points(
        F.transform(horizon_steps(horizon), lambda step: F.col("last_month") + step)
    )


def all_points(horizon: int) -> Column:
    """Build :func:`predict` points for the observed months followed by the future months."""
    return F.concat(observed_points(), future_points(horizon))


def predict(
    models_df: DataFrame, points: Column, level: float = CONFIDENCE_LEVEL
) -> DataFrame:
    """Return one unrounded prediction per model and point.

    Adds ``date``, ``horizon`` (months since the last observation), ``actual_revenue``, ``trend_revenue``,
    ``seasonal_revenue``, ``forecasted_revenue``, ``lower_bound``, ``upper_bound`` and ``margin`` (interval half-width).
    """
    # Evaluate higher-order functions once per model, so that the exploded per-point rows can use codegen.
    models_df = models_df.withColumn("points", points).withColumns(
        {
            "bends": _changepoint_effects(F.col("points.month")),
            "critical_value": t_critical("degrees_of_freedom", level),
            "past_changes": F.aggregate(
                "slope_changes", F.lit(0.0), lambda acc, change: F.hypot(acc, change)
            ),
        }
    )
    exploded_points = F.inline(
        F.arrays_zip("points.month", "points.actual_revenue", "bends")
    )
    df = models_df.select("*", exploded_points.alias("month", "actual_revenue", "bend"))
    df = df.withColumns(
        {
            "date": month_from_number("month"),
            "horizon": F.col("month") - F.col("last_month"),
        }
    )
    horizon = F.col("horizon")
    df = df.withColumns(
        {
            "trend_revenue": F.col("level") + F.col("slope") * horizon + F.col("bend"),
            "seasonal_revenue": _seasonal_value_at("seasonal", horizon),
            "margin": F.col("critical_value")
            * F.hypot(error_scale(horizon), _trend_drift_stddev(horizon)),
        }
    )
    df = df.withColumn(
        "forecasted_revenue", F.col("trend_revenue") + F.col("seasonal_revenue")
    )
    return with_bounds(df, F.col("margin")).drop(
        "points", "bends", "bend", "critical_value", "past_changes"
    )


def forecast(
    series: DataFrame,
    keys: Keys = PRODUCT_KEYS,
    horizon: int = HORIZON,
    level: float = CONFIDENCE_LEVEL,
) -> DataFrame:
    """Fit each series independently and predict its observed months and the next ``horizon`` months, rounded to cents.

    Columns: the keys, ``date``, ``is_future``, ``actual_revenue``, ``forecasted_revenue``, ``lower_bound`` and
    ``upper_bound``. Forecasts are not clipped at zero.
    """
    return predict(fit(series, keys), all_points(horizon), level).select(
        forecast_columns(keys)
    )


def forecast_tail(
    series: DataFrame,
    keys: Keys = PRODUCT_KEYS,
    recent_months: int = 2,
    horizon: int = HORIZON,
    level: float = CONFIDENCE_LEVEL,
) -> DataFrame:
    """Return the :func:`forecast` rows for each series' last ``recent_months`` observations and its future months."""
    recent_points = F.reverse(F.slice(F.reverse(observed_points()), 1, recent_months))
    return predict(
        fit(series, keys), F.concat(recent_points, future_points(horizon)), level
    ).select(forecast_columns(keys))


def decompose_forecast(
    series: DataFrame, keys: Keys = PRODUCT_KEYS, horizon: int = HORIZON
) -> DataFrame:
    """Decompose each unrounded forecast into a trend and a seasonal component that sums to zero over the year."""
    predictions_df = predict(fit(series, keys), all_points(horizon))
    return predictions_df.select(
        *keys,
        "date",
        "actual_revenue",
        "trend_revenue",
        "seasonal_revenue",
        "forecasted_revenue"
    )


def score(
    models_df: DataFrame,
    keys: Keys = PRODUCT_KEYS,
    horizon: int = HORIZON,
    level: float = CONFIDENCE_LEVEL,
) -> DataFrame:
    """Forecast any horizon from stored models. Requires no history, shuffle or Python UDF."""
    predictions_df = predict(models_df, future_points(horizon), level)
    return predictions_df.select(
        *keys, "horizon", "date", "observed_months", *round_columns(*ESTIMATES)
    )


def forecast_columns(keys: Keys) -> list[Column | str]:
    """Return the :func:`forecast` output columns to select from the result of :func:`predict`."""
    is_future = (F.col("horizon") > 0).alias("is_future")
    return [*keys, "date", is_future, *round_columns("actual_revenue", *ESTIMATES)]


def with_bounds(df: DataFrame, margin: Column) -> DataFrame:
    """Set ``lower_bound`` and ``upper_bound`` to ``forecasted_revenue`` minus and plus ``margin``."""
    estimate = F.col("forecasted_revenue")
    return df.withColumns(
        {"lower_bound": estimate - margin, "upper_bound": estimate + margin}
    )


def history_span_months() -> Column:
    """Return the number of months between a model's first and last observations."""
    return F.col("last_month") - F.col("first_month")


def error_scale(horizon: Column) -> Column:
    """Return the prediction standard error from noise and coefficient uncertainty, assuming no trend change."""
    leverage_growth = (
        _seasonal_value_at("leverage_linear", horizon)
        + F.col("leverage_quadratic") * horizon
    )
    leverage = F.when(
        horizon > 0,
        _seasonal_value_at("leverage_constant", horizon) + leverage_growth * horizon,
    )
    return F.col("noise_sd") * F.sqrt(1 + F.coalesce(leverage, "past_leverage"))


def _changepoint_effects(months: Column) -> Column:
    """Return the slope changes' total contribution to the trend for each month; zero from the last knot onwards."""

    def add_knot_effects(acc: Column, knot: Column) -> Column:
        def knot_effect_at(month: Column) -> Column:
            return knot["slope_changes"] * F.greatest(
                F.col("last_month") + knot["knots"] - month, F.lit(0)
            )

        return F.zip_with(
            acc, months, lambda effect, month: effect + knot_effect_at(month)
        )

    return F.aggregate(
        F.arrays_zip("knots", "slope_changes"),
        F.array_repeat(F.lit(0.0), F.size(months)),
        add_knot_effects,
    )


def _seasonal_value_at(seasonal_col: str, horizon: Column) -> Column:
    return F.get(seasonal_col, F.pmod(F.col("last_month") + horizon, 12))


def _trend_drift_stddev(horizon: Column) -> Column:
    """Return the standard deviation due to future slope changes, whose effect after ``k`` months scales with ``k``."""
    steps = F.greatest(horizon, F.lit(0)).cast("double")
    return F.col("past_changes") * F.sqrt(
        F.try_divide(steps * (steps + 1) * (2 * steps + 1) / 6, history_span_months())
    )
