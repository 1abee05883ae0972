"""Evaluate forecasts against holdout, historical and newly closed months, and against each other."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallycast.forecasting import additive, fitting, linear
from tallycast.forecasting.per_series import pack
from tallycast.functions import money
from tallycast.operators.series import HORIZON, CONFIDENCE_LEVEL, PRODUCT_KEYS, Keys
from tallycast.schemas import ESTIMATES


def _is_outside_bounds(col_name: str = "actual_revenue") -> Column:
    return ~F.col(col_name).between(F.col("lower_bound"), F.col("upper_bound"))


def holdout_forecast(
    series: DataFrame,
    keys: Keys = PRODUCT_KEYS,
    holdout: int = HORIZON,
    level: float = CONFIDENCE_LEVEL,
    min_history: int = 24,
) -> DataFrame:
    """Forecast each series' last ``holdout`` calendar months, training only on earlier months.

    Returns one row per observed holdout month for series with at least ``min_history`` training months.
    ``last_value``, the value of the latest training month, is the naive baseline.
    """
    packed_df = pack(series, keys).withColumn(
        "cutoff", F.element_at("months", -1) - holdout
    )
    packed_df = packed_df.withColumn(
        "trained", F.size(F.filter("months", lambda month: month <= F.col("cutoff")))
    )
    split_df = packed_df.filter(F.col("trained") >= min_history).select(
        *keys,
        F.slice(additive.observed_points(), F.col("trained") + 1, holdout).alias(
            "held_out"
        ),
        F.element_at("values", F.col("trained")).alias("last_value"),
        *(F.slice(name, 1, "trained").alias(name) for name in ("months", "values")),
    )
    predictions_df = additive.predict(
        fitting.fit_packed(split_df), F.col("held_out"), level
    )
    return predictions_df.select(
        *keys, "date", *money.round_columns("actual_revenue", "last_value", *ESTIMATES)
    )


def holdout_accuracy(holdout_df: DataFrame, keys: Keys = PRODUCT_KEYS) -> DataFrame:
    """Compute the MAE and interval coverage of :func:`holdout_forecast` per series, plus an ``is_overall`` summary row.

    ``relative_error`` is the model's MAE divided by the last-value baseline's; below 1 the model is more accurate.
    """
    model_mae = F.avg(F.abs(F.col("actual_revenue") - F.col("forecasted_revenue")))
    naive_mae = F.avg(F.abs(F.col("actual_revenue") - F.col("last_value")))
    return holdout_df.groupingSets([list(keys), []], *keys).agg(
        (F.grouping_id() != 0).alias("is_overall"),
        F.count("*").alias("trials"),
        model_mae.alias("model_mae"),
        naive_mae.alias("last_value_mae"),
        F.try_divide(model_mae, naive_mae).alias("relative_error"),
        F.avg((~_is_outside_bounds()).cast("int")).alias("coverage"),
    )


def compare_models(
    series: DataFrame,
    keys: Keys = PRODUCT_KEYS,
    holdout: int = HORIZON,
    level: float = CONFIDENCE_LEVEL,
) -> DataFrame:
    """Compute :func:`holdout_accuracy` for each ``model`` on the same months, to support per-series model selection."""
    additive_df, linear_df = (
        holdout_accuracy(backtest(series, keys, holdout, level), keys).select(
            F.lit(model).alias("model"), "*"
        )
        for model, backtest in (
            ("additive", holdout_forecast),
            ("linear", linear.holdout_forecast),
        )
    )
    return additive_df.unionByName(linear_df)


def compute_revisions(
    previous_df: DataFrame, current_df: DataFrame, keys: Keys = PRODUCT_KEYS
) -> DataFrame:
    """Compute forecast revisions between two runs, for months that are in the future in both.

    ``outside_bounds`` flags a revised forecast outside the previous prediction interval; it is null if there was none.
    """
    revised_revenue = F.col("revised_revenue")
    current_df = current_df.filter("is_future").select(
        *keys, "date", F.col("forecasted_revenue").alias("revised_revenue")
    )
    joined_df = previous_df.filter("is_future").join(current_df, [*keys, "date"])
    return joined_df.select(
        *keys,
        "date",
        *ESTIMATES,
        revised_revenue,
        money.from_cents(
            money.to_cents(revised_revenue) - money.to_cents("forecasted_revenue")
        ).alias("revision"),
        _is_outside_bounds("revised_revenue").alias("outside_bounds"),
    )


def detect_anomalies(
    series: DataFrame,
    keys: Keys = PRODUCT_KEYS,
    level: float = CONFIDENCE_LEVEL,
    min_history: int = 24,
) -> DataFrame:
    """Flag months outside the prediction interval with ``is_anomaly``. Skips series shorter than ``min_history``."""
    models_df = fitting.fit_packed(
        pack(series, keys).filter(F.size("months") >= min_history)
    )
    predictions_df = additive.predict(models_df, additive.observed_points(), level)
    predictions_df = predictions_df.select(
        *keys, "date", *money.round_columns("actual_revenue", *ESTIMATES)
    )
    return predictions_df.withColumnRenamed(
        "forecasted_revenue", "expected_revenue"
    ).withColumn("is_anomaly", _is_outside_bounds())


def compare_with_actuals(
    forecast_df: DataFrame, sales_df: DataFrame, month: date
) -> DataFrame:
    """Compare a stored product forecast for a month with that month's cleaned sales, without refitting.

    Includes products present in either input. ``outside_bounds`` is null where there is no prediction interval.
    """
    expected_df = forecast_df.filter(F.col("date") == month.replace(day=1))
    month_sales_df = sales_df.filter(
        (F.col("sale_year") == month.year) & (F.col("sale_month") == month.month)
    )
    actual_df = month_sales_df.groupBy("product").agg(
        money.total("revenue").alias("actual_revenue")
    )
    return (
        expected_df.join(actual_df, "product", "full")
        .fillna({"actual_revenue": 0.0})
        .select(
            "product",
            F.isnotnull("date").alias("has_forecast"),
            "actual_revenue",
            *ESTIMATES,
        )
        .withColumn("outside_bounds", _is_outside_bounds())
    )
