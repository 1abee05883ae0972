"""Closed-form linear regression with month-of-year intercepts, computed without Python UDFs.

With one intercept per group of months, the least-squares slope is the pooled within-group slope. Fits, prediction
intervals and rolling-origin refits therefore reduce to window aggregates that share one shuffle on the series keys.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallycast.functions import money
from tallycast.functions.dates import month_from_number, month_number
from tallycast.functions.student_t import t_critical
from tallycast.operators.series import (
    HORIZON,
    CONFIDENCE_LEVEL,
    PRODUCT_KEYS,
    Keys,
    add_future_months,
    filter_valid_bookings,
)
from tallycast.schemas import ESTIMATES

# Twelve intercepts and a slope leave one residual degree of freedom at this length.
_MIN_MONTHS_FOR_SEASONALITY = 14

# Running sums measure time from January 2020. Any origin gives the same fit, but a recent one keeps large sums exact.
_TIME_ORIGIN = 2020 * 12


def _with_fit(df: DataFrame, keys: Keys) -> DataFrame:
    """Add fitted values and fit statistics. Rows with a null ``y`` get a prediction but are excluded from the fit."""
    series_window = Window.partitionBy(*keys)
    level_window = Window.partitionBy(*keys, "level_id")
    is_observed = F.isnotnull("y")
    month = month_number("ds")
    months_of_year = F.size(
        F.collect_set(F.when(is_observed, F.month("ds"))).over(series_window)
    )
    observed_months = F.count("y").over(series_window)
    centred_t = F.col("t") - F.col("level_t")
    dof = F.col("observed_months") - F.when(F.col("seasonal"), 13).otherwise(2)
    t_sum_squares = F.sum(F.when(is_observed, centred_t * centred_t)).over(
        series_window
    )
    slope = F.try_divide(
        F.sum(centred_t * (F.col("y") - F.col("level_y"))).over(series_window),
        t_sum_squares,
    )
    rss = F.sum((F.col("y") - F.col("fitted")) ** 2).over(series_window)
    return (
        df.withColumns(
            {
                "t": month - F.max(F.when(is_observed, month)).over(series_window),
                "observed_months": observed_months.cast("int"),
                "seasonal": (months_of_year == 12)
                & (observed_months >= _MIN_MONTHS_FOR_SEASONALITY),
            }
        )
        .withColumn("level_id", F.when(F.col("seasonal"), F.month("ds")).otherwise(0))
        .withColumns(
            {
                "level_size": F.count("y").over(level_window),
                "level_t": F.avg(F.when(is_observed, F.col("t"))).over(level_window),
                "level_y": F.avg("y").over(level_window),
            }
        )
        .withColumns({"spread": t_sum_squares, "slope": F.zeroifnull(slope)})
        .withColumns(
            {
                "fitted": F.col("level_y") + F.col("slope") * centred_t,
                "leverage": 1 / F.col("level_size")
                + F.try_divide(centred_t * centred_t, "spread"),
                "degrees": dof,
            }
        )
        .withColumn(
            "residual_sd", F.when(F.col("degrees") >= 1, F.sqrt(rss / F.col("degrees")))
        )
    )


def fit(series: DataFrame, keys: Keys = PRODUCT_KEYS) -> DataFrame:
    """Fit each series and return twelve rows of coefficients, one per month of the year.

    The fitted value ``t`` months after the last observation is ``month_level + slope * t``. The fit is ``seasonal``,
    with a separate intercept per month, if at least 14 observed months cover all twelve months of the year. Otherwise
    the intercepts are equal. ``residual_sd`` is null if there are no residual degrees of freedom.
    """
    coefficients = (
        _with_fit(series, keys)
        .groupBy(*keys, "level_id", "seasonal", "observed_months")
        .agg(
            F.max(F.col("level_y") - F.col("slope") * F.col("level_t")).alias(
                "month_level"
            ),
            F.max("slope").alias("slope"),
            F.max("residual_sd").alias("residual_sd"),
        )
    )
    months = F.when(F.col("seasonal"), F.array("level_id")).otherwise(
        F.sequence(F.lit(1), F.lit(12))
    )
    month_of_year = F.explode(months).alias("month_of_year")
    return coefficients.select(
        *keys,
        month_of_year,
        "seasonal",
        "observed_months",
        "month_level",
        "slope",
        "residual_sd",
    )


def forecast(
    series: DataFrame,
    keys: Keys = PRODUCT_KEYS,
    horizon: int = HORIZON,
    level: float = CONFIDENCE_LEVEL,
) -> DataFrame:
    """Return unrounded :func:`fit` predictions for observed and future months, with classical prediction intervals."""
    fitted_df = _with_fit(add_future_months(series, keys, horizon), keys)
    return fitted_df.select(
        *keys, F.col("ds").alias("date"), "is_future", *_estimate_columns(level)
    )


def holdout_forecast(
    series: DataFrame,
    keys: Keys = PRODUCT_KEYS,
    holdout: int = HORIZON,
    level: float = CONFIDENCE_LEVEL,
    min_history: int = 24,
) -> DataFrame:
    """Forecast the holdout period like :func:`tallycast.forecasting.evaluation.holdout_forecast`, using this model."""
    series_window = Window.partitionBy(*keys)
    is_training = F.col("ds") <= F.add_months(F.max("ds").over(series_window), -holdout)
    df = series.withColumns(
        {"actual_revenue": F.col("y"), "y": F.when(is_training, F.col("y"))}
    )
    last_value = F.max_by("y", F.when(F.isnotnull("y"), F.col("ds")))
    df = df.withColumns(
        {
            "last_value": last_value.over(series_window),
            "trained": F.count("y").over(series_window),
        }
    )
    test_df = _with_fit(
        df.filter(F.col("trained") >= max(min_history, 1)), keys
    ).filter(F.isnull("y"))
    test_df = test_df.select(
        *keys,
        F.col("ds").alias("date"),
        "actual_revenue",
        "last_value",
        *_estimate_columns(level),
    )
    return test_df.select(
        *keys, "date", *money.round_columns("actual_revenue", "last_value", *ESTIMATES)
    )


def rolling_origin_errors(
    series: DataFrame,
    keys: Keys = PRODUCT_KEYS,
    horizon: int = HORIZON,
    min_history: int = 24,
) -> DataFrame:
    """Return rolling-origin mean absolute errors per series and horizon for the seasonal model and two baselines.

    An origin needs ``min_history`` observed months that cover the whole year. A trial needs observations for its
    target month and the same month a year earlier. The baselines are naive (the value at the origin) and seasonal
    naive (the value a year before the target).

    The model is updated incrementally rather than refitted. Each month adds a known amount to the pooled sums
    (Welford's update), so running sums give the slope at every origin. For horizons of up to a year, the target's
    level depends only on the same month in prior years, regardless of the origin.
    """
    if not 1 <= horizon <= 12:
        raise ValueError(f"horizon must be from 1 to 12 months, got {horizon}")
    series_window = Window.partitionBy(*keys).orderBy("t")
    month_window = Window.partitionBy(*keys, F.month("ds")).orderBy("t")
    prior_years_window = month_window.rowsBetween(Window.unboundedPreceding, -1)
    t = F.col("t")
    y = F.col("y")
    years = F.col("years")
    weighted_offset = years / (years + 1) * F.col("t_offset")
    slope = F.try_divide(
        F.sum(weighted_offset * F.col("y_offset")).over(series_window),
        F.sum(weighted_offset * F.col("t_offset")).over(series_window),
    )
    is_origin = (F.count("*").over(series_window) >= min_history) & (
        F.count_if(years == 0).over(series_window) == 12
    )
    trials = (
        series.repartition(*keys)
        .withColumn("t", month_number("ds"))
        .withColumns(
            {
                "years": F.count("*").over(prior_years_window),
                "t_offset": t - F.avg(t).over(prior_years_window),
                "y_offset": y - F.avg(y).over(prior_years_window),
                "last_year": F.max(y).over(month_window.rangeBetween(-12, -12)),
            }
        )
        .withColumn(
            "as_origin", F.when(is_origin, F.struct(t, y, slope.alias("slope")))
        )
        .withColumn(
            "origins",
            F.collect_list("as_origin").over(series_window.rangeBetween(-horizon, -1)),
        )
        .filter(F.isnotnull("last_year"))
        .withColumn("origin", F.explode("origins"))
    )
    return trials.groupBy(*keys, (t - F.col("origin.t")).alias("horizon")).agg(
        F.count("*").cast("int").alias("trials"),
        _mean_absolute_error(
            F.col("y_offset") - F.col("origin.slope") * F.col("t_offset")
        ).alias("model_mae"),
        _mean_absolute_error(y - F.col("origin.y")).alias("last_value_mae"),
        _mean_absolute_error(y - F.col("last_year")).alias("last_year_mae"),
    )


def compute_running_trends(bookings: DataFrame, keys: Keys = PRODUCT_KEYS) -> DataFrame:
    """Fit a least-squares trend per series directly from the bookings and forecast the next month.

    The fit depends only on two sums and the set of observed months, so it needs a single aggregation. It also supports
    streaming: those values are the only state per series, regardless of the number or arrival order of the bookings.
    """
    month = month_number("ds")
    sums = (
        filter_valid_bookings(bookings, keys)
        .groupBy(*keys)
        .agg(
            F.collect_set(month).alias("months"),
            money.subtotal("y").alias("plain"),
            money.subtotal("y", weight=month - _TIME_ORIGIN).alias("timed"),
        )
        .withColumns({"count": F.size("months"), "last": F.array_max("months")})
    )
    count, last_month = F.col("count"), F.col("last")

    def sum_t_powers(power: int) -> Column:
        return F.aggregate(
            "months", F.lit(0.0), lambda acc, month: acc + (month - last_month) ** power
        )

    mean_t = sum_t_powers(1) / count
    sum_y = money.subtotal_to_amount("plain")
    # Shift the time origin to the last month while the sums are still integers to avoid floating-point cancellation.
    shift = last_month - _TIME_ORIGIN
    sum_ty = money.subtotal_to_amount(
        F.struct(
            *(
                (F.col("timed")[name] - shift * F.col("plain")[name]).alias(name)
                for name in money.SUBTOTAL_FIELDS
            )
        )
    )
    slope = F.zeroifnull(
        F.try_divide(sum_ty - mean_t * sum_y, sum_t_powers(2) - count * mean_t**2)
    )
    return sums.select(
        *keys,
        count.alias("observed_months"),
        month_from_number(last_month).alias("last_month"),
        slope.alias("slope"),
        (sum_y / count + slope * (1 - mean_t)).alias("next_month_revenue"),
    )


def _estimate_columns(level: float) -> list[Column]:
    fitted = F.col("fitted")
    margin = (
        t_critical("degrees", level)
        * F.col("residual_sd")
        * F.sqrt(1 + F.col("leverage"))
    )
    return [
        estimate.alias(name)
        for estimate, name in zip((fitted, fitted - margin, fitted + margin), ESTIMATES)
    ]


def _mean_absolute_error(error: Column) -> Column:
    return F.avg(F.abs(error))
