"""Hierarchical forecasts with bottom-up reconciliation across products, categories and the grand total."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallycast.forecasting import additive, fitting
from tallycast.functions import money
from tallycast.functions.dates import month_number
from tallycast.operators.series import HORIZON, Keys, horizon_steps

LEVELS: Keys = ("category", "product")


def forecast_bottom_up(
    series_df: DataFrame,
    closed_month: date,
    levels: Keys = LEVELS,
    horizon: int = HORIZON,
    recent_months: int | None = None,
) -> DataFrame:
    """Forecast the months after ``closed_month`` for each series, keyed by ``levels``, and roll up to every level.

    ``node_level`` is the finest level that a row is grouped by, or ``total``. ``last_year_revenue`` is the node's
    revenue twelve months earlier.

    Leaves are rounded before aggregation, so every node equals the sum of its children to the cent.

    Models predict revenue conditional on a month having sales, so sporadic and discontinued products are extrapolated
    too. To downweight them, pass ``recent_months``: each series is then weighted by the fraction of months with sales
    in that lookback window, counting only months since its launch.
    """
    cutoff_month = month_number(F.lit(closed_month))
    activity_ratio = F.lit(1)
    if recent_months is not None:
        n_active_months = F.size(
            F.filter("months", lambda month: month > cutoff_month - recent_months)
        )
        activity_ratio = n_active_months / F.least(
            F.lit(recent_months), cutoff_month - F.col("first_month") + 1
        )
    models_df = fitting.fit(
        series_df.filter(F.col("ds") <= closed_month), levels
    ).withColumn("activity", activity_ratio)

    forecast_points = additive.unobserved_points(
        F.transform(horizon_steps(horizon), lambda step: cutoff_month + step)
    )
    last_year_revenue = F.get(
        "values", (F.array_position("months", F.col("month") - 12) - 1).cast("int")
    )
    leaf_df = additive.predict(models_df, forecast_points).select(
        *levels,
        "date",
        F.zeroifnull(last_year_revenue).alias("last_year"),
        money.round_cents(F.col("forecasted_revenue") * F.col("activity")).alias(
            "planned"
        ),
    )

    grouping_sets = [["date", *levels[:depth]] for depth in range(len(levels) + 1)]
    rollup_df = leaf_df.groupingSets(grouping_sets, "date", *levels).agg(
        F.get(F.lit([*reversed(levels), "total"]), F.bit_count(F.grouping_id())).alias(
            "node_level"
        ),
        money.total("last_year").alias("last_year_revenue"),
        money.total("planned").alias("forecasted_revenue"),
    )
    return rollup_df.select(
        "node_level", *levels, "date", "last_year_revenue", "forecasted_revenue"
    )
