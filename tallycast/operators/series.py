"""Monthly revenue time series in long format: key columns, ``ds`` (first day of the month) and ``y``.

A month without revenue has no row; it is missing, not zero. Each series has at most one row per calendar month,
regardless of how many sales or bookings its key has, so per-series windows and arrays stay small.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallycast.functions import money
from tallycast.functions.dates import month_number, month_start

Keys = Sequence[str]

PRODUCT_KEYS: Keys = ("product",)
TEAM_KEYS: Keys = ("sales_team", "category")

# Forecast horizon in months, and the nominal coverage of the prediction intervals.
HORIZON = 6
CONFIDENCE_LEVEL = 0.95


def from_mart(mart: DataFrame, keys: Keys = PRODUCT_KEYS) -> DataFrame:
    """Build series by summing a monthly mart's rounded ``total_revenue`` per key and month."""
    return mart.groupBy(*keys, month_start().alias("ds")).agg(
        money.total("total_revenue").alias("y")
    )


def from_sales(sales: DataFrame, keys: Keys = PRODUCT_KEYS) -> DataFrame:
    """Build monthly revenue series from clean sales."""
    return sales.groupBy(*keys, F.trunc("sale_date", "month").alias("ds")).agg(
        money.exact_sum("revenue").alias("y")
    )


def filter_valid_bookings(bookings: DataFrame, keys: Keys = PRODUCT_KEYS) -> DataFrame:
    """Return bookings with non-null keys, a non-null date ``ds`` and a finite amount ``y``."""
    is_valid = F.abs("y") < float("inf")
    for name in (*keys, "ds"):
        is_valid &= F.isnotnull(name)
    return bookings.filter(is_valid)


def from_bookings(bookings: DataFrame, keys: Keys = PRODUCT_KEYS) -> DataFrame:
    """Build series by summing valid bookings per key and calendar month. Rows are not deduplicated."""
    by_month = filter_valid_bookings(bookings, keys).groupBy(
        *keys, F.trunc("ds", "month").alias("ds")
    )
    return by_month.agg(money.exact_sum("y").alias("y"))


def select_series(
    series: DataFrame, names: Sequence[str], key: str = "product"
) -> DataFrame:
    """Return the series whose key exactly matches one of ``names``. The filter is pushed down to the scan."""
    return series.filter(F.col(key).isin(*names))


def filter_closed_months(series: DataFrame, run_date: date) -> DataFrame:
    """Keep months that have ended by the run date. A model would mistake a partial month for a revenue drop."""
    return series.filter(F.last_day("ds") <= run_date)


def add_point_numbers(series: DataFrame, keys: Keys = PRODUCT_KEYS) -> DataFrame:
    """Add ``point_no``, the 1-based chronological row number within each series."""
    return series.withColumn(
        "point_no", F.row_number().over(Window.partitionBy(*keys).orderBy("ds"))
    )


def describe_series(
    series: DataFrame, keys: Keys = PRODUCT_KEYS, horizon: int = HORIZON
) -> DataFrame:
    """Return one row per series with its training length, gap statistics and forecast date range."""
    month = month_number("ds")
    gap = F.zeroifnull(
        month - F.lag(month).over(Window.partitionBy(*keys).orderBy("ds")) - 1
    )
    last_month = F.max("ds")
    return (
        series.withColumn("gap", gap)
        .groupBy(*keys)
        .agg(
            F.count("*").cast("int").alias("observed_months"),
            F.min("ds").alias("first_month"),
            last_month.alias("last_month"),
            F.sum("gap").cast("int").alias("missing_months"),
            F.max("gap").alias("longest_gap"),
            F.add_months(last_month, 1).alias("horizon_start"),
            F.add_months(last_month, horizon).alias("horizon_end"),
        )
    )


def fill_gaps(series: DataFrame, keys: Keys = PRODUCT_KEYS) -> DataFrame:
    """Fill missing months between each series' first and last month with ``y`` = 0 and ``observed`` = false."""
    month = month_number("ds")
    missing_months = F.zeroifnull(
        F.lead(month).over(Window.partitionBy(*keys).orderBy("ds")) - month - 1
    )
    exploded_df = series.withColumn("missing", missing_months).withColumn(
        "step", F.explode(F.sequence(F.lit(0), "missing"))
    )
    is_observed = F.col("step") == 0
    return exploded_df.select(
        *keys,
        F.add_months("ds", "step").alias("ds"),
        is_observed.alias("observed"),
        F.when(is_observed, F.col("y")).otherwise(0.0).alias("y"),
    )


def compute_trailing_totals(
    series: DataFrame, keys: Keys = PRODUCT_KEYS, window_sizes: Sequence[int] = (3, 12)
) -> DataFrame:
    """Return each month's rounded ``revenue`` and ``trailing_<n>`` totals, which are null until the window is full."""
    series_window = Window.partitionBy(*keys).orderBy("ds")

    def trailing_total(size: int) -> Column:
        total_cents = F.sum(money.to_cents("revenue")).over(
            series_window.rowsBetween(1 - size, 0)
        )
        return F.when(
            F.row_number().over(series_window) >= size, money.from_cents(total_cents)
        )

    monthly_df = (
        fill_gaps(series, keys).withColumn("revenue", money.round_cents("y")).drop("y")
    )
    return monthly_df.withColumns(
        {f"trailing_{size}": trailing_total(size) for size in window_sizes}
    )


def horizon_steps(horizon: int) -> Column:
    """Return the array column ``[1, ..., horizon]``."""
    if horizon < 1:
        raise ValueError(f"horizon must be at least one month, got {horizon}")
    return F.sequence(F.lit(1), F.lit(horizon))


def add_future_months(
    series: DataFrame, keys: Keys = PRODUCT_KEYS, horizon: int = HORIZON
) -> DataFrame:
    """Append ``horizon`` months after each series' last month, flagged ``is_future`` and with a null ``y``."""
    is_last = F.col("ds") == F.max("ds").over(Window.partitionBy(*keys))
    steps = F.when(
        F.col("is_last"), F.array_prepend(horizon_steps(horizon), 0)
    ).otherwise(F.lit([0]))
    is_future = F.col("step") > 0
    return (
        series.withColumn("is_last", is_last)
        .withColumn("step", F.explode(steps))
        .select(
            *keys,
            F.add_months("ds", "step").alias("ds"),
            is_future.alias("is_future"),
            F.when(~is_future, F.col("y")).alias("y"),
        )
    )
