"""Queries that export, publish, decompose, persist and evaluate forecasts from the default model."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallycast.forecasting import additive, evaluation, fitting, hierarchy, simulation
from tallycast.functions.dates import month_from_number
from tallycast.operators import marts, series
from tallycast.operators.cleaning import clean_sales
from tallycast.plans import models, stages
from tallycast.queries import inputs
from tallycast.schemas import PRODUCT_GRAIN, TEAM_GRAIN
from tallycast.sources import forecast_files
from tallycast.sources.forecast_files import compare_copies, read_forecast
from tallycast.sources.scratch import materialise


def product_forecast(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Forecast six months for every product in the stored product mart and return the CSV export."""
    lake = inputs.build_gold_lake(spark, sf_dir)
    stages.export_forecast(lake)
    return read_forecast(spark, lake.forecast_export)


def single_product_forecast(
    spark: SparkSession, sf_dir: str, product: str = "QUOBRANETH"
) -> DataFrame:
    """Return monthly revenue and a six-month forecast for one product in the stored mart, fitting only that product."""
    return stages.forecast_product(inputs.build_gold_lake(spark, sf_dir), product)


def many_series_forecast(
    spark: SparkSession, sf_dir: str, horizon: int = 6, level: float = 0.95
) -> DataFrame:
    """Forecast every series in the full portfolio and return the CSV export."""
    lake = inputs.create_lake(spark)
    stages.export_forecast(
        lake, horizon, level, history=inputs.get_portfolio_series(spark, sf_dir)
    )
    return read_forecast(spark, lake.forecast_export)


def forecast_publish(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check idempotency: publish the portfolio forecast twice, then compare destination and export per product."""
    lake = inputs.create_lake(spark)
    stages.export_forecast(lake, history=inputs.get_portfolio_series(spark, sf_dir))
    stages.publish(lake, lake.uri("published"))
    target = stages.publish(lake, lake.uri("published"))
    return compare_copies(
        read_forecast(spark, lake.forecast_export), read_forecast(spark, target)
    )


def failed_publish_recovery(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish December's forecast, simulate a connection failure while publishing January's, then retry.

    Returns a per-product comparison of the destination with the last successfully published export after each attempt.
    """
    lake = inputs.create_lake(spark)
    old_uri = lake.uri("exports/december")
    new_uri = lake.uri("exports/january")
    destination = lake.uri("published")
    forecast_files.write_forecast(
        _forecast_as_of(inputs.read(spark, sf_dir, "landed_sales"), inputs.YEAR_END),
        old_uri,
    )
    forecast_files.write_forecast(
        _forecast_as_of(inputs.read_all_landed(spark, sf_dir), inputs.JANUARY_END),
        new_uri,
    )

    def fail_mid_upload(df: DataFrame, target: str) -> None:
        forecast_files.write_forecast(df.filter(F.hash("product", "date") > 0), target)
        raise ConnectionError("the drill cuts the upload off halfway")

    results, last_published_uri = [], old_uri
    for attempt, (export_uri, upload) in enumerate(
        [(old_uri, None), (new_uri, fail_mid_upload), (new_uri, None)], 1
    ):
        try:
            forecast_files.publish_forecast(spark, export_uri, destination, upload)
            succeeded, last_published_uri = True, export_uri
        except forecast_files.PublishError:
            succeeded = False
        published_df = read_forecast(spark, forecast_files.published_uri(destination))
        comparison_df = materialise(
            compare_copies(read_forecast(spark, last_published_uri), published_df)
        )
        results.append(
            comparison_df.withColumns(
                {"attempt": F.lit(attempt), "succeeded": F.lit(succeeded)}
            )
        )
    columns = [
        "attempt",
        "product",
        "succeeded",
        "row_count",
        "last_date",
        "differing_rows",
    ]
    return reduce(DataFrame.unionByName, results).select(columns)


def forecast_tail(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the last eight forecast rows per series: two fitted months and six future months."""
    return additive.forecast_tail(inputs.get_portfolio_series(spark, sf_dir))


def forecast_fit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarise the fitted model per series: current level and slope, changepoints, seasonal range and noise."""
    return fitting.fit(inputs.get_portfolio_series(spark, sf_dir)).select(
        "product",
        "observed_months",
        month_from_number("last_month").alias("last_month"),
        "level",
        "slope",
        F.size("knots").alias("trend_changes"),
        month_from_number(F.col("last_month") + F.array_max("knots")).alias(
            "latest_trend_change"
        ),
        (F.array_max("seasonal") - F.array_min("seasonal")).alias("seasonal_swing"),
        "noise_sd",
    )


def forecast_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Decompose each forecast into trend and yearly seasonality."""
    return additive.decompose_forecast(inputs.get_portfolio_series(spark, sf_dir))


def simulated_trend_intervals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Forecast with prediction intervals from simulated future trend changes, based on the fitted changepoints."""
    return simulation.forecast(inputs.get_portfolio_series(spark, sf_dir))


def saved_model_scoring(
    spark: SparkSession, sf_dir: str, horizon: int = 12
) -> DataFrame:
    """Train and save one model per series, then forecast ``horizon`` months using only the saved models."""
    lake = inputs.create_lake(spark)
    models.train_models(lake, inputs.get_portfolio_series(spark, sf_dir))
    return models.score_models(lake, horizon)


def forecast_holdout_backtest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backtest the model on the last six months of each series and return the stored forecasts with actuals."""
    lake = inputs.create_lake(spark)
    models.backtest(lake, inputs.get_portfolio_series(spark, sf_dir))
    return lake.holdout_trials.read()


def forecast_holdout_accuracy(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the holdout backtest's mean absolute errors and interval coverage, per product and overall."""
    return evaluation.holdout_accuracy(
        evaluation.holdout_forecast(inputs.get_portfolio_series(spark, sf_dir))
    )


def forecast_model_comparison(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare errors and coverage of the default and linear models on the same holdout, per product and overall."""
    return evaluation.compare_models(inputs.get_portfolio_series(spark, sf_dir))


def history_anomalies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the history of each sufficiently long series, flagging revenue outside the model's 95% interval."""
    return evaluation.detect_anomalies(inputs.get_portfolio_series(spark, sf_dir))


def product_region_forecast(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Forecast six months of revenue per product and region, including sparse series."""
    keys = ["product", "region"]
    series_df = series.from_sales(
        inputs.get_year_end_sales(spark, sf_dir, "region"), keys
    )
    return additive.forecast(series_df, keys).drop("is_future")


def team_forecast(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Forecast six months of revenue per sales team and category from the team mart, for setting sales targets."""
    mart_df = marts.team_monthly(
        marts.tally(inputs.get_year_end_sales(spark, sf_dir), TEAM_GRAIN)
    )
    return additive.forecast(
        series.from_mart(mart_df, series.TEAM_KEYS), series.TEAM_KEYS
    )


def coherent_category_forecast(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Forecast the first half of the new year bottom-up, so products sum to categories and categories to the total."""
    series_df = series.from_sales(
        inputs.get_year_end_sales(spark, sf_dir), hierarchy.LEVELS
    )
    return hierarchy.forecast_bottom_up(series_df, inputs.YEAR_END)


def forecast_versus_actual(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare the stored year-end forecast with each product's January actuals."""
    forecast_df = product_forecast(spark, sf_dir)
    required_columns = ["product", "sale_year", "sale_month", "revenue"]
    sales_df = clean_sales(
        inputs.read_all_landed(spark, sf_dir),
        inputs.JANUARY_END,
        columns=required_columns,
    )
    return evaluation.compare_with_actuals(forecast_df, sales_df, inputs.JANUARY_END)


def forecast_revisions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each product's forecast revisions for future months after adding January's new and late-arriving sales."""
    year_end_df = _forecast_as_of(
        inputs.read(spark, sf_dir, "landed_sales"), inputs.YEAR_END
    )
    return evaluation.compute_revisions(
        year_end_df,
        _forecast_as_of(inputs.read_all_landed(spark, sf_dir), inputs.JANUARY_END),
    )


def _forecast_as_of(landed: DataFrame, run_date: date) -> DataFrame:
    sales_df = clean_sales(
        landed,
        run_date,
        columns=[*PRODUCT_GRAIN, "units_sold", "revenue", "avg_unit_price"],
    )
    return additive.forecast(
        series.from_mart(
            marts.aggregate_product_measures(marts.tally(sales_df, PRODUCT_GRAIN))
        )
    )
