"""Full pipeline runs: CSV files to published forecast, a daily rebuild, and failure recovery."""

from copy import copy
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallycast.functions import money
from tallycast.functions.dates import month_start
from tallycast.plans.run import StageFailedError, rebuild
from tallycast.queries import inputs
from tallycast.schemas import ESTIMATES
from tallycast.sources.csv_lines import write_landing_files
from tallycast.sources.forecast_files import published_uri, read_forecast


def end_to_end_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run every stage on the CSV extracts and return the published forecast joined to the mart's actuals."""
    lake = inputs.create_lake(spark)
    destination = lake.uri("published")
    write_landing_files(inputs.read(spark, sf_dir, "csv_lines"), lake.raw)
    rebuild(lake, inputs.YEAR_END, destination=destination)

    actuals = (
        lake.product_monthly.read()
        .groupBy("product", month_start().alias("date"))
        .agg(
            money.total("total_revenue").alias("actual_revenue"),
            F.sum("record_count").alias("record_count"),
        )
    )
    forecast = read_forecast(spark, published_uri(destination))
    return forecast.join(actuals, ["product", "date"], "left").select(
        *actuals.columns, *ESTIMATES
    )


def daily_rebuild(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the layers at year end, rebuild them in place a month later, and return the product measures."""
    lake = inputs.create_lake(spark)
    rebuild(lake, inputs.YEAR_END, landed=inputs.read(spark, sf_dir, "landed_sales"))
    rebuild(lake, inputs.JANUARY_END, landed=inputs.read_all_landed(spark, sf_dir))
    return inputs.read_product_measures(lake)


def restart_after_failure(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Simulate a storage outage for the team mart, then restart the failed run with storage restored.

    Returns each table's final row count and the number of attempts of the stage that writes it.
    """
    lake = inputs.create_lake(spark)
    landed = inputs.read(spark, sf_dir, "landed_sales")
    failing_lake = copy(lake)
    failing_lake.team_monthly = replace(
        lake.team_monthly, path="unreachable://team_monthly"
    )
    try:
        rebuild(failing_lake, inputs.YEAR_END, landed=landed, run_id="drill", retries=0)
    except StageFailedError as error:
        if error.stage != "gold":
            raise
    run = rebuild(lake, inputs.YEAR_END, landed=landed, run_id="drill")

    outputs = [
        ("silver", "silver", lake.silver.read()),
        ("product_monthly", "gold", lake.product_monthly.read()),
        ("team_monthly", "gold", lake.team_monthly.read()),
        ("forecast", "forecast", read_forecast(spark, lake.forecast_export)),
    ]
    counts = (
        df.agg(
            F.lit(table_name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.lit(run.attempts(stage)).alias("attempts"),
        )
        for table_name, stage, df in outputs
    )
    return reduce(lambda left, right: left.unionByName(right), counts)
