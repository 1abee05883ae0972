"""Queries that incrementally apply January's deliveries to stored tables."""

from pyspark.sql import DataFrame, SparkSession

from tallycast.operators import marts
from tallycast.operators.cleaning import KeepStrategy
from tallycast.plans import incremental
from tallycast.queries import inputs
from tallycast.streaming.replay import split_by_ingestion_time

_MAIN_COLUMNS = [
    "record_id",
    "sale_date",
    "product",
    "category",
    "units_sold",
    "revenue",
    "ingested_at",
    "source_file",
]


def silver_incremental_merge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge the deliveries into silver in two batches, keeping the earliest record per sale, and return the table."""
    return _build_merged_silver(spark, sf_dir, "first")


def silver_corrections_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the deliveries into silver in two batches, as corrections and cancellations, and return the table."""
    return _build_merged_silver(spark, sf_dir, "last")


def silver_year_backfill(
    spark: SparkSession, sf_dir: str, year: int = 2024
) -> DataFrame:
    """Backfill one year of the silver table with late-arriving data and return the totals for every partition."""
    lake = inputs.build_silver_lake(spark, sf_dir)
    incremental.backfill_silver_year(
        lake, inputs.read_all_landed(spark, sf_dir), year, inputs.YEAR_END
    )
    return (
        lake.silver.read()
        .groupBy("category", "sale_year")
        .agg(*reversed(marts.total_aggregates()))
    )


def gold_incremental_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the product mart, incrementally refresh it with the deliveries, and return the stored table."""
    lake = inputs.build_silver_lake(spark, sf_dir)
    incremental.refresh_product_mart(lake)
    incremental.merge_into_silver(
        lake, inputs.read(spark, sf_dir, "daily_deliveries"), inputs.JANUARY_END
    )
    incremental.refresh_product_mart(lake)
    return lake.product_monthly.read()


def team_incremental_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the team mart, incrementally apply the corrections and cancellations, and return the stored table."""
    lake = inputs.build_silver_lake(spark, sf_dir, "last")
    incremental.refresh_team_mart(lake)
    incremental.merge_into_silver(
        lake,
        inputs.read(spark, sf_dir, "daily_deliveries"),
        inputs.JANUARY_END,
        keep="last",
    )
    incremental.refresh_team_mart(lake)
    return lake.team_monthly.read()


def _build_merged_silver(
    spark: SparkSession, sf_dir: str, keep: KeepStrategy
) -> DataFrame:
    lake = inputs.build_silver_lake(spark, sf_dir, keep)
    for batch_df in split_by_ingestion_time(
        inputs.read(spark, sf_dir, "daily_deliveries"), 2
    ):
        incremental.merge_into_silver(lake, batch_df, inputs.JANUARY_END, keep=keep)
    return lake.silver.read().select(_MAIN_COLUMNS)
