"""Readers for the input tables in a data directory, and their two cutoff dates."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallycast import schemas
from tallycast.operators import series
from tallycast.operators.cleaning import KeepStrategy, clean_sales
from tallycast.plans import stages
from tallycast.sources.lake import Lake
from tallycast.sources.scratch import new_scratch_dir
from tallycast.sources.table import Table

# ``landed_sales`` runs through year end, and ``daily_deliveries`` covers the following month.
YEAR_END = date(2024, 12, 31)
JANUARY_END = date(2025, 1, 31)

INPUT_TABLES = {
    "landed_sales": schemas.BRONZE,
    "daily_deliveries": schemas.BRONZE,
    "csv_lines": schemas.CSV_LINES,
    "revenue_history": schemas.BOOKINGS,
    "product_catalog": schemas.CATALOG,
}

# Pruned unless a report requests them, to avoid reading and shuffling them during cleaning.
_OPTIONAL_COLUMNS = (
    "region",
    "rep_id",
    "source_file",
    "job_version",
    "silver_processed_at",
)


def table(spark: SparkSession, sf_dir: str, name: str) -> Table:
    """Return the named table from :data:`INPUT_TABLES`."""
    return Table(spark, f"{sf_dir}/{name}.parquet", INPUT_TABLES[name])


def read(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """Read the named table from :data:`INPUT_TABLES` as a DataFrame."""
    return table(spark, sf_dir, name).read()


def read_all_landed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read all sales ingested through the end of January."""
    return read(spark, sf_dir, "landed_sales").unionByName(
        read(spark, sf_dir, "daily_deliveries")
    )


def get_year_end_sales(
    spark: SparkSession, sf_dir: str, *extra_columns: str
) -> DataFrame:
    """Return cleaned sales as of year end without writing them to storage."""
    columns = [name for name in schemas.SILVER if name not in _OPTIONAL_COLUMNS]
    return clean_sales(
        read(spark, sf_dir, "landed_sales"),
        YEAR_END,
        columns=[*columns, *extra_columns],
    )


def get_portfolio_series(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate ``revenue_history`` into monthly time series."""
    return series.from_bookings(read(spark, sf_dir, "revenue_history"))


def create_lake(spark: SparkSession) -> Lake:
    """Create an empty lake in the shared scratch directory."""
    return Lake(spark, new_scratch_dir(spark, "lake"))


def build_silver_lake(
    spark: SparkSession, sf_dir: str, keep: KeepStrategy = "first"
) -> Lake:
    """Create a lake and build its silver table as of year end."""
    lake = create_lake(spark)
    stages.build_silver(
        lake, YEAR_END, landed=read(spark, sf_dir, "landed_sales"), keep=keep
    )
    return lake


def build_gold_lake(spark: SparkSession, sf_dir: str) -> Lake:
    """Create a lake and build its silver table, product mart and team mart as of year end."""
    lake = build_silver_lake(spark, sf_dir)
    stages.build_gold(lake)
    return lake


def read_product_measures(lake: Lake) -> DataFrame:
    """Read the stored product mart without its rank and revenue change columns."""
    return lake.product_monthly.read().drop(*schemas.RANK_AND_CHANGE)
