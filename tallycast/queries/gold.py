"""Queries that build, export and preview the monthly marts."""

from pyspark.sql import DataFrame, SparkSession

from tallycast.operators import marts
from tallycast.plans import reporting
from tallycast.queries import inputs
from tallycast.schemas import PRODUCT_GRAIN
from tallycast.sources.scratch import materialise


def monthly_revenue_rank(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the product mart, with monthly ranks and revenue changes, in one query plan without writing tables."""
    return marts.product_monthly(
        marts.tally(inputs.get_year_end_sales(spark, sf_dir), PRODUCT_GRAIN)
    )


def gold_product_monthly(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build silver and gold, and return the stored product mart."""
    return inputs.build_gold_lake(spark, sf_dir).product_monthly.read()


def gold_team_monthly(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build silver and gold, and return the stored team mart."""
    return inputs.build_gold_lake(spark, sf_dir).team_monthly.read()


def account_monthly(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the account mart, which ranks accounts within each month, and return the stored table."""
    lake = inputs.create_lake(spark)
    reporting.build_account_mart(lake, inputs.get_year_end_sales(spark, sf_dir))
    return lake.account_monthly.read()


def sorted_mart_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export product totals with row numbers, sorted by month and product, and return the exported rows."""
    lake = inputs.create_lake(spark)
    products_df = marts.aggregate_product_measures(
        marts.tally(inputs.get_year_end_sales(spark, sf_dir), PRODUCT_GRAIN)
    )
    reporting.export_product_report(lake, products_df)
    return reporting.read_product_report(lake)


def mart_preview(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the first five rows of the product mart and of the team mart."""
    aggregates_df = materialise(marts.tally(inputs.get_year_end_sales(spark, sf_dir)))
    return marts.preview_marts(
        marts.aggregate_product_measures(aggregates_df),
        marts.team_monthly(aggregates_df),
    )
