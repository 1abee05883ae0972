"""Sales reports as of year end."""

from pyspark.sql import DataFrame, SparkSession

from tallycast.operators import reports, sketches
from tallycast.queries.inputs import YEAR_END, get_year_end_sales


def top_products_monthly(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the three best-selling products per category and month, with their share of the category."""
    return reports.top_products(get_year_end_sales(spark, sf_dir), 3)


def team_rank_change(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return monthly ranks and revenue changes for each sales team."""
    return reports.team_rankings(get_year_end_sales(spark, sf_dir))


def territory_monthly(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return monthly revenue, active accounts and regional share for each ZIP territory."""
    return reports.territory_monthly(get_year_end_sales(spark, sf_dir, "region"))


def rep_quarterly_rank(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank sales representatives within each team and quarter, with their accounts and top product."""
    return reports.rep_rankings(get_year_end_sales(spark, sf_dir, "rep_id"))


def quarterly_rollup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Roll up the four measures by product and quarter, with subtotals and a grand total."""
    return reports.quarterly_rollup(get_year_end_sales(spark, sf_dir))


def year_over_year(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Monthly and year-to-date product revenue against the year before."""
    return reports.year_over_year(get_year_end_sales(spark, sf_dir))


def price_volume_bridge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Decompose each product's monthly revenue change into volume and price effects."""
    return reports.price_volume_bridge(get_year_end_sales(spark, sf_dir))


def account_concentration(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure the concentration of annual revenue in the largest accounts."""
    return reports.account_concentration(get_year_end_sales(spark, sf_dir))


def account_cohort_retention(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return monthly account retention and revenue for each monthly acquisition cohort."""
    return reports.cohort_retention(get_year_end_sales(spark, sf_dir), YEAR_END)


def unit_price_outliers(
    spark: SparkSession, sf_dir: str, factor: float = 3.0
) -> DataFrame:
    """Find cleaned sales whose unit price is an outlier relative to the product's annual median."""
    return reports.unit_price_outliers(get_year_end_sales(spark, sf_dir), factor)


def approx_active_accounts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate distinct active accounts for each product per month, per year and overall."""
    return sketches.active_accounts(get_year_end_sales(spark, sf_dir))


def approx_price_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate quantiles of realised unit prices per product and year."""
    return sketches.price_quantiles(get_year_end_sales(spark, sf_dir))


def approx_frequent_accounts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find accounts with at least one percent of a category's sales records."""
    return sketches.frequent_accounts(get_year_end_sales(spark, sf_dir), 0.01)
