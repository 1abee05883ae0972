"""Silver table queries, plus one query per cleaning rule to show its effect on the landed rows."""

from pyspark.sql import DataFrame, SparkSession

from tallycast.operators import cleaning, marts
from tallycast.queries import inputs


def silver_clean(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Validate, deduplicate and standardise the landed sales, and return the stored silver table."""
    return inputs.build_silver_lake(spark, sf_dir).silver.read()


def silver_slice_read(
    spark: SparkSession, sf_dir: str, category: str = "BONE/JOINT", year: int = 2024
) -> DataFrame:
    """Write silver and read back one category and year, scanning only that partition's files."""
    sales = inputs.build_silver_lake(spark, sf_dir).silver.read_partition(
        category, year
    )
    return sales.select(
        "record_id",
        "sale_date",
        "sale_year",
        "category",
        "product",
        "account_id",
        "units_sold",
        "revenue",
    )


def layer_preview(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the three earliest clean sales as a preview of the silver layer."""
    sales = cleaning.clean_sales(_read_landed_sales(spark, sf_dir), inputs.YEAR_END)
    return marts.get_first_rows(sales, ["sale_date", "record_id"], 3)


def parse_sale_date(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse ``sale_date`` in the landed rows as a date. Invalid values become null."""
    return cleaning.parse_sale_date(_read_landed_sales(spark, sf_dir))


def drop_missing_required(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Drop landed rows that are missing any of the five required values."""
    return cleaning.filter_complete_rows(_read_landed_sales(spark, sf_dir))


def dedupe_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Keep the first complete record for each sale, before value validation."""
    return cleaning.deduplicate_records(drop_missing_required(spark, sf_dir))


def filter_positive_revenue(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the complete rows whose revenue is positive and finite."""
    return _filter_by_rule(spark, sf_dir, "bad_revenue")


def filter_positive_units(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the complete rows with at least one unit sold."""
    return _filter_by_rule(spark, sf_dir, "bad_units")


def filter_future_dates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the complete rows dated on or before year end."""
    return _filter_by_rule(spark, sf_dir, "future_date")


def fill_unknown(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fill a null region, representative, data source or team in the landed rows with ``UNKNOWN``."""
    return cleaning.fill_unknown(_read_landed_sales(spark, sf_dir))


def standardise_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Trim and uppercase the five label columns of the landed rows."""
    return cleaning.standardise_labels(_read_landed_sales(spark, sf_dir))


def calendar_parts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the year, month and quarter of each clean sale."""
    sales = inputs.get_year_end_sales(spark, sf_dir)
    return sales.select(
        "record_id", "sale_date", "sale_year", "sale_month", "sale_quarter"
    )


def unit_price(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the realised unit price of each clean sale, rounded to cents."""
    return inputs.get_year_end_sales(spark, sf_dir).select(
        "record_id", "units_sold", "revenue", "avg_unit_price"
    )


def _read_landed_sales(spark: SparkSession, sf_dir: str) -> DataFrame:
    return inputs.read(spark, sf_dir, "landed_sales")


def _filter_by_rule(spark: SparkSession, sf_dir: str, rule: str) -> DataFrame:
    return drop_missing_required(spark, sf_dir).filter(
        ~cleaning.value_violations(inputs.YEAR_END)[rule]
    )
