"""Data quality and audit reports."""

from pyspark.sql import DataFrame, SparkSession

from tallycast.operators import audit, catalog, quality
from tallycast.plans import reporting
from tallycast.queries import inputs


def layer_row_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store and return the row counts after each cleaning rule and in every layer."""
    lake = inputs.create_lake(spark)
    reporting.record_row_counts(
        lake, inputs.read(spark, sf_dir, "landed_sales"), inputs.YEAR_END
    )
    return lake.row_counts.read()


def silver_rejects(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quarantine rows rejected during cleaning and return their main columns with the first failed rule."""
    lake = inputs.create_lake(spark)
    reporting.quarantine_rejects(
        lake, inputs.read(spark, sf_dir, "landed_sales"), inputs.YEAR_END
    )
    return lake.rejected_sales.read().select(
        "record_id",
        "sale_date",
        "product",
        "category",
        "units_sold",
        "revenue",
        "ingested_at",
        "source_file",
        "reason",
    )


def quality_by_file(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count clean and rejected rows per source file, with rejections broken down by reason."""
    return quality.summarise_quality_by_file(
        inputs.read(spark, sf_dir, "landed_sales"), inputs.YEAR_END
    )


def duplicate_conflicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report duplicated sales, whether their values conflict, and whether an invalid row was kept over a valid one."""
    return quality.find_duplicate_conflicts(
        inputs.read(spark, sf_dir, "landed_sales"), inputs.YEAR_END
    )


def column_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile each raw sales column: null, blank, unstandardised and distinct counts, and maximum length."""
    return quality.profile_columns(inputs.read(spark, sf_dir, "landed_sales"))


def catalog_mismatches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find products that are sold under the wrong category, missing from the catalog, or listed but unsold."""
    catalog_df = inputs.read(spark, sf_dir, "product_catalog")
    return catalog.find_catalog_mismatches(
        inputs.get_year_end_sales(spark, sf_dir), catalog_df
    )


def mart_reconciliation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build silver and both marts, and reconcile monthly totals across the stored tables."""
    lake = inputs.build_gold_lake(spark, sf_dir)
    return audit.reconcile_marts(
        lake.silver.read(), lake.product_monthly.read(), lake.team_monthly.read()
    )


def arrival_delays(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure ingestion delays per sale month and data source, to determine when a month's figures are final."""
    return audit.compute_arrival_delays(inputs.get_year_end_sales(spark, sf_dir))


def late_sales_nowcast(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate final monthly revenue per data source, accounting for sales that have not yet been ingested."""
    return audit.nowcast(inputs.get_year_end_sales(spark, sf_dir), inputs.YEAR_END)


def mart_restatements(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find product totals in closed months that are restated by January's late-arriving data."""
    landed_df = inputs.read(spark, sf_dir, "landed_sales")
    daily_df = inputs.read(spark, sf_dir, "daily_deliveries")
    return audit.find_restatements(landed_df, daily_df, inputs.YEAR_END)
