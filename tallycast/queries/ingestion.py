"""Queries that ingest and export raw CSV files."""

from pyspark.sql import DataFrame, SparkSession

from tallycast.operators import catalog, previews
from tallycast.plans import intake, stages
from tallycast.queries import inputs
from tallycast.schemas import RAW_SALES
from tallycast.sources.csv_files import read_csv
from tallycast.sources.csv_lines import write_landing_files
from tallycast.sources.raw_sales import read_raw_sales, write_raw_sales


def csv_typed_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the CSV extracts with the fixed sales schema, adding the source file name to each row."""
    lake = inputs.create_lake(spark)
    write_landing_files(inputs.read(spark, sf_dir, "csv_lines"), lake.raw)
    return read_raw_sales(spark, lake.raw)


def bronze_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest the CSV extracts into bronze, typed and with lineage but uncleaned, and return the stored table."""
    lake = inputs.create_lake(spark)
    write_landing_files(inputs.read(spark, sf_dir, "csv_lines"), lake.raw)
    stages.ingest_bronze(lake)
    return lake.bronze.read()


def raw_bronze_preview(spark: SparkSession, sf_dir: str, limit: int = 3) -> DataFrame:
    """Ingest the CSV extracts and return the size and first rows of both the extracts and the bronze table."""
    lake = inputs.create_lake(spark)
    lines_df = inputs.read(spark, sf_dir, "csv_lines")
    write_landing_files(lines_df, lake.raw)
    stages.ingest_bronze(lake)
    return previews.preview_raw_lines(lines_df, limit).unionByName(
        previews.preview_bronze(lake.bronze.read(), limit)
    )


def csv_file_checks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load only extracts whose header and fields match the schema, and return the validation result for each file."""
    lake = inputs.create_lake(spark)
    intake.load_validated_files(lake, inputs.read(spark, sf_dir, "csv_lines"))
    return lake.file_checks.read()


def csv_quarantine(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load lines that match the schema and return the quarantined lines with file name, line number and reason."""
    lake = inputs.create_lake(spark)
    intake.load_with_quarantine(lake, inputs.read(spark, sf_dir, "csv_lines"))
    return lake.faulty_lines.read()


def raw_csv_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the landed sales as raw CSV files and read them back with the ingestion reader."""
    lake = inputs.create_lake(spark)
    write_raw_sales(inputs.read(spark, sf_dir, "landed_sales"), lake.raw)
    return read_raw_sales(spark, lake.raw).select(*RAW_SALES)


def synthetic_sales_source(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write and read back synthetic raw sales, matching the landed row count and using the real catalog and labels."""
    lake = inputs.create_lake(spark)
    landed_df = inputs.read(spark, sf_dir, "landed_sales")
    stages.generate_raw(
        lake,
        landed_df.count(),
        inputs.read(spark, sf_dir, "product_catalog"),
        landed_df,
        seed=42,
    )
    # Generated values are never null, so an empty CSV field represents an empty catalog name.
    return read_csv(spark, lake.raw, RAW_SALES).fillna("")


def catalog_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Explode the catalog's product lists into one row per listed product."""
    return catalog.explode_catalog(inputs.read(spark, sf_dir, "product_catalog"))
