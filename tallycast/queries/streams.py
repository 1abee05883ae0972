"""Replay the input tables through the streaming jobs, stopping and restarting between batches."""

from pyspark.sql import DataFrame, SparkSession

from tallycast import schemas
from tallycast.queries import inputs
from tallycast.sources.csv_lines import write_landing_files
from tallycast.sources.raw_sales import stream_raw_sales
from tallycast.streaming import jobs, replay

_NUM_DELIVERIES = 3


def stream_bronze_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest the CSV extracts in two batches with a stream restart in between, and return the bronze table."""
    lake = inputs.create_lake(spark)
    for lines in replay.split_by_key(
        inputs.read(spark, sf_dir, "csv_lines"), 2, "file_name"
    ):
        write_landing_files(lines, lake.raw)
        jobs.start_bronze_stream(
            lake, stream_raw_sales(spark, lake.raw)
        ).awaitTermination()
    return lake.bronze.read()


def stream_silver_clean(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Clean the landed sales and January's deliveries as one stream, and return the stored silver table.

    The landed sales are the stream's backlog and are read in place. The deliveries arrive through an inbox table.
    """
    lake = inputs.create_lake(spark)
    backlog = inputs.table(spark, sf_dir, "landed_sales").read_stream()
    replay.replay_batches(
        replay.split_by_ingestion_time(
            inputs.read(spark, sf_dir, "daily_deliveries"), _NUM_DELIVERIES
        ),
        lake.table("inbox", schemas.BRONZE),
        lambda deliveries: jobs.start_silver_stream(
            lake, backlog.unionByName(deliveries), inputs.JANUARY_END
        ),
    )
    return lake.silver.read().select(
        *("record_id", "sale_date", "product", "category", "sales_team"),
        *("units_sold", "revenue", "avg_unit_price", "ingested_at"),
    )


def stream_product_monthly(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Incrementally update the product mart from the landed sales stream, and return its final measures."""
    lake = inputs.create_lake(spark)
    replay.replay_batches(
        replay.split_by_ingestion_time(
            inputs.read(spark, sf_dir, "landed_sales"), _NUM_DELIVERIES
        ),
        lake.table("inbox", schemas.BRONZE),
        lambda landed: jobs.start_product_mart_stream(lake, landed, inputs.YEAR_END),
    )
    return inputs.read_product_measures(lake)


def stream_daily_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count rows and rule violations per ingestion day in the landed sales stream, and return the final counts."""
    lake = inputs.create_lake(spark)
    replay.replay_batches(
        replay.split_by_ingestion_time(
            inputs.read(spark, sf_dir, "landed_sales"), _NUM_DELIVERIES
        ),
        lake.table("inbox", schemas.BRONZE),
        lambda landed: jobs.monitor_quality(lake, landed),
    )
    return lake.daily_quality.read().select(*schemas.DAILY_QUALITY)


def stream_trend_update(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Update each product's trend from a stream of out-of-order bookings, and return the final estimates."""
    lake = inputs.create_lake(spark)
    replay.replay_batches(
        replay.split_by_key(
            inputs.read(spark, sf_dir, "revenue_history"), _NUM_DELIVERIES
        ),
        lake.table("inbox", schemas.BOOKINGS),
        lambda bookings: jobs.track_trends(lake, bookings),
    )
    return jobs.read_latest_trends(lake)
