"""Audit columns that record a row's source and when it was ingested and processed."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallycast import __version__
from tallycast.schemas import BRONZE


def _timestamp_or_now(timestamp: datetime | None) -> Column:
    return F.current_timestamp() if timestamp is None else F.lit(timestamp)


def add_lineage(
    raw_sales: DataFrame,
    ingested_at: datetime | None = None,
    job_version: str = __version__,
) -> DataFrame:
    """Convert raw sales with a ``source_file`` to bronze rows. All rows share one ``ingested_at`` (default: now)."""
    lineage_columns = {
        "ingested_at": _timestamp_or_now(ingested_at),
        "job_version": F.lit(job_version),
    }
    return raw_sales.withColumns(lineage_columns).select(*BRONZE)


def stamp_processed(
    sales: DataFrame, processed_at: datetime | None = None
) -> DataFrame:
    """Add the ``silver_processed_at`` timestamp (default: now)."""
    return sales.withColumn("silver_processed_at", _timestamp_or_now(processed_at))
