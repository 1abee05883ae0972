"""Read and write the forecast export, and publish it to storage for downstream consumers."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallycast.schemas import FORECAST
from tallycast.sources.csv_files import read_csv_as_strings, read_csv, write_csv
from tallycast.sources.folders import Folder
from tallycast.sources.scratch import new_scratch_dir

Writer = Callable[[DataFrame, str], None]

# Path where consumers expect the forecast, relative to the destination URI.
PUBLISHED_KEY = "outputs/sales_forecast.csv"


class PublishError(RuntimeError):
    """Raised when the published copy does not match the export."""


def write_forecast(forecast: DataFrame, folder: str) -> None:
    """Overwrite the export with CSV files of ``date, forecasted_revenue, lower_bound, upper_bound, product``."""
    write_csv(forecast.select(*FORECAST), folder)


def read_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Read a forecast export. ``product`` is never null, so an empty field is read as an empty string."""
    return read_csv(spark, folder, FORECAST).fillna({"product": ""})


def published_uri(destination: str) -> str:
    """Return the URI of the published forecast under ``destination``."""
    return f"{destination.rstrip('/')}/{PUBLISHED_KEY}"


def publish_forecast(
    spark: SparkSession, export_uri: str, destination: str, upload: Writer | None = None
) -> str:
    """Copy an export to the fixed key under ``destination``, overwriting the previous copy, and verify it.

    An existing forecast is overwritten only after verified copies of it and the export are in the scratch directory.
    If ``upload`` (default: :func:`write_forecast`) then fails, the previous forecast is restored and
    :class:`PublishError` is raised.

    Executors write directly to the destination. Its endpoint and credentials come from the deployment's Hadoop
    configuration, such as ``spark.hadoop.fs.s3a.endpoint``. Returns the URI of the published folder.
    """
    target = published_uri(destination)
    backup_uri = None
    if target == export_uri.rstrip("/"):
        raise ValueError(f"the export already is the published copy: {target}")
    if any(Folder(spark, target).data_names()):
        export_uri = _copy(
            spark, export_uri, new_scratch_dir(spark, "staged-forecast"), write_forecast
        )
        backup_uri = _copy(
            spark, target, new_scratch_dir(spark, "earlier-forecast"), write_forecast
        )
    try:
        return _copy(spark, export_uri, target, upload or write_forecast)
    except Exception as exc:
        if backup_uri is None:
            raise
        _copy(spark, backup_uri, target, write_forecast)
        raise PublishError(
            f"publishing failed, and {target} holds the earlier forecast again"
        ) from exc


def _copy(spark: SparkSession, source: str, target: str, write: Writer) -> str:
    source_metrics = Observation()
    write(
        read_csv_as_strings(spark, source, FORECAST).observe(
            source_metrics, *_checksum_aggregates()
        ),
        target,
    )
    if (
        read_csv_as_strings(spark, target, FORECAST)
        .select(_checksum_aggregates())
        .first()
        .asDict()
        != source_metrics.get
    ):
        raise PublishError(f"{target} differs from {source}")
    return target


def _checksum_aggregates() -> list[Column]:
    """Return a row count and an order-independent checksum, to compare two copies without shuffling their rows."""
    return [
        F.count("*").alias("rows"),
        F.sum(F.xxhash64(*FORECAST).cast("decimal(28)")).alias("checksum"),
    ]


def compare_copies(exported_df: DataFrame, published_df: DataFrame) -> DataFrame:
    """Return each product's published row count and date range, and the number of rows found on only one side."""
    is_published = F.col("is_published")
    combined_df = exported_df.withColumn("is_published", F.lit(False)).unionByName(
        published_df.withColumn("is_published", F.lit(True))
    )
    counts_df = combined_df.groupBy(*FORECAST).agg(
        F.count_if(is_published).alias("published"),
        F.count_if(~is_published).alias("exported"),
    )
    published_date = F.when(F.col("published") > 0, F.col("date"))
    return counts_df.groupBy("product").agg(
        F.sum("published").alias("row_count"),
        F.min(published_date).alias("first_date"),
        F.max(published_date).alias("last_date"),
        F.sum(F.abs(F.col("published") - F.col("exported"))).alias("differing_rows"),
    )
