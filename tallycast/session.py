"""Recommended Spark session configuration. Results don't depend on it, so the jobs work with any session."""

from pyspark.sql import SparkSession

SPARK_CONF = {
    # Every merge creates a checkpoint, and these would accumulate in a streaming job.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A merge and a refresh compile more stages than the default codegen cache holds, and the next batch reuses them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Bronze has one partition per category spelling. Listing that many on the driver is faster than launching a job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
    # Capturing the call site costs several JVM calls per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Use Parquet's standard timestamp type instead of the deprecated INT96.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def session_builder(name: str) -> SparkSession.Builder:
    """Return a builder with ``SPARK_CONF``. The deployment supplies the master, resources and storage credentials."""
    return SparkSession.builder.appName(f"tallycast {name}").config(map=SPARK_CONF)
