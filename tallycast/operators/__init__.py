"""DataFrame-to-DataFrame operators. They use the caller's SparkSession and are independent of storage locations."""
