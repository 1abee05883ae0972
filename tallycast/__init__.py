"""Sales analytics and revenue forecasting on Spark: from raw CSV files to monthly marts and forecasts."""

__version__ = "1.0.0"
