"""Data sources and sinks on any Hadoop URI: CSV files, Parquet tables and generated sales."""
