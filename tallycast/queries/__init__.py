"""Predefined queries that run each job and report against a directory of input tables.

Each function takes a SparkSession and the input directory, and returns a DataFrame. Queries that write tables use a
new lake in the shared scratch space. Where a result can be expressed in SQL, ``<module>_sql.py`` provides a DuckDB
reference implementation that is independent of the Spark code, and the tests compare the two.
"""
