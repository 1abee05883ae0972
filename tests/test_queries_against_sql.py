"""Compare each built-in query that has a SQL equivalent against DuckDB on typical, messy and empty tables."""

import pytest

from tallycast.queries import (
    ingestion,
    ingestion_sql,
    runs,
    runs_sql,
    silver,
    silver_sql,
    streams,
)
from tests.compare import assert_same_rows, run_sql

# Queries that output a processing timestamp: (reference SQL, timestamp column, number of runs).
TIMESTAMPED_QUERIES = {
    ingestion.bronze_ingest: (ingestion_sql.BRONZE_WITHOUT_TIMESTAMP, "ingested_at", 1),
    streams.stream_bronze_ingest: (
        ingestion_sql.BRONZE_WITHOUT_TIMESTAMP,
        "ingested_at",
        2,
    ),
    silver.silver_clean: (
        silver_sql.SILVER_WITHOUT_TIMESTAMP,
        "silver_processed_at",
        1,
    ),
}


@pytest.mark.parametrize("query", TIMESTAMPED_QUERIES)
def test_timestamped_query_matches_sql_with_one_timestamp_per_run(spark, query, data):
    sql, timestamp_col, run_count = TIMESTAMPED_QUERIES[query]
    result = query(spark, data).toArrow()
    assert_same_rows(result.drop_columns(timestamp_col), run_sql(sql, data))
    assert result[timestamp_col].null_count == 0
    assert len(result[timestamp_col].unique()) == (run_count if result.num_rows else 0)


def test_end_to_end_run_returns_actuals_and_six_month_forecast(spark, data):
    result = runs.end_to_end_run(spark, data)
    expected = run_sql(runs_sql.ACTUALS_FROM_FILES, data)
    assert_same_rows(
        result.filter("record_count IS NOT NULL").select(expected.column_names),
        expected,
    )
    assert result.filter("record_count IS NULL").count() == 6 * len(
        expected["product"].unique()
    )
    assert result.filter(
        "forecasted_revenue IS NULL OR lower_bound > upper_bound"
    ).isEmpty()
