"""DuckDB reference SQL for the queries in :mod:`tallycast.queries.runs`."""

from tallycast.queries.gold_sql import product_measures_sql
from tallycast.queries.ingestion_sql import BRONZE_WITHOUT_TIMESTAMP
from tallycast.queries.inputs_sql import (
    JANUARY_END,
    LANDED_AND_DELIVERED,
    cleaning_ctes,
    to_cents,
)
from tallycast.queries.quality_sql import ROWS_PER_STAGE

_SINGLE_BATCH_BRONZE = f"(SELECT *, 0 AS ingested_at FROM ({BRONZE_WITHOUT_TIMESTAMP}))"

ACTUALS_FROM_FILES = f"""
SELECT product, make_date(sale_year, sale_month, 1) AS date, sum({to_cents("total_revenue")}) / 100 AS actual_revenue,
       sum(record_count)::BIGINT AS record_count
FROM ({product_measures_sql(cleaning_ctes(_SINGLE_BATCH_BRONZE))}) GROUP BY ALL"""

PRODUCT_MEASURES_AFTER_JANUARY = product_measures_sql(
    cleaning_ctes(LANDED_AND_DELIVERED, JANUARY_END)
)

ROWS_AND_ATTEMPTS = f"""
SELECT stage AS table_name, row_count, if(stage LIKE '%_monthly', 2, 1) AS attempts
FROM ({ROWS_PER_STAGE}) WHERE stage IN ('silver', 'product_monthly', 'team_monthly', 'forecast')"""
