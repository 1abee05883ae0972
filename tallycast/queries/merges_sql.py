"""DuckDB reference queries for :mod:`tallycast.queries.merges`, computed as full rebuilds."""

from tallycast.queries.gold_sql import product_mart_sql, team_mart_sql
from tallycast.queries.inputs_sql import (
    JANUARY_END,
    LANDED,
    LANDED_AND_DELIVERED,
    TOTAL_REVENUE,
    cleaning_ctes,
)

_MAIN_COLUMNS = """
SELECT record_id, sale_date, product, stored_category AS category, units_sold, revenue, ingested_at, source_file
FROM sales"""

KEEP_FIRST_SALES = (
    f"WITH {cleaning_ctes(LANDED_AND_DELIVERED, JANUARY_END)} {_MAIN_COLUMNS}"
)

CORRECTED_SALES = (
    f"WITH {cleaning_ctes(LANDED_AND_DELIVERED, JANUARY_END, 'DESC')} {_MAIN_COLUMNS}"
)


def _partition_totals_sql(source: str) -> str:
    return f"""(WITH {cleaning_ctes(source)}
    SELECT stored_category AS category, sale_year, count(*) AS record_count, sum(units_sold)::BIGINT AS total_units,
           {TOTAL_REVENUE}::DOUBLE AS total_revenue
    FROM sales GROUP BY 1, 2)"""


BACKFILLED_TOTALS = f"""
SELECT * FROM {_partition_totals_sql(LANDED)} WHERE sale_year <> 2024
UNION ALL
SELECT * FROM {_partition_totals_sql(LANDED_AND_DELIVERED)} WHERE sale_year = 2024"""

REFRESHED_PRODUCT_MART = product_mart_sql(
    cleaning_ctes(LANDED_AND_DELIVERED, JANUARY_END)
)

CORRECTED_TEAM_MART = team_mart_sql(
    cleaning_ctes(LANDED_AND_DELIVERED, JANUARY_END, "DESC")
)
