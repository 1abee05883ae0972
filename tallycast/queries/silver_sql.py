"""DuckDB reference SQL for the queries in :mod:`tallycast.queries.silver`."""

from tallycast.queries.inputs_sql import YEAR_END, cleaning_ctes

_WITH_CLEANING = f"WITH {cleaning_ctes()}"
_COMPLETE = f"{_WITH_CLEANING} SELECT * EXCLUDE (day, copy_no) REPLACE (day AS sale_date) FROM copies"

SILVER_WITHOUT_TIMESTAMP = f"""{_WITH_CLEANING}
SELECT * EXCLUDE (stored_category, amount, price_cents) REPLACE (stored_category AS category),
       price_cents / 100 AS avg_unit_price
FROM sales"""

SILVER_SLICE = f"""{_WITH_CLEANING}
SELECT record_id, sale_date, sale_year, category, product, account_id, units_sold, revenue
FROM sales WHERE category = 'BONE/JOINT' AND sale_year = 2024"""

EARLIEST_SALES = f"""{_WITH_CLEANING}
SELECT * EXCLUDE (stored_category, amount, price_cents), price_cents / 100 AS avg_unit_price,
       row_number() OVER (ORDER BY sale_date, record_id)::INT AS row_no
FROM sales QUALIFY row_no <= 3"""

PARSED_DATES = (
    f"{_WITH_CLEANING} SELECT * EXCLUDE (day) REPLACE (day AS sale_date) FROM dated"
)

COMPLETE_ROWS = _COMPLETE

DEDUPLICATED_ROWS = f"{_COMPLETE} WHERE copy_no = 1"

ROWS_WITH_REVENUE = f"{_COMPLETE} WHERE revenue > 0 AND isfinite(revenue)"

ROWS_WITH_UNITS = f"{_COMPLETE} WHERE units_sold > 0"

ROWS_WITHOUT_FUTURE_DATES = f"{_COMPLETE} WHERE day <= {YEAR_END}"

FILLED_LABELS = """
SELECT * REPLACE (coalesce(region, 'UNKNOWN') AS region, coalesce(rep_id, 'UNKNOWN') AS rep_id,
                  coalesce(subject_area, 'UNKNOWN') AS subject_area, coalesce(sales_team, 'UNKNOWN') AS sales_team)
FROM landed_sales"""

STANDARDISED_LABELS = """
SELECT * REPLACE (upper(trim(product, ' ')) AS product, upper(trim(category, ' ')) AS category,
                  upper(trim(subject_area, ' ')) AS subject_area, upper(trim(sales_team, ' ')) AS sales_team,
                  upper(trim(region, ' ')) AS region)
FROM landed_sales"""

CALENDAR_PARTS = f"{_WITH_CLEANING} SELECT record_id, sale_date, sale_year, sale_month, sale_quarter FROM sales"

UNIT_PRICES = f"{_WITH_CLEANING} SELECT record_id, units_sold, revenue, price_cents / 100 AS avg_unit_price FROM sales"
