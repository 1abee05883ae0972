"""DuckDB reference queries for :mod:`tallycast.queries.gold`."""

from tallycast.queries.inputs_sql import (
    MEASURES,
    TOTAL_REVENUE,
    TOTALS,
    cleaning_ctes,
    rounded_percent_change,
)

REVENUE_CHANGE = (
    f"{rounded_percent_change('total_revenue', 'prev_revenue')} AS revenue_change"
)
MONTHLY_RANK = "rank() OVER (PARTITION BY sale_year, sale_month ORDER BY total_revenue DESC)::INT AS revenue_rank"


def product_measures_sql(
    sales_ctes: str, category_column: str = "stored_category"
) -> str:
    """Return SQL for the four measures at product grain, using the ``sales`` CTE defined in ``sales_ctes``."""
    return f"""
WITH {sales_ctes}
SELECT sale_year, sale_month, {category_column} AS category, product, subject_area, {MEASURES}
FROM sales GROUP BY 1, 2, 3, 4, 5"""


def product_mart_sql(sales_ctes: str, category_column: str = "stored_category") -> str:
    """Return SQL for the product measures with monthly ranks and revenue changes."""
    return f"""
SELECT *, {REVENUE_CHANGE}
FROM (
    SELECT *, {MONTHLY_RANK},
           lag(total_revenue) OVER (
               PARTITION BY product, subject_area ORDER BY sale_year, sale_month, category NULLS FIRST) AS prev_revenue
    FROM ({product_measures_sql(sales_ctes, category_column)})
)"""


def team_mart_sql(sales_ctes: str) -> str:
    """Return SQL for the four measures at team grain."""
    return f"""
WITH {sales_ctes}
SELECT sale_year, sale_month, sales_team, stored_category AS category, {MEASURES} FROM sales GROUP BY 1, 2, 3, 4"""


RANKED_PRODUCTS = product_mart_sql(cleaning_ctes(), "category")

PRODUCT_MART = product_mart_sql(cleaning_ctes())

TEAM_MART = team_mart_sql(cleaning_ctes())

ACCOUNT_MART = f"""
WITH {cleaning_ctes()},
accounts AS (SELECT sale_year, sale_month, account_id, {TOTALS} FROM sales WHERE account_id IS NOT NULL GROUP BY ALL),
ranked AS (
    SELECT *, {MONTHLY_RANK}, lag(total_revenue) OVER history AS prev_revenue,
           (sale_year * 12 + sale_month - lag(sale_year * 12 + sale_month) OVER history)::INT AS months_since_prev
    FROM accounts WINDOW history AS (PARTITION BY account_id ORDER BY sale_year, sale_month)
)
SELECT * EXCLUDE (months_since_prev), {REVENUE_CHANGE}, months_since_prev FROM ranked"""

NUMBERED_PRODUCT_REPORT = f"""
WITH {cleaning_ctes()}
SELECT row_number() OVER (ORDER BY sale_year, sale_month, product, category, subject_area) AS row_no, *
FROM (SELECT sale_year, sale_month, product, category, subject_area, {TOTALS} FROM sales GROUP BY ALL)"""

MART_PREVIEW = f"""
WITH {cleaning_ctes()}
SELECT 'product_monthly' AS mart,
       row_number() OVER (ORDER BY sale_year, sale_month, product, category, subject_area)::INT AS row_no,
       sale_year, sale_month, product, NULL::VARCHAR AS sales_team, category, subject_area,
       {TOTAL_REVENUE}::DOUBLE AS total_revenue, count(*) AS record_count
FROM sales GROUP BY sale_year, sale_month, product, category, subject_area QUALIFY row_no <= 5
UNION ALL
SELECT 'team_monthly', row_number() OVER (ORDER BY sale_year, sale_month, sales_team, category)::INT AS row_no,
       sale_year, sale_month, NULL, sales_team, category, NULL, {TOTAL_REVENUE}::DOUBLE, count(*)
FROM sales GROUP BY sale_year, sale_month, sales_team, category QUALIFY row_no <= 5"""
