"""DuckDB reference SQL for the queries in :mod:`tallycast.queries.reports`."""

from tallycast.queries.gold_sql import MONTHLY_RANK, REVENUE_CHANGE
from tallycast.queries.inputs_sql import (
    MEASURES,
    TOTAL_REVENUE,
    TOTALS,
    cleaning_ctes,
    to_cents,
)

_REVENUE = f"{TOTAL_REVENUE}::DOUBLE AS total_revenue"
_CENTS = to_cents("total_revenue")

TOP_PRODUCTS = f"""
WITH {cleaning_ctes()}
SELECT *, rank() OVER (market ORDER BY total_revenue DESC)::INT AS revenue_rank,
       {_CENTS} / nullif(sum({_CENTS}) OVER market, 0) AS category_share
FROM (SELECT sale_year, sale_month, category, product, {_REVENUE} FROM sales GROUP BY ALL)
WINDOW market AS (PARTITION BY sale_year, sale_month, category)
QUALIFY revenue_rank <= 3"""

TEAM_RANKINGS = f"""
WITH {cleaning_ctes()},
ranked AS (
    SELECT *, {MONTHLY_RANK} FROM (SELECT sale_year, sale_month, sales_team, {_REVENUE} FROM sales GROUP BY ALL)
),
paired AS (
    SELECT *, lag(total_revenue) OVER history AS prev_revenue, lag(revenue_rank) OVER history AS prev_rank
    FROM ranked WINDOW history AS (PARTITION BY sales_team ORDER BY sale_year, sale_month)
)
SELECT * EXCLUDE (prev_rank), {REVENUE_CHANGE}, prev_rank FROM paired"""

TERRITORY_MONTHLY = f"""
WITH {cleaning_ctes()}
SELECT *, {_CENTS} / nullif(sum({_CENTS}) OVER (PARTITION BY sale_year, sale_month, region), 0) AS region_share
FROM (
    SELECT sale_year, sale_month, region, zip_code, {TOTALS}, count(DISTINCT account_id) AS accounts
    FROM sales GROUP BY ALL
)"""

REP_RANKINGS = f"""
WITH {cleaning_ctes()},
reps AS (
    SELECT sale_year, sale_quarter, sales_team, rep_id, {_REVENUE}, count(*) AS record_count,
           count(DISTINCT account_id) AS accounts
    FROM sales GROUP BY ALL
),
best AS (
    SELECT sale_year, sale_quarter, sales_team, rep_id,
           first(product ORDER BY total_revenue DESC, product) AS top_product
    FROM (SELECT sale_year, sale_quarter, sales_team, rep_id, product, {_REVENUE} FROM sales GROUP BY ALL) GROUP BY ALL
)
SELECT reps.*,
       rank() OVER (PARTITION BY sale_year, sale_quarter, sales_team ORDER BY total_revenue DESC)::INT AS team_rank,
       top_product
FROM reps JOIN best USING (sale_year, sale_quarter, sales_team, rep_id)"""

QUARTERLY_ROLLUP = f"""
WITH {cleaning_ctes()}
SELECT CASE grouping(sale_year, sale_quarter, category, product)
           WHEN 0 THEN 'product' WHEN 1 THEN 'category' WHEN 3 THEN 'quarter' WHEN 7 THEN 'year' ELSE 'total'
       END AS rollup_level, sale_year, sale_quarter, category, product, {MEASURES}
FROM sales GROUP BY ROLLUP (sale_year, sale_quarter, category, product) HAVING count(*) > 0"""

YEAR_OVER_YEAR = f"""
WITH {cleaning_ctes()},
months AS (SELECT product, sale_year, sale_month, {to_cents(TOTAL_REVENUE)} AS cents FROM sales GROUP BY ALL),
compared AS (
    SELECT m.product, m.sale_year, m.sale_month, m.cents,
           max(o.cents) FILTER (o.sale_year < m.sale_year AND o.sale_month = m.sale_month) AS year_ago,
           sum(o.cents) FILTER (o.sale_year = m.sale_year) AS so_far,
           sum(o.cents) FILTER (o.sale_year < m.sale_year) AS so_far_year_ago
    FROM months m JOIN months o
        ON o.product = m.product AND m.sale_year - o.sale_year IN (0, 1) AND o.sale_month <= m.sale_month
    GROUP BY 1, 2, 3, 4
)
SELECT product, sale_year, sale_month, cents / 100 AS total_revenue, year_ago / 100 AS last_year_revenue,
       (cents - year_ago) * 100 / nullif(year_ago, 0) AS yoy_change, so_far / 100 AS ytd_revenue,
       coalesce(so_far_year_ago, 0) / 100 AS last_year_ytd
FROM compared"""

PRICE_VOLUME_BRIDGE = f"""
WITH {cleaning_ctes()},
steps AS (
    SELECT product, sale_year, sale_month, total_units, total_revenue,
           lag(total_units) OVER history AS prev_units, lag(total_revenue) OVER history AS prev_revenue
    FROM (SELECT product, sale_year, sale_month, {TOTALS} FROM sales GROUP BY ALL)
    WINDOW history AS (PARTITION BY product ORDER BY sale_year, sale_month)
)
SELECT *, (total_units - prev_units) * (prev_revenue / prev_units) AS volume_effect,
       total_revenue - prev_revenue - volume_effect AS price_effect
FROM steps WHERE prev_units IS NOT NULL"""

ACCOUNT_CONCENTRATION = f"""
WITH {cleaning_ctes()}
SELECT *, row_number() OVER by_size AS row_no,
       sum({_CENTS}) OVER by_size / nullif(sum({_CENTS}) OVER (PARTITION BY sale_year), 0) AS cumulative_share
FROM (SELECT sale_year, account_id, {_REVENUE} FROM sales WHERE account_id IS NOT NULL GROUP BY ALL)
WINDOW by_size AS (PARTITION BY sale_year ORDER BY total_revenue DESC, account_id)"""

PRICE_OUTLIERS = f"""
WITH {cleaning_ctes()},
priced AS (
    SELECT record_id, product, sale_year, revenue / units_sold AS unit_price,
           median(revenue / units_sold) OVER (PARTITION BY product, sale_year) AS median_price
    FROM sales
)
SELECT *, if(unit_price > median_price, 'high', 'low') AS direction
FROM priced WHERE unit_price > median_price * 3 OR unit_price < median_price / 3"""

COHORT_RETENTION = f"""
WITH {cleaning_ctes()},
dated_sales AS (
    SELECT *, date_trunc('month', sale_date)::DATE AS month, min(month) OVER (PARTITION BY account_id) AS cohort_month
    FROM sales WHERE account_id IS NOT NULL
),
calendar AS (
    SELECT *, unnest(generate_series(cohort_month, DATE '2024-12-01', INTERVAL 1 MONTH))::DATE AS month
    FROM (SELECT cohort_month, count(DISTINCT account_id) AS cohort_accounts FROM dated_sales GROUP BY ALL)
)
SELECT cohort_month, date_diff('month', cohort_month, month)::INT AS months_since, cohort_accounts,
       count(DISTINCT account_id) AS active_accounts, active_accounts / cohort_accounts AS retention,
       coalesce({TOTAL_REVENUE}, 0)::DOUBLE AS total_revenue
FROM calendar LEFT JOIN dated_sales USING (cohort_month, month) GROUP BY 1, 2, 3"""
