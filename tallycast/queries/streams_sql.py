"""DuckDB reference SQL for the batch equivalents of the queries in :mod:`tallycast.queries.streams`."""

from tallycast.queries.gold_sql import product_measures_sql
from tallycast.queries.inputs_sql import (
    JANUARY_END,
    LANDED_AND_DELIVERED,
    SERIES_CTE,
    cleaning_ctes,
)

STREAMED_SILVER = f"""
WITH {cleaning_ctes(LANDED_AND_DELIVERED, JANUARY_END)}
SELECT record_id, sale_date, product, stored_category AS category, sales_team, units_sold, revenue,
       price_cents / 100 AS avg_unit_price, ingested_at
FROM sales"""

PRODUCT_MEASURES = product_measures_sql(cleaning_ctes())

DAILY_VIOLATIONS = f"""
WITH {cleaning_ctes()}
SELECT landing_day, upper(trim(coalesce(subject_area, 'UNKNOWN'), ' ')) AS subject_area, count(*) AS row_count,
       count(*) FILTER (record_id IS NULL OR product IS NULL OR category IS NULL OR revenue IS NULL
                        OR isnan(revenue)) AS missing_required,
       count(*) FILTER (day IS NULL) AS bad_date,
       count(*) FILTER (day > landing_day) AS future_date,
       count(*) FILTER (revenue <= 0 OR isinf(revenue)) AS bad_revenue,
       count(*) FILTER (coalesce(units_sold, 0) <= 0) AS bad_units
FROM (SELECT *, make_timestamp(epoch_us(ingested_at))::DATE AS landing_day FROM dated) GROUP BY 1, 2"""

TREND_LINES = f"""
WITH {SERIES_CTE}
SELECT product, count(*)::INT AS observed_months, max(ds) AS last_month,
       if(count(*) > 1, regr_slope(y, t), 0) AS slope, avg(y) + slope * (max(t) + 1 - avg(t)) AS next_month_revenue
FROM series GROUP BY product"""
