"""DuckDB reference queries for :mod:`tallycast.queries.quality`."""

from tallycast.queries.inputs_sql import (
    IS_COMPLETE,
    LANDED,
    LANDED_AND_DELIVERED,
    SALES_COLUMNS,
    TOTAL_REVENUE,
    cleaning_ctes,
    is_valid,
)
from tallycast.schemas import RAW_SALES

ROWS_PER_STAGE = f"""
WITH {cleaning_ctes()},
earning AS (FROM copies WHERE copy_no = 1 AND revenue > 0 AND isfinite(revenue))
SELECT 'bronze' AS stage, count(*) AS row_count FROM dated
UNION ALL SELECT 'complete', count(*) FROM copies
UNION ALL SELECT 'deduplicated', count(*) FROM copies WHERE copy_no = 1
UNION ALL SELECT 'positive_revenue', count(*) FROM earning
UNION ALL SELECT 'positive_units', count(*) FROM earning WHERE units_sold > 0
UNION ALL SELECT 'silver', count(*) FROM sales
UNION ALL SELECT 'product_monthly', count(DISTINCT (sale_year, sale_month, category, product, subject_area)) FROM sales
UNION ALL SELECT 'team_monthly', count(DISTINCT (sale_year, sale_month, sales_team, category)) FROM sales
UNION ALL SELECT 'series', count(DISTINCT (sale_year, sale_month, product)) FROM sales
UNION ALL SELECT 'forecast', count(DISTINCT (sale_year, sale_month, product)) + 6 * count(DISTINCT product)
FROM sales"""

_REJECT_COLUMNS = "record_id, sale_date, product, category, units_sold, revenue, ingested_at, source_file"

REJECTED_ROWS = f"""
WITH {cleaning_ctes()}
SELECT {_REJECT_COLUMNS},
       CASE WHEN record_id IS NULL THEN 'missing_record_id' WHEN day IS NULL THEN 'bad_date'
            WHEN product IS NULL THEN 'missing_product' WHEN category IS NULL THEN 'missing_category'
            ELSE 'missing_revenue' END AS reason
FROM dated WHERE NOT {IS_COMPLETE}
UNION ALL
SELECT {_REJECT_COLUMNS},
       CASE WHEN copy_no > 1 THEN 'duplicate' WHEN revenue <= 0 OR isinf(revenue) THEN 'bad_revenue'
            WHEN coalesce(units_sold, 0) <= 0 THEN 'bad_units' ELSE 'future_date' END
FROM copies WHERE copy_no > 1 OR NOT {is_valid()}"""

QUALITY_BY_FILE = f"""
WITH {cleaning_ctes()},
fates AS (
    SELECT source_file, 'incomplete' AS fate, false AS defaulted FROM dated WHERE NOT {IS_COMPLETE}
    UNION ALL
    SELECT source_file, CASE WHEN copy_no > 1 THEN 'duplicate' WHEN {is_valid()} THEN 'clean' ELSE 'invalid' END,
           region IS NULL OR rep_id IS NULL OR subject_area IS NULL OR sales_team IS NULL
    FROM copies
)
SELECT source_file, count(*) AS row_count, count(*) FILTER (fate = 'incomplete') AS incomplete_rows,
       count(*) FILTER (fate = 'duplicate') AS duplicate_rows, count(*) FILTER (fate = 'invalid') AS invalid_rows,
       count(*) FILTER (fate = 'clean') AS clean_rows, count(*) FILTER (fate = 'clean' AND defaulted) AS defaulted_rows,
       clean_rows / row_count AS clean_share
FROM fates GROUP BY source_file"""

DUPLICATE_CONFLICTS = f"""
WITH {cleaning_ctes()}
SELECT record_id, count(*) AS copies, count(DISTINCT ({SALES_COLUMNS})) AS versions,
       min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at,
       max(revenue) FILTER (copy_no = 1) AS kept_revenue,
       bool_or({is_valid()}) AND NOT bool_or(copy_no = 1 AND {is_valid()}) AS valid_copy_lost
FROM copies GROUP BY record_id HAVING count(*) > 1"""

_TEXT_METRICS = """count(*) FILTER (trim(value, ' ') = '') AS blank_count,
    count(*) FILTER (upper(trim(value, ' ')) <> value) AS unstandardised_count, max(length(value))::INT AS max_length"""

COLUMN_PROFILE = " UNION ALL ".join(
    f"""
SELECT '{name}' AS column_name, count(*) AS row_count, count(*) - count(value) AS null_count,
       count(DISTINCT value) AS distinct_count, {_TEXT_METRICS if sql_type == "string" else "NULL, NULL, NULL"}
FROM (SELECT {name} AS value FROM landed_sales)"""
    for name, sql_type in RAW_SALES.items()
)

CATALOG_MISMATCHES = f"""
WITH {cleaning_ctes()},
listed AS (
    SELECT DISTINCT upper(trim(category, ' ')) AS category, upper(trim(product, ' ')) AS product
    FROM (SELECT category, unnest(products) AS product FROM product_catalog) WHERE product IS NOT NULL
)
SELECT category, product, if(product IN (SELECT product FROM listed), 'wrong_category', 'unknown_product') AS status,
       count(*) AS record_count, {TOTAL_REVENUE}::DOUBLE AS total_revenue
FROM sales ANTI JOIN listed USING (category, product) GROUP BY category, product
UNION ALL
SELECT category, product, 'unsold', 0, 0 FROM listed ANTI JOIN sales USING (category, product)"""

RECONCILIATION = f"""
WITH {cleaning_ctes()},
cells AS (
    SELECT sale_year, sale_month, stored_category, grouping(product) = 0 AS of_product,
           grouping(sales_team) = 0 AS of_team, count(*) AS records, sum(units_sold) AS units, {TOTAL_REVENUE} AS money
    FROM sales
    GROUP BY sale_year, sale_month, stored_category, GROUPING SETS ((), (product, subject_area), (sales_team))
)
SELECT sale_year, sale_month, stored_category AS category,
       (sum(records) FILTER (NOT of_product AND NOT of_team))::BIGINT AS silver_records,
       (sum(records) FILTER (of_product))::BIGINT AS product_records,
       (sum(records) FILTER (of_team))::BIGINT AS team_records,
       (sum(units) FILTER (NOT of_product AND NOT of_team))::BIGINT AS silver_units,
       (sum(units) FILTER (of_product))::BIGINT AS product_units,
       (sum(units) FILTER (of_team))::BIGINT AS team_units,
       (sum(money) FILTER (NOT of_product AND NOT of_team))::DOUBLE AS silver_revenue,
       (sum(money) FILTER (of_product))::DOUBLE AS product_revenue,
       (sum(money) FILTER (of_team))::DOUBLE AS team_revenue,
       true AS balanced
FROM cells GROUP BY 1, 2, 3"""

ARRIVAL_DELAYS = f"""
WITH {cleaning_ctes()},
delays AS (
    SELECT *, make_timestamp(epoch_us(ingested_at))::DATE AS landing_day, landing_day - sale_date AS delay,
           landing_day > last_day(sale_date) AS late
    FROM sales
)
SELECT sale_year, sale_month, subject_area, count(*) AS record_count, count(*) FILTER (late) AS late_count,
       coalesce(round(sum(amount) FILTER (late), 2), 0)::DOUBLE AS late_revenue,
       sum(delay) / count(*) AS mean_delay_days, max(delay)::INT AS max_delay_days
FROM delays GROUP BY sale_year, sale_month, subject_area"""


def _product_totals_sql(source: str) -> str:
    return f"""(WITH {cleaning_ctes(source)}
    SELECT sale_year, sale_month, product, count(*) AS records, {TOTAL_REVENUE} AS money FROM sales GROUP BY ALL)"""


RESTATEMENTS = f"""
SELECT sale_year, sale_month, product,
       coalesce(b.records, 0) AS records_before, coalesce(a.records, 0) AS records_after,
       coalesce(b.money, 0)::DOUBLE AS revenue_before, coalesce(a.money, 0)::DOUBLE AS revenue_after,
       (coalesce(a.money, 0) - coalesce(b.money, 0))::DOUBLE AS revenue_delta
FROM {_product_totals_sql(LANDED)} b
FULL JOIN {_product_totals_sql(LANDED_AND_DELIVERED)} a USING (sale_year, sale_month, product)
WHERE records_before <> records_after OR revenue_delta <> 0"""
