"""Shared DuckDB CTEs for cleaned sales and monthly series, used by the reference queries.

Monetary values use decimal and integer arithmetic here, deliberately differing from the Spark implementation.
"""

LANDED = "landed_sales"
LANDED_AND_DELIVERED = "(FROM landed_sales UNION ALL FROM daily_deliveries)"

YEAR_END = "DATE '2024-12-31'"
JANUARY_END = "DATE '2025-01-31'"

SALES_COLUMNS = """record_id, sale_date, product, category, subject_area, sales_team, zip_code, account_id,
    units_sold, sales_amount, revenue, region, rep_id"""

PARSED_SALE_DATE = """CASE WHEN regexp_full_match(sale_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND sale_date >= '0001'
    THEN TRY_CAST(sale_date AS DATE) END"""

IS_COMPLETE = """(record_id IS NOT NULL AND day IS NOT NULL AND product IS NOT NULL AND category IS NOT NULL
    AND revenue IS NOT NULL AND NOT isnan(revenue))"""

TOTAL_REVENUE = "round(sum(amount), 2)"
TOTALS = f"{TOTAL_REVENUE}::DOUBLE AS total_revenue, sum(units_sold)::BIGINT AS total_units, count(*) AS record_count"
MEASURES = f"{TOTALS}, ((2 * sum(price_cents) + count(*)) // (2 * count(*))) / 100 AS avg_unit_price"

SERIES_CTE = """
series AS (
    SELECT product, date_trunc('month', ds)::DATE AS ds, year(ds) * 12 + month(ds) AS t,
           sum(y::VARCHAR::DECIMAL(30, 8)) AS amount, amount::DOUBLE AS y
    FROM revenue_history
    WHERE product IS NOT NULL AND ds IS NOT NULL AND isfinite(y)
    GROUP BY 1, 2, 3
)"""


def is_valid(run_date: str = YEAR_END) -> str:
    """Return a SQL predicate that validates a row's revenue, units and parsed sale date."""
    return f"coalesce(revenue > 0 AND isfinite(revenue) AND units_sold > 0 AND day <= {run_date}, false)"


def cleaning_ctes(
    source: str = LANDED, run_date: str = YEAR_END, sort_order: str = "ASC"
) -> str:
    """Build CTEs ``dated`` (all rows), ``copies`` (complete rows; ``copy_no`` 1 is kept) and ``sales`` (clean rows)."""
    return f"""
dated AS (SELECT *, {PARSED_SALE_DATE} AS day FROM {source}),
copies AS (
    SELECT *, row_number() OVER (
        PARTITION BY record_id ORDER BY ingested_at {sort_order}, {SALES_COLUMNS}, source_file, job_version) AS copy_no
    FROM dated WHERE {IS_COMPLETE}
),
survivors AS MATERIALIZED (FROM copies WHERE copy_no = 1 AND {is_valid(run_date)}),
sales AS (
    SELECT record_id, day AS sale_date, upper(trim(product, ' ')) AS product, upper(trim(category, ' ')) AS category,
           nullif(upper(trim(category, ' ')), '') AS stored_category,
           upper(trim(coalesce(subject_area, 'UNKNOWN'), ' ')) AS subject_area,
           upper(trim(coalesce(sales_team, 'UNKNOWN'), ' ')) AS sales_team,
           zip_code, account_id, units_sold, sales_amount, revenue,
           upper(trim(coalesce(region, 'UNKNOWN'), ' ')) AS region, coalesce(rep_id, 'UNKNOWN') AS rep_id,
           ingested_at, source_file, job_version,
           year(day)::INT AS sale_year, month(day)::INT AS sale_month, quarter(day)::INT AS sale_quarter,
           revenue::VARCHAR::DECIMAL(26, 8) AS amount,
           ((amount * 100000000)::HUGEINT * 2 + units_sold::HUGEINT * 1000000)
               // (units_sold::HUGEINT * 2000000) AS price_cents
    FROM survivors
)"""


def to_cents(amount: str) -> str:
    """Return SQL that converts a rounded amount to integer cents."""
    return f"round({amount} * 100)::HUGEINT"


def rounded_percent_change(current: str, previous: str) -> str:
    """Return SQL for the percent change between two rounded, non-negative amounts.

    The result is rounded half away from zero to two decimal places.
    """
    difference = f"({to_cents(current)} - {to_cents(previous)})"
    base = f"nullif({to_cents(previous)}, 0)"
    return f"(sign({difference}) * ((20000 * abs({difference}) + {base}) // (2 * {base}))) / 100"
