"""DuckDB reference SQL for the queries in :mod:`tallycast.queries.upkeep`."""

from tallycast.queries.inputs_sql import (
    JANUARY_END,
    LANDED_AND_DELIVERED,
    SALES_COLUMNS,
    cleaning_ctes,
)


def _silver_sql(condition: str) -> str:
    bronze = f"(SELECT * REPLACE (nullif(category, '') AS category) FROM {LANDED_AND_DELIVERED} WHERE {condition})"
    return f"(WITH {cleaning_ctes(bronze, JANUARY_END)} FROM sales)"


ROLLBACK_EFFECTS = f"""
SELECT record_id,
       CASE WHEN later.source_file IS NULL THEN 'removed' WHEN earlier.source_file IS NULL THEN 'restored'
            WHEN later.source_file <> earlier.source_file THEN 'replaced' ELSE 'unchanged' END AS effect,
       later.sale_date, later.product, later.stored_category AS category, later.units_sold, later.revenue,
       later.source_file
FROM {_silver_sql("true")} AS earlier
FULL JOIN {_silver_sql("NOT starts_with(source_file, 'wholesale_202411')")} AS later USING (record_id)"""

SALE_VERSIONS = f"""
WITH {cleaning_ctes(LANDED_AND_DELIVERED)},
arrivals AS (FROM copies QUALIFY copy_no = min(copy_no) OVER (PARTITION BY record_id, ingested_at)),
starts AS (
    FROM arrivals QUALIFY struct_pack({SALES_COLUMNS})
        IS DISTINCT FROM lag(struct_pack({SALES_COLUMNS})) OVER (PARTITION BY record_id ORDER BY ingested_at)
)
SELECT record_id, (row_number() OVER history)::INT AS version_no, day AS sale_date, product, category, subject_area,
       sales_team, zip_code, account_id, units_sold, sales_amount, revenue, region, rep_id, source_file,
       ingested_at::TIMESTAMPTZ AS valid_from, (lead(ingested_at) OVER history)::TIMESTAMPTZ AS valid_to,
       NOT coalesce(revenue > 0 AND isfinite(revenue) AND units_sold > 0, false) AS is_void
FROM starts WINDOW history AS (PARTITION BY record_id ORDER BY ingested_at)"""
