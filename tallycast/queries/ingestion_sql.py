"""DuckDB reference queries for :mod:`tallycast.queries.ingestion`."""

from tallycast.queries.inputs_sql import SALES_COLUMNS

_NUMBER_PATTERN = "'[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?|NaN|Inf|-Inf'"

_PARSED_LINES_CTES = f"""
split AS (
    SELECT *, line_no <> 1 AND trim(line_text, ' ') <> '' AS is_data,
           list_transform(
               regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^,]*)', 1),
               lambda cell: nullif(if(cell LIKE '"%"', replace(cell[2:-2], '""', '"'), cell), '')) AS cells
    FROM csv_lines
),
parsed AS (
    SELECT *, cells[1] AS record_id, cells[2] AS sale_date, cells[3] AS product, cells[4] AS category,
           cells[5] AS subject_area, cells[6] AS sales_team, cells[7] AS zip_code, cells[8] AS account_id,
           if(regexp_full_match(cells[9], '[+-]?[0-9]+'), TRY_CAST(cells[9] AS INT), NULL) AS units_sold,
           if(regexp_full_match(cells[10], {_NUMBER_PATTERN}), TRY_CAST(cells[10] AS DOUBLE), NULL) AS sales_amount,
           if(regexp_full_match(cells[11], {_NUMBER_PATTERN}), TRY_CAST(cells[11] AS DOUBLE), NULL) AS revenue,
           cells[12] AS region, cells[13] AS rep_id,
           CASE WHEN len(cells) < 13 THEN 'too_few_cells'
                WHEN len(cells) > 13 THEN 'too_many_cells'
                WHEN cells[9] IS NOT NULL AND units_sold IS NULL THEN 'bad_units_sold'
                WHEN cells[10] IS NOT NULL AND sales_amount IS NULL THEN 'bad_sales_amount'
                WHEN cells[11] IS NOT NULL AND revenue IS NULL THEN 'bad_revenue' END AS reason
    FROM split
)"""

TYPED_CSV_ROWS = f"WITH {_PARSED_LINES_CTES} SELECT {SALES_COLUMNS}, file_name AS source_file FROM parsed WHERE is_data"

BRONZE_WITHOUT_TIMESTAMP = f"SELECT *, '1.0.0' AS job_version FROM ({TYPED_CSV_ROWS})"

FILE_VALIDATION_RESULTS = f"""
WITH {_PARSED_LINES_CTES}
SELECT file_name,
       bool_or(line_no = 1 AND list_transform(cells, lambda cell: coalesce(lower(cell), ''))
           = regexp_extract_all('{SALES_COLUMNS}', '[a-z_]+')) AS header_ok,
       count(*) FILTER (is_data) AS data_lines,
       count(*) FILTER (is_data AND reason LIKE 'too%') AS wrong_width,
       count(*) FILTER (is_data AND reason LIKE 'bad%') AS bad_numbers,
       header_ok AND wrong_width = 0 AND bad_numbers = 0 AS accepted
FROM parsed GROUP BY file_name"""

QUARANTINED_LINES = f"""
WITH {_PARSED_LINES_CTES} SELECT file_name, line_no, line_text, reason FROM parsed WHERE is_data AND reason IS NOT NULL"""

EXPORTED_RAW_SALES = """
SELECT nullif(COLUMNS(['record_id', 'sale_date', 'product', 'category', 'subject_area', 'sales_team', 'zip_code',
                       'account_id']), ''),
       units_sold, sales_amount, revenue, nullif(region, '') AS region, nullif(rep_id, '') AS rep_id
FROM landed_sales"""

CATALOG_PAIRS = """
SELECT category, generate_subscripts(products, 1)::INT AS list_position, unnest(products) AS product
FROM product_catalog"""
