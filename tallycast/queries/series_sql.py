"""DuckDB reference SQL for the queries in :mod:`tallycast.queries.series`."""

from tallycast.queries.inputs_sql import SERIES_CTE, TOTAL_REVENUE, cleaning_ctes

MONTHLY_SERIES = f"""
WITH {cleaning_ctes()}
SELECT product, ds, sum(total)::DOUBLE AS y, row_number() OVER (PARTITION BY product ORDER BY ds)::INT AS point_no
FROM (
    SELECT product, make_date(sale_year, sale_month, 1) AS ds, category, subject_area, {TOTAL_REVENUE} AS total
    FROM sales GROUP BY ALL
)
GROUP BY product, ds"""

SOLD_PRODUCTS = f"WITH {cleaning_ctes()} SELECT DISTINCT product FROM sales"

SERIES_LENGTHS = f"""
WITH {SERIES_CTE}
SELECT product, count(*)::INT AS observed_months, min(ds) AS first_month, max(ds) AS last_month,
       (max(t) - min(t) + 1 - count(*))::INT AS missing_months, coalesce(max(gap), 0)::INT AS longest_gap,
       (max(ds) + INTERVAL 1 MONTH)::DATE AS horizon_start, (max(ds) + INTERVAL 6 MONTH)::DATE AS horizon_end
FROM (SELECT *, lead(t) OVER (PARTITION BY product ORDER BY t) - t - 1 AS gap FROM series) GROUP BY product"""

FORECAST_CALENDAR = f"""
WITH {SERIES_CTE}
SELECT product, ds, false AS is_future, y FROM series
UNION ALL
SELECT product, (last_month + to_months(step::INT))::DATE, true, NULL
FROM (SELECT product, max(ds) AS last_month, unnest(range(1, 7)) AS step FROM series GROUP BY product)"""

TRAILING_TOTALS = f"""
WITH {SERIES_CTE},
calendar AS (
    SELECT product, unnest(generate_series(min(ds), max(ds), INTERVAL 1 MONTH))::DATE AS ds FROM series GROUP BY product
),
filled AS (
    SELECT product, ds, t IS NOT NULL AS observed, coalesce(round(amount, 2), 0) AS money
    FROM calendar LEFT JOIN series USING (product, ds)
)
SELECT product, ds, observed, money::DOUBLE AS revenue,
       if(count(*) OVER three = 3, sum(money) OVER three, NULL)::DOUBLE AS trailing_3,
       if(count(*) OVER twelve = 12, sum(money) OVER twelve, NULL)::DOUBLE AS trailing_12
FROM filled
WINDOW three AS (PARTITION BY product ORDER BY ds ROWS 2 PRECEDING),
       twelve AS (PARTITION BY product ORDER BY ds ROWS 11 PRECEDING)"""

LINEAR_COEFFICIENTS = f"""
WITH {SERIES_CTE},
shapes AS (
    SELECT product, count(*)::INT AS observed_months, count(*) >= 14 AND count(DISTINCT month(ds)) = 12 AS seasonal,
           max(t) AS last_t, observed_months - if(seasonal, 13, 2) AS degrees
    FROM series GROUP BY product
),
centred AS (
    SELECT product, if(seasonal, month(ds), 0) AS level_id, t - last_t AS t, y,
           series.t - avg(series.t) OVER same_level AS dt, y - avg(y) OVER same_level AS dy
    FROM series JOIN shapes USING (product) WINDOW same_level AS (PARTITION BY product, if(seasonal, month(ds), 0))
),
slopes AS (SELECT product, coalesce(sum(dt * dy) / nullif(sum(dt * dt), 0), 0) AS slope FROM centred GROUP BY product),
levels AS (
    SELECT product, level_id, slope, avg(y - slope * t) AS month_level,
           sum(sum((dy - slope * dt) ** 2)) OVER (PARTITION BY product) AS squared_error
    FROM centred JOIN slopes USING (product) GROUP BY product, level_id, slope
)
SELECT product, unnest(if(seasonal, [level_id], range(1, 13)))::INT AS month_of_year, seasonal, observed_months,
       month_level, slope, if(degrees >= 1, sqrt(squared_error / degrees), NULL) AS residual_sd
FROM levels JOIN shapes USING (product)"""

ROLLING_ORIGIN_ERRORS = f"""
WITH {SERIES_CTE},
levels AS (
    SELECT o.product, o.t AS origin, o.y AS origin_y, month(h.ds) AS month_of_year, count(*) AS months,
           avg(h.t) AS mean_t, avg(h.y) AS mean_y, regr_sxy(h.y, h.t) AS sxy, regr_sxx(h.y, h.t) AS sxx
    FROM series o JOIN series h ON h.product = o.product AND h.t <= o.t GROUP BY 1, 2, 3, 4
),
fits AS (
    SELECT *, sum(sxy) OVER fit / sum(sxx) OVER fit AS slope
    FROM levels WINDOW fit AS (PARTITION BY product, origin)
    QUALIFY sum(months) OVER fit >= 24 AND count(*) OVER fit = 12
)
SELECT f.product, (s.t - origin)::INT AS horizon, count(*)::INT AS trials,
       avg(abs(s.y - mean_y - slope * (s.t - mean_t))) AS model_mae, avg(abs(s.y - origin_y)) AS last_value_mae,
       avg(abs(s.y - earlier.y)) AS last_year_mae
FROM fits f
JOIN series s ON s.product = f.product AND month(s.ds) = month_of_year AND s.t - origin BETWEEN 1 AND 6
JOIN series earlier ON earlier.product = s.product AND earlier.t = s.t - 12
GROUP BY 1, 2"""
