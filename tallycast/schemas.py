"""Column names and SQL types of every table that is read or written.

Tables are always read with an explicit schema. This skips schema inference, keeps partition values such as ``007``
as strings, and allows empty tables to be read.
"""

from collections.abc import Mapping

Schema = Mapping[str, str]

# Columns of a raw sales file, in file order.
RAW_SALES: Schema = {
    "record_id": "string",
    "sale_date": "string",
    "product": "string",
    "category": "string",
    "subject_area": "string",
    "sales_team": "string",
    "zip_code": "string",
    "account_id": "string",
    "units_sold": "int",
    "sales_amount": "double",
    "revenue": "double",
    "region": "string",
    "rep_id": "string",
}

BRONZE: Schema = {
    **RAW_SALES,
    "ingested_at": "timestamp",
    "source_file": "string",
    "job_version": "string",
}

SILVER: Schema = {
    **BRONZE,
    "sale_date": "date",
    "sale_year": "int",
    "sale_month": "int",
    "sale_quarter": "int",
    "avg_unit_price": "double",
    "silver_processed_at": "timestamp",
}

# One record per sale after deduplication, valid or not. Silver is the subset with status ``clean``.
DEDUPLICATED_SALES: Schema = {
    **SILVER,
    "status": "string",
    "landed_labels": "array<string>",
    "landing_day": "date",
}

# One record per sale and ingestion time. Only records that changed the sale have a ``version_no``.
SALE_HISTORY: Schema = {
    **BRONZE,
    "sale_date": "date",
    "version_no": "int",
    "valid_to": "timestamp",
    "landing_month": "int",
}

# Name of the boolean tombstone column that marks a row for deletion in a change set.
DELETED = "_deleted"

MONTH: Schema = {"sale_year": "int", "sale_month": "int"}
TOTALS: Schema = {
    "total_revenue": "double",
    "total_units": "bigint",
    "record_count": "bigint",
}
MEASURES: Schema = {**TOTALS, "avg_unit_price": "double"}
RANK_AND_CHANGE: Schema = {
    "revenue_rank": "int",
    "prev_revenue": "double",
    "revenue_change": "double",
}

PRODUCT_GRAIN: Schema = {
    **MONTH,
    "category": "string",
    "product": "string",
    "subject_area": "string",
}
TEAM_GRAIN: Schema = {**MONTH, "sales_team": "string", "category": "string"}

PRODUCT_MONTHLY: Schema = {**PRODUCT_GRAIN, **MEASURES, **RANK_AND_CHANGE}
TEAM_MONTHLY: Schema = {**TEAM_GRAIN, **MEASURES}
ACCOUNT_MONTHLY: Schema = {
    **MONTH,
    "account_id": "string",
    **TOTALS,
    **RANK_AND_CHANGE,
    "months_since_prev": "int",
}
PRODUCT_REPORT: Schema = {
    "row_no": "bigint",
    **MONTH,
    "product": "string",
    "category": "string",
    "subject_area": "string",
    **TOTALS,
}

ESTIMATES: Schema = {
    "forecasted_revenue": "double",
    "lower_bound": "double",
    "upper_bound": "double",
}
FORECAST: Schema = {"date": "date", **ESTIMATES, "product": "string"}

COEFFICIENTS: Schema = {
    "level": "double",
    "slope": "double",
    "knots": "array<int>",
    "slope_changes": "array<double>",
    "seasonal": "array<double>",
    "degrees_of_freedom": "int",
    "noise_sd": "double",
    "past_leverage": "double",
    "leverage_constant": "array<double>",
    "leverage_linear": "array<double>",
    "leverage_quadratic": "double",
}

# All model parameters needed to forecast. ``first_month`` and ``last_month`` are month indices.
MODEL: Schema = {
    "first_month": "int",
    "last_month": "int",
    "observed_months": "int",
    **COEFFICIENTS,
}

HOLDOUT_PREDICTIONS: Schema = {
    "product": "string",
    "date": "date",
    "actual_revenue": "double",
    "last_value": "double",
    **ESTIMATES,
}
HOLDOUT_ACCURACY: Schema = {
    "product": "string",
    "is_overall": "boolean",
    "trials": "bigint",
    "model_mae": "double",
    "last_value_mae": "double",
    "relative_error": "double",
    "coverage": "double",
}

BOOKINGS: Schema = {"product": "string", "ds": "date", "y": "double"}
CATALOG: Schema = {"category": "string", "products": "array<string>"}

CSV_LINES: Schema = {"file_name": "string", "line_no": "bigint", "line_text": "string"}
QUARANTINED_LINES: Schema = {**CSV_LINES, "reason": "string"}
FILE_CHECKS: Schema = {
    "file_name": "string",
    "header_ok": "boolean",
    "data_lines": "bigint",
    "wrong_width": "bigint",
    "bad_numbers": "bigint",
    "accepted": "boolean",
}

REJECTED_SALES: Schema = {**BRONZE, "reason": "string"}
ROW_COUNTS: Schema = {"stage": "string", "row_count": "bigint"}

DAILY_QUALITY: Schema = {
    "landing_day": "date",
    "subject_area": "string",
    "row_count": "bigint",
    "missing_required": "bigint",
    "bad_date": "bigint",
    "future_date": "bigint",
    "bad_revenue": "bigint",
    "bad_units": "bigint",
}

RUNNING_TRENDS: Schema = {
    "product": "string",
    "observed_months": "int",
    "last_month": "date",
    "slope": "double",
    "next_month_revenue": "double",
}


def to_ddl(schema: Schema) -> str:
    """Convert the schema to a DDL string for Spark readers."""
    return ", ".join(f"`{name}` {sql_type}" for name, sql_type in schema.items())
