"""Reports and audits on the stored layers. No pipeline stage depends on them."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from tallycast.forecasting import (
    additive,
    evaluation,
    hierarchy,
    linear,
    simulation,
    trends,
)
from tallycast.operators import (
    audit,
    catalog,
    marts,
    previews,
    quality,
    reports,
    series,
    sketches,
)
from tallycast.schemas import PRODUCT_REPORT
from tallycast.sources.csv_files import read_csv, write_csv
from tallycast.sources.csv_lines import read_lines
from tallycast.sources.forecast_files import read_forecast
from tallycast.sources.lake import Lake

log = logging.getLogger(__name__)


def build_account_mart(lake: Lake, sales: DataFrame) -> int:
    """Rebuild the account mart from clean sales. Returns its row count."""
    count = lake.account_monthly.overwrite(reports.account_monthly(sales))
    log.info("gold: %d account rows", count)
    return count


def export_product_report(lake: Lake, product_mart: DataFrame) -> None:
    """Overwrite the CSV report of product mart totals. Read in file name order, rows are sorted by month and product."""
    write_csv(marts.build_product_report(product_mart), lake.product_report)
    log.info("report: exported to %s", lake.product_report)


def read_product_report(lake: Lake) -> DataFrame:
    """Read the exported product report. Its labels are never null, so empty fields are read as empty strings."""
    return read_csv(lake.spark, lake.product_report, PRODUCT_REPORT).fillna("")


def record_row_counts(
    lake: Lake, landed: DataFrame, run_date: date | None = None
) -> None:
    """Overwrite the audit table with row counts per cleaning rule and layer."""
    lake.row_counts.overwrite(audit.layer_row_counts(landed, run_date))
    log.info("audit: row counts stored in %s", lake.row_counts.path)


def quarantine_rejects(
    lake: Lake, landed: DataFrame, run_date: date | None = None
) -> int:
    """Overwrite the quarantine table with the full rows rejected by cleaning, stored by reason. Returns their count."""
    count = lake.rejected_sales.overwrite(quality.find_rejected_rows(landed, run_date))
    log.info("audit: %d rejected rows stored in %s", count, lake.rejected_sales.path)
    return count


@dataclass(frozen=True)
class ReportSources:
    """Data sources available to reports. Each is loaded lazily when a report requests it."""

    lake: Lake
    history: Callable[[], DataFrame]
    catalog: Callable[[], DataFrame]
    run_date: date
    raw: str

    def lines(self) -> DataFrame:
        """Read the raw files as numbered lines."""
        return read_lines(self.lake.spark, self.raw)

    def landed(self) -> DataFrame:
        """Read the bronze table."""
        return self.lake.bronze.read()

    def sales(self) -> DataFrame:
        """Read the silver table."""
        return self.lake.silver.read()

    def marts(self) -> tuple[DataFrame, DataFrame]:
        """Read the product mart and the team mart."""
        return self.lake.product_monthly.read(), self.lake.team_monthly.read()

    def forecast(self) -> DataFrame:
        """Read the latest forecast export."""
        return read_forecast(self.lake.spark, self.lake.forecast_export)


REPORTS: dict[str, Callable[[ReportSources], DataFrame]] = {
    "raw-preview": lambda sources: previews.preview_raw_lines(sources.lines()),
    "bronze-preview": lambda sources: previews.preview_bronze(sources.landed()),
    "column-profile": lambda sources: quality.profile_columns(sources.landed()),
    "file-quality": lambda sources: quality.summarise_quality_by_file(
        sources.landed(), sources.run_date
    ),
    "duplicates": lambda sources: quality.find_duplicate_conflicts(
        sources.landed(), sources.run_date
    ),
    "catalog-mismatches": lambda sources: catalog.find_catalog_mismatches(
        sources.sales(), sources.catalog()
    ),
    "reconciliation": lambda sources: audit.reconcile_marts(
        sources.sales(), *sources.marts()
    ),
    "arrival-delays": lambda sources: audit.compute_arrival_delays(sources.sales()),
    "nowcast": lambda sources: audit.nowcast(sources.sales(), sources.run_date),
    "mart-preview": lambda sources: marts.preview_marts(*sources.marts()),
    "top-products": lambda sources: reports.top_products(sources.sales()),
    "teams": lambda sources: reports.team_rankings(sources.sales()),
    "territories": lambda sources: reports.territory_monthly(sources.sales()),
    "reps": lambda sources: reports.rep_rankings(sources.sales()),
    "quarterly": lambda sources: reports.quarterly_rollup(sources.sales()),
    "year-over-year": lambda sources: reports.year_over_year(sources.sales()),
    "price-volume": lambda sources: reports.price_volume_bridge(sources.sales()),
    "concentration": lambda sources: reports.account_concentration(sources.sales()),
    "cohorts": lambda sources: reports.cohort_retention(
        sources.sales(), sources.run_date
    ),
    "price-outliers": lambda sources: reports.unit_price_outliers(sources.sales()),
    "active-accounts": lambda sources: sketches.active_accounts(sources.sales()),
    "price-quantiles": lambda sources: sketches.price_quantiles(sources.sales()),
    "frequent-accounts": lambda sources: sketches.frequent_accounts(sources.sales()),
    "series": lambda sources: series.describe_series(sources.history()),
    "trailing": lambda sources: series.compute_trailing_totals(sources.history()),
    "linear-forecast": lambda sources: linear.forecast(sources.history()),
    "rolling-backtest": lambda sources: linear.rolling_origin_errors(sources.history()),
    "trend-breaks": lambda sources: trends.trend_breaks(sources.history()),
    "sparse-trend": lambda sources: trends.sparse_trend(sources.history()),
    "robust-trend": lambda sources: trends.robust_trend(sources.history()),
    "forecast": lambda sources: additive.forecast(sources.history()),
    "forecast-tail": lambda sources: additive.forecast_tail(sources.history()),
    "components": lambda sources: additive.decompose_forecast(sources.history()),
    "simulated-bounds": lambda sources: simulation.forecast(sources.history()),
    "model-comparison": lambda sources: evaluation.compare_models(sources.history()),
    "team-forecast": lambda sources: additive.forecast(
        series.from_mart(sources.marts()[1], series.TEAM_KEYS), series.TEAM_KEYS
    ),
    "anomalies": lambda sources: evaluation.detect_anomalies(sources.history()),
    "versus-actual": lambda sources: evaluation.compare_with_actuals(
        sources.forecast(), sources.sales(), sources.run_date
    ),
    "plan": lambda sources: hierarchy.forecast_bottom_up(
        series.from_sales(sources.sales(), hierarchy.LEVELS), sources.run_date
    ),
}
