"""Pipeline stages: raw files, bronze, silver, gold, forecast export and publishing.

Stages share data only through storage. Each reads the previous stage's stored output and fully overwrites its own,
so any stage can be run independently or rerun.
"""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallycast.forecasting import additive
from tallycast.operators import bloom, marts, merging, series
from tallycast.operators.cleaning import KeepStrategy, filter_complete_rows, is_valid
from tallycast.operators.lineage import add_lineage
from tallycast.sources import forecast_files
from tallycast.sources.lake import Lake
from tallycast.sources.raw_sales import read_raw_sales, write_raw_sales
from tallycast.sources.synthetic import generate_sales
from tallycast.sources.table import IN_LARGE_FILE

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CleaningCounts:
    """Row counts before and after cleaning."""

    before: int
    after: int


def generate_raw(
    lake: Lake, count: int, catalog: DataFrame, examples: DataFrame, seed: int = 42
) -> None:
    """Write ``count`` synthetic sales as raw files, replacing any previously generated ones."""
    write_raw_sales(generate_sales(count, catalog, examples, seed=seed), lake.raw)
    log.info("raw: generated %d sales in %s", count, lake.raw)


def ingest_bronze(
    lake: Lake, raw: str | None = None, *, multiline: bool = False
) -> int:
    """Overwrite bronze with the CSV files in ``raw`` (default: the lake's raw directory). Returns the row count."""
    ingested_count = lake.bronze.overwrite(
        add_lineage(read_raw_sales(lake.spark, raw or lake.raw, multiline=multiline))
    )
    log.info("bronze: landed %d rows in %s", ingested_count, lake.bronze.path)
    return ingested_count


def build_silver(
    lake: Lake,
    run_date: date | None = None,
    *,
    landed: DataFrame | None = None,
    keep: KeepStrategy = "first",
    strict_dates: bool = False,
) -> CleaningCounts:
    """Replace silver with the sales that are clean on the run date, by default today, stored by category and year.

    The input is the lake's bronze table, unless the rows were ``landed`` somewhere else.
    """
    if landed is None:
        landed = lake.bronze.read_with_size()
        complete_df, unique_df = _split_unique_records(landed, run_date, strict_dates)
    else:
        complete_df = filter_complete_rows(landed, strict_dates=strict_dates)
        unique_df = None
    deduplicated_df = merging.kept_copies(complete_df, run_date, keep)
    if unique_df is not None and keep == "last":
        # With monthly partitions, skipping the shuffle would make every task write dozens of small files.
        deduplicated_df = deduplicated_df.unionByName(unique_df)
        unique_df = None
    input_count = landed.count()
    lake.silver_changes.announce()
    lake.set_keep_rule("")
    clean_count = lake.kept_copies(keep).overwrite(
        deduplicated_df, unique_df, counting=F.col("status") == merging.CLEAN
    )
    lake.set_keep_rule(keep)
    log.info("silver: %d rows before cleaning, %d after", input_count, clean_count)
    return CleaningCounts(input_count, clean_count)


def build_gold(lake: Lake) -> None:
    """Rebuild the product and team marts from a single scan of silver."""
    lake.kept_copies().recover()
    aggregates_df = marts.tally(lake.silver.read()).persist()
    try:
        product_row_count = lake.product_monthly.overwrite(
            marts.product_monthly(aggregates_df)
        )
        team_row_count = lake.team_monthly.overwrite(marts.team_monthly(aggregates_df))
    finally:
        aggregates_df.unpersist()
    lake.silver_changes.mark_seen_by(lake.product_monthly)
    lake.silver_changes.mark_seen_by(lake.team_monthly)
    log.info("gold: %d product rows, %d team rows", product_row_count, team_row_count)


def export_forecast(
    lake: Lake,
    horizon: int = series.HORIZON,
    level: float = series.CONFIDENCE_LEVEL,
    *,
    history: DataFrame | None = None,
    closed_by: date | None = None,
) -> None:
    """Overwrite the CSV export with a forecast for every product in the product mart, or in ``history`` if given.

    Pass the run date as ``closed_by`` to train only on completed months and forecast the current one.
    """
    history = (
        series.from_mart(lake.product_monthly.read()) if history is None else history
    )
    if closed_by is not None:
        history = series.filter_closed_months(history, closed_by)
    forecast_files.write_forecast(
        additive.forecast(history, horizon=horizon, level=level), lake.forecast_export
    )
    log.info("forecast: exported to %s", lake.forecast_export)


def forecast_product(lake: Lake, product: str) -> DataFrame:
    """Return the series and forecast for the mart product with this exact cleaned name. No other product is fitted."""
    return additive.forecast(
        series.from_mart(series.select_series(lake.product_monthly.read(), [product]))
    )


def publish(lake: Lake, destination: str) -> str:
    """Publish the export under the destination URI. Returns the URI of the verified copy."""
    target_uri = forecast_files.publish_forecast(
        lake.spark, lake.forecast_export, destination
    )
    log.info("publish: verified %s", target_uri)
    return target_uri


def _split_unique_records(
    bronze: DataFrame, run_date: date | None, strict_dates: bool
) -> tuple[DataFrame, DataFrame | None]:
    """Split complete rows into those that need a shuffle and those that can be written directly.

    A valid sale ingested only once needs no deduplication, and rows in large files are already grouped by category.
    Rows that meet both conditions are returned in the storage schema, or as None if bronze has no large files.
    """
    if bronze.filter(IN_LARGE_FILE).isEmpty():
        return filter_complete_rows(bronze, strict_dates=strict_dates), None
    complete_df = filter_complete_rows(
        bloom.flag_possible_duplicates(bronze, "record_id"), strict_dates=strict_dates
    )
    can_skip_shuffle = (
        F.col(IN_LARGE_FILE) & ~F.col(bloom.MAY_MATCH_COLUMN) & is_valid(run_date)
    )
    return complete_df.filter(~can_skip_shuffle), merging.to_stored_records(
        complete_df.filter(can_skip_shuffle), run_date
    )
