"""Sale version history (SCD Type 2), with a validity interval for each version.

The history stores one row per sale and ingestion time. A row that is unchanged from the previous one does not start
a new version. It is still stored, because a late-arriving batch may insert a different record between the two.
Input is deduplicated first, so even an id that appears on a third of all rows has only one row per ingestion time.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallycast.functions.dates import month_number, utc_day
from tallycast.operators import bloom, cleaning
from tallycast.schemas import BRONZE, RAW_SALES, SALE_HISTORY


def build_history(complete_rows: DataFrame) -> DataFrame:
    """Keep the first row in dedup order per sale and ingestion time, and number those that change the sale."""
    row_number = F.row_number().over(
        Window.partitionBy("record_id", "ingested_at").orderBy(*cleaning.dedup_order())
    )
    record_window = Window.partitionBy("record_id")
    payload = F.struct(*RAW_SALES)
    is_changed = F.col("changed")
    later_rows_window = record_window.orderBy(F.desc("ingested_at")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    return (
        complete_rows.withColumn("place", row_number)
        .filter("place = 1")
        .withColumn(
            "changed",
            ~payload.eqNullSafe(
                F.lag(payload).over(record_window.orderBy("ingested_at"))
            ),
        )
        .withColumns(
            {
                "version_no": F.when(
                    is_changed,
                    F.count_if(is_changed).over(record_window.orderBy("ingested_at")),
                ).cast("int"),
                "valid_to": F.when(
                    is_changed,
                    F.min(F.when(is_changed, F.col("ingested_at"))).over(
                        later_rows_window
                    ),
                ),
                "landing_month": _landing_month(),
            }
        )
        .select(*SALE_HISTORY)
    )


def build_initial_history(batch: DataFrame) -> DataFrame:
    """Build the history for the first batch, as in :func:`build_history`. Finding duplicate ids triggers a Spark job.

    A sale ingested only once has a single open version, so only possible duplicates are shuffled and compared.
    """
    complete_df = cleaning.filter_complete_rows(
        bloom.flag_possible_duplicates(batch, "record_id")
    )
    is_possible_duplicate = F.col(bloom.MAY_MATCH_COLUMN)
    first_version_columns = {
        "version_no": F.lit(1),
        "valid_to": F.lit(None),
        "landing_month": _landing_month(),
    }
    unique_df = (
        complete_df.filter(~is_possible_duplicate)
        .withColumns(first_version_columns)
        .select(*SALE_HISTORY)
    )
    return build_history(complete_df.filter(is_possible_duplicate)).unionByName(
        unique_df
    )


def compute_history_changes(history: DataFrame, batch: DataFrame) -> DataFrame:
    """Return the history rows that a batch adds, closes or renumbers. An already applied batch yields no rows."""
    affected_df = bloom.apply_bloom_filter(history, batch, "record_id", batch.count())
    rebuilt_df = build_history(
        affected_df.select(*BRONZE).unionByName(
            cleaning.filter_complete_rows(batch.select(*BRONZE))
        )
    )
    existing_df, desired_df = (
        df.select(F.struct(*SALE_HISTORY).alias("arrival"))
        for df in (affected_df, rebuilt_df)
    )
    return desired_df.join(existing_df, "arrival", "left_anti").select("arrival.*")


def get_versions(history: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Return all versions, or those in effect at ``as_of``. ``is_void`` flags invalid revenue or units."""
    violations = cleaning.value_violations()
    versions_df = history.filter(F.isnotnull("version_no")).withColumnRenamed(
        "ingested_at", "valid_from"
    )
    if as_of is not None:
        versions_df = versions_df.filter(
            (F.col("valid_from") <= as_of)
            & (F.isnull("valid_to") | (F.col("valid_to") > as_of))
        )
    is_void = (violations["bad_revenue"] | violations["bad_units"]).alias("is_void")
    payload_columns = [
        name for name in (*RAW_SALES, "source_file") if name != "record_id"
    ]
    return versions_df.select(
        "record_id", "version_no", *payload_columns, "valid_from", "valid_to", is_void
    )


def _landing_month() -> Column:
    return month_number(utc_day("ingested_at"))
