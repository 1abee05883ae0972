"""Incremental merge logic: determine which stored sales a bronze batch inserts, replaces or deletes.

Clean sales alone are not enough for this. They exclude sales whose surviving record failed the value rules, and lack
the raw labels used to break ties. Silver is therefore stored as the ``clean`` subset of a deduplicated sales table,
which has one row per ``record_id`` and three extra columns:

* ``status``: ``clean``, ``invalid``, or ``early`` for a future-dated but otherwise valid sale;
* ``landed_labels``: the raw labels, or null in the common case where cleaning did not change them;
* ``landing_day``: the UTC date of ``ingested_at``, used for Parquet data skipping.
"""

from datetime import date
from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallycast.functions.dates import utc_day
from tallycast.operators import bloom, cleaning
from tallycast.operators.lineage import stamp_processed
from tallycast.schemas import BRONZE, DELETED, DEDUPLICATED_SALES

CLEAN = "clean"
INVALID = "invalid"
EARLY = "early"

_NORMALISED_COLUMNS = tuple(
    dict.fromkeys(cleaning.LABEL_COLUMNS + cleaning.FILL_UNKNOWN_COLUMNS)
)

# Columns needed to order a stored record by ingestion time and locate it in the table.
_LOCATOR_COLUMNS = (
    "record_id",
    "ingested_at",
    "status",
    "category",
    "sale_year",
    "sale_month",
)

# Maximum number of landing-day ranges pushed down to the scan. A batch's days are split at the widest gaps.
_MAX_DAY_RANGES = 16


def kept_copies(
    complete_rows: DataFrame,
    run_date: date | None = None,
    keep: cleaning.KeepStrategy = "first",
) -> DataFrame:
    """Deduplicate complete rows and convert them to the storage schema."""
    return to_stored_records(
        cleaning.deduplicate_records(complete_rows, keep), run_date
    )


def to_stored_records(
    deduplicated: DataFrame, run_date: date | None = None
) -> DataFrame:
    """Conform complete, deduplicated rows to the storage schema and assign their status, without a shuffle."""
    violations = cleaning.value_violations(run_date)
    status = (
        F.when(violations["bad_revenue"] | violations["bad_units"], INVALID)
        .when(violations["future_date"], EARLY)
        .otherwise(CLEAN)
    )
    labels = F.array(*_NORMALISED_COLUMNS)
    # An empty category is stored as null, and the few non-clean records don't need a partition per category.
    stored_category = F.when(
        (F.col("status") == CLEAN) & (F.col("category") != ""), F.col("category")
    )
    return (
        deduplicated.withColumns(
            {
                "status": status,
                "landed_labels": labels,
                "landing_day": utc_day("ingested_at"),
            }
        )
        .transform(cleaning.conform)
        .transform(stamp_processed)
        .withColumn("category", stored_category)
        .withColumn(
            "landed_labels",
            F.when(F.col("landed_labels") != labels, F.col("landed_labels")),
        )
        .select(*DEDUPLICATED_SALES)
    )


def compute_changes(
    stored: DataFrame,
    batch: DataFrame,
    run_date: date | None = None,
    keep: cleaning.KeepStrategy = "first",
) -> DataFrame:
    """Return the records to insert into ``stored``, and those to delete, flagged :data:`~tallycast.schemas.DELETED`.

    The batch is deduplicated and compared with the stored records. Ties favour the stored record, so merging a batch
    is idempotent. Stored ``early`` sales that are no longer future-dated are deleted and reprocessed with the batch.
    """
    is_due = (F.col("status") == EARLY) & ~cleaning.value_violations(run_date)[
        "future_date"
    ]
    due_records = stored.filter(is_due)
    incoming = cleaning.filter_complete_rows(batch.select(*BRONZE)).unionByName(
        due_records.select([_original_column(name).alias(name) for name in BRONZE])
    )
    candidates = kept_copies(incoming, run_date, keep).withColumn(
        "is_stored", F.lit(False)
    )
    existing = _find_matching_records(
        stored.filter(~is_due), batch, due_records
    ).withColumn("is_stored", F.lit(True))

    order_by = cleaning.dedup_order(
        keep, [_original_column(name) for name in cleaning.TIE_BREAK_COLUMNS]
    )
    is_survivor = (
        F.row_number().over(
            Window.partitionBy("record_id").orderBy(*order_by, F.desc("is_stored"))
        )
        == 1
    )
    return (
        candidates.unionByName(existing, allowMissingColumns=True)
        .withColumn("wins", is_survivor)
        .filter(F.col("wins") != F.col("is_stored"))
        .select(*DEDUPLICATED_SALES, F.col("is_stored").alias(DELETED))
        .unionByName(due_records.withColumn(DELETED, F.lit(True)))
    )


def _original_column(name: str) -> Column:
    """Return the value that a stored record's column had before cleaning."""
    if name not in _NORMALISED_COLUMNS:
        return F.col(name)
    return F.when(F.isnull("landed_labels"), F.col(name)).otherwise(
        F.get("landed_labels", _NORMALISED_COLUMNS.index(name))
    )


def _find_matching_records(
    stored: DataFrame, batch: DataFrame, due_records: DataFrame
) -> DataFrame:
    """Return the stored records that may match an incoming id. Collecting batch statistics triggers a small Spark job.

    Only records ingested on one of the batch's landing days can tie, so only they need all columns. The rest of the
    table is pruned to the locator columns. A Bloom filter of the incoming ids is applied before the shuffle; false
    positives have no incoming counterpart, so the merge leaves them unchanged.
    """
    incoming_keys = batch.select(
        "record_id", utc_day("ingested_at").alias("landing_day")
    ).unionByName(due_records.select("record_id"), allowMissingColumns=True)
    row_count, days = incoming_keys.select(
        F.count("*"), F.collect_set(F.unix_date("landing_day"))
    ).first()
    may_tie = _landing_day_filter(sorted(days))
    projected = (
        stored.filter(~may_tie)
        .select(*_LOCATOR_COLUMNS)
        .unionByName(stored.filter(may_tie), allowMissingColumns=True)
    )
    # Match the partitioning of the incoming candidates to avoid shuffling them again.
    return bloom.apply_bloom_filter(
        projected, incoming_keys, "record_id", row_count
    ).repartition("record_id")


def _landing_day_filter(days: list[int]) -> Column:
    """Build a ``landing_day`` predicate that covers the sorted epoch days with at most ``_MAX_DAY_RANGES`` ranges."""
    gaps = [
        (prev_day, next_day)
        for prev_day, next_day in pairwise(days)
        if next_day > prev_day + 1
    ]
    widest_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[: _MAX_DAY_RANGES - 1]
    bounds = [
        F.date_from_unix_date(F.lit(day))
        for day in sorted([*days[:1], *days[-1:], *sum(widest_gaps, ())])
    ]
    return reduce(
        or_, map(F.col("landing_day").between, bounds[::2], bounds[1::2]), F.lit(False)
    )
