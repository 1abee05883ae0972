"""Incremental updates for silver and the marts.

Each job derives its work from the stored tables alone. After an interruption at any point, rerunning it with the same
input produces the same tables as an uninterrupted run. There is no locking, so jobs must not run concurrently on
the same lake.
"""

import logging
from collections.abc import Callable, Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallycast.functions.dates import month_from_number, sale_month_number
from tallycast.operators import marts, merging
from tallycast.operators.cleaning import KeepStrategy, filter_complete_rows
from tallycast.schemas import DELETED, PRODUCT_GRAIN, TEAM_GRAIN
from tallycast.sources.lake import Lake
from tallycast.sources.scratch import materialise
from tallycast.sources.table import Table

log = logging.getLogger(__name__)


class SilverStateError(ValueError):
    """Raised when silver is not in the state the job requires. No changes were made."""


def merge_into_silver(
    lake: Lake,
    batch: DataFrame,
    run_date: date | None = None,
    *,
    keep: KeepStrategy | None = None,
) -> None:
    """Merge landed rows into silver, which then equals a cleaning of all its input so far on the run date.

    With ``keep="first"`` repeats of a sale are ignored. With ``keep="last"`` they are corrections: a later copy
    replaces the sale, or deletes it if it fails the value rules. The rule is fixed when silver is built, which is the
    default here; the first merge into an empty lake builds it. Run dates must not go backwards.
    """
    target_table = lake.kept_copies(keep)
    if not target_table.exists() and not lake.silver_changes.latest():
        lake.set_keep_rule(keep or "first")
        lake.silver_changes.announce()
        lake.kept_copies().append(
            merging.kept_copies(filter_complete_rows(batch), run_date, lake.keep_rule())
        )
        return
    strategy = _recover_silver(lake)
    if keep not in (None, strategy):
        raise SilverStateError(
            f"{target_table.path} was built with keep={strategy!r}; rebuild it to merge with keep={keep!r}"
        )

    changes_df = materialise(
        merging.compute_changes(target_table.read(), batch, run_date, strategy)
    )
    changed_months = F.collect_set(
        F.when(F.col("status") == merging.CLEAN, sale_month_number())
    )
    affected_partitions = (
        changes_df.groupBy(F.struct(*target_table.partition_by).alias("partition"))
        .agg(F.bool_or(DELETED).alias("loses_rows"), changed_months.alias("months"))
        .collect()
    )
    if months := {month for row in affected_partitions for month in row.months}:
        lake.silver_changes.announce(months)

    # Append before upserting: a failure in between leaves stale records for the retry to remove, but loses no data.
    partitions_to_rewrite = {
        tuple(row.partition) for row in affected_partitions if row.loses_rows
    }
    if len(affected_partitions) > len(partitions_to_rewrite):
        target_table.append(
            changes_df.filter(~target_table.within(partitions_to_rewrite))
        )
    if partitions_to_rewrite:
        target_table.upsert(
            changes_df.filter(target_table.within(partitions_to_rewrite)), ["record_id"]
        )
    log.info(
        "silver: %d partitions changed, %d of them rewritten",
        len(affected_partitions),
        len(partitions_to_rewrite),
    )


def backfill_silver_year(
    lake: Lake, landed: DataFrame, year: int, run_date: date | None = None
) -> int:
    """Overwrite silver's partitions for one sale year across all categories, leaving other years untouched.

    All ingested rows are deduplicated, because a sale's retained record may fall in a different year than its
    duplicates. Returns the number of clean sales written.
    """
    keep = _recover_silver(lake)
    target_table = lake.kept_copies()
    in_year = F.col("sale_year") == year
    lake.silver_changes.announce(range(12 * year, 12 * (year + 1)))
    written_count = target_table.replace_partitions(
        merging.kept_copies(filter_complete_rows(landed), run_date, keep).filter(
            in_year
        ),
        stale=target_table.partitions_of(target_table.read().filter(in_year)),
        counting=F.col("status") == merging.CLEAN,
    )
    log.info("silver: %d sales of %d written", written_count, year)
    return written_count


def refresh_product_mart(lake: Lake) -> None:
    """Refresh the product mart from silver, including the ranks and period changes affected by new sales."""
    _refresh_mart(
        lake,
        lake.product_monthly,
        PRODUCT_GRAIN,
        marts.product_monthly,
        marts.revised_product_rows,
    )


def refresh_team_mart(lake: Lake) -> None:
    """Refresh the team mart from silver."""
    _refresh_mart(lake, lake.team_monthly, TEAM_GRAIN, marts.team_monthly)


def _recover_silver(lake: Lake) -> KeepStrategy:
    """Complete any interrupted rewrite of silver and return its deduplication strategy."""
    keep = lake.keep_rule()
    if not keep:
        raise SilverStateError(
            f"{lake.silver.path} has no finished build; run the silver stage first"
        )
    lake.kept_copies(keep).recover()
    return keep


def _refresh_mart(
    lake: Lake,
    mart: Table,
    grain: Collection[str],
    build_rows: Callable[[DataFrame], DataFrame],
    revise_rows: (
        Callable[[DataFrame, DataFrame, Collection[int]], DataFrame] | None
    ) = None,
) -> None:
    """Reaggregate the months that changed since the mart's last refresh, or all months if silver was rebuilt.

    ``build_rows`` converts aggregates to mart rows. A mart whose rows depend on other months also needs
    ``revise_rows``.
    """
    _recover_silver(lake)
    mart.recover()
    months = lake.silver_changes.unseen_by(mart)
    if months is None:
        mart.overwrite(build_rows(marts.tally(lake.silver.read(), grain)))
        log.info("gold: %s built in full", mart.path)
    elif months:
        existing_df = mart.read()
        aggregates_df = marts.tally(_filter_months(lake.silver.read(), months), grain)
        updates_df = (
            revise_rows(existing_df, aggregates_df, months)
            if revise_rows
            else build_rows(aggregates_df)
        )
        stale_df = existing_df.filter(sale_month_number().isin(*months)).withColumn(
            DELETED, F.lit(True)
        )
        mart.upsert(
            updates_df.withColumn(DELETED, F.lit(False)).unionByName(stale_df),
            list(grain),
        )
        log.info("gold: %d months of %s totalled again", len(months), mart.path)
    lake.silver_changes.mark_seen_by(mart)


def _filter_months(sales: DataFrame, months: Collection[int]) -> DataFrame:
    """Filter sales to ``months``. The first two predicates are redundant but enable partition and page pruning."""
    first_month = month_from_number(F.lit(min(months)))
    last_month = month_from_number(F.lit(max(months)))
    return sales.filter(
        F.col("sale_year").isin(*{month // 12 for month in months})
        & F.col("sale_date").between(first_month, F.last_day(last_month))
        & sale_month_number().isin(*months)
    )
