"""Streaming jobs that ingest, clean, aggregate and monitor sales as they arrive.

No stream uses a watermark, because late sales must be accepted and duplicates detected after any delay. Spark's state
store holds only aggregates, whose size doesn't grow with the row count; all sale IDs are stored in the silver
table. Every sink is idempotent, so processing is exactly-once across restarts.

Each job starts its query and returns it. By default the query stops after processing all available data; pass a
trigger interval such as ``every="5 minutes"`` to keep it running.
"""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallycast.forecasting import linear
from tallycast.operators import quality
from tallycast.operators.cleaning import KeepStrategy
from tallycast.operators.lineage import add_lineage
from tallycast.plans import incremental
from tallycast.schemas import RUNNING_TRENDS
from tallycast.sources.lake import Lake
from tallycast.sources.table import Table


def start_bronze_stream(
    lake: Lake, raw_df: DataFrame, *, every: str | None = None
) -> StreamingQuery:
    """Append a stream of raw sales to bronze. The checkpoint and sink log ensure each file is ingested exactly once."""
    bronze = lake.bronze
    bronze_df = bronze.arranged(add_lineage(raw_df))
    writer = (
        bronze_df.writeStream.format("parquet")
        .partitionBy(*bronze.partition_by)
        .option("path", bronze.path)
    )
    return _start_query(bronze, writer, every)


def start_silver_stream(
    lake: Lake,
    landed: DataFrame,
    run_date: date | None = None,
    *,
    keep: KeepStrategy | None = None,
    refreshes: Sequence[Callable[[Lake], None]] = (),
    every: str | None = None,
) -> StreamingQuery:
    """Merge each micro-batch of ingested rows into silver. ``run_date`` defaults to each batch's processing date.

    ``refreshes`` are mart refresh functions from :mod:`tallycast.plans.incremental`. They run after each batch, and at
    startup in case silver has changed since the last refresh.
    """

    def refresh_marts() -> None:
        for refresh in refreshes:
            refresh(lake)

    def merge_batch(batch_df: DataFrame) -> None:
        incremental.merge_into_silver(lake, batch_df, run_date, keep=keep)
        refresh_marts()

    if lake.keep_rule():
        refresh_marts()
    return _start_query(lake.kept_copies(), _for_each_batch(landed, merge_batch), every)


def start_product_mart_stream(
    lake: Lake,
    landed: DataFrame,
    run_date: date | None = None,
    *,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain silver and upsert each batch's affected months into the product mart, including late-arriving sales."""
    return start_silver_stream(
        lake,
        landed,
        run_date,
        refreshes=[incremental.refresh_product_mart],
        every=every,
    )


def monitor_quality(
    lake: Lake, landed: DataFrame, *, every: str | None = None
) -> StreamingQuery:
    """Maintain row counts and rule violation counts per ingestion date and data source."""
    counts_df = quality.count_daily_violations(landed).withColumn(
        "landing_year", F.year("landing_day")
    )
    writer = _for_each_batch(
        counts_df,
        lambda df: lake.daily_quality.upsert(df, ["landing_day", "subject_area"]),
    )
    return _start_query(lake.daily_quality, writer.outputMode("update"), every)


def track_trends(
    lake: Lake, bookings: DataFrame, *, fold_every: int = 16, every: str | None = None
) -> StreamingQuery:
    """Maintain each product's revenue trend and next-month estimate from a stream of bookings.

    Each batch writes only changed products, tagged with its batch ID. :func:`read_latest_trends` reads the latest.
    Compaction is tiered: every ``fold_every``-th write to a tier is promoted to the next tier and merged with the
    latest rows from lower tiers, whose slots are then reused. With the default, a million batches leave 75 partitions.
    ``fold_every`` must not change across restarts.
    """
    if fold_every < 2:
        raise ValueError(f"fold_every must be at least 2, got {fold_every}")
    table = lake.trend_updates

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        tier, write_count = 0, batch_id + 1
        while write_count % fold_every == 0:
            tier = tier + 1
            write_count = write_count // fold_every
        df = batch_df.withColumn("batch", F.lit(batch_id).cast("bigint"))
        if tier:
            df = _get_latest_records(
                df.unionByName(
                    table.read().filter(F.col("tier") < tier).drop("tier", "slot")
                )
            )
        table.replace_partitions(
            df.withColumns(
                {"tier": F.lit(tier), "slot": F.lit(write_count % fold_every)}
            )
        )

    writer = linear.compute_running_trends(bookings).writeStream.foreachBatch(
        write_batch
    )
    return _start_query(table, writer.outputMode("update"), every)


def read_latest_trends(lake: Lake) -> DataFrame:
    """Return each product's latest estimates from :func:`track_trends`."""
    return _get_latest_records(lake.trend_updates.read()).select(*RUNNING_TRENDS)


def _get_latest_records(updates_df: DataFrame) -> DataFrame:
    row_number = F.row_number().over(
        Window.partitionBy("product").orderBy(F.desc("batch"))
    )
    return updates_df.withColumn("age", row_number).filter("age = 1").drop("age")


def _for_each_batch(
    stream_df: DataFrame, process_batch: Callable[[DataFrame], None]
) -> DataStreamWriter:
    return stream_df.writeStream.foreachBatch(
        lambda batch_df, _: process_batch(batch_df)
    )


def _start_query(
    table: Table, writer: DataStreamWriter, every: str | None
) -> StreamingQuery:
    """Start the query with its checkpoint in the table's folder, so a full table rebuild also resets the stream."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        writer.option("checkpointLocation", (table.folder / "_checkpoint").uri)
        .trigger(**trigger)
        .start()
    )
