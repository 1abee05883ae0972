"""Lake maintenance: rolling back bad source files, compacting small files and updating the version history."""

import logging
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallycast.operators import versions
from tallycast.plans import stages
from tallycast.schemas import DELETED
from tallycast.sources.lake import Lake
from tallycast.sources.table import Table

log = logging.getLogger(__name__)

TARGET_FILE_SIZE_MB = 128


def roll_back_files(
    lake: Lake, predicate: Column, run_date: date | None = None
) -> None:
    """Delete bronze rows whose ``source_file`` matches ``predicate``, then rebuild the downstream layers.

    Records that those files had superseded are restored. Rerun if interrupted. The raw directory is not modified, so
    remove the files from it before the next full load.
    """
    lake.bronze.recover()
    deletes_df = (
        lake.bronze.read().filter(predicate).dropDuplicates(["category", "source_file"])
    )
    lake.bronze.upsert(deletes_df.withColumn(DELETED, F.lit(True)), ["source_file"])
    stages.build_silver(lake, run_date, keep=lake.intended_keep_rule())
    stages.build_gold(lake)
    stages.export_forecast(lake)


def compact(table: Table, target_size_mb: float = TARGET_FILE_SIZE_MB) -> None:
    """Compact a table's small files in place into files of about ``target_size_mb``. Rerun if interrupted.

    Don't compact a streaming source: the stream would reprocess the compacted files as new data.
    """
    log.info(
        "compaction: %d partitions of %s rewritten",
        table.compact(int(target_size_mb * 2**20)),
        table.path,
    )


def update_version_history(lake: Lake, batch: DataFrame) -> None:
    """Merge an ingested batch into the sale version history. Batches may arrive out of order or be replayed."""
    history_table = lake.sale_versions
    history_table.recover()
    if history_table.exists():
        history_table.upsert(
            versions.compute_history_changes(history_table.read(), batch),
            ["record_id", "ingested_at"],
        )
    else:
        history_table.append(versions.build_initial_history(batch))
    log.info("history: batch recorded in %s", history_table.path)
