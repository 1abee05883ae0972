"""Validated bronze ingestion. Stricter than the default load, which sets malformed values to null and continues."""

import logging

from pyspark.sql import DataFrame

from tallycast.operators import csv_checks, skew
from tallycast.operators.lineage import add_lineage
from tallycast.sources.lake import Lake

log = logging.getLogger(__name__)

_MAX_NAMES_IN_MESSAGE = 100


class FileValidationError(RuntimeError):
    """Raised when files fail validation during a strict load. Bronze is unchanged."""


def load_validated_files(lake: Lake, lines: DataFrame, *, strict: bool = False) -> int:
    """Store per-file validation results and overwrite bronze with the accepted files. Returns the ingested row count.

    If ``strict``, any rejected file fails the load before bronze is modified.
    """
    lake.file_checks.overwrite(csv_checks.validate_files(lines))
    rejected_df = lake.file_checks.read().filter("NOT accepted").select("file_name")
    if strict and (rejected_count := rejected_df.count()):
        file_names = ", ".join(
            name
            for (name,) in rejected_df.orderBy("file_name").take(_MAX_NAMES_IN_MESSAGE)
        )
        raise FileValidationError(
            f"{rejected_count} refused, all listed in {lake.file_checks.path}: {file_names}"
        )
    accepted_df = skew.join_lookup(lines, rejected_df, ["file_name"], "left_anti")
    ingested_count = lake.bronze.overwrite(
        add_lineage(csv_checks.parse_valid_lines(accepted_df))
    )
    log.info("bronze: landed %d rows from accepted files", ingested_count)
    return ingested_count


def load_with_quarantine(lake: Lake, lines: DataFrame) -> tuple[int, int]:
    """Route each data line to bronze or the quarantine table, overwriting both. Returns the row count of each."""
    quarantined_count = lake.faulty_lines.overwrite(csv_checks.faulty_lines(lines))
    ingested_count = lake.bronze.overwrite(
        add_lineage(csv_checks.parse_valid_lines(lines))
    )
    log.info(
        "bronze: landed %d rows, quarantined %d lines",
        ingested_count,
        quarantined_count,
    )
    return ingested_count, quarantined_count
