"""Replay a table as a series of batches to backfill or test an incremental or streaming job."""

from collections.abc import Callable, Iterable
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallycast.sources.table import Table


def split_by_ingestion_time(landed: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split rows into consecutive, equal-length ``ingested_at`` intervals. Each row belongs to exactly one batch."""
    ingested_micros = F.unix_micros("ingested_at")
    min_micros, max_micros = landed.select(
        F.min(ingested_micros), F.max(ingested_micros)
    ).first()
    return _split_by_range(
        landed, ingested_micros, min_micros or 0, max_micros or 0, num_batches
    )


def split_by_key(df: DataFrame, num_batches: int, *keys: str) -> list[DataFrame]:
    """Split rows into batches by a hash of ``keys`` (all columns by default). Rows with equal keys share a batch."""
    return _split_by_range(
        df, F.xxhash64(*(keys or df.columns)), -(2**63), 2**63 - 1, num_batches
    )


def _split_by_range(
    df: DataFrame, split_col: Column, lower: int, upper: int, num_batches: int
) -> list[DataFrame]:
    boundaries = [
        lower + (upper + 1 - lower) * i // num_batches for i in range(num_batches + 1)
    ]
    return [
        df.filter(split_col.between(start, end - 1))
        for start, end in pairwise(boundaries)
    ]


def replay_batches(
    batches: Iterable[DataFrame],
    input_table: Table,
    job: Callable[[DataFrame], StreamingQuery],
) -> None:
    """Append each batch to the input table and run the job to completion, resuming from its checkpoint each time."""
    for batch_df in batches:
        input_table.append(batch_df)
        job(input_table.read_stream()).awaitTermination()
