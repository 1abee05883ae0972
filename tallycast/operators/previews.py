"""Load previews: row counts and the first rows of the raw files and the bronze layer."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallycast.operators.csv_checks import parse_data_lines
from tallycast.operators.marts import get_first_rows
from tallycast.schemas import BRONZE, RAW_SALES


def preview_raw_lines(lines: DataFrame, count: int = 3) -> DataFrame:
    """Preview the first data lines by file and line number, cast to the bronze schema with null ingestion metadata."""
    null_lineage = {
        name: F.lit(None).cast(BRONZE[name]) for name in ("ingested_at", "job_version")
    }
    return _build_preview(
        "raw",
        parse_data_lines(lines).withColumns(null_lineage),
        ["source_file", "line_no"],
        count,
    )


def preview_bronze(landed: DataFrame, count: int = 3) -> DataFrame:
    """Preview the first bronze rows, sorted ascending by the sales columns and ``source_file`` with nulls last."""
    return _build_preview(
        "bronze",
        landed,
        [F.asc_nulls_last(name) for name in (*RAW_SALES, "source_file")],
        count,
    )


def _build_preview(
    layer: str, df: DataFrame, order_by: Sequence[Column | str], count: int
) -> DataFrame:
    layer_rows = F.lit(df.count()).cast("bigint").alias("layer_rows")
    return get_first_rows(df, order_by, count).select(
        F.lit(layer).alias("layer"), "row_no", layer_rows, *BRONZE
    )
