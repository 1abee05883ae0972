"""Read raw sales files as typed rows, in batch or streaming mode.

Fields map to the sales columns by position, regardless of the header. Missing, empty and unparsable fields are null,
extra fields are ignored, and blank lines are skipped. Each row includes its file name as ``source_file``.
"""

from pyspark.sql import DataFrame, SparkSession

from tallycast.schemas import RAW_SALES
from tallycast.sources.csv_files import (
    CSV_OPTIONS,
    to_string_ddl,
    cast_columns,
    write_csv,
)
from tallycast.sources.csv_lines import source_file_name
from tallycast.sources.folders import Folder

# Spark fails the whole load if a line has more fields than this. Pasted text can exceed the default of 20,480.
_MAX_CELLS = 1_000_000

# Marker file indicating that an export's quoted fields may contain line breaks.
_MULTILINE_MARKER = "_multiline"


def write_raw_sales(sales_df: DataFrame, folder: str) -> None:
    """Write the uncleaned sales columns as CSV files with a header, overwriting any previous export.

    Raises ``FileExistsError`` if the folder contains files delivered from upstream, since they can't be regenerated.
    """
    for name in Folder(sales_df.sparkSession, folder).data_names():
        if not name.startswith("part-"):
            raise FileExistsError(
                f"{folder} holds {name!r}, which is not from an export; choose another folder"
            )
    write_csv(sales_df.select(*RAW_SALES), folder)
    Folder(sales_df.sparkSession, folder).write_note(_MULTILINE_MARKER)


def read_raw_sales(
    spark: SparkSession, folder: str, *, multiline: bool = False
) -> DataFrame:
    """Recursively read all sales files under the folder.

    By default each line is one row, so large files are splittable and an unmatched quote corrupts only one line.
    ``multiline`` allows line breaks inside quoted fields, but limits parallelism to one task per file. Files from
    :func:`write_raw_sales` are bounded in size and always read in multiline mode.
    """
    return _scan(spark.read, Folder(spark, folder), multiline)


def stream_raw_sales(
    spark: SparkSession,
    folder: str,
    *,
    multiline: bool = False,
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Stream existing and new files from the folder, parsed as in :func:`read_raw_sales`."""
    reader = spark.readStream
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    return _scan(reader, Folder(spark, folder), multiline)


def _scan(reader, folder: Folder, multiline: bool) -> DataFrame:
    reader = reader.options(**CSV_OPTIONS, maxColumns=_MAX_CELLS).schema(
        to_string_ddl(RAW_SALES)
    )
    multiline = multiline or folder.has(_MULTILINE_MARKER)
    raw_df = reader.csv(
        folder.uri, header=True, multiLine=multiline, recursiveFileLookup=True
    )
    return raw_df.select(
        *cast_columns(RAW_SALES), source_file_name().alias("source_file")
    )
