"""Read and write RFC 4180 CSV files, preserving whitespace, backslashes and exact numeric values."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallycast.functions.text import format_double, parse_double, parse_int
from tallycast.schemas import Schema, to_ddl

CSV_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Multiline CSV files can't be split across tasks, so cap the number of rows per output file.
_MAX_ROWS_PER_FILE = 1_000_000

_STRICT_PARSERS = {"int": parse_int, "double": parse_double}


def to_string_ddl(schema: Schema) -> str:
    """Return DDL with every column typed as string, so that one malformed field can't affect the rest of the row."""
    return to_ddl(dict.fromkeys(schema, "string"))


def cast_column(name: str, sql_type: str) -> Column:
    """Cast the string column ``name`` to ``sql_type``. Invalid values become null."""
    parser = _STRICT_PARSERS.get(sql_type)
    return parser(name) if parser else F.col(name).try_cast(sql_type)


def cast_columns(schema: Schema) -> list[Column]:
    """Cast each string column to its type in the schema."""
    return [
        cast_column(name, sql_type).alias(name) for name, sql_type in schema.items()
    ]


def write_csv(df: DataFrame, folder: str, *, replace: bool = True) -> None:
    """Write CSV files with headers. If the folder exists, overwrite it, or fail when ``replace`` is false.

    A sorted DataFrame keeps its row order when the files are read in name order.
    """
    columns = [
        format_double(name).alias(name) if sql_type == "double" else name
        for name, sql_type in df.dtypes
    ]
    writer = df.select(columns).write.options(
        **CSV_OPTIONS, maxRecordsPerFile=_MAX_ROWS_PER_FILE
    )
    writer.csv(
        folder, mode="overwrite" if replace else "error", header=True, lineSep="\n"
    )


def read_csv_as_strings(spark: SparkSession, folder: str, schema: Schema) -> DataFrame:
    """Read the output of :func:`write_csv` as string columns. Empty fields become null."""
    return (
        spark.read.options(**CSV_OPTIONS)
        .schema(to_string_ddl(schema))
        .csv(folder, header=True, multiLine=True, lineSep="\n")
    )


def read_csv(spark: SparkSession, folder: str, schema: Schema) -> DataFrame:
    """Read the output of :func:`write_csv`. All values round-trip except empty strings, which become null."""
    return read_csv_as_strings(spark, folder, schema).select(cast_columns(schema))
