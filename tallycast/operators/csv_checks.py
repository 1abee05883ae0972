"""Pre-load validation of the numbered lines of raw sales CSV files.

Line 1 of a file is its header. The other lines are data lines, unless they are empty or only spaces. Empty cells and
malformed dates are not errors at this stage; cleaning handles them.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallycast.functions import first_matching_condition
from tallycast.functions.text import is_blank
from tallycast.schemas import CSV_LINES, RAW_SALES
from tallycast.sources.csv_files import cast_column, cast_columns

# Matches a comma and the next cell, which may contain quoted commas. Prepend a comma to get one match per cell.
_CELL_PATTERN = ',((?:"[^"]*")*+[^,]*)'


def _is_data_line() -> Column:
    return (F.col("line_no") != 1) & ~is_blank("line_text")


def _parse_cells(lines: DataFrame) -> DataFrame:
    """Add the sales columns as strings (null if empty or missing) and ``width``, the line's cell count.

    ``from_csv`` doesn't expose the cell count. The split line is emitted through a generator (``explode``) so that
    Spark splits it once instead of once per filter that references a cell.
    """
    line = F.col("line_text")
    regex_cells = F.transform(
        F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_CELL_PATTERN), 1),
        _unquote,
    )
    cells = F.when(line.contains('"'), regex_cells).otherwise(F.split(line, ","))
    return lines.select(*CSV_LINES, F.explode(F.array(cells)).alias("cells")).select(
        *CSV_LINES,
        *(
            F.nullif(F.get("cells", index), F.lit("")).alias(name)
            for index, name in enumerate(RAW_SALES)
        ),
        F.size("cells").alias("width"),
    )


def _unquote(cell: Column) -> Column:
    unquoted = F.replace(
        cell.substr(F.lit(2), F.length(cell) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(cell.startswith('"') & cell.endswith('"'), unquoted).otherwise(cell)


def _rejection_reason() -> Column:
    """Return the first schema violation of a parsed line, or null if there is none."""
    violations = {
        "too_few_cells": F.col("width") < len(RAW_SALES),
        "too_many_cells": F.col("width") > len(RAW_SALES),
    }
    for name, sql_type in RAW_SALES.items():
        if sql_type != "string":
            violations[f"bad_{name}"] = (
                F.isnotnull(name) & cast_column(name, sql_type).isNull()
            )
    return first_matching_condition(violations)


def faulty_lines(lines: DataFrame) -> DataFrame:
    """Return the data lines that don't match the sales schema, unchanged, with the first violation as ``reason``."""
    parsed = _parse_cells(lines.filter(_is_data_line()))
    return parsed.select(*CSV_LINES, _rejection_reason().alias("reason")).filter(
        F.isnotnull("reason")
    )


def parse_valid_lines(lines: DataFrame) -> DataFrame:
    """Parse the data lines that match the sales schema into typed raw sales with their ``source_file``."""
    parsed = _parse_cells(lines.filter(_is_data_line()))
    return parsed.filter(_rejection_reason().isNull()).select(
        *cast_columns(RAW_SALES), F.col("file_name").alias("source_file")
    )


def parse_data_lines(lines: DataFrame) -> DataFrame:
    """Parse all data lines into typed raw sales with ``source_file`` and ``line_no``. Malformed cells become null."""
    parsed = _parse_cells(lines.filter(_is_data_line()))
    return parsed.select(
        *cast_columns(RAW_SALES), F.col("file_name").alias("source_file"), "line_no"
    )


def validate_files(lines: DataFrame) -> DataFrame:
    """Return one row per file, ``accepted`` if its header matches (case-insensitively) and all data lines are valid."""
    is_data = _is_data_line()
    has_expected_width = F.col("width") == len(RAW_SALES)
    names_match = F.array(*map(F.lower, RAW_SALES)) == F.lit(list(RAW_SALES))
    counts = (
        _parse_cells(lines)
        .groupBy("file_name")
        .agg(
            F.bool_or((F.col("line_no") == 1) & has_expected_width & names_match).alias(
                "header_ok"
            ),
            F.count_if(is_data).alias("data_lines"),
            F.count_if(is_data & ~has_expected_width).alias("wrong_width"),
            F.count_if(
                is_data & has_expected_width & _rejection_reason().isNotNull()
            ).alias("bad_numbers"),
        )
    )
    return counts.withColumn(
        "accepted",
        F.col("header_ok") & (F.col("wrong_width") + F.col("bad_numbers") == 0),
    )
