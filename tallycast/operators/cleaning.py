"""Cleaning rules that transform bronze rows into clean sales.

The order of the steps matters:

1. Incomplete rows are dropped first, so deduplication never prefers one over a complete row.
2. Rows are deduplicated by ``record_id``.
3. Only the surviving record is validated. If it fails, the sale is dropped even if a duplicate would have passed.
4. Labels are filled and standardised last, so a product of only spaces does not count as missing.
"""

from collections.abc import Sequence
from datetime import date
from functools import reduce
from operator import or_
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallycast.functions.dates import parse_iso_date
from tallycast.functions.money import unit_price
from tallycast.functions.text import standardise
from tallycast.operators import skew
from tallycast.schemas import BRONZE

KeepStrategy = Literal["first", "last"]

UNKNOWN = "UNKNOWN"

# Columns whose nulls become UNKNOWN, and columns that are trimmed and uppercased.
FILL_UNKNOWN_COLUMNS = ("region", "rep_id", "subject_area", "sales_team")
LABEL_COLUMNS = ("product", "category", "subject_area", "sales_team", "region")

# Duplicates with the same ingestion time are sorted ascending by the raw values of these columns; the first is kept.
TIE_BREAK_COLUMNS = tuple(
    name for name in BRONZE if name not in ("record_id", "ingested_at")
)

# Number of salt buckets used to distribute the rows of a hot key.
_SALT_BUCKETS = 2**16


def completeness_violations() -> dict[str, Column]:
    """Return each completeness rule's violation condition, in reporting order. Expects a parsed ``sale_date``."""
    return {
        "missing_record_id": F.isnull("record_id"),
        "bad_date": F.isnull("sale_date"),
        "missing_product": F.isnull("product"),
        "missing_category": F.isnull("category"),
        "missing_revenue": F.isnull("revenue") | F.isnan("revenue"),
    }


def value_violations(run_date: date | Column | None = None) -> dict[str, Column]:
    """Each way for a complete row to be invalid on the run date, by default today, in the order they are reported."""
    revenue = F.col("revenue")
    units = F.col("units_sold")
    return {
        "bad_revenue": (revenue <= 0) | (revenue == float("inf")),
        "bad_units": units.isNull() | (units <= 0),
        "future_date": F.col("sale_date")
        > (F.current_date() if run_date is None else F.lit(run_date)),
    }


def is_complete() -> Column:
    """Return whether a row has none of the :func:`completeness_violations`."""
    return ~reduce(or_, completeness_violations().values())


def is_valid(run_date: date | None = None) -> Column:
    """Return whether a complete row has none of the :func:`value_violations`."""
    return ~reduce(or_, value_violations(run_date).values())


def parse_sale_date(landed: DataFrame, *, strict: bool = False) -> DataFrame:
    """Parse ``sale_date`` as a date. Malformed values become null or, if ``strict``, fail the job."""
    raw_date = F.col("sale_date")
    parsed_date = parse_iso_date("sale_date")
    if strict:
        parse_error = F.raise_error(F.concat(F.lit("malformed sale_date: "), raw_date))
        parsed_date = F.when(
            raw_date.isNotNull() & parsed_date.isNull(), parse_error
        ).otherwise(parsed_date)
    return landed.withColumn("sale_date", parsed_date)


def filter_complete_rows(landed: DataFrame, *, strict_dates: bool = False) -> DataFrame:
    """Return the bronze rows that have an id, a valid date, a product, a category and a revenue."""
    return parse_sale_date(landed, strict=strict_dates).filter(is_complete())


def dedup_order(
    keep: KeepStrategy = "first", tie_break: Sequence[Column | str] = TIE_BREAK_COLUMNS
) -> list[Column]:
    """Return the sort order for deduplication, with the record to keep first."""
    if keep not in ("first", "last"):
        raise ValueError(f"keep must be 'first' or 'last', got {keep!r}")
    ingestion_order = F.asc("ingested_at") if keep == "first" else F.desc("ingested_at")
    return [ingestion_order, *map(F.asc_nulls_last, tie_break)]


def deduplicate_records(
    df: DataFrame,
    keep: KeepStrategy = "first",
    tie_break: Sequence[str] = TIE_BREAK_COLUMNS,
) -> DataFrame:
    """Return the first or last ingested row for each ``record_id``.

    Spark also applies the ``row_number() = 1`` limit before the shuffle, so each task shuffles one row per id
    regardless of the number of duplicates.
    """
    row_number = F.row_number().over(
        Window.partitionBy("record_id").orderBy(*dedup_order(keep, tie_break))
    )
    return df.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def flag_surviving_records(df: DataFrame, is_hot: Column | None = None) -> DataFrame:
    """Add a ``kept`` flag marking the rows that :func:`deduplicate_records` would return.

    A single window per id would send all rows of a hot key to one task. Hot keys, detected by counting unless
    ``is_hot`` is given, are therefore salted: one candidate is selected per salt bucket, then the survivor is selected
    among the candidates. The salt hashes the row and its input partition id, so it distributes even identical rows
    and is deterministic across task retries.
    """
    is_hot = skew.is_hot_key(df, "record_id") if is_hot is None else is_hot
    salt = F.col("_heat")
    is_candidate = F.col("_nominee")

    def is_first(*extra_keys: Column) -> Column:
        return (
            F.row_number().over(
                Window.partitionBy("record_id", *extra_keys).orderBy(*dedup_order())
            )
            == 1
        )

    flagged_hot_rows = (
        df.filter(is_hot)
        .withColumn(
            "_heat", F.pmod(F.hash(F.spark_partition_id(), *df.columns), _SALT_BUCKETS)
        )
        .withColumn("_nominee", is_first(salt))
        .withColumn("kept", is_candidate & is_first(F.when(~is_candidate, salt)))
        .drop("_heat", "_nominee")
    )
    return (
        df.filter(~is_hot).withColumn("kept", is_first()).unionByName(flagged_hot_rows)
    )


def fill_unknown(
    sales: DataFrame, columns: Sequence[str] = FILL_UNKNOWN_COLUMNS
) -> DataFrame:
    """Replace nulls with ``UNKNOWN``. Blank strings are left unchanged."""
    return sales.fillna(UNKNOWN, list(columns))


def standardise_labels(
    sales: DataFrame, columns: Sequence[str] = LABEL_COLUMNS
) -> DataFrame:
    """Trim and uppercase the label columns."""
    return sales.withColumns({name: standardise(name) for name in columns})


def add_calendar_parts(sales: DataFrame) -> DataFrame:
    """Add the year, month and quarter of ``sale_date``."""
    day = F.col("sale_date")
    return sales.withColumns(
        {
            "sale_year": F.year(day),
            "sale_month": F.month(day),
            "sale_quarter": F.quarter(day),
        }
    )


def add_unit_price(sales: DataFrame) -> DataFrame:
    """Add ``avg_unit_price``: the sale's revenue per unit, rounded to cents."""
    return sales.withColumn("avg_unit_price", unit_price("revenue", "units_sold"))


def conform(sales: DataFrame) -> DataFrame:
    """Fill defaults, standardise labels and add derived columns to deduplicated sales."""
    return add_unit_price(add_calendar_parts(standardise_labels(fill_unknown(sales))))


def get_tie_break_columns(columns: Sequence[str]) -> tuple[str, ...]:
    """Return the shortest tie-break prefix that covers ``columns`` and the inputs of the value rules.

    Duplicates that tie on the whole prefix agree on those columns, so the rest can be pruned from the scan and shuffle.
    """
    last_index = max(
        TIE_BREAK_COLUMNS.index(name)
        for name in (*columns, "revenue")
        if name in TIE_BREAK_COLUMNS
    )
    return TIE_BREAK_COLUMNS[: last_index + 1]


def clean_sales(
    landed: DataFrame,
    run_date: date | None = None,
    *,
    keep: KeepStrategy = "first",
    columns: Sequence[str] | None = None,
    strict_dates: bool = False,
) -> DataFrame:
    """Validate, deduplicate and standardise bronze rows in one shuffle, returning one row per surviving ``record_id``.

    Sales dated after ``run_date`` (default: today) are excluded. Pass ``columns`` to prune the scan and the shuffle
    without changing the values returned.
    """
    tie_break = TIE_BREAK_COLUMNS if columns is None else get_tie_break_columns(columns)
    deduplicated = deduplicate_records(
        filter_complete_rows(landed, strict_dates=strict_dates), keep, tie_break
    )
    sales = conform(deduplicated.filter(is_valid(run_date)))
    return sales if columns is None else sales.select(*columns)
