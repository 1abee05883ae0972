"""Label normalisation and strict numeric parsing."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallycast.functions import as_column

# Spark's casts also accept padding, "1.5d" and hexadecimal floats, which are invalid in a sales file.
_INTEGER = r"^[+-]?\d+\z"
_NUMBER = r"^(?:[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?|NaN|-?Inf)\z"


def standardise(label: Column | str) -> Column:
    """Trim leading and trailing spaces, but not other whitespace, and convert to uppercase."""
    return F.upper(F.trim(label))


def is_blank(text: Column | str) -> Column:
    """Return whether the string is empty or contains only spaces."""
    return F.trim(text) == ""


def parse_int(text: Column | str) -> Column:
    """Parse a 32-bit integer, returning null for invalid input, including decimals such as ``6.0``."""
    text = as_column(text)
    return F.when(text.rlike(_INTEGER), text.try_cast("int"))


def parse_double(text: Column | str) -> Column:
    """Parse a decimal number, ``NaN``, ``Inf`` or ``-Inf`` as a double, returning null for invalid input."""
    text = as_column(text)
    return F.when(text.rlike(_NUMBER), text.try_cast("double"))


def format_double(value: Column | str) -> Column:
    """Format a double as a string that round-trips through :func:`parse_double`.

    Spark uses scientific notation from ten million upwards. Whole-cent amounts use fixed-point instead for readability.
    """
    value = as_column(value)
    decimal_value = value.try_cast("decimal(18, 2)")
    return (
        F.when(F.abs(value) < 1e7, value.cast("string"))
        .when(decimal_value.cast("double") == value, decimal_value.cast("string"))
        .otherwise(F.replace(value.cast("string"), F.lit("Infinity"), F.lit("Inf")))
    )
