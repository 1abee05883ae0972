"""Date expressions that are independent of the session time zone and parser policy."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallycast.functions import as_column

_ISO_DATE = r"^(?!0000)\d{4}-\d{2}-\d{2}\z"
_SECONDS_PER_DAY = 86_400


def parse_iso_date(text: Column | str) -> Column:
    """Parse a strict ``yyyy-MM-dd`` date, returning null for invalid input."""
    text = as_column(text)
    return F.when(text.rlike(_ISO_DATE), text.try_cast("date"))


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def month_start(
    year: Column | str = "sale_year", month: Column | str = "sale_month"
) -> Column:
    """Return the first day of the month for the given year and month."""
    return F.make_date(year, month, F.lit(1))


def month_number(date: Column | str) -> Column:
    """Return months since January of year 0, so differences count calendar months and ``% 12`` is 0 in January."""
    return F.year(date) * 12 + F.month(date) - 1


def sale_month_number() -> Column:
    """Return the :func:`month_number` for the ``sale_year`` and ``sale_month`` columns."""
    return F.col("sale_year") * 12 + F.col("sale_month") - 1


def month_from_number(number: Column | str) -> Column:
    """Convert a :func:`month_number` to the first day of that month."""
    number = as_column(number)
    return month_start(F.floor(number / 12).cast("int"), F.pmod(number, 12) + 1)
