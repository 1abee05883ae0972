"""Monetary arithmetic that is deterministic to the cent, regardless of row order or partitioning.

Amounts are passed as doubles, but floating-point addition is order-dependent and can push half-cent ties either way.
Each amount is therefore split into whole cents and a remainder in microcents (the ``dust`` field). Cents are summed
into a 38-digit decimal and microcents into an integer, so sums are exact until converted back to doubles. Amounts of
magnitude 10**16 or more are summed separately as doubles (the ``absurd`` field), so they lose precision instead of
overflowing and failing the job. Ties round away from zero.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallycast.functions import as_column

SUBTOTAL_FIELDS = ("cents", "dust", "absurd")

_OVERFLOW_THRESHOLD = 1e16
_MICROCENTS_PER_CENT = 1e6

# Three limbs hold the cents of any amount below the overflow threshold, and their sums fit in a long for 2**43 rows.
_LIMB_BITS = 20


def to_cents(amount: Column | str) -> Column:
    """Convert an amount to the nearest whole number of cents. Exact if the amount is already rounded."""
    return F.rint(as_column(amount) * 100)


def _remainder_microcents(amount: Column | str) -> Column:
    return F.rint(
        (as_column(amount) - to_cents(amount) / 100) * (100 * _MICROCENTS_PER_CENT)
    )


def _sum_as_decimal(value: Column) -> Column:
    """Aggregate function: sum longs into a decimal. Summing each limb separately avoids per-row decimal allocations."""
    mask = 2**_LIMB_BITS - 1
    limbs = F.shiftright(value, 2 * _LIMB_BITS), F.shiftright(
        value, _LIMB_BITS
    ).bitwiseAND(mask)
    high, middle = (F.sum(limb).cast("decimal(19)") for limb in limbs)
    return (
        high * 4**_LIMB_BITS + middle * 2**_LIMB_BITS + F.sum(value.bitwiseAND(mask))
    ).cast("decimal(38)")


def _component_sums(amount: Column | str, weight: Column | None = None) -> list[Column]:
    is_overflow = F.abs(amount) >= _OVERFLOW_THRESHOLD
    in_range, overflow = (
        F.when(exclude, 0.0).otherwise(as_column(amount))
        for exclude in (is_overflow, ~is_overflow)
    )
    cents = to_cents(in_range).cast("long")
    microcents = _remainder_microcents(in_range).cast("long")
    if weight is None:
        return [_sum_as_decimal(cents), F.sum(microcents), F.sum(overflow)]
    return [
        F.sum(component * weight)
        for component in (cents.cast("decimal(28)"), microcents, overflow)
    ]


def _subtotal_fields(subtotal_col: Column | str) -> list[Column]:
    return [as_column(subtotal_col)[name] for name in SUBTOTAL_FIELDS]


def _as_doubles(sums: Sequence[Column]) -> tuple[Column, Column]:
    cents, microcents, overflow = (component.cast("double") for component in sums)
    return cents + overflow * 100, microcents


def _sums_to_cents(sums: Sequence[Column]) -> Column:
    cents, microcents = _as_doubles(sums)
    return cents + microcents / _MICROCENTS_PER_CENT


def _sums_to_amount(sums: Sequence[Column]) -> Column:
    cents, microcents = _as_doubles(sums)
    return F.when(microcents == 0, cents / 100).otherwise(
        (cents * _MICROCENTS_PER_CENT + microcents) / (100 * _MICROCENTS_PER_CENT)
    )


def _round(value: Column, decimals: int) -> Column:
    """Round with ``rint``, falling back to Spark's ``round``, which converts via a decimal string, only near ties."""
    scaled = value * 10**decimals
    nearest = F.rint(scaled)
    # Adding zero turns -0.0 into 0.0.
    return F.when(
        F.abs(scaled - nearest) < 0.49, nearest / 10**decimals + 0.0
    ).otherwise(F.round(value, decimals))


def from_cents(cents: Column) -> Column:
    """Convert cents to an amount, rounded to the nearest cent."""
    return _round(cents, 0) / 100


def round_cents(amount: Column | str) -> Column:
    """Round an amount to cents."""
    return _round(as_column(amount), 2)


def round_columns(*names: str) -> list[Column]:
    """Round the given columns to cents, preserving their names."""
    return [round_cents(name).alias(name) for name in names]


def subtotal(amount: Column | str, weight: Column | None = None) -> Column:
    """Aggregate function: return the sum as a struct of :data:`SUBTOTAL_FIELDS` for lossless re-aggregation.

    ``weight`` multiplies each amount and must be an integer.
    """
    return F.struct(
        *(
            field.alias(name)
            for field, name in zip(_component_sums(amount, weight), SUBTOTAL_FIELDS)
        )
    )


def sum_subtotal_cents(subtotal_col: Column | str) -> Column:
    """Aggregate function: return the unrounded sum of the subtotals, in cents."""
    return _sums_to_cents([F.sum(field) for field in _subtotal_fields(subtotal_col)])


def subtotal_to_amount(subtotal_col: Column | str) -> Column:
    """Convert a :func:`subtotal` to an unrounded amount, using a single division to get the nearest double."""
    return _sums_to_amount(_subtotal_fields(subtotal_col))


def exact_sum(amount: Column | str) -> Column:
    """Aggregate function: return the unrounded sum."""
    return _sums_to_amount(_component_sums(amount))


def total(amount: Column | str) -> Column:
    """Aggregate function: return the sum, rounded to cents."""
    return from_cents(_sums_to_cents(_component_sums(amount)))


def sum_subtotals(subtotal_col: Column | str) -> Column:
    """Aggregate function: sum the subtotals. Equivalent to :func:`total` over the underlying rows."""
    return from_cents(sum_subtotal_cents(subtotal_col))


def unit_price(amount: Column | str, units: Column | str) -> Column:
    """Return ``amount / units`` rounded to cents, or null if ``units`` is zero."""
    return from_cents(
        F.try_divide(
            to_cents(amount) + _remainder_microcents(amount) / _MICROCENTS_PER_CENT,
            units,
        )
    )


def percent_change(current: Column | str, previous: Column | str) -> Column:
    """Return the unrounded percentage change between two rounded amounts, or null if ``previous`` is null or zero."""
    return F.try_divide(
        (to_cents(current) - to_cents(previous)) * 100, to_cents(previous)
    )
