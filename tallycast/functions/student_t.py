"""Student's t critical values as a column expression, since Spark SQL has no built-in equivalent.

Uses formulas 26.7.3 to 26.7.5 of Abramowitz and Stegun, *Handbook of Mathematical Functions*: the exact distribution
for low degrees of freedom, and otherwise an asymptotic expansion around the normal, accurate to about ten digits.
"""

import math
from functools import cache
from statistics import NormalDist

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallycast.functions import as_column

_MAX_EXACT_DOF = 160


def t_critical(dof: Column | str, level: float) -> Column:
    """Return ``t`` such that ``P(|T| <= t) = level`` for integer degrees of freedom ``dof``, or null if ``dof < 1``."""
    if not 0 < level < 1:
        raise ValueError(f"level must lie strictly between 0 and 1, got {level}")
    dof = as_column(dof)
    exact_values = F.expr(
        "array({})".format(
            ", ".join(f"{value!r}D" for value in _exact_critical_values(level))
        )
    )
    expansion = F.lit(0.0)
    for coefficient in reversed(_expansion_coefficients(level)):
        expansion = expansion / dof + coefficient
    return F.when(dof > _MAX_EXACT_DOF, expansion).otherwise(
        F.get(exact_values, (dof - 1).cast("int"))
    )


def _central_probability(angle: float, dof: int) -> float:
    """Return ``P(|T| <= sqrt(dof) * tan(angle))``."""
    parity = dof % 2
    cosine = math.cos(angle)
    term, series_sum = cosine**parity, 0.0
    for power in range(parity, dof - 1, 2):
        series_sum += term
        term *= cosine * cosine * (power + 1) / (power + 2)
    series_sum *= math.sin(angle)
    return (angle + series_sum) * 2 / math.pi if parity else series_sum


@cache
def _exact_critical_values(level: float) -> tuple[float, ...]:
    values = []
    for dof in range(1, _MAX_EXACT_DOF + 1):
        low, high = 0.0, math.pi / 2
        while low < (angle := (low + high) / 2) < high:
            low, high = (
                (angle, high)
                if _central_probability(angle, dof) < level
                else (low, angle)
            )
        values.append(math.sqrt(dof) * math.tan(angle))
    return tuple(values)


def _expansion_coefficients(level: float) -> list[float]:
    """Return the coefficients of the critical value's expansion in powers of ``1 / dof``."""
    z = NormalDist().inv_cdf((1 + level) / 2)
    return [
        z,
        (z**3 + z) / 4,
        (5 * z**5 + 16 * z**3 + 3 * z) / 96,
        (3 * z**7 + 19 * z**5 + 17 * z**3 - 15 * z) / 384,
        (79 * z**9 + 776 * z**7 + 1482 * z**5 - 1920 * z**3 - 945 * z) / 92160,
    ]
