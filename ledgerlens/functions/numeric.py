"""Exact numeric helpers.

Sums are taken over decimals and cast to double once, at the end, so results do not depend on
the order in which partitions are combined. Ratios that are reported to two places are rounded
half away from zero on the exact quotient, using decimal remainder arithmetic instead of
rounding an already rounded double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_BIG = "decimal(38,4)"


def ratio(num: Column, den: Column, mult: float = 1.0) -> Column:
    """``mult * num / den`` as an unrounded double; null when either is null or ``den`` is 0."""
    n = num.cast("double")
    d = den.cast("double")
    q = F.try_divide(n, d)
    return q if mult == 1.0 else q * F.lit(float(mult))


def exact_round_ratio(num: Column, den: Column, mult: int = 1, places: int = 2) -> Column:
    """``mult * num / den`` rounded half away from zero to ``places``, as a double.

    Null when either side is null or the denominator is 0. The quotient is formed on decimals:
    with ``a = |num| * mult * 10^places`` and ``b = |den|``, the rounded value is
    ``(a div b + (2 * (a mod b) >= b)) / 10^places`` with the sign of ``num * den``.
    """
    k = int(mult) * 10 ** places
    a = F.abs(num.cast(_BIG)) * F.lit(k).cast("decimal(20,0)")
    b = F.abs(den.cast(_BIG))
    r = a % b
    q = (a - r) / b
    up = F.when(r * F.lit(2) >= b, F.lit(1)).otherwise(F.lit(0))
    sign = F.signum(num.cast("double")) * F.signum(den.cast("double"))
    rounded = (q.cast("decimal(38,0)") + up).cast("double") / F.lit(float(10 ** places))
    return F.when(b != 0, rounded * sign)
