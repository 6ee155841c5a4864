"""Exact rounding of integer ratios.

``round(n / d, k)`` on doubles can land on either side of a tie (0.145 is stored
as 0.14499...). Reports round counts and sums of integers, so the ratio is
rounded half-up in integer arithmetic instead: exact, and the same in any engine.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio_half_up(num: Column, den: Column, digits: int) -> Column:
    """``num / den`` rounded half away from zero to ``digits`` places; NULL when ``den`` is 0."""
    scale = 10**digits
    n = num.cast("long")
    d = den.cast("long")
    q = F.floor((F.abs(n) * (2 * scale) + d) / (d * 2))
    return F.when(d != 0, (F.signum(n) * q / F.lit(scale)).cast("double"))
