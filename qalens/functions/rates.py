"""Percentages for KPI reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def pct(n: Column | str, d: Column | str) -> Column:
    """100 * n / d rounded half-up to two decimals, as DOUBLE; NULL when d is 0.

    Computed in exact integer arithmetic (floor((20000 n + d) / 2d) / 100) so that the result
    does not depend on floating point or decimal scale limits, for counts n <= d.
    """
    n = (F.col(n) if isinstance(n, str) else n).cast("long")
    d = (F.col(d) if isinstance(d, str) else d).cast("long")
    a = n * 20000 + d
    b = d * 2
    hundredths = (a - a % b) / b
    return F.when(d > 0, hundredths / 100.0).cast("double")
