"""Exact decimal arithmetic helpers."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def mean_half_up(total: Column, count: Column, scale: int = 2, out_type: str = "decimal(12,2)") -> Column:
    """Exact mean of decimals with `scale` places, rounded half away from zero to `scale` places.

    The sum is turned into whole units of the last place and divided with integer division, so no
    intermediate rounding (and no double) can move a value across a half-unit boundary. A zero or NULL
    count gives NULL.
    """
    units = (total * F.lit(10**scale)).cast("decimal(38,0)")
    n = count.cast("decimal(38,0)")
    numerator = (F.abs(units) * 2 + n).cast("decimal(38,0)")
    whole = F.call_function("div", numerator, (n * 2).cast("decimal(38,0)")).cast("decimal(38,0)")
    rounded = F.when(n > 0, F.when(units < 0, -whole).otherwise(whole))
    return (rounded / F.lit(10**scale)).cast(out_type)


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den as double; NULL when the denominator is zero or NULL."""
    return F.try_divide(num.cast("double"), den.cast("double"))
