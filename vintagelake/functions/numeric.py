"""Exact decimal rounding of means of one-decimal scores.

Ratings carry one decimal place. Averaging them as doubles and rounding can
land on the wrong side of a half (4.145 may round to 4.14), so the mean is
computed from the exact sum of tenths with integer arithmetic and rounded half
away from zero, as a decimal database would.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def tenths(score: Column) -> Column:
    """A one-decimal score as an exact whole number of tenths."""
    return F.round(score * 10).cast("long")


def rounded_mean_from_tenths(sum_tenths: Column, count: Column, places: int = 2) -> Column:
    """Mean of ``count`` scores summing to ``sum_tenths`` tenths, rounded to ``places``.

    With S tenths over n scores, the mean times 10**places is S * 10**(places-1) / n;
    rounding a/b half away from zero is floor((2|a| + b) / (2b)) with the sign of a.
    The remainder is taken off before dividing, so the quotient is whole and no step
    can round; ``decimal(38, 0)`` keeps every step from overflowing.
    """
    if places < 1:
        raise ValueError("places must be at least 1")
    scale = 10 ** (places - 1)
    a = F.abs(sum_tenths).cast("decimal(38,0)") * F.lit(scale).cast("decimal(38,0)")
    b = count.cast("decimal(38,0)")
    top, bottom = a * 2 + b, b * 2
    q = (top - top % bottom) / bottom
    signed = F.when(sum_tenths < 0, -q).otherwise(q)
    return F.when(count > 0, signed.cast("double") / F.lit(float(10 ** places)))
