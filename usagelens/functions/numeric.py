"""Exact rounding of ratios of counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def half_up_ratio(numerator: Column, denominator: Column, places: int = 2, scale: int = 1) -> Column:
    """``round(scale * numerator / denominator, places)`` rounded half up, exactly.

    Both inputs are non-negative integer counts.  The quotient is formed in
    integer arithmetic, ``(2 * f * n + d) div (2 * d)`` with ``f = scale *
    10**places``, so a value such as 201/200 rounds to 1.01 rather than
    suffering from binary floating point.  A zero or NULL denominator gives NULL.
    """
    factor = scale * 10**places
    # Decimals keep the products exact for counts of any size.
    n = numerator.cast("decimal(38,0)")
    d = denominator.cast("decimal(38,0)")
    top = (F.lit(2 * factor) * n + d).cast("decimal(38,0)")
    bottom = (F.lit(2) * d).cast("decimal(38,0)")
    whole = F.call_function("div", top, F.when(d > 0, bottom))
    return F.when(d > 0, whole / F.lit(float(10**places)))


def logistic_score(coefficients: dict[str, float], intercept: float) -> Column:
    """The probability that a fitted logistic regression gives a row, from the columns it names.

    Applying the fitted numbers as a column needs no vectors, and no model object that would have
    to travel to the executors with its training summary.
    """
    total = F.lit(float(intercept))
    for name, weight in coefficients.items():
        total = total + F.col(name) * float(weight)
    return 1.0 / (1.0 + F.exp(-total))
