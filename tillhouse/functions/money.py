"""Exact money arithmetic.

Amounts in euros are doubles, and summing them makes the last cent depend on row order.
So every money aggregate converts to whole cents first, sums these and converts back to
euros at the end. Whole cents are held as doubles as well: their sums are exact up to 2^53
cents (90 trillion euros), and beyond that they lose cents but never overflow, so one
mistyped amount can't stop a report.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def cents(c: Column | str) -> Column:
    """Euro amount as a whole number of cents, held as a double."""
    c = F.col(c) if isinstance(c, str) else c
    return F.round(c * F.lit(100))


def cents_to_eur(c: Column | str) -> Column:
    """Cents back to euros (double)."""
    c = F.col(c) if isinstance(c, str) else c
    return (c / F.lit(100.0)).cast("double")


def mean_cents_half_up(total_cents: Column | str, n: Column | str) -> Column:
    """Mean in cents of ``n`` amounts summing to ``total_cents``, half up.

    Computed as ``(2 * |total| + n) / (2 * n)``, rounded down, with the sign restored.
    The division can't round up to the next whole number while the total is below 2^52
    cents, so the mean is exact up to there; beyond 2^53 means have no fraction to round.
    NULL when ``n`` is 0 or NULL.
    """
    t = F.col(total_cents) if isinstance(total_cents, str) else total_cents
    k = F.col(n) if isinstance(n, str) else n
    mean = (F.abs(t).cast("double") * 2 + k) / F.nullif(k * 2, F.lit(0))
    rounded = F.when(mean < 2.0**53, F.floor(mean).cast("double")).otherwise(mean)
    return F.when(k > 0, F.when(t < 0, -rounded).otherwise(rounded))
