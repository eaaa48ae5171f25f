"""Sales drawn for inspection, with weights that estimate the revenue of all sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sales_inspection_sample(sales: DataFrame, n: int = 1000, seed: int = 42) -> DataFrame:
    """``n`` sales drawn by priority sampling, or all if there are no more.

    A sale's priority is its revenue divided by a number in (0, 1] that its transaction id
    and the seed give, so the same sales give the same sample in any order. The ``n``
    highest priorities are drawn, and the next one is the threshold: a sale counts for
    its revenue or the threshold, whichever is greater. Summed over the sampled sales of
    any group, these weights are right on average; for all sales together the standard
    error is at most about 1 / sqrt(n - 1) of the revenue. Sales without revenue aren't drawn.
    """
    number = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "transaction_id"), 11) + 1
    priority = F.col("revenue_eur") / (number / F.lit(2.0**53))
    columns = ["transaction_id", "store_id", "order_date", "revenue_eur"]
    ranked = sales.filter("revenue_eur > 0").select(*columns, priority.alias("priority"))
    # Each task passes on its n + 1 highest priorities only, so the windows see no more rows.
    best = ranked.orderBy(F.desc("priority"), "transaction_id").limit(n + 1)
    drawn = Window.orderBy(F.desc("priority"), "transaction_id")
    everything = Window.partitionBy()
    threshold = F.when(F.count(F.lit(1)).over(everything) > n, F.min("priority").over(everything)).otherwise(0.0)
    placed = best.select(*columns, threshold.alias("threshold"), F.row_number().over(drawn).alias("place"))
    return placed.filter(F.col("place") <= n).select(*columns, F.greatest("revenue_eur", "threshold").alias("weight_eur"))
