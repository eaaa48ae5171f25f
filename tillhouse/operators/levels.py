"""Lasting levels of store revenue, found by the best segmentation of each store's days."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import cents

SHORTEST = 7
LEVELS = (
    "store_id string, level_start date, level_end date, sales_days int, mean_revenue_eur double, change_eur double"
)


def level_starts(values: np.ndarray, shortest: int = SHORTEST) -> list[int]:
    """Where the levels of a series begin, for the cheapest of all cuts.

    A cut costs the squared differences from each level's mean, and 2 ln(n) variances per
    level. Each level has ``shortest`` values or more; a series of fewer is one level. Of
    equally cheap cuts the one with the fewest levels counts, then the earliest.
    """
    n = len(values)
    spread = values.std() if n else 0.0
    if n < 2 * shortest or spread == 0:
        return [0]
    scaled = (values - values.mean()) / spread
    sums = np.concatenate([[0.0], np.cumsum(scaled)])
    squares = np.concatenate([[0.0], np.cumsum(scaled**2)])
    # From the back: the cheapest levels for the values from i on, and where the first of them ends.
    cost, levels, stop = np.full(n + 1, np.inf), np.zeros(n + 1, int), np.zeros(n + 1, int)
    cost[n] = 0.0
    for i in range(n - shortest, -1, -1):
        ends = np.arange(i + shortest, n + 1)
        error = squares[ends] - squares[i] - (sums[ends] - sums[i]) ** 2 / (ends - i)
        total = error + 2 * np.log(n) + cost[ends]
        best = ends[total <= total.min() + 1e-9]
        first = best[np.lexsort((best, levels[best]))[0]]
        cost[i], levels[i], stop[i] = total[first - i - shortest], levels[first] + 1, first
    starts = [0]
    while stop[starts[-1]] < n:
        starts.append(int(stop[starts[-1]]))
    return starts


def store_revenue_levels(sales: DataFrame) -> DataFrame:
    """One row per store and level of its daily revenue; sales without a store or date don't count.

    Sales are summed per store and day first, so a task sees a store's days and not its sales.
    These are few rows with much work each, so their number of tasks is given: Spark would
    choose it by their size.
    """
    dated = sales.filter(F.col("store_id").isNotNull() & F.col("order_date").isNotNull())
    days = dated.groupBy("store_id", "order_date").agg(F.sum(cents("revenue_eur")).alias("cents"))

    def of(store: pd.DataFrame) -> pd.DataFrame:
        store = store.sort_values("order_date")
        values = store["cents"].to_numpy()
        starts = level_starts(values.astype(float))
        sizes = np.diff([*starts, len(values)])
        means = np.add.reduceat(values, starts) / sizes / 100
        dates = store["order_date"].to_numpy()
        return pd.DataFrame(
            {
                "store_id": store["store_id"].iloc[0],
                "level_start": dates[starts],
                "level_end": dates[starts + sizes - 1],
                "sales_days": sizes,
                "mean_revenue_eur": means,
                "change_eur": pd.Series([None, *np.diff(means)], dtype=float),
            }
        )

    tasks = int(sales.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return days.repartition(tasks, "store_id").groupBy("store_id").applyInPandas(of, LEVELS)
