"""Customer data in groups that single nobody out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.sources.files import stored


def _split(cells: DataFrame, k: int) -> DataFrame:
    """The cells with each group cut in two where that leaves ``k`` customers on both sides.

    Of all cuts by nation or band, the most even one is made. ``split`` tells whether the
    cell's group was cut.
    """
    ranges = F.array(
        F.struct(F.lit("nation").alias("by"), F.col("nation").cast("long").alias("value")),
        F.struct(F.lit("band").alias("by"), F.col("band").alias("value")),
    )
    values = cells.select("group", "n", F.inline(ranges)).groupBy("group", "by", "value").agg(F.sum("n").alias("n"))
    whole = Window.partitionBy("group", "by")
    counted = values.select(
        "group", "by", "value", F.sum("n").over(whole.orderBy("value")).alias("low"), F.sum("n").over(whole).alias("all")
    )
    high = F.col("all") - F.col("low")
    uneven = F.abs(high - F.col("low")).alias("uneven")
    cuts = counted.filter((F.col("low") >= k) & (high >= k)).groupBy("group").agg(F.min(F.struct(uneven, "by", "value")).alias("cut"))
    own = F.when(F.col("cut.by") == "nation", F.col("nation").cast("long")).otherwise(F.col("band"))
    # NULL ranks below every number, so a cut at NULL parts it from the numbers.
    above = F.coalesce(own > F.col("cut.value"), own.isNotNull())
    half = F.when(F.col("cut").isNull(), "").when(above, "1").otherwise("0")
    return cells.join(cuts, "group", "left").select(
        F.concat("group", half).alias("group"), "nation", "band", "n", F.col("cut").isNotNull().alias("split")
    )


def _lowest(c: str) -> Column:
    """The lowest value of a group, NULL if it holds one."""
    return F.when(F.count(c) == F.count(F.lit(1)), F.min(c))


def anonymous_customer_export(customer: DataFrame, k: int = 10) -> DataFrame:
    """Each customer's segment, with the nations and balance bands of a group of ``k`` or more.

    Customers are counted per nation and band of 1,000 first, and groups of these cells are
    cut in two until no cut leaves ``k`` on both sides; the number of passes grows with the
    logarithm of the number of groups. Fewer than ``k`` customers give no rows. A balance
    that is NULL or no finite number has no band.
    """
    finite = F.abs("c_acctbal") < float("inf")  # NaN ranks above infinity
    banded = customer.select(
        F.col("c_nationkey").alias("nation"),
        F.when(finite, F.floor(F.col("c_acctbal") / 1000)).alias("band"),
        F.col("c_mktsegment").alias("market_segment"),
    )
    cells = banded.groupBy("nation", "band").agg(F.count(F.lit(1)).alias("n"))
    cells = stored(cells.select(F.lit("").alias("group"), "*"), "customer-cells")
    while True:
        cells = stored(_split(cells, k), "customer-groups")
        if cells.filter("split").isEmpty():
            break
    groups = cells.groupBy("group").agg(
        _lowest("nation").alias("nation_min"),
        F.max("nation").alias("nation_max"),
        _lowest("band").alias("band_min"),
        F.max("band").alias("band_max"),
        F.sum("n").alias("group_size"),
    )
    placed = cells.join(groups.filter(F.col("group_size") >= k), "group").withColumnsRenamed({"nation": "_nation", "band": "_band"})
    same = F.col("nation").eqNullSafe(F.col("_nation")) & F.col("band").eqNullSafe(F.col("_band"))
    limits = ["nation_min", "nation_max", "band_min", "band_max", "group_size"]
    return banded.join(placed, same).select(*limits, "market_segment")
