"""Products that are often ordered together."""

from __future__ import annotations

import math
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.sources.files import stored


def basket_products(lineitem: DataFrame, part: DataFrame) -> DataFrame:
    """``basket`` and ``product``: the product names of each order, each once."""
    lines = lineitem.select(F.col("l_orderkey").alias("basket"), "l_partkey")
    names = part.select("p_partkey", F.col("p_name").alias("product")).filter("product is not null")
    return lines.join(names, F.col("l_partkey") == F.col("p_partkey")).select("basket", "product").distinct()


def _grown(rests: DataFrame) -> DataFrame:
    """Each ``set`` with each ``item`` of its ``rest``, and what follows that item there."""
    items = rests.select("set", F.posexplode("rest").alias("at", "item"), "rest", "n")
    return items.withColumn("rest", F.slice("rest", F.col("at") + 2, F.size("rest"))).drop("at")


def _merged(rests: DataFrame) -> DataFrame:
    """Equal rests of a set as one row; what can't grow further is left out."""
    sums = rests.filter(F.size("rest") > 0).groupBy("set", "rest").agg(F.sum("n").alias("n"))
    return stored(sums, "basket-rests")


def frequent_product_sets(lineitem: DataFrame, part: DataFrame, min_support: float = 0.0003) -> DataFrame:
    """Sets of two or more names found in two baskets or more, and in ``min_support`` of all.

    Sets are grown by one product at a time, as in FP-growth: each frequent set is kept
    with the rests of the baskets that hold it, equal rests counted together, and only
    products frequent in these rests are added. Products come rarest first, so that rests
    consist of common ones and are often equal. Lift compares a set's support with that of
    independent products.
    """
    found = stored(basket_products(lineitem, part), "basket-products")
    total = found.select("basket").distinct().count()
    least = max(2, math.ceil(Fraction(str(min_support)) * total))
    counts = found.groupBy("product").agg(F.count("*").alias("freq")).filter(F.col("freq") >= least)
    # The ids ascend in this order.
    single = stored(counts.orderBy("freq", "product").withColumn("item", F.monotonically_increasing_id()), "products")
    items = found.join(single, "product").groupBy("basket").agg(F.sort_array(F.collect_list("item")).alias("rest"))
    whole = items.groupBy("rest").agg(F.count("*").alias("n")).withColumn("set", F.lit(0))
    rests = _merged(_grown(whole).withColumn("set", F.col("item")))
    single = single.select("item", "product", (F.col("freq") / total).alias("own"))
    sets = single.select(F.col("item").alias("set"), F.array("product").alias("products"), F.array("own").alias("own"))
    levels = []
    while True:
        grown = _grown(rests)
        counts = grown.groupBy("set", "item").agg(F.sum("n").alias("basket_count"))
        larger = counts.filter(F.col("basket_count") >= least).join(sets, "set").join(single.withColumnRenamed("own", "_own"), "item")
        larger = larger.select(
            F.monotonically_increasing_id().alias("id"),
            "set",
            "item",
            F.array_append("products", F.col("product")).alias("products"),
            F.array_append("own", F.col("_own")).alias("own"),
            "basket_count",
        )
        levels.append(stored(larger, "product-sets"))
        if levels[-1].isEmpty():
            break
        known = levels[-1].select("set", "item", "id")
        rests = _merged(grown.join(known, ["set", "item"]).select(F.col("id").alias("set"), "rest", "n"))
        sets = levels[-1].select(F.col("id").alias("set"), "products", "own")
    share = F.col("basket_count") / total
    independent = F.aggregate(F.sort_array("own"), F.lit(1.0), lambda product, own: product * own)
    return reduce(DataFrame.unionByName, levels).select(
        F.array_sort("products").alias("products"), "basket_count", share.alias("support"), (share / independent).alias("lift")
    )
