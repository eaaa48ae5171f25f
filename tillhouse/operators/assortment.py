"""Which store sells what, since when, and on which days: roll-outs, gaps and breadth."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.money import cents, cents_to_eur, mean_cents_half_up
from tillhouse.functions.text import normalize_label
from tillhouse.operators.synthetic import dense_index


def product_uptake_by_store(sales: DataFrame) -> DataFrame:
    """Full weeks from a product's first sale in the chain to its first in each store.

    Sales are reduced to one row per product and store before the chain's first
    sale is taken over them; sales without a store count for the chain only.
    """
    dated = sales.filter(F.col("product_id").isNotNull() & F.col("order_date").isNotNull())
    firsts = dated.groupBy("product_id", "store_id").agg(
        F.min("order_date").alias("store_first_sale")
    )
    chain = F.min("store_first_sale").over(Window.partitionBy("product_id"))
    weeks = F.floor(F.datediff("store_first_sale", "chain_first_sale") / 7).cast("int")
    return (
        firsts.withColumn("chain_first_sale", chain)
        .filter(F.col("store_id").isNotNull())
        .select(
            "product_id", "store_id", "chain_first_sale", "store_first_sale",
            weeks.alias("weeks_to_uptake"),
        )
    )


def assortment_gaps(enriched: DataFrame) -> DataFrame:
    """Products that over half of a format's stores sell, but a given store of it does not.

    Spelling variants of a format are one format. The mean revenue is that of the
    stores that sell the product.
    """
    sold = (
        enriched.withColumn("format", normalize_label("format"))
        .filter(F.col("format").isNotNull() & F.col("product_id").isNotNull())
        .groupBy("format", "store_id", "product_id")
        .agg(F.sum(cents("revenue_eur")).alias("_cents"))
    )
    stores = sold.select("format", "store_id").distinct()
    sizes = stores.groupBy("format").agg(F.count(F.lit(1)).alias("format_stores"))
    common = (
        sold.groupBy("format", "product_id")
        .agg(F.count(F.lit(1)).alias("selling_stores"), F.sum("_cents").alias("_cents"))
        .join(sizes, "format")
        .filter(F.col("selling_stores") * 2 > F.col("format_stores"))
    )
    return (
        common.join(stores, "format")
        .join(sold.select("store_id", "product_id"), ["store_id", "product_id"], "left_anti")
        .select(
            "store_id", "product_id", "format", "selling_stores", "format_stores",
            cents_to_eur(mean_cents_half_up("_cents", "selling_stores")).alias("mean_revenue_eur"),
        )
    )


def store_sales_gaps(
    sales: DataFrame,
    stores: DataFrame,
    first: _dt.date = _dt.date(2024, 1, 1),
    last: _dt.date = _dt.date(2024, 12, 31),
) -> DataFrame:
    """Runs of days from ``first`` to ``last`` on which a store of the master has no sale.

    The days before and after the period stand in as days with sales, so runs at its
    ends and stores without any sale need no case of their own.
    """
    ids = stores.select("store_id").distinct()
    days = (
        sales.filter(F.col("order_date").between(F.lit(first), F.lit(last)))
        .select("store_id", "order_date")
        .distinct()
        .join(ids, "store_id", "left_semi")
    )
    around = [F.lit(first - _dt.timedelta(days=1)), F.lit(last + _dt.timedelta(days=1))]
    edges = ids.select("store_id", F.explode(F.array(*around)).alias("order_date"))
    following = F.lead("order_date").over(Window.partitionBy("store_id").orderBy("order_date"))
    gap_days = F.datediff("_next", "order_date") - 1
    return (
        days.unionByName(edges)
        .withColumn("_next", following)
        .filter(gap_days > 0)
        .select(
            "store_id",
            F.date_add("order_date", 1).alias("gap_start"),
            F.date_sub("_next", 1).alias("gap_end"),
            gap_days.alias("days"),
        )
    )


def store_month_products(enriched: DataFrame) -> DataFrame:
    """Which products each store sold in each month, as bitmaps.

    One row per store_id, city, month and ``chunk`` of 32,768 products; ``products`` has a
    bit for each of them. Counts of products can't be added up, as stores and months
    share products; bitmaps can be united, for any mix of rows, without reading sales.
    """
    dated = enriched.filter(F.col("product_id").isNotNull() & F.col("order_date").isNotNull())
    month = F.trunc("order_date", "month").alias("month")
    sold = dated.select("store_id", "city", month, "product_id").distinct()
    numbers = dense_index(sold.select("product_id").distinct(), "product_id")
    return (
        sold.join(numbers, "product_id")
        .groupBy("store_id", "city", "month", F.bitmap_bucket_number("_idx").alias("chunk"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("_idx")).alias("products"))
    )


def assortment_breadth(products: DataFrame) -> DataFrame:
    """Distinct products sold per store, city and chain, by month and year, from their bitmaps.

    Sales without a store or city form an area of their own, with NULL for its name.
    """

    def level(name: str, value: Column) -> Column:
        return F.struct(F.lit(name).alias("level"), value.alias("value"))

    areas = F.array(
        level("store", F.col("store_id")), level("city", F.col("city")), level("chain", F.lit(None).cast("string"))
    )
    periods = F.array(level("month", F.col("month")), level("year", F.trunc("month", "year")))
    each = products.withColumn("area", F.explode(areas)).withColumn("period", F.explode(periods))
    united = each.groupBy("area", "period", "chunk").agg(F.bitmap_or_agg("products").alias("products"))
    return united.groupBy("area", "period").agg(F.sum(F.bitmap_count("products")).alias("product_count")).select(
        F.col("area.level").alias("area_level"),
        F.col("area.value").alias("area"),
        F.col("period.level").alias("period_level"),
        F.col("period.value").alias("period_start"),
        "product_count",
    )
