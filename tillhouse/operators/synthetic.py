"""Synthetic till transactions of any size, generated on the executors.

Every random draw is a pure function of (seed, field, row id): the first
eight hex digits of ``md5("seed:field:id")`` read as a fraction of 2^32.
Rows are therefore the same under any partitioning, on any cluster size,
and no state passes between tasks.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.text import zero_pad
from tillhouse.session import shared_folder
from tillhouse.operators.audits import expected_line_revenue

# Discount fractions with their cumulative probabilities: none for half of
# the rows, 10, 15 and 20 percent for a sixth each.
DISCOUNT_STEPS = ((0.5, 0.0), (4 / 6, 0.10), (5 / 6, 0.15), (1.0, 0.20))
# Payment methods with cumulative probabilities: pin 3/5, cash and app 1/5.
PAYMENT_STEPS = ((0.6, "pin"), (0.8, "cash"), (1.0, "app"))


def uniform_draw(seed: int, field: str, row_id: Column) -> Column:
    """A reproducible draw in [0, 1) for ``row_id``, independent per field."""
    digest = F.md5(F.concat_ws(":", F.lit(str(seed)), F.lit(field), row_id.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(float(2**32))


def _stepped(u: Column, steps) -> Column:
    expr = None
    for bound, value in steps:
        expr = F.when(u < bound, F.lit(value)) if expr is None else expr.when(u < bound, F.lit(value))
    return expr.otherwise(F.lit(steps[-1][1]))


def dense_index(df: DataFrame, key: str, partitions: int | None = None) -> DataFrame:
    """Dense 0-based index over unique keys, in key order, computed in parallel.

    Rows are range-partitioned on the key; each partition numbers its own
    rows, and the start of each partition is the number of rows in the
    partitions before it. Only the per-partition counts (one row per
    partition) are combined, so no task sees the whole table.
    """
    spark = df.sparkSession
    n = partitions or spark.sparkContext.defaultParallelism
    shared_folder(spark)
    # Range bounds come from a sample, so the partitioned rows are checkpointed
    # (to the shared checkpoint folder) and the counts and the numbering below
    # read the very same partitions.
    ranged = (
        df.repartitionByRange(n, key).withColumn("_part", F.spark_partition_id()).checkpoint()
    )
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    starts = counts.withColumn(
        "_start",
        F.coalesce(
            F.sum("_rows").over(
                Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    ).select("_part", "_start")
    within = Window.partitionBy("_part").orderBy(key)
    numbered = ranged.withColumn("_local", F.row_number().over(within) - 1)
    return (
        numbered.join(starts, "_part")
        .withColumn("_idx", (F.col("_start") + F.col("_local")).cast("long"))
        .drop("_part", "_start", "_local")
    )


def generate_sales(
    spark: SparkSession,
    stores: DataFrame,
    products: DataFrame,
    n: int,
    start: _dt.date,
    end: _dt.date,
    seed: int = 42,
    partitions: int | None = None,
) -> DataFrame:
    """``n`` single-product transactions over the given stores and products.

    Dates are uniform over ``start..end`` inclusive, quantity 1 to 10,
    discounts and payment methods weighted, unit price the product's list
    price and revenue price × quantity × (1 − discount) half up to cents.
    """
    store_keys = stores.filter(F.col("store_id").isNotNull()).select("store_id").distinct()
    product_keys = (
        products.filter(F.col("product_id").isNotNull() & F.col("price_eur").isNotNull())
        .select("product_id", "price_eur")
        .dropDuplicates(["product_id"])
    )
    store_idx = dense_index(store_keys, "store_id")
    product_idx = dense_index(product_keys, "product_id")
    n_stores, n_products = store_keys.count(), product_keys.count()
    if n_stores == 0 or n_products == 0:
        raise ValueError("synthetic sales need at least one store and one priced product")
    days = (end - start).days + 1
    rid = F.col("id")
    base = spark.range(1, n + 1, numPartitions=partitions).select(
        rid,
        zero_pad(rid, 6, "TX").alias("transaction_id"),
        F.date_add(
            F.lit(start), F.floor(uniform_draw(seed, "date", rid) * days).cast("int")
        ).alias("order_date"),
        F.floor(uniform_draw(seed, "store", rid) * n_stores).cast("long").alias("_s"),
        F.floor(uniform_draw(seed, "product", rid) * n_products).cast("long").alias("_p"),
        (F.floor(uniform_draw(seed, "quantity", rid) * 10) + 1).cast("int").alias("quantity"),
        _stepped(uniform_draw(seed, "discount", rid), DISCOUNT_STEPS).cast("double").alias(
            "discount_pct"
        ),
        _stepped(uniform_draw(seed, "payment", rid), PAYMENT_STEPS).alias("payment_method"),
    )
    joined = base.join(
        store_idx.withColumnRenamed("_idx", "_s"), "_s", "inner"
    ).join(product_idx.withColumnRenamed("_idx", "_p"), "_p", "inner")
    revenue = expected_line_revenue(F.col("price_eur"), F.col("quantity"), F.col("discount_pct"))
    return joined.select(
        "transaction_id",
        "order_date",
        "store_id",
        "product_id",
        "quantity",
        F.col("price_eur").alias("unit_price_eur"),
        "discount_pct",
        revenue.cast("double").alias("revenue_eur"),
        "payment_method",
    )


# Store formats, and product categories with five example items each, for
# generated masters.


