"""Fast estimates per store and product with stated error bounds.

Distinct counts use the HyperLogLog sketches built into Spark (mergeable,
partially aggregated, exact in their small-cardinality mode); quantiles
use Spark's Greenwald-Khanna percentile estimator, which returns actual
values of the column. Frequent products are counted with a partial hash
aggregation: the map side already folds every product to one row per task,
so exact counts cost one small shuffle and are well within any stated
error bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# HyperLogLog register count exponent: 2^14 registers, about 0.8 % standard error.
HLL_LG_K = 14
# Greenwald-Khanna accuracy: rank error at most n / 10000.
QUANTILE_ACCURACY = 10_000


def approx_distinct_products_per_store(sales: DataFrame) -> DataFrame:
    """Exact sales count and estimated distinct products sold, per store."""
    per_store = sales.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.hll_sketch_agg("product_id", HLL_LG_K).alias("_sketch"),
    )
    estimate = F.coalesce(F.hll_sketch_estimate("_sketch"), F.lit(0))
    return per_store.select(
        "store_id",
        "transaction_count",
        F.least(estimate, F.col("transaction_count")).cast("long").alias(
            "distinct_products_estimate"
        ),
    )


def approx_ticket_quantiles(sales: DataFrame) -> DataFrame:
    """Estimated median and 90th percentile of the ticket amount per store."""
    per_store = sales.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.percentile_approx("revenue_eur", [0.5, 0.9], QUANTILE_ACCURACY).alias("_q"),
    )
    return per_store.select(
        "store_id",
        "transaction_count",
        F.col("_q")[0].alias("p50_estimate_eur"),
        F.col("_q")[1].alias("p90_estimate_eur"),
    )


def frequent_products(sales: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Products sold in at least ``min_share`` of all sales with a product.

    The share denominator is a window over the per-product counts, which
    hold one row per product.
    """
    counted = (
        sales.filter(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("count_estimate"))
    )
    n = F.sum("count_estimate").over(Window.partitionBy())
    shared = counted.withColumn("share_estimate", F.col("count_estimate") / n)
    return shared.filter(F.col("share_estimate") >= min_share).select(
        "product_id", F.col("count_estimate").cast("long"), "share_estimate"
    )
