"""Star joins of clean sales to the store and product masters.

The masters are small and fixed in size, so Catalyst's size-checked
broadcast (``spark.sql.autoBroadcastJoinThreshold``, applied to the
estimated and, under adaptive execution, the measured size) ships them to
every task and the large sales side is never shuffled for the join. Should
a master outgrow the threshold the same plan falls back to a sort-merge
join. No explicit broadcast hint bypasses that check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillhouse.operators.cleaning import SALES_COLUMNS

STORE_ATTRIBUTES = ["store_name", "city", "format", "opening_year", "floor_area_m2"]
PRODUCT_ATTRIBUTES = ["product_name", "category", "price_eur", "is_private_label", "weight_gram"]


def lookup_join(fact: DataFrame, dim: DataFrame, key: str, attributes: list[str]) -> DataFrame:
    """Left equi-join on a same-named key: every fact stays exactly once.

    Unmatched or NULL keys keep NULL attributes; the key appears once. The
    dimension must be unique on ``key`` (silver masters are).
    """
    return fact.join(dim.select(key, *attributes), on=key, how="left")


def enrich_sales(sales: DataFrame, stores: DataFrame, products: DataFrame) -> DataFrame:
    """Each clean sale with its store's and product's attributes.

    Only the sale's own ``ingested_at`` is kept; row count equals the sales'.
    """
    joined = lookup_join(sales, stores, "store_id", STORE_ATTRIBUTES)
    joined = lookup_join(joined, products, "product_id", PRODUCT_ATTRIBUTES)
    return joined.select(*SALES_COLUMNS, *STORE_ATTRIBUTES, *PRODUCT_ATTRIBUTES)
