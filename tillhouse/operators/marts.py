"""Revenue marts.

Each mart aggregates the large sales table first, on its most detailed key
(store, product, month, ...), and joins the small result to the masters
afterwards. The aggregation is partial before the shuffle, so even a store
holding a third of all sales sends one row per map task, and the joins
then touch thousands of rows instead of billions. Money is summed in
whole cents, exact and independent of row order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.money import cents, cents_to_eur, mean_cents_half_up
from tillhouse.functions.text import normalize_label

CENTS = "_cents"
COUNT = "_n"
UNITS = "_units"


def sales_measures() -> list[Column]:
    """Additive measures of a group of sales: cents, count, units."""
    return [
        F.sum(cents("revenue_eur")).alias(CENTS),
        F.count(F.lit(1)).alias(COUNT),
        F.sum(F.col("quantity").cast("long")).alias(UNITS),
    ]


def rollup_measures() -> list[Column]:
    """Re-aggregates pre-aggregated measures."""
    return [
        F.sum(CENTS).alias(CENTS),
        F.sum(COUNT).alias(COUNT),
        F.sum(UNITS).alias(UNITS),
    ]


def eur(c: str = CENTS) -> Column:
    return cents_to_eur(F.col(c))


def mean_eur(total: str = CENTS, n: str = COUNT) -> Column:
    return cents_to_eur(mean_cents_half_up(F.col(total), F.col(n)))


def aggregate_sales(sales: DataFrame, keys: list[str]) -> DataFrame:
    """Sales measures per key; NULL keys form their own group."""
    return sales.groupBy(*keys).agg(*sales_measures())


# ------------------------------------------------------------ gold marts


def revenue_by_store(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Revenue, transactions and mean ticket per store, highest total first.

    Unknown store ids keep NULL attributes; a NULL store id is one group.
    """
    return store_mart(aggregate_sales(sales, ["store_id"]), stores)


def store_mart(per_store: DataFrame, stores: DataFrame) -> DataFrame:
    """The store mart from the measures per store id."""
    joined = per_store.join(
        stores.select("store_id", "store_name", "city", "format"), "store_id", "left"
    )
    return joined.select(
        "store_id",
        "store_name",
        "city",
        "format",
        eur().alias("total_revenue_eur"),
        F.col(COUNT).alias("transaction_count"),
        mean_eur().alias("avg_transaction_eur"),
    ).orderBy(F.desc("total_revenue_eur"), F.asc_nulls_last("store_id"))


def product_totals(sales: DataFrame) -> DataFrame:
    """Sales measures per product id, the base of the product-side marts."""
    return aggregate_sales(sales, ["product_id"])


def revenue_by_category(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue, units and distinct products sold per category text.

    Sales of unknown or NULL products form one NULL category. Because the
    sales are first reduced to one row per product, counting product ids per
    category counts distinct products without a distinct aggregate.
    """
    return category_mart(product_totals(sales), products)


def category_mart(per_product: DataFrame, products: DataFrame) -> DataFrame:
    """The category mart from the measures per product id."""
    per_product = per_product.join(
        products.select("product_id", "category"), "product_id", "left"
    )
    return (
        per_product.groupBy("category")
        .agg(*rollup_measures(), F.count("product_id").alias("product_count"))
        .select(
            "category",
            eur().alias("total_revenue_eur"),
            F.col(UNITS).alias("units_sold"),
            "product_count",
        )
        .orderBy(F.desc("total_revenue_eur"), F.asc_nulls_last("category"))
    )


def revenue_by_month(sales: DataFrame) -> DataFrame:
    """Revenue and transactions per calendar month, in time order, NULL first."""
    return month_mart(aggregate_sales(sales, ["year", "month"]))


def month_mart(per_month: DataFrame) -> DataFrame:
    """The month mart from the measures per year and month."""
    return per_month.select(
        "year",
        "month",
        eur().alias("total_revenue_eur"),
        F.col(COUNT).alias("transaction_count"),
    ).orderBy(F.asc_nulls_first("year"), F.asc_nulls_first("month"))


def revenue_by_product(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue and units of every product sold, highest revenue first."""
    return product_mart(product_totals(sales), products)


def product_mart(per_product: DataFrame, products: DataFrame) -> DataFrame:
    """The product mart from the measures per product id."""
    joined = per_product.join(
        products.select("product_id", "product_name", "category", "price_eur"),
        "product_id",
        "left",
    )
    return joined.select(
        "product_id",
        "product_name",
        "category",
        "price_eur",
        eur().alias("total_revenue_eur"),
        F.col(UNITS).alias("units_sold"),
    ).orderBy(F.desc("total_revenue_eur"), F.asc_nulls_last("product_id"))


# ------------------------------------------------------- analysis marts


def revenue_by_store_month(sales: DataFrame) -> DataFrame:
    """Revenue and transactions per store and calendar month."""
    return aggregate_sales(sales, ["store_id", "year", "month"]).select(
        "store_id",
        "year",
        "month",
        eur().alias("total_revenue_eur"),
        F.col(COUNT).alias("transaction_count"),
    )


def store_product_totals(sales: DataFrame, products: DataFrame, attrs: list[str]) -> DataFrame:
    """Sales measures per (store, product) with product attributes attached."""
    per_pair = aggregate_sales(sales, ["store_id", "product_id"])
    return per_pair.join(products.select("product_id", *attrs), "product_id", "left")


def revenue_by_store_category(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue, units and transactions per store and category."""
    pairs = store_product_totals(sales, products, ["category"])
    return (
        pairs.groupBy("store_id", "category")
        .agg(*rollup_measures())
        .select(
            "store_id",
            "category",
            eur().alias("total_revenue_eur"),
            F.col(UNITS).alias("units_sold"),
            F.col(COUNT).alias("transaction_count"),
        )
    )


def revenue_by_format(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Stores with sales, revenue, transactions and mean ticket per format."""
    per_store = aggregate_sales(sales, ["store_id"]).join(
        stores.select("store_id", "format"), "store_id", "left"
    )
    return (
        per_store.groupBy("format")
        .agg(*rollup_measures(), F.count("store_id").alias("store_count"))
        .select(
            "format",
            "store_count",
            eur().alias("total_revenue_eur"),
            F.col(COUNT).alias("transaction_count"),
            mean_eur().alias("avg_transaction_eur"),
        )
    )


def revenue_by_payment_method(sales: DataFrame) -> DataFrame:
    """Transactions, revenue and share per payment method, spelling-folded.

    ``'PIN'``, ``' pin '`` and ``'pin'`` are one method. The share divides
    by all clean sales; the window runs over the few aggregated rows only.
    """
    per_method = aggregate_sales(
        sales.withColumn("payment_method", normalize_label("payment_method")),
        ["payment_method"],
    )
    everything = Window.partitionBy()
    return per_method.select(
        "payment_method",
        F.col(COUNT).alias("transaction_count"),
        eur().alias("total_revenue_eur"),
        (F.col(COUNT) / F.sum(COUNT).over(everything)).alias("transaction_share"),
    )


def discount_cost_by_category(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Gross value at the charged price and discount given, per category.

    Only sales with price, quantity and discount are used. Products are
    computed exactly in decimals and rounded half up once, at the end.
    """
    used = sales.filter(
        F.col("unit_price_eur").isNotNull()
        & F.col("quantity").isNotNull()
        & F.col("discount_pct").isNotNull()
    )
    gross_cents = cents("unit_price_eur") * F.col("quantity").cast("long")
    given_cents = gross_cents.cast("decimal(20,0)") * F.col("discount_pct").cast(
        "decimal(18,8)"
    )
    per_product = used.groupBy("product_id").agg(
        F.sum(gross_cents).alias("_gross"),
        F.sum(given_cents).alias("_given"),
        F.count_if(F.col("discount_pct") > 0).alias("_discounted"),
        F.count(F.lit(1)).alias(COUNT),
    )
    per_category = (
        per_product.join(products.select("product_id", "category"), "product_id", "left")
        .groupBy("category")
        .agg(
            F.sum("_gross").alias("_gross"),
            F.sum("_given").alias("_given"),
            F.sum("_discounted").alias("_discounted"),
            F.sum(COUNT).alias(COUNT),
        )
    )
    gross_eur = cents_to_eur(F.col("_gross"))
    given_eur = F.round(F.col("_given") / F.lit(100), 2).cast("double")
    return per_category.select(
        "category",
        gross_eur.alias("gross_value_eur"),
        given_eur.alias("discount_given_eur"),
        F.col("_discounted").alias("discounted_transactions"),
        F.col(COUNT).alias("transaction_count"),
    ).withColumn(
        "discount_rate",
        F.when(
            F.col("gross_value_eur") != 0,
            F.col("discount_given_eur") / F.col("gross_value_eur"),
        ),
    )


def private_label_share_by_store(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Share of each store's revenue from private-label products."""
    pairs = store_product_totals(sales, products, ["is_private_label"])
    per_store = pairs.groupBy("store_id").agg(
        F.sum(CENTS).alias(CENTS),
        F.sum(F.when(F.col("is_private_label"), F.col(CENTS)).otherwise(F.lit(0))).alias(
            "_private"
        ),
    )
    return per_store.select(
        "store_id",
        eur().alias("total_revenue_eur"),
        eur("_private").alias("private_label_revenue_eur"),
        F.when(F.col(CENTS) != 0, F.col("_private") / F.col(CENTS)).alias(
            "private_label_share"
        ),
    )


def revenue_per_square_metre(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Stores with sales and a positive floor area, ranked by revenue per m².

    The ranking window has no partition key; it runs over one row per store
    of the fixed-size store master, after aggregation.
    """
    per_store = aggregate_sales(sales, ["store_id"]).join(
        stores.filter(F.col("floor_area_m2") > 0).select(
            "store_id", "store_name", "floor_area_m2"
        ),
        "store_id",
        "inner",
    )
    per_m2 = cents_to_eur(
        mean_cents_half_up(F.col(CENTS), F.col("floor_area_m2").cast("long"))
    )
    ranked = per_store.select(
        "store_id",
        "store_name",
        "floor_area_m2",
        eur().alias("total_revenue_eur"),
        per_m2.alias("revenue_per_m2"),
    )
    order = Window.orderBy(F.desc("revenue_per_m2"), F.asc("store_id"))
    return ranked.select(
        F.row_number().over(order).cast("int").alias("position"),
        "store_id",
        "store_name",
        "floor_area_m2",
        "total_revenue_eur",
        "revenue_per_m2",
    )


# English weekday names, Monday first.
WEEKDAY_NAMES = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")


def revenue_by_weekday(sales: DataFrame) -> DataFrame:
    """Transactions, revenue and mean ticket per ISO weekday (1 = Monday)."""
    dated = sales.filter(F.col("order_date").isNotNull()).withColumn(
        "weekday", (F.weekday("order_date") + 1).cast("int")
    )
    names = F.array(*[F.lit(n) for n in WEEKDAY_NAMES])
    return aggregate_sales(dated, ["weekday"]).select(
        "weekday",
        F.element_at(names, F.col("weekday")).alias("weekday_name"),
        F.col(COUNT).alias("transaction_count"),
        eur().alias("total_revenue_eur"),
        mean_eur().alias("avg_transaction_eur"),
    )


# Quantity bands of a basket line, lowest first: (label, lowest, highest).
QUANTITY_BANDS = (("1", 1, 1), ("2-3", 2, 3), ("4-6", 4, 6), ("7-10", 7, 10))


def store_basket_mix(sales: DataFrame) -> DataFrame:
    """Share of each store's sales per quantity band, to compare shopping missions.

    Sales with a NULL or out-of-band quantity fall in band ``other``. The
    share divides by the store's sales; the window runs over the few band
    rows of each store.
    """
    band = F.lit("other")
    for label, low, high in reversed(QUANTITY_BANDS):
        band = F.when(F.col("quantity").between(low, high), F.lit(label)).otherwise(band)
    per_band = aggregate_sales(sales.withColumn("quantity_band", band), ["store_id", "quantity_band"])
    store_total = F.sum(COUNT).over(Window.partitionBy("store_id"))
    return per_band.select(
        "store_id",
        "quantity_band",
        F.col(COUNT).alias("transaction_count"),
        eur().alias("total_revenue_eur"),
        (F.col(COUNT) / store_total).alias("transaction_share"),
    )
