"""Dashboard figures computed from the gold marts.

The marts are already small (one row per store, product, category or
month), so these are cheap global reductions and short series. Top-k uses
``orderBy().limit()``, which Spark runs as a distributed top-k.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.money import cents, cents_to_eur, mean_cents_half_up
from tillhouse.functions.text import format_amount


def dashboard_kpis(by_store: DataFrame) -> DataFrame:
    """Headline figures from the store mart, exactly one row.

    ``avg_transaction_eur`` is the dashboard's unweighted mean of the
    rounded store means; ``weighted_avg_transaction_eur`` divides the total
    by the number of transactions.
    """
    totals = by_store.agg(
        F.coalesce(F.sum(cents("total_revenue_eur")), F.lit(0)).alias("_c"),
        F.coalesce(F.sum("transaction_count"), F.lit(0)).cast("long").alias("_n"),
        F.count(F.lit(1)).alias("store_count"),
        F.sum(cents("avg_transaction_eur")).alias("_mean_c"),
        F.count("avg_transaction_eur").alias("_means"),
    )
    return totals.select(
        cents_to_eur(F.col("_c")).alias("total_revenue_eur"),
        F.col("_n").alias("transaction_count"),
        F.col("store_count").cast("long"),
        cents_to_eur(mean_cents_half_up(F.col("_mean_c"), F.col("_means"))).alias(
            "avg_transaction_eur"
        ),
        cents_to_eur(mean_cents_half_up(F.col("_c"), F.col("_n"))).alias(
            "weighted_avg_transaction_eur"
        ),
    )


def top_products(by_product: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` products with the highest revenue, positions 1..n."""
    order = [F.desc("total_revenue_eur"), F.asc_nulls_last("product_id")]
    top = by_product.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
        "product_id",
        "product_name",
        "category",
        "price_eur",
        "total_revenue_eur",
        "units_sold",
    )


def monthly_revenue_chart(by_month: DataFrame) -> DataFrame:
    """Monthly series with a two-digit month label, carrying the year."""
    order = Window.orderBy(F.asc_nulls_first("year"), F.asc_nulls_first("month"))
    return by_month.select(
        F.row_number().over(order).cast("int").alias("position"),
        "year",
        "month",
        F.when(F.col("month").isNotNull(), F.format_string("%02d", F.col("month"))).alias(
            "month_label"
        ),
        "total_revenue_eur",
    )


def category_revenue_share(by_category: DataFrame) -> DataFrame:
    """Each category's share of the revenue of all categories."""
    total = F.sum("total_revenue_eur").over(Window.partitionBy())
    return by_category.select(
        "category",
        "total_revenue_eur",
        F.when(total != 0, F.col("total_revenue_eur") / total).alias("revenue_share"),
    )


def store_revenue_bars(by_store: DataFrame) -> DataFrame:
    """Store revenue series, lowest total first."""
    order = Window.orderBy(F.asc("total_revenue_eur"), F.asc_nulls_last("store_id"))
    return by_store.select(
        F.row_number().over(order).cast("int").alias("position"),
        "store_id",
        "store_name",
        "total_revenue_eur",
    )


KPI_LABELS = {
    "total_revenue_eur": "Totale omzet",
    "transaction_count": "Aantal transacties",
    "store_count": "Aantal filialen",
    "avg_transaction_eur": "Gem. transactiebedrag",
}
TOP10_LABELS = {
    "product_name": "Product",
    "category": "Categorie",
    "price_eur": "Prijs (€)",
    "total_revenue_eur": "Omzet (€)",
    "units_sold": "Verkocht",
}


def dashboard_display_text(kpis: DataFrame, top: DataFrame) -> DataFrame:
    """The headline figures and the top products as the dashboard shows them.

    One row per figure: block, position, label, display_text. Amounts have a comma
    between thousands; the total is in whole euros.
    """
    texts = {
        "total_revenue_eur": format_amount("total_revenue_eur", 0, "€ "),
        "transaction_count": format_amount("transaction_count", 0),
        "store_count": F.col("store_count").cast("string"),
        "avg_transaction_eur": format_amount("avg_transaction_eur", 2, "€ "),
    }
    headline = [
        F.struct(F.lit(i).alias("position"), F.lit(KPI_LABELS[c]).alias("label"), text.alias("display_text"))
        for i, (c, text) in enumerate(texts.items(), 1)
    ]
    texts = {
        "product_name": F.col("product_name"),
        "category": F.col("category"),
        "price_eur": format_amount("price_eur"),
        "total_revenue_eur": format_amount("total_revenue_eur"),
        "units_sold": format_amount("units_sold", 0),
    }
    products = [
        F.struct("position", F.lit(TOP10_LABELS[c]).alias("label"), text.alias("display_text"))
        for c, text in texts.items()
    ]
    return kpis.select(F.lit("kpi").alias("block"), F.inline(F.array(*headline))).unionByName(
        top.select(F.lit("top10").alias("block"), F.inline(F.array(*products)))
    )
