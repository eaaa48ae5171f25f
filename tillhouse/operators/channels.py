"""One sales table across channels: tills and the app."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.cleaning import SALE_VALUE_COLUMNS

CHANNEL_COLUMNS = ["channel", "transaction_id", *SALE_VALUE_COLUMNS, "year", "month"]


def clean_app_sales(app_rows: DataFrame) -> DataFrame:
    """Parsed app rows with an id and valid revenue, the last line per id.

    Of rows sharing a transaction id, the one with the greatest
    (file_id, line_no) is kept.
    """
    usable = app_rows.filter(
        F.col("transaction_id").isNotNull() & F.coalesce(F.col("revenue_eur") >= 0, F.lit(False))
    )
    w = Window.partitionBy("transaction_id").orderBy(F.desc("file_id"), F.desc("line_no"))
    return usable.withColumn("_r", F.row_number().over(w)).filter("_r = 1").drop("_r")


def unified_channel_sales(till_sales: DataFrame, app_rows: DataFrame) -> DataFrame:
    """Clean till sales and clean app sales in one table, with a channel.

    Equal ids in different channels stay separate rows.
    """
    till = till_sales.select(F.lit("till").alias("channel"), "transaction_id", *SALE_VALUE_COLUMNS)
    app = clean_app_sales(app_rows).select(
        F.lit("app").alias("channel"), "transaction_id", *SALE_VALUE_COLUMNS
    )
    both = till.unionByName(app)
    return both.withColumns(
        {"year": F.year("order_date"), "month": F.month("order_date")}
    ).select(*CHANNEL_COLUMNS)


def channel_mix_by_store_month(unified: DataFrame) -> DataFrame:
    """Per store and month: till and app revenue and transactions, and the app share.

    Input is the unified channel table; rows without an order date are left
    out. Money is summed in cents and the app share is of revenue.
    """
    from tillhouse.functions.money import cents, cents_to_eur

    dated = unified.filter(F.col("order_date").isNotNull())
    is_app = F.col("channel") == "app"
    per = dated.groupBy("store_id", "year", "month").agg(
        F.sum(F.when(~is_app, cents("revenue_eur")).otherwise(F.lit(0))).alias("_till"),
        F.sum(F.when(is_app, cents("revenue_eur")).otherwise(F.lit(0))).alias("_app"),
        F.count_if(~is_app).alias("till_transactions"),
        F.count_if(is_app).alias("app_transactions"),
    )
    total = F.col("_till") + F.col("_app")
    return per.select(
        "store_id",
        "year",
        "month",
        cents_to_eur(F.col("_till")).alias("till_revenue_eur"),
        cents_to_eur(F.col("_app")).alias("app_revenue_eur"),
        F.col("till_transactions").cast("long"),
        F.col("app_transactions").cast("long"),
        F.when(total != 0, F.col("_app") / total).alias("app_revenue_share"),
    )
