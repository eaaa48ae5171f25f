"""Platform health: table checks, freshness and cross-mart consistency."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.money import cents, cents_to_eur
from tillhouse.functions.time import hours_between, ntz_literal
from tillhouse.session import run_together
from tillhouse.sources.files import read_table, table_path
from tillhouse.specs import platform_tables

HEALTH_SCHEMA = (
    "layer string, table_name string, status string, row_count bigint, detail string, "
    "healthy boolean"
)
DETAIL_LIMIT = 80


def check_table(spark: SparkSession, path: str, newest: str | None = None) -> tuple[str, int, str]:
    """(status, rows, detail) of one table: ERROR, EMPTY or OK.

    Missing folders, folders without data files and unreadable files are
    ERROR with the error message cut to 80 characters. One aggregate per
    table counts the rows (and, if asked, the newest value of a column).
    """
    try:
        df = read_table(spark, path)
        measures = [F.count(F.lit(1)).alias("rows")]
        if newest and newest in df.columns:
            measures.append(F.max(newest).cast("string").alias("newest"))
        row = df.agg(*measures).collect()[0]
    except Exception as exc:  # every failure of one table is reported, not raised
        message = str(exc).strip().splitlines()[0] if str(exc).strip() else type(exc).__name__
        return "ERROR", 0, message[:DETAIL_LIMIT]
    rows = int(row["rows"])
    if rows == 0:
        return "EMPTY", 0, "table has no rows"
    detail = f"newest ingested_at {row['newest']}" if "newest" in row.asDict() else f"{rows} rows"
    return "OK", rows, detail[:DETAIL_LIMIT]


def platform_health_report(spark: SparkSession, root: str) -> DataFrame:
    """One row per expected table; healthy when no table is in ERROR.

    EMPTY tables are reported but do not make the platform unhealthy. The
    ten checks are independent and run as concurrent jobs; a failure of one
    is caught inside its own check.
    """
    tables = platform_tables()

    def check(layer: str, name: str):
        newest = "ingested_at" if (layer, name) == ("silver", "sales") else None
        return check_table(spark, table_path(root, layer, name), newest)

    results = run_together(
        {f"{layer}.{name}": (lambda layer=layer, name=name: check(layer, name)) for layer, name in tables}
    )
    checks = [(layer, name, *results[f"{layer}.{name}"]) for layer, name in tables]
    healthy = all(c[2] != "ERROR" for c in checks)
    return spark.createDataFrame([(*c, healthy) for c in checks], HEALTH_SCHEMA)


def sales_freshness_check(
    raw: DataFrame, as_of: _dt.datetime, max_age_hours: float
) -> DataFrame:
    """Whether the newest received till data is at most ``max_age_hours`` old."""
    from tillhouse.functions.parse import parse_iso_date

    latest = raw.agg(
        F.max("received_at").alias("latest_received_at"),
        F.max(parse_iso_date("order_date")).alias("latest_order_date"),
    )
    age = hours_between(F.col("latest_received_at"), ntz_literal(as_of)).alias("age_hours")
    return latest.select(
        "latest_received_at", "latest_order_date", age
    ).withColumn(
        "is_fresh",
        F.coalesce(F.col("age_hours") <= F.lit(float(max_age_hours)), F.lit(False)),
    )


def mart_consistency_check(
    by_store: DataFrame, by_category: DataFrame, by_month: DataFrame, by_product: DataFrame
) -> DataFrame:
    """The four marts agree on transactions, units and revenue.

    Revenue checks allow half a cent per mart row on both sides, the most
    that rounding each row can explain.
    """

    def sums(df: DataFrame, tag: str) -> DataFrame:
        cols = df.columns
        measures = [
            F.sum(cents("total_revenue_eur")).alias("c"),
            F.count(F.lit(1)).alias("n"),
        ]
        measures.append(
            F.sum("transaction_count").alias("t") if "transaction_count" in cols else F.lit(None).cast("long").alias("t")
        )
        measures.append(
            F.coalesce(F.sum("units_sold"), F.lit(0)).alias("u")
            if "units_sold" in cols
            else F.lit(None).cast("long").alias("u")
        )
        return df.agg(*measures).select(F.lit(tag).alias("mart"), "c", "n", "t", "u")

    totals = (
        sums(by_store, "store")
        .unionByName(sums(by_category, "category"))
        .unionByName(sums(by_month, "month"))
        .unionByName(sums(by_product, "product"))
    )
    pivot = totals.groupBy().pivot("mart", ["store", "category", "month", "product"]).agg(
        F.first("c").alias("c"), F.first("n").alias("n"), F.first("t").alias("t"), F.first("u").alias("u")
    )

    def count_check(name: str, left: str, right: str, measure: str):
        lv, rv = F.col(f"{left}_{measure}"), F.col(f"{right}_{measure}")
        return F.struct(
            F.lit(name).alias("check_name"),
            F.coalesce(lv, F.lit(0)).cast("double").alias("left_value"),
            F.coalesce(rv, F.lit(0)).cast("double").alias("right_value"),
            (F.coalesce(lv, F.lit(0)) == F.coalesce(rv, F.lit(0))).alias("passed"),
        )

    def revenue_check(name: str, left: str, right: str):
        lc = F.coalesce(F.col(f"{left}_c"), F.lit(0))
        rc = F.coalesce(F.col(f"{right}_c"), F.lit(0))
        rows = F.coalesce(F.col(f"{left}_n"), F.lit(0)) + F.coalesce(F.col(f"{right}_n"), F.lit(0))
        return F.struct(
            F.lit(name).alias("check_name"),
            cents_to_eur(lc).alias("left_value"),
            cents_to_eur(rc).alias("right_value"),
            # |difference| in cents <= 0.5 cent per row, compared in half cents.
            (F.abs(lc - rc) * 2 <= rows).alias("passed"),
        )

    checks = F.array(
        count_check("store_vs_month_transactions", "store", "month", "t"),
        count_check("category_vs_product_units", "category", "product", "u"),
        revenue_check("store_vs_month_revenue", "store", "month"),
        revenue_check("category_vs_product_revenue", "category", "product"),
        revenue_check("store_vs_category_revenue", "store", "category"),
    )
    return pivot.select(F.explode(checks).alias("c")).select("c.*")
