"""Hand-checked results on a tiny CSV landing with every awkward case.

The rows below are made up for the test: repeated and keyless rows, an
unreadable year and flag, an impossible date, an unknown store and product,
and negative, missing and zero revenue.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tillhouse.operators import cleaning, dashboard, marts
from tillhouse.sources.files import read_csv
from tillhouse.specs import RAW_PRODUCTS_DDL, RAW_STORES_DDL

STORES_CSV = """store_id,store_name,city,format,opening_year,floor_area_m2
ST001,Shop Delft Oost,Delft,Superstore,2001,1200
ST001,Shop Delft Oost,Delft,Superstore,2001,1200
ST002,Shop Den Bosch West,Den,Buurtwinkel,n/a,450
ST003,Shop Zwolle Zuid,Zwolle,Stadswinkel,2010,800
,Shop Nowhere,Nowhere,Superstore,1999,500
"""

PRODUCTS_CSV = """product_id,product_name,category,price_eur,is_private_label,weight_gram
PR0001,Milk,Dairy,2.00,True,1000
PR0002,"Baker's loaf",Bread & Pastry,3.00,False,750
PR0003,Butter,Dairy,4.00,maybe,250
,Ghost,Dairy,1.00,False,100
"""

SALES_CSV = """transaction_id,order_date,store_id,product_id,quantity,unit_price_eur,discount_pct,revenue_eur,payment_method,file_id,received_at
TX01,2024-01-05,ST001,PR0001,5,2.00,0,10.00,pin,1,2024-01-06 01:00:00
TX01,2024-01-05,ST001,PR0001,5,2.00,0,10.00,pin,1,2024-01-06 01:00:00
TX02,2024-01-31,ST001,PR0002,1,3.00,0.15,2.55,cash,1,2024-02-01 01:00:00
TX03,2024-02-29,ST002,PR0002,10,3.00,0,30.00,app,2,2024-03-01 01:00:00
TX04,2024-02-30,ST002,PR0001,1,2.00,0,2.00,pin,2,2024-03-01 01:00:00
TX05,2025-01-02,ST999,PR0001,2,2.00,0,4.00,pin,3,2025-01-03 01:00:00
TX06,2024-02-01,ST002,PR9999,1,1.00,1.0,0.00,pin,2,2024-02-02 01:00:00
TX07,2024-03-01,ST001,PR0001,1,2.00,0,-2.00,pin,4,2024-03-02 01:00:00
TX08,2024-03-01,ST001,PR0001,1,2.00,0,,pin,4,2024-03-02 01:00:00
,2024-03-01,ST001,PR0001,1,2.00,0,2.00,pin,4,2024-03-02 01:00:00
"""

SALES_DDL = (
    "transaction_id string, order_date string, store_id string, product_id string, "
    "quantity string, unit_price_eur string, discount_pct string, revenue_eur string, "
    "payment_method string, file_id bigint, received_at timestamp_ntz"
)


@pytest.fixture(scope="module")
def landing(spark):
    folder = tempfile.mkdtemp(prefix="tillhouse-edge-")
    frames = {}
    for name, text, ddl in (
        ("stores", STORES_CSV, RAW_STORES_DDL),
        ("products", PRODUCTS_CSV, RAW_PRODUCTS_DDL),
        ("sales", SALES_CSV, SALES_DDL),
    ):
        path = os.path.join(folder, f"{name}.csv")
        with open(path, "w", encoding="utf-8") as fh:
            fh.write(text)
        frames[name] = read_csv(spark, path, ddl)
    return frames


@pytest.fixture(scope="module")
def silver(landing):
    return (
        cleaning.clean_sales(landing["sales"]),
        cleaning.clean_stores(landing["stores"]),
        cleaning.clean_products(landing["products"]),
    )


def test_cleaning_keeps_the_right_rows(landing, silver):
    sales, stores, products = silver
    assert sorted(r.transaction_id for r in sales.collect()) == [
        "TX01", "TX02", "TX03", "TX04", "TX05", "TX06"
    ]
    by_id = {r.store_id: r for r in stores.collect()}
    assert set(by_id) == {"ST001", "ST002", "ST003"}
    assert by_id["ST002"].opening_year is None and by_id["ST001"].floor_area_m2 == 1200
    flags = {r.product_id: r.is_private_label for r in products.collect()}
    assert flags == {"PR0001": True, "PR0002": False, "PR0003": None}
    tx04 = [r for r in sales.collect() if r.transaction_id == "TX04"][0]
    assert tx04.order_date is None and tx04.year is None
    assert len({r.ingested_at for r in sales.collect()}) == 1


def test_revenue_by_store(silver):
    sales, stores, _ = silver
    rows = [
        (r.store_id, r.total_revenue_eur, r.transaction_count, r.avg_transaction_eur)
        for r in marts.revenue_by_store(sales, stores).collect()
    ]
    # ST001's mean is exactly 6.275, which must round half up.
    assert rows == [("ST002", 32.0, 3, 10.67), ("ST001", 12.55, 2, 6.28), ("ST999", 4.0, 1, 4.0)]


def test_revenue_by_category(silver):
    sales, _, products = silver
    rows = [
        (r.category, r.total_revenue_eur, r.units_sold, r.product_count)
        for r in marts.revenue_by_category(sales, products).collect()
    ]
    assert rows == [("Bread & Pastry", 32.55, 11, 1), ("Dairy", 16.0, 8, 1), (None, 0.0, 1, 1)]


def test_revenue_by_month(silver):
    sales, _, _ = silver
    rows = [tuple(r) for r in marts.revenue_by_month(sales).collect()]
    assert rows == [
        (None, None, 2.0, 1),
        (2024, 1, 12.55, 2),
        (2024, 2, 30.0, 2),
        (2025, 1, 4.0, 1),
    ]


def test_revenue_by_product(silver):
    sales, _, products = silver
    rows = [
        (r.product_id, r.total_revenue_eur, r.units_sold)
        for r in marts.revenue_by_product(sales, products).collect()
    ]
    assert rows == [("PR0002", 32.55, 11), ("PR0001", 16.0, 8), ("PR9999", 0.0, 1)]


def test_dashboard_kpis(silver):
    sales, stores, _ = silver
    kpi = dashboard.dashboard_kpis(marts.revenue_by_store(sales, stores)).collect()[0]
    assert (kpi.total_revenue_eur, kpi.transaction_count, kpi.store_count) == (48.55, 6, 3)
    assert kpi.avg_transaction_eur == 6.98 and kpi.weighted_avg_transaction_eur == 8.09


def test_rejections_and_losses_explain_every_row(landing):
    rejected = cleaning.sales_rejections(landing["sales"]).collect()
    reasons = sorted((r.transaction_id or "", r.reason) for r in rejected)
    assert reasons == [
        ("", "null_key"),
        ("TX01", "duplicate"),
        ("TX07", "invalid_revenue"),
        ("TX08", "invalid_revenue"),
    ]
    losses = {
        (r.table_name, r.reason): r.rows
        for r in cleaning.cleaning_losses(
            landing["stores"], landing["products"], landing["sales"]
        ).collect()
    }
    assert losses == {
        ("stores", "null_key"): 1,
        ("stores", "duplicate_key"): 1,
        ("products", "null_key"): 1,
        ("products", "duplicate_key"): 0,
        ("sales", "null_key"): 1,
        ("sales", "duplicate_key"): 1,
        ("sales", "invalid_revenue"): 2,
    }


def test_empty_input_gives_empty_marts_and_zero_kpis(spark, landing):
    sales = cleaning.clean_sales(landing["sales"].limit(0))
    stores = cleaning.clean_stores(landing["stores"])
    assert marts.revenue_by_store(sales, stores).count() == 0
    kpi = dashboard.dashboard_kpis(marts.revenue_by_store(sales, stores)).collect()[0]
    assert (kpi.total_revenue_eur, kpi.transaction_count, kpi.store_count) == (0.0, 0, 0)
    assert kpi.avg_transaction_eur is None and kpi.weighted_avg_transaction_eur is None


def test_hot_group_of_copies_is_kept_whole(spark):
    """A transaction delivered 250,000 times gives 249,999 duplicate rows."""
    # Made-up till row for the test, repeated as a hot group of copies.
    values = ["TXHOT", "2024-05-01", "ST001", "PR0001", "2", "2.00", "0", "4.00", "pin"]
    names = [f.split()[0] for f in SALES_DDL.split(", ")]
    hot = spark.range(250_001).select(
        F.when(F.col("id") == 0, F.lit("TXOTHER")).otherwise(F.lit(values[0])).alias(names[0]),
        *[F.lit(v).alias(n) for v, n in zip(values[1:], names[1:9])],
        F.lit(7).cast("long").alias("file_id"),
        F.lit("2024-05-02 01:00:00").cast("timestamp_ntz").alias("received_at"),
    )
    rejected = cleaning.sales_rejections(hot)
    counts = {r.reason: r["count"] for r in rejected.groupBy("reason").count().collect()}
    assert counts == {"duplicate": 249_999}
    assert cleaning.clean_sales(hot).count() == 2
