"""Platform behaviour: health states, restarts, idempotent catalog, generator, plans."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import os

from pyspark.sql import functions as F

from tillhouse.operators import cleaning, dashboard, enrich, marts, quality
from tillhouse.plans import catalog, incremental, layers
from tillhouse.session import new_run_root
from tillhouse.sources.files import table_path
from tillhouse.sources.raw import Landing


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_health_states(spark, small_folder):
    landing = Landing(spark, small_folder)
    root = new_run_root(spark, "test-health")
    layers.full_refresh(spark, landing, root).collect()
    report = {(r.layer, r.table_name): r for r in quality.platform_health_report(spark, root).collect()}
    assert all(r.status == "OK" and r.healthy for r in report.values())
    # A zero-row table is EMPTY and the platform stays healthy.
    month = table_path(root, "gold", "revenue_by_month")
    spark.read.parquet(month).limit(0).write.mode("overwrite").parquet(month)
    # A data file that is not Parquet makes its table unreadable.
    stores = table_path(root, "silver", "stores").replace("file:", "")
    with open(os.path.join(stores, "part-99999-broken.parquet"), "wb") as fh:
        fh.write(b"this is not a parquet file")  # made up for the test
    report = {(r.layer, r.table_name): r for r in quality.platform_health_report(spark, root).collect()}
    assert report[("gold", "revenue_by_month")].status == "EMPTY"
    assert report[("silver", "stores")].status == "ERROR"
    assert report[("silver", "stores")].row_count == 0
    assert len(report[("silver", "stores")].detail) <= 80
    assert report[("silver", "sales")].status == "OK"
    assert not report[("silver", "sales")].healthy

    bare = new_run_root(spark, "test-health-bare")
    layers.land_raw_to_bronze(spark, landing, bare).collect()
    os.makedirs(table_path(bare, "gold", "revenue_by_store").replace("file:", ""))
    statuses = {(r.layer, r.table_name): r.status for r in quality.platform_health_report(spark, bare).collect()}
    assert statuses[("bronze", "sales")] == "OK"
    assert statuses[("gold", "revenue_by_store")] == "ERROR"
    assert statuses[("silver", "sales")] == "ERROR"


def test_full_refresh_rerun_gives_same_tables(spark, small_folder):
    landing = Landing(spark, small_folder)
    root = new_run_root(spark, "test-rerun")
    first = sorted(tuple(r) for r in layers.full_refresh(spark, landing, root).collect())
    before = spark.read.parquet(table_path(root, "gold", "revenue_by_store")).collect()
    second = sorted(tuple(r) for r in layers.full_refresh(spark, landing, root).collect())
    after = spark.read.parquet(table_path(root, "gold", "revenue_by_store")).collect()
    assert first == second and len(first) == 10
    assert sorted(map(str, before)) == sorted(map(str, after))


def test_incremental_load_survives_stops(spark, small_folder):
    landing = Landing(spark, small_folder)
    root = new_run_root(spark, "test-incremental")
    incremental.incremental_sales_upsert(spark, landing, root, days_per_batch=40, max_batches=1)
    incremental.incremental_sales_upsert(spark, landing, root, days_per_batch=25, max_batches=2)
    final = incremental.incremental_sales_upsert(spark, landing, root, days_per_batch=90)
    cols = [c for c in cleaning.SALES_COLUMNS if c != "ingested_at"]
    expected = cleaning.clean_sales(landing.transactions).select(*cols)
    got = final.select(*cols)
    assert got.exceptAll(expected).isEmpty() and expected.exceptAll(got).isEmpty()
    again = incremental.incremental_sales_upsert(spark, landing, root)
    assert again.count() == final.count()


def test_catalog_registration_is_idempotent(spark, small_folder):
    landing = Landing(spark, small_folder)
    root = new_run_root(spark, "test-catalog")
    layers.full_refresh(spark, landing, root).collect()
    first = sorted(tuple(r) for r in catalog.register_catalog(spark, landing.catalog_entries, root).collect())
    second = sorted(tuple(r) for r in catalog.register_catalog(spark, landing.catalog_entries, root).collect())
    assert first == second
    spark.range(1).createOrReplaceTempView("not_a_platform_table")
    listing = {r.schema_name: r for r in catalog.list_catalog_tables(spark, landing.catalog_entries).collect()}
    assert "not_a_platform_table" not in listing["retail"].table_names
    assert listing["analytics"].table_count == 4


def test_names_and_comments_are_taken_literally(spark, small_folder):
    root = new_run_root(spark, "test-quoting")
    path = f"{root}/odd"
    spark.range(3).write.parquet(path)
    # Made-up reserved-word names and a comment full of SQL punctuation.
    comment = "it's; DROP TABLE x; -- \"quoted\""
    catalog.create_schema(spark, "from", f"{root}/from.db", comment)
    catalog.register_table(spark, "from", "select", path, comment)
    catalog.register_table(spark, "from", "select", path, comment)
    name = catalog.quote_identifier("from", "select")
    assert spark.table(name).count() == 3
    assert spark.catalog.getTable(name).description == comment


def test_plans_stay_in_the_jvm_and_aggregate_before_joining(spark, small_folder):
    landing = Landing(spark, small_folder)
    sales = cleaning.clean_sales(landing.transactions)
    stores = cleaning.clean_stores(landing.stores)
    products = cleaning.clean_products(landing.products)
    cleaned = _plan(sales)
    assert "EvalPython" not in cleaned and "ArrowEval" not in cleaned
    assert "WindowGroupLimit" in cleaned
    assert "Join" not in _plan(marts.revenue_by_month(sales))
    by_store = _plan(marts.revenue_by_store(sales, stores))
    assert "BroadcastHashJoin" in by_store
    top = _plan(dashboard.top_products(marts.revenue_by_product(sales, products)))
    assert "TakeOrderedAndProject" in top
    raw = spark.read.parquet(f"{small_folder}/raw_transactions.parquet")
    scan = _plan(raw.select("store_id").filter(F.col("store_id") == "ST001"))
    assert "PushedFilters: [IsNotNull(store_id), EqualTo(store_id,ST001)]" in scan
    assert "ReadSchema: struct<store_id:string>" in scan
    spread = _plan(landing.transactions.select("store_id").filter(F.col("store_id") == "ST001"))
    assert "EqualTo(store_id,ST001)" in spread
    assert "BroadcastHashJoin" in _plan(enrich.enrich_sales(sales, stores, products))


def test_results_do_not_depend_on_partition_count(spark, odd_folder):
    from tillhouse.plans import jobs

    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for partitions in ("3", "11"):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            inputs = jobs.CleanInputs(spark, odd_folder)
            by_store = marts.revenue_by_store(inputs.sales, inputs.stores).collect()
            pct = sorted(map(str, jobs.store_ticket_percentiles_job(spark, odd_folder).collect()))
            results.append(([tuple(r) for r in by_store], pct))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]


def test_enrich_keeps_every_sale_once(spark, odd_folder):
    landing = Landing(spark, odd_folder)
    sales = cleaning.clean_sales(landing.transactions)
    enriched = enrich.enrich_sales(
        sales, cleaning.clean_stores(landing.stores), cleaning.clean_products(landing.products)
    )
    assert enriched.count() == sales.count()
    assert enriched.select("transaction_id").distinct().count() == sales.count()
