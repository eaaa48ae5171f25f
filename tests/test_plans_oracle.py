"""Layer refreshes, catalog, app orders and exports agree with reference SQL."""

from __future__ import annotations

import pytest

from tillhouse.operators import analytics_sql, assortment_sql, cleaning, history_sql, marts_sql
from tillhouse.plans import jobs, layers, layers_sql
from tillhouse.session import new_run_root
from tillhouse.sources import app_orders_sql
from tillhouse.sources.files import table_path, write_csv
from tillhouse.sources.raw import Landing
from tests.oracle import assert_same_rows

CASES = [
    (jobs.land_raw_to_bronze_job, layers_sql.LAND_RAW_TO_BRONZE_SQL, ()),
    (jobs.refresh_silver_job, layers_sql.REFRESH_SILVER_SQL, ()),
    (jobs.refresh_gold_job, layers_sql.REFRESH_GOLD_SQL, ()),
    (jobs.full_refresh_job, layers_sql.FULL_REFRESH_SQL, ()),
    (jobs.platform_health_report_job, layers_sql.PLATFORM_HEALTH_SQL, ("detail",)),
    (jobs.export_gold_csv_job, layers_sql.EXPORT_GOLD_CSV_SQL, ()),
    (jobs.register_catalog_job, layers_sql.REGISTER_CATALOG_SQL, ()),
    (jobs.list_catalog_tables_job, layers_sql.LIST_CATALOG_TABLES_SQL, ()),
    (jobs.table_access_report_job, layers_sql.TABLE_ACCESS_REPORT_SQL, ()),
    (jobs.ingest_app_orders_json_job, app_orders_sql.INGEST_APP_ORDERS_SQL, ()),
    (jobs.unified_channel_sales_job, app_orders_sql.UNIFIED_CHANNEL_SALES_SQL, ()),
    (jobs.enforce_table_schema_job, app_orders_sql.ENFORCE_TABLE_SCHEMA_SQL, ()),
]


@pytest.mark.parametrize("job,sql,ignore", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_folder", "odd_folder"])
def test_job_matches_reference_sql(spark, request, which, job, sql, ignore):
    folder = request.getfixturevalue(which)
    assert_same_rows(job(spark, folder), folder, sql, ignore=ignore)


ADDED = [
    (jobs.sales_version_history_job, history_sql.SALES_VERSION_HISTORY_SQL),
    (jobs.product_uptake_by_store_job, assortment_sql.PRODUCT_UPTAKE_BY_STORE_SQL),
    (jobs.assortment_gaps_job, assortment_sql.ASSORTMENT_GAPS_SQL),
    (jobs.store_sales_gaps_job, assortment_sql.STORE_SALES_GAPS_SQL),
    (jobs.channel_mix_by_store_month_job, app_orders_sql.CHANNEL_MIX_BY_STORE_MONTH_SQL),
    (jobs.store_basket_mix_job, marts_sql.STORE_BASKET_MIX_SQL),
    (jobs.product_price_elasticity_job, analytics_sql.PRODUCT_PRICE_ELASTICITY_SQL),
]


@pytest.mark.parametrize("job,sql", ADDED, ids=[c[0].__name__ for c in ADDED])
@pytest.mark.parametrize("which", ["small_folder", "odd_folder"])
def test_added_job_matches_reference_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same_rows(job(spark, folder), folder, sql)


def test_display_text_formats_the_figures(spark, odd_folder):
    rows = jobs.dashboard_display_text_job(spark, odd_folder).collect()
    text = {(r.block, r.position, r.label): r.display_text for r in rows}
    (kpi,) = jobs.dashboard_kpis_job(spark, odd_folder).collect()
    assert text["kpi", 1, "Totale omzet"] == f"€ {kpi.total_revenue_eur:,.0f}"
    assert text["kpi", 2, "Aantal transacties"] == f"{kpi.transaction_count:,}"
    assert text["kpi", 3, "Aantal filialen"] == str(kpi.store_count)
    assert text["kpi", 4, "Gem. transactiebedrag"] == f"€ {kpi.avg_transaction_eur:,.2f}"
    top = jobs.top10_products_job(spark, odd_folder).collect()
    assert len(text) == len(rows) == 4 + 5 * len(top)
    for r in top:
        assert text["top10", r.position, "Product"] == r.product_name
        price = None if r.price_eur is None else f"{r.price_eur:,.2f}"
        assert text["top10", r.position, "Prijs (€)"] == price
        assert text["top10", r.position, "Verkocht"] == f"{r.units_sold:,}"


def test_refresh_from_csv_gives_the_tables_of_the_parquet_refresh(spark, odd_folder):
    raw = Landing(spark, odd_folder)
    # Made-up names with everything that a CSV file treats specially.
    names = ['a "quoted", name', "line\r\nbreak\n\rx", " padded ", "", "007", "\\", '\\"', "'", "NULL"]
    odd = spark.createDataFrame([(f"ST9{i}", n) for i, n in enumerate(names)], "store_id string, store_name string")
    stores = raw.stores.unionByName(odd, allowMissingColumns=True)
    exports, root = new_run_root(spark, "exports"), new_run_root(spark, "test-csv")
    write_csv(stores, f"{exports}/stores")
    write_csv(raw.products, f"{exports}/products")
    write_csv(raw.transactions.repartition(3), f"{exports}/sales")
    raw._frames["raw_stores"] = stores
    report = layers.refresh_from_csv(spark, exports, root).collect()
    expected = new_run_root(spark, "test-parquet")
    layers.full_refresh(spark, raw, expected).collect()
    assert len(report) == 10
    for r in report:
        got, want = (spark.read.parquet(table_path(x, r.layer, r.table_name)).drop("ingested_at") for x in (root, expected))
        assert got.dtypes == want.dtypes and r.row_count == want.count()
        assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


def test_withdrawn_files_bring_older_versions_back(spark, odd_folder):
    raw = Landing(spark, odd_folder).transactions
    columns = [c for c in cleaning.SALES_COLUMNS if c != "ingested_at"]

    def silver(rows):
        return {r.transaction_id: tuple(r) for r in cleaning.clean_sales(rows).select(*columns).collect()}

    ids = raw.select("file_id").distinct().filter("file_id % 3 = 0")
    before, after = silver(raw), silver(raw.filter("file_id % 3 <> 0"))
    at = columns.index("revenue_eur")
    expected = {}
    for key in before.keys() | after.keys():
        old, new = before.get(key), after.get(key)
        if old != new:
            change = "removed" if new is None else "restored" if old is None else "replaced"
            expected[key] = (change, old and old[at], new and new[at])
    got = jobs.withdraw_landing_files_job(spark, odd_folder, ids).collect()
    assert {r.transaction_id: tuple(r)[1:] for r in got} == expected
    assert {c for c, *_ in expected.values()} >= {"removed", "replaced"}
    assert jobs.withdraw_landing_files_job(spark, odd_folder, ids.limit(0)).count() == 0
