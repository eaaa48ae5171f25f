"""Runnable jobs: each takes a session and a landing folder of raw tables.

A job reads the raw tables it needs from the landing folder, runs its
operators, writes the tables its step produces into a fresh run folder
under the cluster's shared folder, and returns the result as a lazy
DataFrame (read back from what it wrote, where it writes).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators import analytics, assortment, audits, cleaning, dashboard, enrich, marts, quality
from tillhouse.operators import anonymity, baskets, duplicates, inspection
from tillhouse.operators import channels, history, levels, models, sketches, synthetic
from tillhouse.plans import catalog, export, gold_upkeep, incremental, layers
from tillhouse.sources import app_orders, contracts
from tillhouse.specs import SALES
from tillhouse.streaming import bronze, daily, lateness, silence, visits
from tillhouse.streaming import silver as streaming_silver
from tillhouse.streaming import sources as streaming_sources
from tillhouse.session import new_run_root, platform_root, run_timestamp
from tillhouse.sources.files import overwrite_table, read_table, stored, table_path
from tillhouse.sources.raw import Landing, raw_path


class CleanInputs:
    """Silver sales, stores and products computed from a landing folder.

    The frames are lazy; each job that uses them plans its own single pass.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.landing = Landing(spark, folder)
        self.at = run_timestamp()

    @property
    def sales(self) -> DataFrame:
        return cleaning.clean_sales(self.landing.transactions, self.at)

    @property
    def stores(self) -> DataFrame:
        return cleaning.clean_stores(self.landing.stores, self.at)

    @property
    def products(self) -> DataFrame:
        return cleaning.clean_products(self.landing.products, self.at)

    def enriched(self) -> DataFrame:
        return enrich.enrich_sales(self.sales, self.stores, self.products)


def _write_and_read(spark: SparkSession, df: DataFrame, label: str, layer: str, name: str) -> DataFrame:
    """Writes ``df`` as ``layer/name`` in a fresh run folder and returns it read back."""
    root = new_run_root(spark, label)
    path = table_path(root, layer, name)
    overwrite_table(df, path)
    return read_table(spark, path)


# ------------------------------------------------------------- cleaning


def clean_stores_job(spark: SparkSession, folder: str) -> DataFrame:
    """Writes silver stores from the raw store master and returns it."""
    df = CleanInputs(spark, folder).stores
    return _write_and_read(spark, df, "clean-stores", "silver", "stores")


def clean_products_job(spark: SparkSession, folder: str) -> DataFrame:
    """Writes silver products from the raw product master and returns it."""
    df = CleanInputs(spark, folder).products
    return _write_and_read(spark, df, "clean-products", "silver", "products")


def clean_sales_job(spark: SparkSession, folder: str) -> DataFrame:
    """Writes silver sales from the raw till rows and returns it."""
    df = CleanInputs(spark, folder).sales
    return _write_and_read(spark, df, "clean-sales", "silver", "sales")


def repair_sales_ids_job(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all sales with repaired store and product ids, and lists those that changed."""
    inputs = CleanInputs(spark, folder)
    repaired = cleaning.repair_sale_ids(inputs.sales, inputs.stores, inputs.products)
    repaired = _write_and_read(spark, repaired, "repaired", "silver", "sales_repaired")
    same = F.col("store_id").eqNullSafe(F.col("received_store_id")) & F.col("product_id").eqNullSafe(F.col("received_product_id"))
    return repaired.filter(~same).select(
        "transaction_id", "received_store_id", "store_id", "received_product_id", "product_id", "revenue_eur"
    )


def enrich_sales_job(spark: SparkSession, folder: str) -> DataFrame:
    """Clean sales with their store and product attributes."""
    return CleanInputs(spark, folder).enriched()


# ---------------------------------------------------------------- gold


def _gold_job(spark: SparkSession, folder: str, name: str, order: list) -> DataFrame:
    """Builds one gold mart from the landing folder, writes it and returns it in mart order."""
    inputs = CleanInputs(spark, folder)
    mart = layers.gold_mart(name, inputs.sales, inputs.stores, inputs.products)
    return _write_and_read(spark, mart, name.replace("_", "-"), "gold", name).orderBy(*order)


def revenue_by_store_job(spark: SparkSession, folder: str) -> DataFrame:
    """Gold revenue per store, written and read back, highest total first."""
    order = [F.desc("total_revenue_eur"), F.asc_nulls_last("store_id")]
    return _gold_job(spark, folder, "revenue_by_store", order)


def revenue_by_category_job(spark: SparkSession, folder: str) -> DataFrame:
    """Gold revenue per category, written and read back, highest total first."""
    order = [F.desc("total_revenue_eur"), F.asc_nulls_last("category")]
    return _gold_job(spark, folder, "revenue_by_category", order)


def revenue_by_month_job(spark: SparkSession, folder: str) -> DataFrame:
    """Gold revenue per calendar month, written and read back, in time order."""
    order = [F.asc_nulls_first("year"), F.asc_nulls_first("month")]
    return _gold_job(spark, folder, "revenue_by_month", order)


def revenue_by_product_job(spark: SparkSession, folder: str) -> DataFrame:
    """Gold revenue per product, written and read back, highest total first."""
    order = [F.desc("total_revenue_eur"), F.asc_nulls_last("product_id")]
    return _gold_job(spark, folder, "revenue_by_product", order)


# ------------------------------------------------------ analysis marts


def revenue_by_store_month_job(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue and transactions per store and calendar month."""
    return marts.revenue_by_store_month(CleanInputs(spark, folder).sales)


def revenue_by_store_category_job(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, units and transactions per store and product category."""
    inputs = CleanInputs(spark, folder)
    return marts.revenue_by_store_category(inputs.sales, inputs.products)


def revenue_by_format_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stores with sales, revenue, transactions and mean ticket per store format."""
    inputs = CleanInputs(spark, folder)
    return marts.revenue_by_format(inputs.sales, inputs.stores)


def revenue_by_payment_method_job(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions, revenue and share per payment method, spelling variants folded."""
    return marts.revenue_by_payment_method(CleanInputs(spark, folder).sales)


def discount_cost_by_category_job(spark: SparkSession, folder: str) -> DataFrame:
    """Gross value and discount given per category."""
    inputs = CleanInputs(spark, folder)
    return marts.discount_cost_by_category(inputs.sales, inputs.products)


def private_label_share_by_store_job(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each store's revenue from private-label products."""
    inputs = CleanInputs(spark, folder)
    return marts.private_label_share_by_store(inputs.sales, inputs.products)


def revenue_per_square_metre_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stores ranked by revenue per square metre of floor area."""
    inputs = CleanInputs(spark, folder)
    return marts.revenue_per_square_metre(inputs.sales, inputs.stores)


def revenue_by_weekday_job(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions, revenue and mean ticket per ISO weekday."""
    return marts.revenue_by_weekday(CleanInputs(spark, folder).sales)


# --------------------------------------------------------------- layers


def land_raw_to_bronze_job(spark: SparkSession, folder: str) -> DataFrame:
    """Lands the raw inputs as bronze in a fresh root; reports each table."""
    root = new_run_root(spark, "bronze")
    return layers.land_raw_to_bronze(spark, Landing(spark, folder), root)


def refresh_silver_job(spark: SparkSession, folder: str) -> DataFrame:
    """Lands bronze, then builds silver and reconciles counts per table."""
    root = new_run_root(spark, "silver")
    layers.land_raw_to_bronze(spark, Landing(spark, folder), root)
    return layers.refresh_silver(spark, root)


def refresh_gold_job(spark: SparkSession, folder: str) -> DataFrame:
    """Lands bronze, builds silver, then writes the four gold marts."""
    root = new_run_root(spark, "gold")
    layers.land_raw_to_bronze(spark, Landing(spark, folder), root)
    layers.refresh_silver(spark, root)
    return layers.refresh_gold(spark, root)


def refresh_gold_incrementally_job(spark: SparkSession, folder: str) -> DataFrame:
    """Keeps the gold marts current over monthly loads of till rows, and reports their changes."""
    inputs = CleanInputs(spark, folder)
    stores, products = stored(inputs.stores, "stores"), stored(inputs.products, "products")
    upkeep = gold_upkeep.GoldUpkeep(spark, new_run_root(spark, "gold-upkeep"), stores, products)
    return gold_upkeep.refresh_gold_incrementally(inputs.landing.transactions, upkeep)


def full_refresh_job(spark: SparkSession, folder: str) -> DataFrame:
    """Runs the whole refresh into a fresh root and reports the ten tables."""
    root = new_run_root(spark, "refresh")
    return layers.full_refresh(spark, Landing(spark, folder), root)


# ------------------------------------------------------------ dashboard


def _mart(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One gold mart computed from the landing folder, without writing it."""
    inputs = CleanInputs(spark, folder)
    return layers.gold_mart(name, inputs.sales, inputs.stores, inputs.products)


def dashboard_kpis_job(spark: SparkSession, folder: str) -> DataFrame:
    """Headline dashboard figures from the store mart."""
    return dashboard.dashboard_kpis(_mart(spark, folder, "revenue_by_store"))


def top10_products_job(spark: SparkSession, folder: str) -> DataFrame:
    """The ten products with the highest revenue."""
    return dashboard.top_products(_mart(spark, folder, "revenue_by_product"), 10)


def monthly_revenue_chart_job(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly revenue series with a two-digit month label."""
    return dashboard.monthly_revenue_chart(_mart(spark, folder, "revenue_by_month"))


def category_revenue_share_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each category's share of total revenue."""
    return dashboard.category_revenue_share(_mart(spark, folder, "revenue_by_category"))


def store_revenue_bars_job(spark: SparkSession, folder: str) -> DataFrame:
    """Store revenue series, lowest total first."""
    return dashboard.store_revenue_bars(_mart(spark, folder, "revenue_by_store"))


def dashboard_display_text_job(spark: SparkSession, folder: str) -> DataFrame:
    """Headline figures and top ten products as display text."""
    return dashboard.dashboard_display_text(
        dashboard_kpis_job(spark, folder), top10_products_job(spark, folder)
    )


# ----------------------------------------------------------- assortment


def product_uptake_by_store_job(spark: SparkSession, folder: str) -> DataFrame:
    """Weeks until each store first sells a product that the chain has introduced."""
    return assortment.product_uptake_by_store(CleanInputs(spark, folder).sales)


def assortment_gaps_job(spark: SparkSession, folder: str) -> DataFrame:
    """Products missing in a store that most stores of its format sell."""
    return assortment.assortment_gaps(CleanInputs(spark, folder).enriched())


def assortment_breadth_job(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the products sold per store and month, and counts them for areas and periods."""
    products = assortment.store_month_products(CleanInputs(spark, folder).enriched())
    stored_products = _write_and_read(spark, products, "breadth", "gold", "store_month_products")
    return assortment.assortment_breadth(stored_products)


def store_sales_gaps_job(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of days without sales per store."""
    inputs = CleanInputs(spark, folder)
    return assortment.store_sales_gaps(inputs.sales, inputs.stores)


# ------------------------------------------------------------ analytics


def store_month_over_month_growth_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each store-month's revenue growth over the preceding month."""
    by_store_month = marts.revenue_by_store_month(CleanInputs(spark, folder).sales)
    return analytics.store_month_over_month_growth(by_store_month)


def store_revenue_levels_job(spark: SparkSession, folder: str) -> DataFrame:
    """The levels that each store's daily revenue kept to, and when it moved."""
    return levels.store_revenue_levels(CleanInputs(spark, folder).sales)


def store_cumulative_revenue_job(spark: SparkSession, folder: str) -> DataFrame:
    """Year-to-date revenue and transactions per store and month."""
    return analytics.store_cumulative_revenue(CleanInputs(spark, folder).sales)


def top3_products_per_category_job(spark: SparkSession, folder: str) -> DataFrame:
    """The three best-selling products of each category."""
    inputs = CleanInputs(spark, folder)
    return analytics.top_products_per_category(inputs.sales, inputs.products, 3)


def store_rank_within_city_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stores ranked by revenue within their city."""
    inputs = CleanInputs(spark, folder)
    return analytics.store_rank_within_city(inputs.sales, inputs.stores)


def product_pareto_abc_job(spark: SparkSession, folder: str) -> DataFrame:
    """A/B/C classes of products by cumulative revenue share."""
    return analytics.product_pareto_abc(_mart(spark, folder, "revenue_by_product"))


def store_ticket_percentiles_job(spark: SparkSession, folder: str) -> DataFrame:
    """Exact ticket-amount percentiles per store."""
    return analytics.store_ticket_percentiles(CleanInputs(spark, folder).sales)


def category_month_rollup_job(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue by category and month with subtotals and a grand total."""
    inputs = CleanInputs(spark, folder)
    return analytics.category_month_rollup(inputs.sales, inputs.products)


def category_month_pivot_job(spark: SparkSession, folder: str) -> DataFrame:
    """Category-year rows with twelve monthly revenue columns."""
    inputs = CleanInputs(spark, folder)
    return analytics.category_month_pivot(inputs.sales, inputs.products)


def daily_revenue_anomalies_job(spark: SparkSession, folder: str) -> DataFrame:
    """Store days more than three deviations from the store's mean."""
    return analytics.daily_revenue_anomalies(CleanInputs(spark, folder).sales)


def daily_revenue_moving_average_job(spark: SparkSession, folder: str) -> DataFrame:
    """Daily chain revenue over every calendar day with a 7-day mean."""
    return analytics.daily_revenue_moving_average(CleanInputs(spark, folder).sales)


def price_change_impact_job(spark: SparkSession, folder: str) -> DataFrame:
    """Units and revenue four weeks before and after each price change."""
    inputs = CleanInputs(spark, folder)
    return analytics.price_change_impact(inputs.sales, inputs.landing.price_history)


def month_close_restatement_job(spark: SparkSession, folder: str) -> DataFrame:
    """How much each month's revenue changed after the books closed."""
    return audits.month_close_restatement(Landing(spark, folder).transactions)


# --------------------------------------------------------------- audits


def city_name_check_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each clean store's city against the second word of its name."""
    return audits.city_name_check(CleanInputs(spark, folder).stores)


def line_revenue_audit_job(spark: SparkSession, folder: str) -> DataFrame:
    """Sales whose revenue differs from price × quantity less discount."""
    return audits.line_revenue_audit(CleanInputs(spark, folder).sales)


def price_asof_audit_job(spark: SparkSession, folder: str) -> DataFrame:
    """Sales charged other than the list price valid on the order date."""
    inputs = CleanInputs(spark, folder)
    return audits.price_asof_audit(inputs.sales, inputs.landing.price_history)


def orphan_sales_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Store and product ids used by sales but missing from the masters."""
    inputs = CleanInputs(spark, folder)
    return audits.orphan_sales_report(inputs.sales, inputs.stores, inputs.products)


def conflicting_sales_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Transaction ids received in more than one differing version."""
    return audits.conflicting_sales_duplicates(Landing(spark, folder).transactions)


def landing_file_reconciliation_job(spark: SparkSession, folder: str) -> DataFrame:
    """Declared against received rows per landed file."""
    landing = Landing(spark, folder)
    return audits.landing_file_reconciliation(
        landing.landing_files, landing.transactions, landing.app_orders
    )


def raw_column_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    """NULLs, empty text, distinct and untypable values per raw till column."""
    raw = Landing(spark, folder).transactions
    return audits.raw_column_profile(raw)


def store_dimension_issues_job(spark: SparkSession, folder: str) -> DataFrame:
    """Data-quality issues of the raw store master per store id."""
    return audits.store_dimension_issues(Landing(spark, folder).stores)


def product_dimension_issues_job(spark: SparkSession, folder: str) -> DataFrame:
    """Data-quality issues of the raw product master per product id."""
    return audits.product_dimension_issues(Landing(spark, folder).products)


def quarantine_rejected_sales_job(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the quarantine table of rejected till rows and returns it."""
    rejected = cleaning.sales_rejections(Landing(spark, folder).transactions)
    return _write_and_read(spark, rejected, "quarantine", "quarantine", "sales")


def cleaning_loss_by_reason_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rows each cleaning rule removes, per table."""
    landing = Landing(spark, folder)
    return cleaning.cleaning_losses(landing.stores, landing.products, landing.transactions)


# -------------------------------------------------------------- quality


def platform_health_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Runs a full refresh into a fresh root, then checks its ten tables."""
    root = new_run_root(spark, "health")
    layers.full_refresh(spark, Landing(spark, folder), root).collect()
    return quality.platform_health_report(spark, root)


def sales_freshness_check_job(
    spark: SparkSession, folder: str, max_age_hours: float = 24.0
) -> DataFrame:
    """Freshness of the till data as of the newest file in the manifest."""
    landing = Landing(spark, folder)
    as_of = landing.landing_files.agg(F.max("landed_at")).collect()[0][0]
    return quality.sales_freshness_check(landing.transactions, as_of, max_age_hours)


def mart_consistency_check_job(spark: SparkSession, folder: str) -> DataFrame:
    """Refreshes gold in a fresh root and checks the marts against each other."""
    root = new_run_root(spark, "consistency")
    layers.full_refresh(spark, Landing(spark, folder), root).collect()
    gold = {
        name: read_table(spark, table_path(root, "gold", name))
        for name in layers.gold_table_names()
    }
    return quality.mart_consistency_check(
        gold["revenue_by_store"],
        gold["revenue_by_category"],
        gold["revenue_by_month"],
        gold["revenue_by_product"],
    )


# -------------------------------------------------------------- catalog


def _refreshed_root(spark: SparkSession, folder: str, label: str) -> str:
    """A fresh run folder holding all ten tables of a full refresh."""
    root = new_run_root(spark, label)
    layers.full_refresh(spark, Landing(spark, folder), root).collect()
    return root


def register_catalog_job(spark: SparkSession, folder: str) -> DataFrame:
    """Refreshes all layers, then registers silver and gold in the catalog."""
    root = platform_root(spark)
    layers.full_refresh(spark, Landing(spark, folder), root).collect()
    return catalog.register_catalog(spark, Landing(spark, folder).catalog_entries, root)


def list_catalog_tables_job(spark: SparkSession, folder: str) -> DataFrame:
    """Registers the platform tables, then lists each schema's tables."""
    root = platform_root(spark)
    layers.full_refresh(spark, Landing(spark, folder), root).collect()
    entries = Landing(spark, folder).catalog_entries
    catalog.register_catalog(spark, entries, root).collect()
    return catalog.list_catalog_tables(spark, entries)


def table_access_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """One row per platform table and role allowed to read it."""
    return catalog.table_access_report(Landing(spark, folder).catalog_entries)


def data_dictionary_job(spark: SparkSession, folder: str) -> DataFrame:
    """Refreshes all layers and describes every silver and gold column."""
    return catalog.data_dictionary(spark, _refreshed_root(spark, folder, "dictionary"))


# ------------------------------------------------ files, formats, loads


def generate_synthetic_sales_job(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    """As many synthetic transactions as raw till rows, over the clean masters."""
    inputs = CleanInputs(spark, folder)
    n = inputs.landing.transactions.count()
    return synthetic.generate_sales(
        spark,
        inputs.stores,
        inputs.products,
        n,
        _dt.date(2024, 1, 1),
        _dt.date(2024, 12, 31),
        seed,
    )


def ingest_app_orders_json_job(spark: SparkSession, folder: str) -> DataFrame:
    """Parses app orders; writes parsed rows as bronze and bad lines to quarantine."""
    raw = Landing(spark, folder).app_orders
    root = new_run_root(spark, "app-orders")
    overwrite_table(app_orders.malformed_app_orders(raw), table_path(root, "quarantine", "app_orders"))
    parsed_path = table_path(root, "bronze", "app_orders")
    overwrite_table(app_orders.parse_app_orders(raw), parsed_path)
    return read_table(spark, parsed_path)


def unified_channel_sales_job(spark: SparkSession, folder: str) -> DataFrame:
    """Clean till sales and clean app orders in one table with a channel."""
    inputs = CleanInputs(spark, folder)
    app_rows = app_orders.parse_app_orders(inputs.landing.app_orders)
    return channels.unified_channel_sales(inputs.sales, app_rows)


def enforce_table_schema_job(spark: SparkSession, folder: str) -> DataFrame:
    """Checks raw till rows against the silver sales contract; refuses the write."""
    root = new_run_root(spark, "schema-check")
    raw = Landing(spark, folder).transactions
    return contracts.write_checked(spark, raw, SALES.schema, table_path(root, "silver", "sales"))


def export_gold_csv_job(spark: SparkSession, folder: str) -> DataFrame:
    """Refreshes gold and exports the four marts as CSV, checking the round trip."""
    root = _refreshed_root(spark, folder, "export")
    gold = {
        name: read_table(spark, table_path(root, "gold", name))
        for name in layers.gold_table_names()
    }
    return export.export_marts_csv(spark, gold, f"{root}/export")


def incremental_sales_upsert_job(spark: SparkSession, folder: str) -> DataFrame:
    """Loads all till files into silver sales batch by batch, into a fresh root."""
    root = new_run_root(spark, "incremental")
    return incremental.incremental_sales_upsert(spark, Landing(spark, folder), root)


def sales_version_history_job(spark: SparkSession, folder: str) -> DataFrame:
    """Writes every past state of silver sales with its period, and returns the table."""
    history_rows = history.sales_version_history(Landing(spark, folder).transactions)
    return _write_and_read(spark, history_rows, "history", "silver", "sales_history")


def withdraw_landing_files_job(
    spark: SparkSession, folder: str, withdrawn: DataFrame | None = None
) -> DataFrame:
    """Writes silver sales without faulty deliveries, and lists the sales that change.

    ``withdrawn`` holds the file_ids; by default those of till files whose rows do not
    match the declared count.
    """
    landing = Landing(spark, folder)
    if withdrawn is None:
        files = landing_file_reconciliation_job(spark, folder)
        withdrawn = files.filter("entity = 'sales' AND status = 'mismatch'").select("file_id")
    withdrawn = stored(withdrawn, "withdrawn-files")
    versions = stored(history.versions_around_withdrawal(landing.transactions, withdrawn), "withdrawal-versions")
    after = cleaning.finish_sales(versions.filter("after"), run_timestamp())
    overwrite_table(after, table_path(new_run_root(spark, "withdrawal"), "silver", "sales"))
    # A version that counts both before and after is a sale that doesn't change.
    lost, found = versions.filter("before AND NOT after"), versions.filter("after AND NOT before")
    return history.changed_sales(cleaning.finish_sales(lost), cleaning.finish_sales(found))


# ------------------------------------------------------------ streaming


def stream_bronze_ingest_job(spark: SparkSession, folder: str) -> DataFrame:
    """Streams the landing folder's till files into bronze sales, then reads it."""
    root = new_run_root(spark, "stream-bronze")
    bronze_path = table_path(root, "bronze", "sales")
    query = bronze.start_bronze_ingest(
        streaming_sources.till_stream(spark, folder), bronze_path, f"{root}/checkpoints/bronze"
    )
    query.awaitTermination()
    return read_table(spark, bronze_path)


def stream_clean_sales_job(spark: SparkSession, folder: str) -> DataFrame:
    """Keeps silver sales current from the till stream; returns the final table."""
    root = new_run_root(spark, "stream-silver")
    target = streaming_silver.StreamingSilverSales(spark, root)
    query = streaming_silver.start_streaming_silver(
        streaming_sources.till_stream(spark, folder), target, f"{root}/checkpoints/silver"
    )
    query.awaitTermination()
    return target.rows()


def stream_daily_store_revenue_job(spark: SparkSession, folder: str) -> DataFrame:
    """Streams daily store revenue with a one-week lateness bound."""
    root = new_run_root(spark, "stream-daily")
    target = daily.StreamingDailyRevenue(spark, root)
    query = daily.start_daily_revenue(
        streaming_sources.till_stream(spark, folder), target, f"{root}/checkpoints/daily"
    )
    query.awaitTermination()
    return target.result()


def silent_store_alerts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Streams alerts for stores that deliver nothing for two days."""
    root = new_run_root(spark, "stream-silence")
    target = silence.SilentStores(spark, root)
    query = silence.start_silence_alerts(
        streaming_sources.till_stream(spark, folder), target, f"{root}/checkpoints/silence"
    )
    query.awaitTermination()
    return target.alerts()


def customer_visits_job(spark: SparkSession, folder: str) -> DataFrame:
    """Streams the web shop's events into a table, and groups them into visits."""
    root = new_run_root(spark, "stream-visits")
    path = f"{folder.rstrip('/')}/events*.parquet"
    events = spark.readStream.schema(spark.read.parquet(path).schema).parquet(path)
    events_path = table_path(root, "bronze", "events")
    bronze.start_bronze_ingest(events, events_path, f"{root}/checkpoints/events").awaitTermination()
    return visits.visits(read_table(spark, events_path))


def stream_late_arrivals_job(spark: SparkSession, folder: str) -> DataFrame:
    """Streams the arrival-delay report per received day."""
    root = new_run_root(spark, "stream-late")
    report = f"{root}/reports/late_arrivals"
    query = lateness.start_late_arrivals(
        streaming_sources.till_stream(spark, folder), report, f"{root}/checkpoints/late"
    )
    query.awaitTermination()
    return read_table(spark, report)


# ------------------------------------------------------ sketches, models


def approx_distinct_products_per_store_job(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct products sold per store."""
    return sketches.approx_distinct_products_per_store(CleanInputs(spark, folder).sales)


def approx_ticket_quantiles_job(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated median and 90th percentile ticket per store."""
    return sketches.approx_ticket_quantiles(CleanInputs(spark, folder).sales)


def approx_top_products_job(spark: SparkSession, folder: str) -> DataFrame:
    """Products sold in at least one percent of all sales."""
    return sketches.frequent_products(CleanInputs(spark, folder).sales, 0.01)


def discount_quantity_regression_job(spark: SparkSession, folder: str) -> DataFrame:
    """Least-squares line of quantity on discount per category."""
    inputs = CleanInputs(spark, folder)
    return models.discount_quantity_regression(inputs.sales, inputs.products)


def store_revenue_forecast_job(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue forecast per store for the next three months."""
    return models.store_revenue_forecast(CleanInputs(spark, folder).sales, horizon=3)


def store_forecast_accuracy_job(spark: SparkSession, folder: str) -> DataFrame:
    """Error of each store's forecast for the last complete month."""
    return models.store_forecast_accuracy(CleanInputs(spark, folder).sales)


def product_demand_forecast_job(spark: SparkSession, folder: str) -> DataFrame:
    """Units per store and product expected in the next week."""
    return models.product_demand_forecast(CleanInputs(spark, folder).sales)


def store_segments_job(spark: SparkSession, folder: str) -> DataFrame:
    """Store segments by category mix and size (k-means, four segments)."""
    inputs = CleanInputs(spark, folder)
    return models.store_segments(inputs.sales, inputs.stores, inputs.products, k=4)


def channel_mix_by_store_month_job(spark: SparkSession, folder: str) -> DataFrame:
    """Till against app revenue per store and month."""
    inputs = CleanInputs(spark, folder)
    app_rows = app_orders.parse_app_orders(inputs.landing.app_orders)
    return channels.channel_mix_by_store_month(channels.unified_channel_sales(inputs.sales, app_rows))


def store_basket_mix_job(spark: SparkSession, folder: str) -> DataFrame:
    """Sales per store by quantity band."""
    return marts.store_basket_mix(CleanInputs(spark, folder).sales)


def product_price_elasticity_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per product, units response to its list-price changes."""
    inputs = CleanInputs(spark, folder)
    impact = analytics.price_change_impact(inputs.sales, inputs.landing.price_history)
    return analytics.product_price_elasticity(impact)


def frequent_product_sets_job(spark: SparkSession, folder: str) -> DataFrame:
    """Sets of products that customers of the web shop often order together."""
    lines, parts = (spark.read.parquet(raw_path(folder, name)) for name in ("lineitem", "part"))
    return baskets.frequent_product_sets(lines, parts)


def duplicate_product_candidates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of products with nearly the same name, as candidates for merging."""
    return duplicates.duplicate_product_candidates(CleanInputs(spark, folder).products)


def sales_inspection_sample_job(spark: SparkSession, folder: str) -> DataFrame:
    """A thousand sales for auditors, with weights that estimate the revenue of all."""
    return inspection.sales_inspection_sample(CleanInputs(spark, folder).sales)


def anonymous_customer_export_job(spark: SparkSession, folder: str) -> DataFrame:
    """Customer segments by nation and balance, in groups of ten or more."""
    return anonymity.anonymous_customer_export(spark.read.parquet(raw_path(folder, "customer")))
