"""Estimates stay within their stated bounds; models behave as fitted."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from tillhouse.operators import sketches
from tillhouse.plans import jobs


def _clean(spark, folder):
    return jobs.CleanInputs(spark, folder)


def test_distinct_estimates_within_bounds(spark, odd_folder):
    sales = _clean(spark, odd_folder).sales
    est = {r.store_id: r for r in sketches.approx_distinct_products_per_store(sales).collect()}
    exact = {
        r.store_id: r.n
        for r in sales.groupBy("store_id").agg(F.count_distinct("product_id").alias("n")).collect()
    }
    assert set(est) == set(exact)
    close = 0
    for store, n in exact.items():
        e = est[store].distinct_products_estimate
        assert e <= est[store].transaction_count
        if n <= 50:
            assert abs(e - n) <= 1
        if n == 0 or abs(e - n) <= 0.05 * n:
            close += 1
    assert close >= 0.95 * len(exact)


def test_quantile_estimates_within_rank_error(spark, odd_folder):
    sales = _clean(spark, odd_folder).sales
    est = {r.store_id: r for r in sketches.approx_ticket_quantiles(sales).collect()}
    values: dict = {}
    for r in sales.select("store_id", "revenue_eur").collect():
        values.setdefault(r.store_id, []).append(r.revenue_eur)
    for store, vals in values.items():
        vals.sort()
        n = len(vals)
        tol = max(1, math.floor(0.01 * n))
        for p, got in ((0.5, est[store].p50_estimate_eur), (0.9, est[store].p90_estimate_eur)):
            target = math.ceil(p * n - 1e-9)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks, (store, got)
            assert min(abs(r - target) for r in ranks) <= tol, (store, p)


def test_frequent_products_cover_heavy_hitters(spark, odd_folder):
    sales = _clean(spark, odd_folder).sales.filter(F.col("product_id").isNotNull())
    n = sales.count()
    exact = {r.product_id: r[1] for r in sales.groupBy("product_id").count().collect()}
    reported = {r.product_id: r for r in sketches.frequent_products(sales).collect()}
    for pid, c in exact.items():
        if c >= 0.01 * n:
            assert pid in reported
        if c < 0.005 * n:
            assert pid not in reported
    for pid, r in reported.items():
        assert abs(r.count_estimate - exact[pid]) <= math.ceil(0.001 * n)
        assert abs(r.share_estimate - r.count_estimate / n) < 1e-12


def test_data_dictionary_describes_written_tables(spark, small_folder):
    from tillhouse.plans import jobs
    from tillhouse.specs import GOLD_TABLES, SILVER_TABLES

    rows = jobs.data_dictionary_job(spark, small_folder).collect()
    by_table: dict = {}
    for r in rows:
        by_table.setdefault((r.layer, r.table_name), []).append(r)
    for spec in SILVER_TABLES + GOLD_TABLES:
        got = sorted(by_table[(spec.layer, spec.name)], key=lambda r: r.position)
        assert [(r.column_name, r.data_type) for r in got] == spec.column_types()
        assert [r.position for r in got] == list(range(1, len(got) + 1))
    assert len(by_table) == 7


def test_forecast_jobs_leave_out_stray_january_sales(spark, odd_folder):
    """Chain totals stay near a typical period although a few sales are dated in January."""
    sales = _clean(spark, odd_folder).sales.filter(F.col("order_date").isNotNull())
    assert sales.filter("year = 2025").count() > 0
    year = sales.filter("year = 2024").agg(F.sum("revenue_eur"), F.sum("quantity")).first()
    months = jobs.store_revenue_forecast_job(spark, odd_folder).filter("months_ahead = 1")
    assert {(r.year, r.month) for r in months.collect()} == {(2025, 1)}
    assert 0.75 * year[0] / 12 < months.agg(F.sum("forecast_revenue_eur")).first()[0] < 1.25 * year[0] / 12
    weeks = jobs.product_demand_forecast_job(spark, odd_folder)
    assert {r[0] for r in weeks.select("forecast_week_start").distinct().collect()} == {dt.date(2024, 12, 30)}
    assert 0.7 * year[1] / 52 < weeks.agg(F.sum("forecast_units")).first()[0] < 1.4 * year[1] / 52
