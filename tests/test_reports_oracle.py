"""Dashboard, analytics, audits and quality jobs agree with their reference SQL."""

from __future__ import annotations

import pytest

from tillhouse.operators import analytics_sql, audits_sql, cleaning_sql, dashboard_sql
from tillhouse.plans import jobs
from tests.oracle import assert_same_rows

CASES = [
    (jobs.dashboard_kpis_job, dashboard_sql.DASHBOARD_KPIS_SQL),
    (jobs.top10_products_job, dashboard_sql.TOP10_PRODUCTS_SQL),
    (jobs.monthly_revenue_chart_job, dashboard_sql.MONTHLY_REVENUE_CHART_SQL),
    (jobs.category_revenue_share_job, dashboard_sql.CATEGORY_REVENUE_SHARE_SQL),
    (jobs.store_revenue_bars_job, dashboard_sql.STORE_REVENUE_BARS_SQL),
    (jobs.store_month_over_month_growth_job, analytics_sql.STORE_MONTH_OVER_MONTH_GROWTH_SQL),
    (jobs.store_cumulative_revenue_job, analytics_sql.STORE_CUMULATIVE_REVENUE_SQL),
    (jobs.top3_products_per_category_job, analytics_sql.TOP3_PRODUCTS_PER_CATEGORY_SQL),
    (jobs.store_rank_within_city_job, analytics_sql.STORE_RANK_WITHIN_CITY_SQL),
    (jobs.product_pareto_abc_job, analytics_sql.PRODUCT_PARETO_ABC_SQL),
    (jobs.store_ticket_percentiles_job, analytics_sql.STORE_TICKET_PERCENTILES_SQL),
    (jobs.category_month_rollup_job, analytics_sql.CATEGORY_MONTH_ROLLUP_SQL),
    (jobs.category_month_pivot_job, analytics_sql.CATEGORY_MONTH_PIVOT_SQL),
    (jobs.daily_revenue_anomalies_job, analytics_sql.DAILY_REVENUE_ANOMALIES_SQL),
    (jobs.daily_revenue_moving_average_job, analytics_sql.DAILY_REVENUE_MOVING_AVERAGE_SQL),
    (jobs.price_change_impact_job, analytics_sql.PRICE_CHANGE_IMPACT_SQL),
    (jobs.month_close_restatement_job, audits_sql.MONTH_CLOSE_RESTATEMENT_SQL),
    (jobs.city_name_check_job, audits_sql.CITY_NAME_CHECK_SQL),
    (jobs.line_revenue_audit_job, audits_sql.LINE_REVENUE_AUDIT_SQL),
    (jobs.price_asof_audit_job, audits_sql.PRICE_ASOF_AUDIT_SQL),
    (jobs.orphan_sales_report_job, audits_sql.ORPHAN_SALES_REPORT_SQL),
    (jobs.conflicting_sales_duplicates_job, audits_sql.CONFLICTING_SALES_DUPLICATES_SQL),
    (jobs.landing_file_reconciliation_job, audits_sql.LANDING_FILE_RECONCILIATION_SQL),
    (jobs.raw_column_profile_job, audits_sql.RAW_COLUMN_PROFILE_SQL),
    (jobs.store_dimension_issues_job, audits_sql.STORE_DIMENSION_ISSUES_SQL),
    (jobs.product_dimension_issues_job, audits_sql.PRODUCT_DIMENSION_ISSUES_SQL),
    (jobs.quarantine_rejected_sales_job, cleaning_sql.QUARANTINE_SQL),
    (jobs.cleaning_loss_by_reason_job, cleaning_sql.CLEANING_LOSS_SQL),
    (jobs.sales_freshness_check_job, audits_sql.SALES_FRESHNESS_SQL),
    (jobs.mart_consistency_check_job, audits_sql.MART_CONSISTENCY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_folder", "odd_folder"])
def test_job_matches_reference_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same_rows(job(spark, folder), folder, sql)


ZONE_FREE = [
    (jobs.month_close_restatement_job, audits_sql.MONTH_CLOSE_RESTATEMENT_SQL),
    (jobs.sales_freshness_check_job, audits_sql.SALES_FRESHNESS_SQL),
]


@pytest.mark.parametrize("job,sql", ZONE_FREE, ids=[c[0].__name__ for c in ZONE_FREE])
def test_wall_clock_results_do_not_depend_on_session_zone(spark, odd_folder, job, sql):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Amsterdam")
    try:
        assert_same_rows(job(spark, odd_folder), odd_folder, sql)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
