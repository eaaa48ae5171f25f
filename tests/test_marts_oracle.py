"""Cleaning and marts agree with their reference SQL on real and odd tables."""

from __future__ import annotations

import pytest

from tillhouse.operators import cleaning_sql, marts_sql
from tillhouse.plans import jobs
from tests.oracle import assert_same_rows

CASES = [
    (jobs.clean_stores_job, cleaning_sql.CLEAN_STORES_SQL),
    (jobs.clean_products_job, cleaning_sql.CLEAN_PRODUCTS_SQL),
    (jobs.clean_sales_job, cleaning_sql.CLEAN_SALES_SQL),
    (jobs.enrich_sales_job, cleaning_sql.ENRICH_SALES_SQL),
    (jobs.revenue_by_store_job, marts_sql.REVENUE_BY_STORE_SQL),
    (jobs.revenue_by_category_job, marts_sql.REVENUE_BY_CATEGORY_SQL),
    (jobs.revenue_by_month_job, marts_sql.REVENUE_BY_MONTH_SQL),
    (jobs.revenue_by_product_job, marts_sql.REVENUE_BY_PRODUCT_SQL),
    (jobs.revenue_by_store_month_job, marts_sql.REVENUE_BY_STORE_MONTH_SQL),
    (jobs.revenue_by_store_category_job, marts_sql.REVENUE_BY_STORE_CATEGORY_SQL),
    (jobs.revenue_by_format_job, marts_sql.REVENUE_BY_FORMAT_SQL),
    (jobs.revenue_by_payment_method_job, marts_sql.REVENUE_BY_PAYMENT_METHOD_SQL),
    (jobs.discount_cost_by_category_job, marts_sql.DISCOUNT_COST_BY_CATEGORY_SQL),
    (jobs.private_label_share_by_store_job, marts_sql.PRIVATE_LABEL_SHARE_BY_STORE_SQL),
    (jobs.revenue_per_square_metre_job, marts_sql.REVENUE_PER_SQUARE_METRE_SQL),
    (jobs.revenue_by_weekday_job, marts_sql.REVENUE_BY_WEEKDAY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_folder", "odd_folder"])
def test_job_matches_reference_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same_rows(job(spark, folder), folder, sql, ignore=("ingested_at",))
