"""Reference SQL (DuckDB dialect) stating what the dashboard figures return."""

from tillhouse.operators.marts_sql import MART_CTES

DASHBOARD_KPIS_SQL = MART_CTES + """
, t AS (
  SELECT coalesce(sum(CAST(round(total_revenue_eur * 100) AS BIGINT)), 0) AS c,
         coalesce(sum(transaction_count), 0) AS n,
         count(*) AS stores,
         sum(CAST(round(avg_transaction_eur * 100) AS BIGINT)) AS mc,
         count(avg_transaction_eur) AS m
  FROM store_mart
)
SELECT CAST(c AS DOUBLE) / 100 AS total_revenue_eur, CAST(n AS BIGINT) AS transaction_count,
       CAST(stores AS BIGINT) AS store_count,
       CASE WHEN m > 0 THEN CAST(sign(mc) * ((2 * abs(mc) + m) // (2 * m)) AS DOUBLE) / 100 END
         AS avg_transaction_eur,
       CASE WHEN n > 0 THEN CAST(sign(c) * ((2 * abs(c) + n) // (2 * n)) AS DOUBLE) / 100 END
         AS weighted_avg_transaction_eur
FROM t
"""

TOP10_PRODUCTS_SQL = MART_CTES + """
SELECT CAST(row_number() OVER (ORDER BY total_revenue_eur DESC, product_id ASC NULLS LAST)
            AS INTEGER) AS position,
       product_id, product_name, category, price_eur, total_revenue_eur, units_sold
FROM product_mart
ORDER BY position
LIMIT 10
"""

MONTHLY_REVENUE_CHART_SQL = MART_CTES + """
SELECT CAST(row_number() OVER (ORDER BY year ASC NULLS FIRST, month ASC NULLS FIRST)
            AS INTEGER) AS position,
       year, month, CASE WHEN month IS NOT NULL THEN lpad(CAST(month AS VARCHAR), 2, '0') END
         AS month_label,
       total_revenue_eur
FROM month_mart
"""

CATEGORY_REVENUE_SHARE_SQL = MART_CTES + """
SELECT category, total_revenue_eur,
       CASE WHEN sum(total_revenue_eur) OVER () <> 0
            THEN total_revenue_eur / sum(total_revenue_eur) OVER () END AS revenue_share
FROM category_mart
"""

STORE_REVENUE_BARS_SQL = MART_CTES + """
SELECT CAST(row_number() OVER (ORDER BY total_revenue_eur ASC, store_id ASC NULLS LAST)
            AS INTEGER) AS position,
       store_id, store_name, total_revenue_eur
FROM store_mart
"""
