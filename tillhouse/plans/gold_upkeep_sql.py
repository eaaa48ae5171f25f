"""Reference SQL (DuckDB dialect) stating what the upkeep of the gold marts reports."""

from tillhouse.operators.cleaning_sql import CLEAN_CTES

# Each load with all rows received up to its end, so that every state is built from scratch.
REFRESH_GOLD_INCREMENTALLY_SQL = CLEAN_CTES + """
, loads AS (
  SELECT load_month, lag(load_month) OVER (ORDER BY load_month) AS earlier
  FROM (SELECT DISTINCT CAST(date_trunc('month', received_at) AS DATE) AS load_month
        FROM raw_transactions WHERE received_at IS NOT NULL)
), versions AS (
  SELECT l.load_month, t.*, row_number() OVER (PARTITION BY l.load_month, transaction_id ORDER BY
           received_at DESC NULLS LAST, order_date ASC NULLS LAST, store_id ASC NULLS LAST,
           product_id ASC NULLS LAST, quantity ASC NULLS LAST, unit_price_eur ASC NULLS LAST,
           discount_pct ASC NULLS LAST, revenue_eur ASC NULLS LAST,
           payment_method ASC NULLS LAST, file_id ASC NULLS LAST) AS rn
  FROM loads l JOIN typed_sales t
    ON coalesce(CAST(date_trunc('month', t.received_at) AS DATE) <= l.load_month, TRUE)
  WHERE t.transaction_id IS NOT NULL
), valid AS (
  SELECT v.load_month, v.store_id, v.product_id, p.category, year(v.order_date) AS year,
         month(v.order_date) AS month, v.quantity, CAST(round(v.revenue_eur * 100) AS BIGINT) AS cents
  FROM versions v LEFT JOIN clean_products p ON v.product_id = p.product_id
  WHERE rn = 1 AND revenue_eur >= 0
), mart_rows AS (
  SELECT load_month, 'revenue_by_store' AS mart_name, store_id AS a, NULL AS b,
         sum(cents) AS cents, count(*) AS n, 0 AS m FROM valid GROUP BY ALL
  UNION ALL SELECT load_month, 'revenue_by_category', category, NULL,
         sum(cents), sum(quantity), count(DISTINCT product_id) FROM valid GROUP BY ALL
  UNION ALL SELECT load_month, 'revenue_by_month', CAST(year AS VARCHAR), month,
         sum(cents), count(*), 0 FROM valid GROUP BY ALL
  UNION ALL SELECT load_month, 'revenue_by_product', product_id, NULL,
         sum(cents), sum(quantity), 0 FROM valid GROUP BY ALL
), names AS (SELECT DISTINCT mart_name FROM mart_rows
), compared AS (
  SELECT l.load_month, r.mart_name, 'new' AS side, r.cents, o.load_month IS NULL AS lone,
         (r.cents, r.n, r.m) IS DISTINCT FROM (o.cents, o.n, o.m) AS differs
  FROM loads l JOIN mart_rows r ON r.load_month = l.load_month
  LEFT JOIN mart_rows o ON o.load_month = l.earlier AND o.mart_name = r.mart_name
    AND o.a IS NOT DISTINCT FROM r.a AND o.b IS NOT DISTINCT FROM r.b
  UNION ALL
  SELECT l.load_month, o.mart_name, 'old', 0, r.load_month IS NULL, FALSE
  FROM loads l JOIN mart_rows o ON o.load_month = l.earlier
  LEFT JOIN mart_rows r ON r.load_month = l.load_month AND o.mart_name = r.mart_name
    AND o.a IS NOT DISTINCT FROM r.a AND o.b IS NOT DISTINCT FROM r.b
)
SELECT l.load_month, m.mart_name,
       CAST(count(*) FILTER (side = 'new' AND lone) AS BIGINT) AS rows_added,
       CAST(count(*) FILTER (side = 'new' AND NOT lone AND differs) AS BIGINT) AS rows_changed,
       CAST(count(*) FILTER (side = 'old' AND lone) AS BIGINT) AS rows_removed,
       CAST(coalesce(sum(cents), 0) AS DOUBLE) / 100 AS total_revenue_eur
FROM loads l CROSS JOIN names m
LEFT JOIN compared c ON c.load_month = l.load_month AND c.mart_name = m.mart_name
GROUP BY l.load_month, m.mart_name
"""
