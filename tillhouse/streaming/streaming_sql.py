"""Reference SQL (DuckDB dialect) stating what the streaming jobs end with."""

from tillhouse.operators.cleaning_sql import CLEAN_CTES

STREAM_BRONZE_INGEST_SQL = "SELECT * FROM raw_transactions"

STREAM_CLEAN_SALES_SQL = CLEAN_CTES + "SELECT * FROM clean_sales"

STREAM_DAILY_STORE_REVENUE_SQL = CLEAN_CTES + """
, counting AS (
  SELECT * FROM typed_sales
  WHERE transaction_id IS NOT NULL AND order_date IS NOT NULL AND revenue_eur >= 0
    AND received_at <= CAST(order_date + INTERVAL 8 DAY AS TIMESTAMP)
), firsts AS (
  SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY
           received_at ASC NULLS LAST, order_date ASC NULLS LAST, store_id ASC NULLS LAST,
           product_id ASC NULLS LAST, quantity ASC NULLS LAST, unit_price_eur ASC NULLS LAST,
           discount_pct ASC NULLS LAST, revenue_eur ASC NULLS LAST,
           payment_method ASC NULLS LAST, file_id ASC NULLS LAST) AS rn
  FROM counting
)
SELECT store_id, order_date,
       CAST(sum(CAST(round(revenue_eur * 100) AS BIGINT)) AS DOUBLE) / 100 AS total_revenue_eur,
       CAST(count(*) AS BIGINT) AS transaction_count
FROM firsts WHERE rn = 1 GROUP BY store_id, order_date
"""

STREAM_LATE_ARRIVALS_SQL = CLEAN_CTES + """
, r AS (
  SELECT t.received_at, t.order_date FROM typed_sales t
)
SELECT CAST(received_at AS DATE) AS received_date, CAST(count(*) AS BIGINT) AS rows_received,
       CAST(count(order_date) AS BIGINT) AS dated_rows,
       CAST(count(*) FILTER (WHERE order_date IS NOT NULL
             AND received_at > CAST(order_date + INTERVAL 8 DAY AS TIMESTAMP)) AS BIGINT)
         AS late_rows,
       max((epoch_us(received_at) - epoch_us(CAST(order_date AS TIMESTAMP))) / 3600000000.0)
         FILTER (WHERE order_date IS NOT NULL) AS max_delay_hours
FROM r GROUP BY 1
"""

SILENT_STORE_ALERTS_SQL = """
SELECT store_id, received_at AS silent_since, received_at + INTERVAL 48 HOUR AS alert_at, resumed_at
FROM (SELECT DISTINCT store_id, received_at,
             lead(received_at) OVER (PARTITION BY store_id ORDER BY received_at) AS resumed_at
      FROM (SELECT DISTINCT store_id, received_at FROM raw_transactions WHERE store_id IS NOT NULL))
WHERE coalesce(resumed_at, (SELECT max(received_at) FROM raw_transactions)) > received_at + INTERVAL 48 HOUR
"""

CUSTOMER_VISITS_SQL = """
WITH used AS (SELECT DISTINCT * FROM events WHERE ts IS NOT NULL AND user_id IS NOT NULL),
marked AS (
  SELECT *, CASE WHEN ts - lag(ts) OVER w <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS starts
  FROM used WINDOW w AS (PARTITION BY user_id ORDER BY ts)
), numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY user_id ORDER BY ts RANGE UNBOUNDED PRECEDING) AS visit FROM marked
)
SELECT user_id, min(ts) AS visit_start, max(ts) AS visit_end, count(*) AS event_count,
       count(*) FILTER (event_type = 'purchase') AS purchase_count,
       (epoch_us(max(ts)) - epoch_us(min(ts))) / 1e6 AS duration_seconds
FROM numbered GROUP BY user_id, visit
"""
