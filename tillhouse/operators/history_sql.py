"""Reference SQL (DuckDB dialect) stating what the history queries return."""

from tillhouse.operators.cleaning_sql import CLEAN_CTES

_SILVER = """transaction_id, order_date, store_id, product_id, quantity, unit_price_eur,
       discount_pct, revenue_eur, payment_method"""

SALES_VERSION_HISTORY_SQL = CLEAN_CTES + f"""
, moments AS (
  SELECT *, row_number() OVER (PARTITION BY transaction_id, received_at ORDER BY rn) AS at_once
  FROM ranked_sales
), states AS (
  SELECT transaction_id, received_at,
         CASE WHEN revenue_eur >= 0 THEN row({_SILVER.replace("transaction_id, ", "")}) END AS state
  FROM moments WHERE at_once = 1
), changes AS (
  SELECT * FROM states
  QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY transaction_id ORDER BY received_at)
), periods AS (
  SELECT *, lead(received_at) OVER (PARTITION BY transaction_id ORDER BY received_at) AS valid_to
  FROM changes
)
SELECT m.transaction_id, m.order_date, m.store_id, m.product_id, m.quantity, m.unit_price_eur,
       m.discount_pct, m.revenue_eur, m.payment_method,
       CAST(year(m.order_date) AS INTEGER) AS year, CAST(month(m.order_date) AS INTEGER) AS month,
       p.received_at AS valid_from, p.valid_to
FROM periods p JOIN moments m USING (transaction_id, received_at)
WHERE p.state IS NOT NULL AND m.at_once = 1
"""
