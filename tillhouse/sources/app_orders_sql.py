"""Reference SQL (DuckDB dialect) stating what app-order parsing returns."""

from tillhouse.operators.cleaning_sql import CLEAN_CTES


def _num(path: str) -> str:
    t = f"json_type(payload, '{path}')"
    return (
        f"CASE WHEN {t} IN ('UBIGINT', 'BIGINT', 'DOUBLE') "
        f"THEN CAST(json_extract(payload, '{path}') AS DOUBLE) END"
    )


_QTY_TYPE = "json_type(payload, '$.quantity')"
_QTY_TEXT = "json_extract_string(payload, '$.quantity')"

PARSED_APP_ORDERS = f"""
SELECT CAST(file_id AS BIGINT) AS file_id, CAST(line_no AS INTEGER) AS line_no,
       json_extract_string(payload, '$.transaction_id') AS transaction_id,
       CASE WHEN json_type(payload, '$.order_date') = 'VARCHAR'
             AND regexp_full_match(json_extract_string(payload, '$.order_date'),
                                   '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
            THEN TRY_CAST(TRY_STRPTIME(json_extract_string(payload, '$.order_date'), '%Y-%m-%d')
                          AS DATE) END AS order_date,
       json_extract_string(payload, '$.store_id') AS store_id,
       json_extract_string(payload, '$.product_id') AS product_id,
       CASE WHEN {_QTY_TYPE} IN ('UBIGINT', 'BIGINT')
              OR ({_QTY_TYPE} = 'VARCHAR' AND regexp_full_match({_QTY_TEXT}, '[+-]?[0-9]+'))
            THEN TRY_CAST({_QTY_TEXT} AS INTEGER) END AS quantity,
       {_num('$.unit_price_eur')} AS unit_price_eur,
       {_num('$.discount_pct')} AS discount_pct,
       {_num('$.revenue_eur')} AS revenue_eur,
       json_extract_string(payload, '$.payment_method') AS payment_method,
       json_extract_string(payload, '$.device.os') AS device_os,
       json_extract_string(payload, '$.device.app_version') AS app_version
FROM raw_app_orders
WHERE json_valid(payload) AND json_type(payload) = 'OBJECT'
"""

INGEST_APP_ORDERS_SQL = PARSED_APP_ORDERS

# Clean till sales and clean app sales in one table, as a common table expression.
UNIFIED_CTES = CLEAN_CTES + f"""
, app AS ({PARSED_APP_ORDERS}),
app_clean AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY file_id DESC, line_no DESC)
             AS rn
    FROM app WHERE transaction_id IS NOT NULL AND revenue_eur >= 0) WHERE rn = 1
), unified AS (
  SELECT 'till' AS channel, transaction_id, order_date, store_id, product_id, quantity,
         unit_price_eur, discount_pct, revenue_eur, payment_method, year, month
  FROM clean_sales
  UNION ALL
  SELECT 'app', transaction_id, order_date, store_id, product_id, quantity, unit_price_eur,
         discount_pct, revenue_eur, payment_method,
         CAST(year(order_date) AS INTEGER), CAST(month(order_date) AS INTEGER)
  FROM app_clean
)
"""

UNIFIED_CHANNEL_SALES_SQL = UNIFIED_CTES + "SELECT * FROM unified"

# The schema check of raw till rows against the silver sales contract.
ENFORCE_TABLE_SCHEMA_SQL = """
SELECT * FROM (VALUES
  ('transaction_id', 'string', 'string', 'ok'),
  ('order_date', 'date', 'string', 'type_mismatch'),
  ('store_id', 'string', 'string', 'ok'),
  ('product_id', 'string', 'string', 'ok'),
  ('quantity', 'int', 'string', 'type_mismatch'),
  ('unit_price_eur', 'double', 'string', 'type_mismatch'),
  ('discount_pct', 'double', 'string', 'type_mismatch'),
  ('revenue_eur', 'double', 'string', 'type_mismatch'),
  ('payment_method', 'string', 'string', 'ok'),
  ('year', 'int', NULL, 'missing'),
  ('month', 'int', NULL, 'missing'),
  ('ingested_at', 'timestamp', NULL, 'missing'),
  ('file_id', NULL, 'bigint', 'unexpected'),
  ('received_at', NULL, 'timestamp_ntz', 'unexpected')
) AS t(column_name, expected_type, actual_type, status)
"""

CHANNEL_MIX_BY_STORE_MONTH_SQL = UNIFIED_CTES + """
, g AS (
  SELECT store_id, year, month,
         coalesce(sum(CAST(round(revenue_eur * 100) AS BIGINT)) FILTER (WHERE channel = 'till'), 0)
           AS tc,
         coalesce(sum(CAST(round(revenue_eur * 100) AS BIGINT)) FILTER (WHERE channel = 'app'), 0)
           AS ac,
         count(*) FILTER (WHERE channel = 'till') AS tn,
         count(*) FILTER (WHERE channel = 'app') AS an
  FROM unified WHERE order_date IS NOT NULL GROUP BY store_id, year, month
)
SELECT store_id, year, month, CAST(tc AS DOUBLE) / 100 AS till_revenue_eur,
       CAST(ac AS DOUBLE) / 100 AS app_revenue_eur, CAST(tn AS BIGINT) AS till_transactions,
       CAST(an AS BIGINT) AS app_transactions,
       CASE WHEN tc + ac <> 0 THEN ac / (tc + ac) END AS app_revenue_share
FROM g
"""
