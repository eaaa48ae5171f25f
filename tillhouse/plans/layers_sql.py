"""Reference SQL (DuckDB dialect) stating what the layer refreshes report."""

from tillhouse.operators.marts_sql import MART_CTES

_COUNTS = MART_CTES + """
, counts AS (
  SELECT 'bronze' AS layer, 'stores' AS table_name, (SELECT count(*) FROM raw_stores) AS n
  UNION ALL SELECT 'bronze', 'products', (SELECT count(*) FROM raw_products)
  UNION ALL SELECT 'bronze', 'sales', (SELECT count(*) FROM raw_transactions)
  UNION ALL SELECT 'silver', 'stores', (SELECT count(*) FROM clean_stores)
  UNION ALL SELECT 'silver', 'products', (SELECT count(*) FROM clean_products)
  UNION ALL SELECT 'silver', 'sales', (SELECT count(*) FROM clean_sales)
  UNION ALL SELECT 'gold', 'revenue_by_store', (SELECT count(*) FROM store_mart)
  UNION ALL SELECT 'gold', 'revenue_by_category', (SELECT count(*) FROM category_mart)
  UNION ALL SELECT 'gold', 'revenue_by_month', (SELECT count(*) FROM month_mart)
  UNION ALL SELECT 'gold', 'revenue_by_product', (SELECT count(*) FROM product_mart)
)
"""

FULL_REFRESH_SQL = _COUNTS + """
SELECT layer, table_name, CAST(n AS BIGINT) AS row_count FROM counts
"""

LAND_RAW_TO_BRONZE_SQL = _COUNTS + """
SELECT table_name,
       CASE table_name
         WHEN 'stores' THEN ['store_id', 'store_name', 'city', 'format', 'opening_year',
                             'floor_area_m2']
         WHEN 'products' THEN ['product_id', 'product_name', 'category', 'price_eur',
                               'is_private_label', 'weight_gram']
         ELSE ['transaction_id', 'order_date', 'store_id', 'product_id', 'quantity',
               'unit_price_eur', 'discount_pct', 'revenue_eur', 'payment_method', 'file_id',
               'received_at'] END AS column_names,
       CAST(n AS BIGINT) AS row_count
FROM counts WHERE layer = 'bronze'
"""

REFRESH_SILVER_SQL = _COUNTS + """
SELECT b.table_name, CAST(b.n AS BIGINT) AS rows_before, CAST(s.n AS BIGINT) AS rows_after,
       CAST(b.n - s.n AS BIGINT) AS rows_removed, b.n <> s.n AS rows_changed
FROM counts b JOIN counts s ON b.table_name = s.table_name
WHERE b.layer = 'bronze' AND s.layer = 'silver'
"""

REFRESH_GOLD_SQL = _COUNTS + """
SELECT table_name AS mart_name, CAST(n AS BIGINT) AS row_count FROM counts WHERE layer = 'gold'
"""

PLATFORM_HEALTH_SQL = _COUNTS + """
SELECT layer, table_name, 'OK' AS status, CAST(n AS BIGINT) AS row_count, NULL AS detail,
       TRUE AS healthy
FROM counts
"""

EXPORT_GOLD_CSV_SQL = _COUNTS + """
SELECT table_name AS mart_name,
       CASE table_name
         WHEN 'revenue_by_store' THEN
           'store_id,store_name,city,format,total_revenue_eur,transaction_count,avg_transaction_eur'
         WHEN 'revenue_by_category' THEN 'category,total_revenue_eur,units_sold,product_count'
         WHEN 'revenue_by_month' THEN 'year,month,total_revenue_eur,transaction_count'
         ELSE 'product_id,product_name,category,price_eur,total_revenue_eur,units_sold' END
         AS header,
       CAST(n AS BIGINT) AS rows_written, TRUE AS round_trip_equal
FROM counts WHERE layer = 'gold'
"""

REGISTER_CATALOG_SQL = _COUNTS + """
SELECT e.schema_name, e.table_name, e.description, CAST(c.n AS BIGINT) AS row_count
FROM catalog_entries e JOIN counts c ON c.layer = e.layer AND c.table_name = e.table_name
WHERE e.schema_name IS NOT NULL
"""

LIST_CATALOG_TABLES_SQL = """
SELECT schema_name, CAST(count(DISTINCT table_name) AS BIGINT) AS table_count,
       list_sort(list(DISTINCT table_name)) AS table_names
FROM catalog_entries WHERE schema_name IS NOT NULL GROUP BY schema_name
"""

TABLE_ACCESS_REPORT_SQL = """
SELECT DISTINCT qualified_name, role, layer, schema_name, description
FROM (SELECT *, unnest(roles) AS role FROM catalog_entries)
"""
