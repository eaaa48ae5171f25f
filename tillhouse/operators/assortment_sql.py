"""Reference SQL (DuckDB dialect) stating what the assortment queries return."""

from tillhouse.operators.cleaning_sql import CLEAN_CTES

PRODUCT_UPTAKE_BY_STORE_SQL = CLEAN_CTES + """
, used AS (SELECT * FROM clean_sales WHERE product_id IS NOT NULL AND order_date IS NOT NULL),
chain AS (SELECT product_id, min(order_date) AS chain_first_sale FROM used GROUP BY 1)
SELECT product_id, store_id, chain_first_sale, min(order_date) AS store_first_sale,
       CAST((min(order_date) - chain_first_sale) // 7 AS INTEGER) AS weeks_to_uptake
FROM used JOIN chain USING (product_id)
WHERE store_id IS NOT NULL GROUP BY product_id, store_id, chain_first_sale
"""

ASSORTMENT_GAPS_SQL = CLEAN_CTES + r"""
, used AS (
  SELECT lower(regexp_replace(format, '^\s+|\s+$', '', 'g')) AS format, store_id, product_id,
         CAST(round(revenue_eur * 100) AS BIGINT) AS c
  FROM enriched_sales WHERE format IS NOT NULL AND product_id IS NOT NULL
), sizes AS (
  SELECT format, count(DISTINCT store_id) AS format_stores FROM used GROUP BY 1
), common AS (
  SELECT format, product_id, count(DISTINCT store_id) AS selling_stores, sum(c) AS c
  FROM used GROUP BY 1, 2
)
SELECT s.store_id, p.product_id, p.format, p.selling_stores, z.format_stores,
       CAST((2 * p.c + p.selling_stores) // (2 * p.selling_stores) AS DOUBLE) / 100
         AS mean_revenue_eur
FROM common p JOIN sizes z USING (format)
JOIN (SELECT DISTINCT format, store_id FROM used) s ON s.format = p.format
WHERE p.selling_stores * 2 > z.format_stores
  AND NOT EXISTS (SELECT 1 FROM used u
                  WHERE u.store_id = s.store_id AND u.product_id = p.product_id)
"""

STORE_SALES_GAPS_SQL = CLEAN_CTES + """
, calendar AS (
  SELECT store_id, CAST(d AS DATE) AS day
  FROM clean_stores, generate_series(DATE '2024-01-01', DATE '2024-12-31', INTERVAL 1 DAY) t(d)
), idle AS (
  SELECT store_id, day,
         day - CAST(row_number() OVER (PARTITION BY store_id ORDER BY day) AS INTEGER) AS run
  FROM calendar c
  WHERE NOT EXISTS (SELECT 1 FROM clean_sales s
                    WHERE s.store_id = c.store_id AND s.order_date = c.day)
)
SELECT store_id, min(day) AS gap_start, max(day) AS gap_end, CAST(count(*) AS INTEGER) AS days
FROM idle GROUP BY store_id, run
"""

ASSORTMENT_BREADTH_SQL = CLEAN_CTES + """
, sold AS (
  SELECT store_id, city, product_id, CAST(date_trunc('month', order_date) AS DATE) AS month,
         CAST(date_trunc('year', order_date) AS DATE) AS year
  FROM enriched_sales WHERE product_id IS NOT NULL AND order_date IS NOT NULL
), placed AS (
  SELECT 'store' AS area_level, store_id AS area, * FROM sold
  UNION ALL SELECT 'city', city, * FROM sold
  UNION ALL SELECT 'chain', NULL, * FROM sold
)
SELECT area_level, area, 'month' AS period_level, month AS period_start,
       count(DISTINCT product_id) AS product_count FROM placed GROUP BY ALL
UNION ALL
SELECT area_level, area, 'year', year, count(DISTINCT product_id) FROM placed GROUP BY ALL
"""
