"""Reference SQL (DuckDB dialect) stating what the cleaning rules return.

The statements run over the raw tables registered as views under their own
names. ``CLEAN_CTES`` defines clean_stores, clean_products and clean_sales
as common table expressions that the other reference statements build on.
"""

# A decimal number: optional sign, digits, optional fraction or exponent,
# surrounding white space allowed.
_NUM = r"\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*"


def _as_double(col: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({col}, '{_NUM}') "
        f"THEN TRY_CAST(regexp_extract({col}, '{_NUM}', 1) AS DOUBLE) END"
    )


def _finite_double(col: str) -> str:
    d = _as_double(col)
    return f"CASE WHEN isfinite({d}) THEN {d} END"


def _truncated_int(col: str) -> str:
    d = _as_double(col)
    return (
        f"CASE WHEN {d} > -2147483649 AND {d} < 2147483648 "
        f"THEN CAST(trunc({d}) AS INTEGER) END"
    )


def _flag(col: str) -> str:
    w = f"lower(regexp_replace({col}, '^\\s+|\\s+$', '', 'g'))"
    return (
        f"CASE WHEN {w} IN ('true','t','yes','y','1') THEN TRUE "
        f"WHEN {w} IN ('false','f','no','n','0') THEN FALSE END"
    )


def _iso_date(col: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"THEN TRY_CAST(TRY_STRPTIME({col}, '%Y-%m-%d') AS DATE) END"
    )


PLACEHOLDER_STAMP = "TIMESTAMP '2000-01-01 00:00:00'"

CLEAN_CTES = f"""
WITH typed_stores AS (
  SELECT store_id, store_name, city, format,
         {_truncated_int('opening_year')} AS opening_year,
         {_truncated_int('floor_area_m2')} AS floor_area_m2
  FROM raw_stores WHERE store_id IS NOT NULL
), clean_stores AS (
  SELECT store_id, store_name, city, format, opening_year, floor_area_m2,
         {PLACEHOLDER_STAMP} AS ingested_at
  FROM (SELECT *, row_number() OVER (PARTITION BY store_id ORDER BY
          store_name ASC NULLS LAST, city ASC NULLS LAST, format ASC NULLS LAST,
          opening_year ASC NULLS LAST, floor_area_m2 ASC NULLS LAST) AS rn
        FROM typed_stores) WHERE rn = 1
), typed_products AS (
  SELECT product_id, product_name, category,
         {_finite_double('price_eur')} AS price_eur,
         {_flag('is_private_label')} AS is_private_label,
         {_truncated_int('weight_gram')} AS weight_gram
  FROM raw_products WHERE product_id IS NOT NULL
), clean_products AS (
  SELECT product_id, product_name, category, price_eur, is_private_label, weight_gram,
         {PLACEHOLDER_STAMP} AS ingested_at
  FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY
          product_name ASC NULLS LAST, category ASC NULLS LAST, price_eur ASC NULLS LAST,
          is_private_label ASC NULLS LAST, weight_gram ASC NULLS LAST) AS rn
        FROM typed_products) WHERE rn = 1
), typed_sales AS (
  SELECT transaction_id,
         {_iso_date('order_date')} AS order_date,
         store_id, product_id,
         {_truncated_int('quantity')} AS quantity,
         {_finite_double('unit_price_eur')} AS unit_price_eur,
         {_finite_double('discount_pct')} AS discount_pct,
         {_finite_double('revenue_eur')} AS revenue_eur,
         payment_method, file_id, received_at
  FROM raw_transactions
), ranked_sales AS (
  SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY
           received_at DESC NULLS LAST, order_date ASC NULLS LAST, store_id ASC NULLS LAST,
           product_id ASC NULLS LAST, quantity ASC NULLS LAST, unit_price_eur ASC NULLS LAST,
           discount_pct ASC NULLS LAST, revenue_eur ASC NULLS LAST,
           payment_method ASC NULLS LAST, file_id ASC NULLS LAST) AS rn
  FROM typed_sales WHERE transaction_id IS NOT NULL
), clean_sales AS (
  SELECT transaction_id, order_date, store_id, product_id, quantity, unit_price_eur,
         discount_pct, revenue_eur, payment_method,
         CAST(year(order_date) AS INTEGER) AS year,
         CAST(month(order_date) AS INTEGER) AS month,
         {PLACEHOLDER_STAMP} AS ingested_at
  FROM ranked_sales WHERE rn = 1 AND revenue_eur >= 0
), enriched_sales AS (
  SELECT s.*, st.store_name, st.city, st.format, st.opening_year, st.floor_area_m2,
         p.product_name, p.category, p.price_eur, p.is_private_label, p.weight_gram
  FROM clean_sales s
  LEFT JOIN clean_stores st ON s.store_id = st.store_id
  LEFT JOIN clean_products p ON s.product_id = p.product_id
)
"""

CLEAN_STORES_SQL = CLEAN_CTES + "SELECT * FROM clean_stores"
CLEAN_PRODUCTS_SQL = CLEAN_CTES + "SELECT * FROM clean_products"
CLEAN_SALES_SQL = CLEAN_CTES + "SELECT * FROM clean_sales"
ENRICH_SALES_SQL = CLEAN_CTES + "SELECT * FROM enriched_sales"

# Rows removed by each cleaning rule.
CLEANING_LOSS_SQL = (
    CLEAN_CTES
    + """
SELECT 'stores' AS table_name, 'null_key' AS reason,
       CAST((SELECT count(*) FROM raw_stores WHERE store_id IS NULL) AS BIGINT) AS rows
UNION ALL SELECT 'stores', 'duplicate_key',
       CAST((SELECT count(*) FROM raw_stores WHERE store_id IS NOT NULL)
            - (SELECT count(*) FROM clean_stores) AS BIGINT)
UNION ALL SELECT 'products', 'null_key',
       CAST((SELECT count(*) FROM raw_products WHERE product_id IS NULL) AS BIGINT)
UNION ALL SELECT 'products', 'duplicate_key',
       CAST((SELECT count(*) FROM raw_products WHERE product_id IS NOT NULL)
            - (SELECT count(*) FROM clean_products) AS BIGINT)
UNION ALL SELECT 'sales', 'null_key',
       CAST((SELECT count(*) FROM raw_transactions WHERE transaction_id IS NULL) AS BIGINT)
UNION ALL SELECT 'sales', 'duplicate_key',
       CAST((SELECT count(*) FROM ranked_sales WHERE rn > 1) AS BIGINT)
UNION ALL SELECT 'sales', 'invalid_revenue',
       CAST((SELECT count(*) FROM ranked_sales
             WHERE rn = 1 AND NOT coalesce(revenue_eur >= 0, FALSE)) AS BIGINT)
"""
)

# Every raw till row that does not become a silver row, with its reason.
QUARANTINE_SQL = f"""
WITH raw_ranked AS (
  SELECT r.*, {_finite_double('revenue_eur')} AS typed_revenue,
         row_number() OVER (PARTITION BY transaction_id ORDER BY
           received_at DESC NULLS LAST, {_iso_date('order_date')} ASC NULLS LAST,
           store_id ASC NULLS LAST, product_id ASC NULLS LAST,
           {_truncated_int('quantity')} ASC NULLS LAST,
           {_finite_double('unit_price_eur')} ASC NULLS LAST,
           {_finite_double('discount_pct')} ASC NULLS LAST,
           {_finite_double('revenue_eur')} ASC NULLS LAST,
           payment_method ASC NULLS LAST, file_id ASC NULLS LAST) AS rn
  FROM raw_transactions r
)
SELECT transaction_id, order_date, store_id, product_id, quantity, unit_price_eur,
       discount_pct, revenue_eur, payment_method, file_id, received_at,
       CASE WHEN transaction_id IS NULL THEN 'null_key'
            WHEN rn > 1 THEN 'duplicate' ELSE 'invalid_revenue' END AS reason
FROM raw_ranked
WHERE transaction_id IS NULL OR rn > 1 OR NOT coalesce(typed_revenue >= 0, FALSE)
"""

# A master's ids by their spelling without case and outer white space, where only one has it.
REPAIR_SALES_IDS_SQL = CLEAN_CTES + r"""
, folded_stores AS (
  SELECT lower(regexp_replace(store_id, '^\s+|\s+$', '', 'g')) AS k, min(store_id) AS id
  FROM clean_stores GROUP BY 1 HAVING count(*) = 1
), folded_products AS (
  SELECT lower(regexp_replace(product_id, '^\s+|\s+$', '', 'g')) AS k, min(product_id) AS id
  FROM clean_products GROUP BY 1 HAVING count(*) = 1
), repaired AS (
  SELECT transaction_id, s.store_id AS received_store_id,
         CASE WHEN s.store_id IN (SELECT store_id FROM clean_stores) THEN s.store_id
              ELSE coalesce(fs.id, s.store_id) END AS store_id,
         s.product_id AS received_product_id,
         CASE WHEN s.product_id IN (SELECT product_id FROM clean_products) THEN s.product_id
              ELSE coalesce(fp.id, s.product_id) END AS product_id, revenue_eur
  FROM clean_sales s
  LEFT JOIN folded_stores fs ON fs.k = lower(regexp_replace(s.store_id, '^\s+|\s+$', '', 'g'))
  LEFT JOIN folded_products fp ON fp.k = lower(regexp_replace(s.product_id, '^\s+|\s+$', '', 'g'))
)
SELECT * FROM repaired
WHERE store_id IS DISTINCT FROM received_store_id OR product_id IS DISTINCT FROM received_product_id
"""
