"""Reference SQL (DuckDB dialect) stating what the revenue marts return.

Money is summed in integer cents and converted back to euros at the end;
means are rounded half up in integers, as the marts do.
"""

from tillhouse.operators.cleaning_sql import CLEAN_CTES


def _cents(col: str) -> str:
    return f"CAST(round({col} * 100) AS BIGINT)"


def _sum_cents(col: str = "revenue_eur") -> str:
    return f"CAST(sum({_cents(col)}) AS BIGINT)"


def _eur(cents: str) -> str:
    return f"CAST({cents} AS DOUBLE) / 100"


def _mean_eur(cents: str, n: str) -> str:
    return (
        f"CASE WHEN {n} > 0 THEN sign({cents}) * ((2 * abs({cents}) + {n}) // (2 * {n}))"
        f" / 100.0 END"
    )


# The four gold marts as common table expressions on top of the clean tables.
MART_CTES = CLEAN_CTES + f"""
, store_totals AS (
  SELECT store_id, {_sum_cents()} AS c, count(*) AS n FROM clean_sales GROUP BY store_id
), store_mart AS (
  SELECT g.store_id, st.store_name, st.city, st.format,
         {_eur('g.c')} AS total_revenue_eur, CAST(g.n AS BIGINT) AS transaction_count,
         CAST({_mean_eur('g.c', 'g.n')} AS DOUBLE) AS avg_transaction_eur
  FROM store_totals g LEFT JOIN clean_stores st ON g.store_id = st.store_id
), category_mart AS (
  SELECT category, {_eur(_sum_cents())} AS total_revenue_eur,
         CAST(sum(quantity) AS BIGINT) AS units_sold,
         CAST(count(DISTINCT product_id) AS BIGINT) AS product_count
  FROM enriched_sales GROUP BY category
), month_mart AS (
  SELECT year, month, {_eur(_sum_cents())} AS total_revenue_eur,
         CAST(count(*) AS BIGINT) AS transaction_count
  FROM clean_sales GROUP BY year, month
), product_totals AS (
  SELECT product_id, {_sum_cents()} AS c, CAST(sum(quantity) AS BIGINT) AS u
  FROM clean_sales GROUP BY product_id
), product_mart AS (
  SELECT g.product_id, p.product_name, p.category, p.price_eur,
         {_eur('g.c')} AS total_revenue_eur, g.u AS units_sold
  FROM product_totals g LEFT JOIN clean_products p ON g.product_id = p.product_id
)
"""

REVENUE_BY_STORE_SQL = MART_CTES + """
SELECT * FROM store_mart ORDER BY total_revenue_eur DESC, store_id ASC NULLS LAST
"""

REVENUE_BY_CATEGORY_SQL = MART_CTES + """
SELECT * FROM category_mart ORDER BY total_revenue_eur DESC, category ASC NULLS LAST
"""

REVENUE_BY_MONTH_SQL = MART_CTES + """
SELECT * FROM month_mart ORDER BY year ASC NULLS FIRST, month ASC NULLS FIRST
"""

REVENUE_BY_PRODUCT_SQL = MART_CTES + """
SELECT * FROM product_mart ORDER BY total_revenue_eur DESC, product_id ASC NULLS LAST
"""

REVENUE_BY_STORE_MONTH_SQL = CLEAN_CTES + f"""
SELECT store_id, year, month, {_eur(_sum_cents())} AS total_revenue_eur,
       CAST(count(*) AS BIGINT) AS transaction_count
FROM clean_sales GROUP BY store_id, year, month
"""

REVENUE_BY_STORE_CATEGORY_SQL = CLEAN_CTES + f"""
SELECT store_id, category, {_eur(_sum_cents())} AS total_revenue_eur,
       CAST(sum(quantity) AS BIGINT) AS units_sold, CAST(count(*) AS BIGINT) AS transaction_count
FROM enriched_sales GROUP BY store_id, category
"""

REVENUE_BY_FORMAT_SQL = CLEAN_CTES + f"""
, g AS (SELECT format, count(DISTINCT store_id) AS stores, {_sum_cents()} AS c, count(*) AS n
        FROM enriched_sales GROUP BY format)
SELECT format, CAST(stores AS BIGINT) AS store_count, {_eur('c')} AS total_revenue_eur,
       CAST(n AS BIGINT) AS transaction_count,
       CAST({_mean_eur('c', 'n')} AS DOUBLE) AS avg_transaction_eur
FROM g
"""

REVENUE_BY_PAYMENT_METHOD_SQL = CLEAN_CTES + f"""
, g AS (SELECT lower(regexp_replace(payment_method, '^\\s+|\\s+$', '', 'g')) AS payment_method,
               count(*) AS n, {_sum_cents()} AS c
        FROM clean_sales GROUP BY 1)
SELECT payment_method, CAST(n AS BIGINT) AS transaction_count, {_eur('c')} AS total_revenue_eur,
       n / (SELECT count(*) FROM clean_sales) AS transaction_share
FROM g
"""

DISCOUNT_COST_BY_CATEGORY_SQL = CLEAN_CTES + """
, g AS (
  SELECT category,
         sum(CAST(unit_price_eur AS DECIMAL(18,2)) * quantity) AS gross,
         sum(CAST(unit_price_eur AS DECIMAL(18,2)) * quantity
             * CAST(discount_pct AS DECIMAL(18,8))) AS given,
         count(*) FILTER (WHERE discount_pct > 0) AS discounted,
         count(*) AS n
  FROM enriched_sales
  WHERE unit_price_eur IS NOT NULL AND quantity IS NOT NULL AND discount_pct IS NOT NULL
  GROUP BY category
)
SELECT category, CAST(round(gross, 2) AS DOUBLE) AS gross_value_eur,
       CAST(round(given, 2) AS DOUBLE) AS discount_given_eur,
       CAST(discounted AS BIGINT) AS discounted_transactions, CAST(n AS BIGINT) AS transaction_count,
       CASE WHEN round(gross, 2) <> 0
            THEN CAST(round(given, 2) AS DOUBLE) / CAST(round(gross, 2) AS DOUBLE) END
         AS discount_rate
FROM g
"""

PRIVATE_LABEL_SHARE_BY_STORE_SQL = CLEAN_CTES + f"""
, g AS (SELECT store_id, {_sum_cents()} AS c,
               CAST(coalesce(sum({_cents('revenue_eur')}) FILTER (WHERE is_private_label), 0)
                    AS BIGINT) AS pc
        FROM enriched_sales GROUP BY store_id)
SELECT store_id, {_eur('c')} AS total_revenue_eur, {_eur('pc')} AS private_label_revenue_eur,
       CASE WHEN c <> 0 THEN pc / c END AS private_label_share
FROM g
"""

REVENUE_PER_SQUARE_METRE_SQL = CLEAN_CTES + f"""
, g AS (SELECT s.store_id, st.store_name, st.floor_area_m2, {_sum_cents('s.revenue_eur')} AS c
        FROM clean_sales s JOIN clean_stores st ON s.store_id = st.store_id
        WHERE st.floor_area_m2 > 0
        GROUP BY s.store_id, st.store_name, st.floor_area_m2),
m AS (SELECT *, CAST({_mean_eur('c', 'floor_area_m2')} AS DOUBLE) AS revenue_per_m2 FROM g)
SELECT CAST(row_number() OVER (ORDER BY revenue_per_m2 DESC, store_id) AS INTEGER) AS position,
       store_id, store_name, floor_area_m2, {_eur('c')} AS total_revenue_eur, revenue_per_m2
FROM m
"""

REVENUE_BY_WEEKDAY_SQL = CLEAN_CTES + f"""
, g AS (SELECT CAST(isodow(order_date) AS INTEGER) AS weekday, count(*) AS n, {_sum_cents()} AS c
        FROM clean_sales WHERE order_date IS NOT NULL GROUP BY 1)
SELECT weekday,
       ['Monday','Tuesday','Wednesday','Thursday','Friday','Saturday','Sunday'][weekday]
         AS weekday_name,
       CAST(n AS BIGINT) AS transaction_count, {_eur('c')} AS total_revenue_eur,
       CAST({_mean_eur('c', 'n')} AS DOUBLE) AS avg_transaction_eur
FROM g
"""

STORE_BASKET_MIX_SQL = CLEAN_CTES + f"""
, b AS (
  SELECT store_id,
         CASE WHEN quantity = 1 THEN '1' WHEN quantity BETWEEN 2 AND 3 THEN '2-3'
              WHEN quantity BETWEEN 4 AND 6 THEN '4-6' WHEN quantity BETWEEN 7 AND 10 THEN '7-10'
              ELSE 'other' END AS quantity_band,
         revenue_eur
  FROM clean_sales
), g AS (SELECT store_id, quantity_band, count(*) AS n, {_sum_cents()} AS c FROM b
         GROUP BY store_id, quantity_band)
SELECT store_id, quantity_band, CAST(n AS BIGINT) AS transaction_count,
       {_eur('c')} AS total_revenue_eur,
       n / sum(n) OVER (PARTITION BY store_id) AS transaction_share
FROM g
"""
