"""Reference SQL (DuckDB dialect) stating what the analytics queries return."""

from tillhouse.operators.marts_sql import MART_CTES

_C = "CAST(round(revenue_eur * 100) AS BIGINT)"

STORE_MONTH_OVER_MONTH_GROWTH_SQL = MART_CTES + f"""
, sm AS (
  SELECT store_id, year, month, CAST(sum({_C}) AS DOUBLE) / 100 AS total_revenue_eur
  FROM clean_sales WHERE year IS NOT NULL GROUP BY store_id, year, month
)
SELECT a.store_id, a.year, a.month, a.total_revenue_eur, b.total_revenue_eur AS previous_revenue_eur,
       CASE WHEN b.total_revenue_eur <> 0
            THEN (a.total_revenue_eur - b.total_revenue_eur) / b.total_revenue_eur END AS growth_rate
FROM sm a LEFT JOIN sm b
  ON a.store_id IS NOT DISTINCT FROM b.store_id
 AND b.year * 12 + b.month = a.year * 12 + a.month - 1
"""

STORE_CUMULATIVE_REVENUE_SQL = MART_CTES + f"""
, sm AS (
  SELECT store_id, year, month, sum({_C}) AS c, count(*) AS n
  FROM clean_sales WHERE order_date IS NOT NULL GROUP BY store_id, year, month
)
SELECT store_id, year, month, CAST(c AS DOUBLE) / 100 AS month_revenue_eur,
       CAST(sum(c) OVER w AS DOUBLE) / 100 AS ytd_revenue_eur,
       CAST(sum(n) OVER w AS BIGINT) AS ytd_transaction_count
FROM sm
WINDOW w AS (PARTITION BY store_id, year ORDER BY month
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

TOP3_PRODUCTS_PER_CATEGORY_SQL = MART_CTES + f"""
, pc AS (
  SELECT category, product_id, product_name, sum({_C}) AS c, CAST(sum(quantity) AS BIGINT) AS u
  FROM enriched_sales WHERE category IS NOT NULL AND product_id IS NOT NULL
  GROUP BY category, product_id, product_name
), r AS (
  SELECT *, row_number() OVER (PARTITION BY category ORDER BY c DESC, product_id) AS rk FROM pc
)
SELECT category, CAST(rk AS INTEGER) AS rank, product_id, product_name,
       CAST(c AS DOUBLE) / 100 AS total_revenue_eur, u AS units_sold
FROM r WHERE rk <= 3
"""

STORE_RANK_WITHIN_CITY_SQL = MART_CTES + f"""
, s AS (
  SELECT st.city, s.store_id, sum({_C.replace('revenue_eur', 's.revenue_eur')}) AS c
  FROM clean_sales s JOIN clean_stores st ON s.store_id = st.store_id
  WHERE st.city IS NOT NULL GROUP BY st.city, s.store_id
)
SELECT city, store_id, CAST(c AS DOUBLE) / 100 AS total_revenue_eur,
       CAST(row_number() OVER (PARTITION BY city ORDER BY c DESC, store_id) AS INTEGER) AS position,
       CAST(count(*) OVER (PARTITION BY city) AS BIGINT) AS stores_in_city
FROM s
"""

PRODUCT_PARETO_ABC_SQL = MART_CTES + """
, p AS (
  SELECT product_id, total_revenue_eur, CAST(round(total_revenue_eur * 100) AS BIGINT) AS c
  FROM product_mart WHERE product_id IS NOT NULL
), r AS (
  SELECT *, row_number() OVER (ORDER BY c DESC, product_id) AS pos,
         sum(c) OVER (ORDER BY c DESC, product_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
           AS cum,
         sum(c) OVER () AS grand
  FROM p
)
SELECT product_id, CAST(pos AS INTEGER) AS position, total_revenue_eur,
       CASE WHEN grand > 0 THEN cum / grand END AS cumulative_share,
       CASE WHEN grand > 0 AND (cum - c) / grand < 0.80 THEN 'A'
            WHEN grand > 0 AND (cum - c) / grand < 0.95 THEN 'B' ELSE 'C' END AS abc_class
FROM r
"""

STORE_TICKET_PERCENTILES_SQL = MART_CTES + f"""
, v AS (
  SELECT store_id, {_C} AS c,
         row_number() OVER (PARTITION BY store_id ORDER BY {_C}) AS pos,
         count(*) OVER (PARTITION BY store_id) AS n
  FROM clean_sales
)
SELECT store_id, CAST(max(n) AS BIGINT) AS transaction_count,
       CAST(min(c) AS DOUBLE) / 100 AS min_revenue_eur,
       CAST(max(c) FILTER (WHERE pos = (n + 1) // 2) AS DOUBLE) / 100 AS p50_revenue_eur,
       CAST(max(c) FILTER (WHERE pos = (9 * n + 9) // 10) AS DOUBLE) / 100 AS p90_revenue_eur,
       CAST(max(c) AS DOUBLE) / 100 AS max_revenue_eur
FROM v GROUP BY store_id
"""

CATEGORY_MONTH_ROLLUP_SQL = MART_CTES + f"""
SELECT 'month' AS level, category, year, month, CAST(sum({_C}) AS DOUBLE) / 100 AS total_revenue_eur,
       CAST(count(*) AS BIGINT) AS transaction_count
FROM enriched_sales GROUP BY category, year, month
UNION ALL
SELECT 'category', category, NULL, NULL, CAST(sum({_C}) AS DOUBLE) / 100, CAST(count(*) AS BIGINT)
FROM enriched_sales GROUP BY category
UNION ALL
SELECT 'total', NULL, NULL, NULL, CAST(coalesce(sum({_C}), 0) AS DOUBLE) / 100,
       CAST(count(*) AS BIGINT)
FROM enriched_sales
"""

CATEGORY_MONTH_PIVOT_SQL = MART_CTES + f"""
SELECT category, year,
       {", ".join(f"CAST(sum({_C}) FILTER (WHERE month = {m}) AS DOUBLE) / 100 AS m{m:02d}" for m in range(1, 13))},
       CAST(sum({_C}) AS DOUBLE) / 100 AS year_total_eur
FROM enriched_sales WHERE year IS NOT NULL GROUP BY category, year
"""

DAILY_REVENUE_ANOMALIES_SQL = MART_CTES + f"""
, d AS (
  SELECT store_id, order_date, CAST(sum({_C}) AS DOUBLE) / 100 AS day_revenue_eur
  FROM clean_sales WHERE store_id IS NOT NULL AND order_date IS NOT NULL
  GROUP BY store_id, order_date
), s AS (
  SELECT *, avg(day_revenue_eur) OVER (PARTITION BY store_id) AS mean_eur,
         stddev_pop(day_revenue_eur) OVER (PARTITION BY store_id) AS stddev_eur,
         count(*) OVER (PARTITION BY store_id) AS days
  FROM d
)
SELECT store_id, order_date, day_revenue_eur, mean_eur, stddev_eur,
       (day_revenue_eur - mean_eur) / stddev_eur AS z_score
FROM s WHERE days >= 30 AND stddev_eur > 0 AND abs((day_revenue_eur - mean_eur) / stddev_eur) > 3
"""

DAILY_REVENUE_MOVING_AVERAGE_SQL = MART_CTES + f"""
, d AS (
  SELECT order_date, sum({_C}) AS c, count(*) AS n FROM clean_sales
  WHERE order_date IS NOT NULL GROUP BY order_date
), cal AS (
  SELECT CAST(unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY)) AS DATE)
           AS order_date
  FROM d
), f AS (
  SELECT cal.order_date, CAST(coalesce(d.c, 0) AS DOUBLE) / 100 AS total_revenue_eur,
         CAST(coalesce(d.n, 0) AS BIGINT) AS transaction_count
  FROM cal LEFT JOIN d ON cal.order_date = d.order_date
)
SELECT order_date, total_revenue_eur, transaction_count,
       avg(total_revenue_eur) OVER (ORDER BY order_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
         AS moving_avg_7d_eur
FROM f
"""

# Units and revenue around each list-price change, as a common table expression.
IMPACT_CTES = MART_CTES + f"""
, ch AS (
  SELECT product_id, valid_from, lag(price_eur) OVER w AS old_price_eur, price_eur AS new_price_eur,
         row_number() OVER w AS nth
  FROM price_history WINDOW w AS (PARTITION BY product_id ORDER BY valid_from)
), impact AS (
  SELECT ch.product_id, ch.valid_from, ch.old_price_eur, ch.new_price_eur,
         CAST(coalesce(sum(s.quantity) FILTER (WHERE s.order_date < ch.valid_from), 0) AS BIGINT)
           AS units_before,
         CAST(coalesce(sum(s.quantity) FILTER (WHERE s.order_date >= ch.valid_from), 0) AS BIGINT)
           AS units_after,
         CAST(coalesce(sum({_C.replace('revenue_eur', 's.revenue_eur')})
              FILTER (WHERE s.order_date < ch.valid_from), 0) AS DOUBLE) / 100 AS revenue_before_eur,
         CAST(coalesce(sum({_C.replace('revenue_eur', 's.revenue_eur')})
              FILTER (WHERE s.order_date >= ch.valid_from), 0) AS DOUBLE) / 100 AS revenue_after_eur
  FROM ch LEFT JOIN clean_sales s
    ON s.product_id = ch.product_id AND s.order_date IS NOT NULL
   AND s.order_date BETWEEN ch.valid_from - INTERVAL 28 DAY AND ch.valid_from + INTERVAL 27 DAY
  WHERE ch.nth > 1
  GROUP BY ch.product_id, ch.valid_from, ch.old_price_eur, ch.new_price_eur
)
"""

PRICE_CHANGE_IMPACT_SQL = IMPACT_CTES + "SELECT * FROM impact"

PRODUCT_PRICE_ELASTICITY_SQL = IMPACT_CTES + """
SELECT product_id, CAST(count(*) AS BIGINT) AS changes_used,
       avg(ln(CAST(units_after AS DOUBLE) / units_before) / ln(new_price_eur / old_price_eur))
         AS mean_elasticity,
       CAST(sum(units_before) AS BIGINT) AS units_before,
       CAST(sum(units_after) AS BIGINT) AS units_after
FROM impact
WHERE units_before > 0 AND units_after > 0 AND old_price_eur > 0 AND new_price_eur > 0
  AND old_price_eur <> new_price_eur
GROUP BY product_id
"""
