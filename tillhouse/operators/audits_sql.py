"""Reference SQL (DuckDB dialect) stating what the audits return."""

from tillhouse.operators.cleaning_sql import CLEAN_CTES, _finite_double, _truncated_int, _flag
from tillhouse.operators.marts_sql import MART_CTES

_C = "CAST(round(revenue_eur * 100) AS BIGINT)"

CITY_NAME_CHECK_SQL = CLEAN_CTES + """
, d AS (
  SELECT store_id, store_name, city,
         string_split_regex(regexp_replace(store_name, '^\\s+|\\s+$', '', 'g'), '\\s+')[2]
           AS derived_city
  FROM clean_stores
)
SELECT store_id, store_name, city, derived_city, city IS NOT DISTINCT FROM derived_city AS city_matches
FROM d
"""

LINE_REVENUE_AUDIT_SQL = CLEAN_CTES + """
, e AS (
  SELECT *, round(CAST(unit_price_eur AS DECIMAL(18,2)) * CAST(quantity AS DECIMAL(10,0))
                  * (1 - CAST(discount_pct AS DECIMAL(18,8))), 2) AS expected
  FROM clean_sales
  WHERE unit_price_eur IS NOT NULL AND quantity IS NOT NULL AND discount_pct IS NOT NULL
    AND revenue_eur IS NOT NULL
)
SELECT transaction_id, store_id, unit_price_eur, quantity, discount_pct, revenue_eur,
       CAST(expected AS DOUBLE) AS expected_revenue_eur,
       CAST(round(revenue_eur * 100) - CAST(expected * 100 AS BIGINT) AS DOUBLE) / 100
         AS difference_eur
FROM e WHERE CAST(round(revenue_eur * 100) AS BIGINT) <> CAST(expected * 100 AS BIGINT)
"""

PRICE_ASOF_AUDIT_SQL = CLEAN_CTES + """
, m AS (
  SELECT s.transaction_id, s.product_id, s.order_date, s.unit_price_eur,
         p.price_eur AS list_price_eur, p.valid_from,
         row_number() OVER (PARTITION BY s.transaction_id ORDER BY p.valid_from DESC) AS rn
  FROM clean_sales s JOIN price_history p
    ON p.product_id = s.product_id AND p.valid_from <= s.order_date
  WHERE s.order_date IS NOT NULL AND s.unit_price_eur IS NOT NULL
)
SELECT transaction_id, product_id, order_date, unit_price_eur, list_price_eur, valid_from,
       CAST(round(unit_price_eur * 100) - round(list_price_eur * 100) AS DOUBLE) / 100
         AS price_gap_eur
FROM m WHERE rn = 1 AND round(unit_price_eur * 100) <> round(list_price_eur * 100)
"""

ORPHAN_SALES_REPORT_SQL = CLEAN_CTES + f"""
SELECT 'store' AS dimension, store_id AS missing_id, CAST(count(*) AS BIGINT) AS transaction_count,
       CAST(sum({_C}) AS DOUBLE) / 100 AS total_revenue_eur
FROM clean_sales WHERE store_id IS NOT NULL
  AND store_id NOT IN (SELECT store_id FROM clean_stores) GROUP BY store_id
UNION ALL
SELECT 'product', product_id, CAST(count(*) AS BIGINT), CAST(sum({_C}) AS DOUBLE) / 100
FROM clean_sales WHERE product_id IS NOT NULL
  AND product_id NOT IN (SELECT product_id FROM clean_products) GROUP BY product_id
"""

CONFLICTING_SALES_DUPLICATES_SQL = """
SELECT transaction_id, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(DISTINCT (order_date, store_id, product_id, quantity, unit_price_eur,
                            discount_pct, revenue_eur, payment_method)) AS BIGINT) AS version_count,
       min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM raw_transactions WHERE transaction_id IS NOT NULL
GROUP BY transaction_id
HAVING count(DISTINCT (order_date, store_id, product_id, quantity, unit_price_eur,
                       discount_pct, revenue_eur, payment_method)) >= 2
"""

LANDING_FILE_RECONCILIATION_SQL = """
WITH t AS (SELECT file_id, count(*) AS n FROM raw_transactions GROUP BY file_id),
a AS (SELECT file_id, count(*) AS n FROM raw_app_orders GROUP BY file_id),
ids AS (SELECT file_id FROM landing_files UNION SELECT file_id FROM t UNION SELECT file_id FROM a),
j AS (
  SELECT ids.file_id, lf.file_name,
         CASE WHEN lf.file_id IS NOT NULL THEN lf.entity
              WHEN t.n IS NOT NULL THEN 'sales' ELSE 'app_orders' END AS entity,
         lf.declared_rows, lf.file_id IS NOT NULL AS listed, t.n AS tn, a.n AS an
  FROM ids LEFT JOIN landing_files lf ON ids.file_id = lf.file_id
  LEFT JOIN t ON ids.file_id = t.file_id LEFT JOIN a ON ids.file_id = a.file_id
), r AS (
  SELECT *, CAST(coalesce(CASE WHEN entity = 'sales' THEN tn WHEN entity = 'app_orders' THEN an END,
                          0) AS BIGINT) AS received_rows
  FROM j
)
SELECT file_id, file_name, entity, CAST(declared_rows AS BIGINT) AS declared_rows, received_rows,
       CAST(received_rows - declared_rows AS BIGINT) AS difference,
       CASE WHEN received_rows = 0 THEN 'missing' WHEN NOT listed THEN 'unlisted'
            WHEN declared_rows IS NULL THEN 'unknown'
            WHEN received_rows <> declared_rows THEN 'mismatch' ELSE 'ok' END AS status
FROM r
"""

STORE_DIMENSION_ISSUES_SQL = f"""
WITH k AS (
  SELECT store_id, count(*) AS n,
         count(DISTINCT (store_id, store_name, city, format, opening_year, floor_area_m2)) AS v,
         count(*) FILTER (WHERE opening_year IS NOT NULL AND {_truncated_int('opening_year')} IS NULL) AS bad_year,
         count(*) FILTER (WHERE floor_area_m2 IS NOT NULL AND {_truncated_int('floor_area_m2')} IS NULL) AS ba,
         count(*) FILTER (WHERE format IS NULL
                          OR format NOT IN ('Superstore', 'Stadswinkel', 'Buurtwinkel')) AS nf
  FROM raw_stores WHERE store_id IS NOT NULL GROUP BY store_id
)
SELECT 'repeated_key' AS issue, store_id, CAST(n AS BIGINT) AS rows FROM k WHERE n > 1
UNION ALL SELECT 'conflicting_key', store_id, CAST(n AS BIGINT) FROM k WHERE v > 1
UNION ALL SELECT 'untrimmed_key', store_id, CAST(n AS BIGINT) FROM k
  WHERE store_id <> regexp_replace(store_id, '^\\s+|\\s+$', '', 'g')
UNION ALL SELECT 'bad_opening_year', store_id, CAST(bad_year AS BIGINT) FROM k WHERE bad_year > 0
UNION ALL SELECT 'bad_floor_area', store_id, CAST(ba AS BIGINT) FROM k WHERE ba > 0
UNION ALL SELECT 'nonstandard_format', store_id, CAST(nf AS BIGINT) FROM k WHERE nf > 0
UNION ALL SELECT 'null_key', NULL, CAST(count(*) AS BIGINT) FROM raw_stores
  WHERE store_id IS NULL HAVING count(*) > 0
"""

PRODUCT_DIMENSION_ISSUES_SQL = f"""
WITH k AS (
  SELECT product_id, count(*) AS n,
         count(DISTINCT (product_id, product_name, category, price_eur, is_private_label,
                         weight_gram)) AS v,
         count(*) FILTER (WHERE price_eur IS NOT NULL AND {_finite_double('price_eur')} IS NULL) AS bp,
         count(*) FILTER (WHERE is_private_label IS NOT NULL AND ({_flag('is_private_label')}) IS NULL)
           AS bl,
         count(*) FILTER (WHERE weight_gram IS NOT NULL AND {_truncated_int('weight_gram')} IS NULL) AS bw,
         count(*) FILTER (WHERE category IS NULL OR category NOT IN
           ('Zuivel', 'Brood & Gebak', 'Groente & Fruit', 'Vlees & Vis', 'Dranken', 'Snacks')) AS nc
  FROM raw_products WHERE product_id IS NOT NULL GROUP BY product_id
)
SELECT 'repeated_key' AS issue, product_id, CAST(n AS BIGINT) AS rows FROM k WHERE n > 1
UNION ALL SELECT 'conflicting_key', product_id, CAST(n AS BIGINT) FROM k WHERE v > 1
UNION ALL SELECT 'bad_price', product_id, CAST(bp AS BIGINT) FROM k WHERE bp > 0
UNION ALL SELECT 'bad_label', product_id, CAST(bl AS BIGINT) FROM k WHERE bl > 0
UNION ALL SELECT 'bad_weight', product_id, CAST(bw AS BIGINT) FROM k WHERE bw > 0
UNION ALL SELECT 'nonstandard_category', product_id, CAST(nc AS BIGINT) FROM k WHERE nc > 0
UNION ALL SELECT 'null_key', NULL, CAST(count(*) AS BIGINT) FROM raw_products
  WHERE product_id IS NULL HAVING count(*) > 0
"""

MONTH_CLOSE_RESTATEMENT_SQL = MART_CTES + f"""
, months AS (
  SELECT DISTINCT year(order_date) AS y, month(order_date) AS m,
         CAST(date_trunc('month', order_date) + INTERVAL 1 MONTH + INTERVAL 4 DAY AS TIMESTAMP)
           AS close_at
  FROM typed_sales WHERE order_date IS NOT NULL
), at_close AS (
  SELECT m.y, m.m, t.*,
         row_number() OVER (PARTITION BY m.y, m.m, t.transaction_id ORDER BY
           t.received_at DESC NULLS LAST, t.order_date ASC NULLS LAST, t.store_id ASC NULLS LAST,
           t.product_id ASC NULLS LAST, t.quantity ASC NULLS LAST, t.unit_price_eur ASC NULLS LAST,
           t.discount_pct ASC NULLS LAST, t.revenue_eur ASC NULLS LAST,
           t.payment_method ASC NULLS LAST, t.file_id ASC NULLS LAST) AS rn
  FROM months m JOIN typed_sales t ON t.received_at < m.close_at
  WHERE t.transaction_id IS NOT NULL
), close_part AS (
  SELECT y, m, sum({_C}) AS c, count(*) AS n FROM at_close
  WHERE rn = 1 AND revenue_eur >= 0 AND year(order_date) = y AND month(order_date) = m
  GROUP BY y, m
), final_part AS (
  SELECT year AS y, month AS m, sum({_C}) AS c, count(*) AS n FROM clean_sales
  WHERE order_date IS NOT NULL GROUP BY year, month
)
SELECT CAST(coalesce(c.y, f.y) AS INTEGER) AS year, CAST(coalesce(c.m, f.m) AS INTEGER) AS month,
       CAST(coalesce(c.c, 0) AS DOUBLE) / 100 AS close_revenue_eur,
       CAST(coalesce(f.c, 0) AS DOUBLE) / 100 AS final_revenue_eur,
       CAST(coalesce(f.c, 0) - coalesce(c.c, 0) AS DOUBLE) / 100 AS restatement_eur,
       CAST(coalesce(c.n, 0) AS BIGINT) AS close_transaction_count,
       CAST(coalesce(f.n, 0) AS BIGINT) AS final_transaction_count
FROM close_part c FULL OUTER JOIN final_part f ON c.y = f.y AND c.m = f.m
"""


_RAW_TILL_COLUMNS = (
    ("transaction_id", None),
    ("order_date", "date"),
    ("store_id", None),
    ("product_id", None),
    ("quantity", "int"),
    ("unit_price_eur", "double"),
    ("discount_pct", "double"),
    ("revenue_eur", "double"),
    ("payment_method", None),
    ("file_id", "other"),
    ("received_at", "other"),
)


def _profile_select(col: str, kind: str | None) -> str:
    from tillhouse.operators.cleaning_sql import _iso_date

    parsed = {
        "date": _iso_date(col),
        "int": _truncated_int(col),
        "double": _finite_double(col),
    }.get(kind or "")
    empty = (
        "0"
        if kind == "other"
        else f"count(*) FILTER (WHERE regexp_replace({col}, '^\\s+|\\s+$', '', 'g') = '')"
    )
    invalid = f"count(*) FILTER (WHERE {col} IS NOT NULL AND ({parsed}) IS NULL)" if parsed else "0"
    return (
        f"SELECT '{col}' AS column_name, CAST(count(*) AS BIGINT) AS row_count, "
        f"CAST(count(*) - count({col}) AS BIGINT) AS null_count, CAST({empty} AS BIGINT) AS empty_count, "
        f"CAST(count(DISTINCT {col}) AS BIGINT) AS distinct_count, "
        f"CAST({invalid} AS BIGINT) AS invalid_count FROM raw_transactions"
    )


RAW_COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(_profile_select(c, k) for c, k in _RAW_TILL_COLUMNS)

SALES_FRESHNESS_SQL = """
WITH l AS (
  SELECT max(received_at) AS latest_received_at,
         max(CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                  THEN TRY_CAST(TRY_STRPTIME(order_date, '%Y-%m-%d') AS DATE) END) AS latest_order_date
  FROM raw_transactions
), a AS (SELECT max(landed_at) AS as_of FROM landing_files)
SELECT latest_received_at, latest_order_date,
       (epoch_us(as_of) - epoch_us(latest_received_at)) / 3600000000.0 AS age_hours,
       coalesce((epoch_us(as_of) - epoch_us(latest_received_at)) / 3600000000.0 <= 24, FALSE)
         AS is_fresh
FROM l, a
"""

MART_CONSISTENCY_SQL = MART_CTES + """
, s AS (SELECT sum(round(total_revenue_eur * 100)) AS c, sum(transaction_count) AS t, count(*) AS n
        FROM store_mart),
c AS (SELECT sum(round(total_revenue_eur * 100)) AS c, coalesce(sum(units_sold), 0) AS u,
             count(*) AS n FROM category_mart),
m AS (SELECT sum(round(total_revenue_eur * 100)) AS c, sum(transaction_count) AS t, count(*) AS n
      FROM month_mart),
p AS (SELECT sum(round(total_revenue_eur * 100)) AS c, coalesce(sum(units_sold), 0) AS u,
             count(*) AS n FROM product_mart)
SELECT 'store_vs_month_transactions' AS check_name, CAST(s.t AS DOUBLE) AS left_value,
       CAST(m.t AS DOUBLE) AS right_value, s.t = m.t AS passed FROM s, m
UNION ALL SELECT 'category_vs_product_units', CAST(c.u AS DOUBLE), CAST(p.u AS DOUBLE), c.u = p.u
  FROM c, p
UNION ALL SELECT 'store_vs_month_revenue', s.c / 100, m.c / 100, abs(s.c - m.c) * 2 <= s.n + m.n
  FROM s, m
UNION ALL SELECT 'category_vs_product_revenue', c.c / 100, p.c / 100, abs(c.c - p.c) * 2 <= c.n + p.n
  FROM c, p
UNION ALL SELECT 'store_vs_category_revenue', s.c / 100, c.c / 100, abs(s.c - c.c) * 2 <= s.n + c.n
  FROM s, c
"""
