"""Reference SQL (DuckDB dialect) stating which products have similar names: all common pieces, counted."""

from tillhouse.operators.cleaning_sql import CLEAN_CTES

DUPLICATE_PRODUCT_CANDIDATES_SQL = CLEAN_CTES + r"""
, named AS (
  SELECT product_id, product_name,
         lower(trim(regexp_replace(product_name, '[\s\x0B\x{85}\p{Z}]+', ' ', 'g'), ' ')) AS name
  FROM clean_products WHERE product_name IS NOT NULL
), pieces AS (
  SELECT DISTINCT product_id, substring(name, i, 3) AS piece
  FROM (SELECT *, unnest(range(1, greatest(length(name) - 1, 2))) AS i FROM named)
), sizes AS (SELECT product_id, count(*) AS n FROM pieces GROUP BY 1),
pairs AS (
  SELECT a.product_id AS a, b.product_id AS b, count(*) AS shared
  FROM pieces a JOIN pieces b ON a.piece = b.piece AND a.product_id < b.product_id GROUP BY 1, 2
)
SELECT a AS product_id_a, b AS product_id_b, na.product_name AS product_name_a,
       nb.product_name AS product_name_b, shared / (sa.n + sb.n - shared) AS similarity
FROM pairs JOIN sizes sa ON sa.product_id = a JOIN sizes sb ON sb.product_id = b
JOIN named na ON na.product_id = a JOIN named nb ON nb.product_id = b
WHERE 5 * shared >= 4 * (sa.n + sb.n - shared)
"""
