"""Reference SQL (DuckDB dialect) stating which products are ordered together: all subsets, counted."""

FREQUENT_PRODUCT_SETS_SQL = """
WITH RECURSIVE named AS (
  SELECT DISTINCT l_orderkey AS o, p_name FROM lineitem JOIN part ON l_partkey = p_partkey
  WHERE p_name IS NOT NULL
), total AS (SELECT count(DISTINCT o) AS n FROM named),
sets AS (
  SELECT o, [p_name] AS products, p_name AS newest FROM named
  UNION ALL
  SELECT s.o, list_append(s.products, w.p_name), w.p_name
  FROM sets s JOIN named w ON s.o = w.o AND w.p_name > s.newest
), counted AS (SELECT products, count(*) AS c FROM sets GROUP BY 1),
single AS (SELECT products[1] AS product, c / n AS own FROM counted, total WHERE len(products) = 1),
frequent AS (
  SELECT products, c, n, unnest(products) AS product FROM counted, total
  WHERE len(products) > 1 AND c >= 2 AND c >= 0.0003 * n
)
SELECT products, c AS basket_count, c / n AS support, c / n / product(own) AS lift
FROM frequent JOIN single USING (product) GROUP BY products, c, n
"""
