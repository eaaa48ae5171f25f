"""Reference SQL (DuckDB dialect) stating what the least-squares fit returns."""

from tillhouse.operators.cleaning_sql import CLEAN_CTES

DISCOUNT_QUANTITY_REGRESSION_SQL = CLEAN_CTES + """
, g AS (
  SELECT category, count(*) AS n, avg(CAST(quantity AS DOUBLE)) AS mean_quantity,
         avg(discount_pct) AS mx, var_pop(discount_pct) AS vx,
         var_pop(CAST(quantity AS DOUBLE)) AS vy,
         covar_pop(discount_pct, CAST(quantity AS DOUBLE)) AS cxy,
         max(discount_pct) > min(discount_pct) AS x_varies,
         max(quantity) > min(quantity) AS y_varies
  FROM enriched_sales
  WHERE category IS NOT NULL AND quantity IS NOT NULL AND discount_pct IS NOT NULL
  GROUP BY category
)
SELECT category, CAST(n AS BIGINT) AS n, mean_quantity,
       CASE WHEN x_varies THEN cxy / vx END AS slope,
       CASE WHEN x_varies THEN mean_quantity - (cxy / vx) * mx END AS intercept,
       CASE WHEN x_varies AND y_varies THEN cxy * cxy / (vx * vy) END AS r_squared
FROM g WHERE n >= 2
"""
