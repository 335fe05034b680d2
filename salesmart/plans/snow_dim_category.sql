-- snow_dim_category: the same result in DuckDB SQL over the stored tables.
WITH cats AS (SELECT category, CAST(row_number() OVER (ORDER BY category) AS BIGINT) AS category_id
  FROM (SELECT DISTINCT category FROM order_lines WHERE category IS NOT NULL)),
subs AS (SELECT sub_category, category, CAST(row_number() OVER (ORDER BY sub_category, category) AS BIGINT) AS sub_category_id
  FROM (SELECT DISTINCT sub_category, category FROM order_lines WHERE sub_category IS NOT NULL AND category IS NOT NULL))
SELECT category_id, category FROM cats
