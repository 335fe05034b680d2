-- keyed_name_dims: the same result in DuckDB SQL over the stored tables.
SELECT 'product' AS dimension, CAST(row_number() OVER (ORDER BY product_name) AS BIGINT) AS id, product_name AS name
FROM (SELECT DISTINCT product_name FROM order_lines WHERE product_name IS NOT NULL)
UNION ALL
SELECT 'category', CAST(row_number() OVER (ORDER BY category) AS BIGINT), category
FROM (SELECT DISTINCT category FROM order_lines WHERE category IS NOT NULL)
UNION ALL
SELECT 'sub_category', CAST(row_number() OVER (ORDER BY sub_category) AS BIGINT), sub_category
FROM (SELECT DISTINCT sub_category FROM order_lines WHERE sub_category IS NOT NULL)
