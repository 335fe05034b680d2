-- build_star: the same result in DuckDB SQL over the stored tables.
WITH rows_once AS (SELECT DISTINCT * FROM order_lines),
single AS (SELECT row_id FROM rows_once GROUP BY row_id HAVING count(*) = 1),
star AS (
  SELECT r.* FROM rows_once r JOIN single USING (row_id)
  WHERE city IS NOT NULL AND product_id IS NOT NULL
    AND category IS NOT NULL AND sub_category IS NOT NULL),
m AS (
  SELECT *,
         quantity * unit_price AS gross,
         quantity * unit_price * (1 - discount_perc * 0.01) AS net,
         quantity * unit_shipping_cost AS shipping,
         quantity * unit_price * (1 - discount_perc * 0.01)
           - quantity * unit_manufacturing_cost - quantity * unit_shipping_cost AS profit
  FROM star)
SELECT 'dim_location' AS table_name, CAST(count(DISTINCT city) AS BIGINT) AS row_count FROM order_lines
UNION ALL SELECT 'dim_product', CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT product_id, product_name FROM order_lines WHERE product_id IS NOT NULL)
UNION ALL SELECT 'dim_category', CAST(count(DISTINCT category) AS BIGINT) FROM order_lines
UNION ALL SELECT 'dim_sub_category', CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT sub_category, category FROM order_lines WHERE sub_category IS NOT NULL)
UNION ALL SELECT 'fact_transaction', CAST(count(*) AS BIGINT) FROM star
