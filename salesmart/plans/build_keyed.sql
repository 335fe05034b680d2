-- build_keyed: the same result in DuckDB SQL over the stored tables.
SELECT 'dim_product' AS table_name, CAST(count(DISTINCT product_name) AS BIGINT) AS row_count FROM order_lines
UNION ALL SELECT 'dim_category', CAST(count(DISTINCT category) AS BIGINT) FROM order_lines
UNION ALL SELECT 'dim_sub_category', CAST(count(DISTINCT sub_category) AS BIGINT) FROM order_lines
UNION ALL SELECT 'dim_region', CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT city, state, country FROM order_lines
  WHERE city IS NOT NULL AND state IS NOT NULL AND country IS NOT NULL)
UNION ALL SELECT 'fact_transaction', CAST(count(*) AS BIGINT) FROM order_lines
  WHERE product_name IS NOT NULL AND category IS NOT NULL AND sub_category IS NOT NULL
    AND city IS NOT NULL AND state IS NOT NULL AND country IS NOT NULL
