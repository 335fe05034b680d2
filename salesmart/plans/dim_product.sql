-- dim_product: the same result in DuckDB SQL over the stored tables.
SELECT product_id, product_name, CAST(count(*) OVER (PARTITION BY product_id) AS BIGINT) AS names_for_id
FROM (SELECT DISTINCT product_id, product_name FROM order_lines WHERE product_id IS NOT NULL)
