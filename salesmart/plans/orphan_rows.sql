-- orphan_rows: the same result in DuckDB SQL over the stored tables.
SELECT * FROM order_lines l WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM wh_product)
