-- null_count: the same result in DuckDB SQL over the stored tables.
SELECT 'order_lines' AS table_name, 'row_id' AS column_name, CAST(count(*) FILTER (WHERE row_id IS NULL) AS BIGINT) AS null_count FROM order_lines
UNION ALL
SELECT 'order_lines' AS table_name, 'order_id' AS column_name, CAST(count(*) FILTER (WHERE order_id IS NULL) AS BIGINT) AS null_count FROM order_lines
UNION ALL
SELECT 'order_lines' AS table_name, 'order_date' AS column_name, CAST(count(*) FILTER (WHERE order_date IS NULL) AS BIGINT) AS null_count FROM order_lines
UNION ALL
SELECT 'order_lines' AS table_name, 'ship_date' AS column_name, CAST(count(*) FILTER (WHERE ship_date IS NULL) AS BIGINT) AS null_count FROM order_lines
UNION ALL
SELECT 'order_lines' AS table_name, 'ship_mode' AS column_name, CAST(count(*) FILTER (WHERE ship_mode IS NULL) AS BIGINT) AS null_count FROM order_lines
UNION ALL
SELECT 'order_lines' AS table_name, 'customer_segment' AS column_name, CAST(count(*) FILTER (WHERE customer_segment IS NULL) AS BIGINT) AS null_count FROM order_lines
UNION ALL
SELECT 'order_lines' AS table_name, 'city' AS column_name, CAST(count(*) FILTER (WHERE city IS NULL) AS BIGINT) AS null_count FROM order_lines
UNION ALL
SELECT 'order_lines' AS table_name, 'state' AS column_name, CAST(count(*) FILTER (WHERE state IS NULL) AS BIGINT) AS null_count FROM order_lines
UNION ALL
SELECT 'order_lines' AS table_name, 'country' AS column_name, CAST(count(*) FILTER (WHERE country IS NULL) AS BIGINT) AS null_count FROM order_lines
UNION ALL
SELECT 'order_lines' AS table_name, 'continent' AS column_name, CAST(count(*) FILTER (WHERE continent IS NULL) AS BIGINT) AS null_count FROM order_lines
UNION ALL
SELECT 'order_lines' AS table_name, 'product_id' AS column_name, CAST(count(*) FILTER (WHERE product_id IS NULL) AS BIGINT) AS null_count FROM order_lines
UNION ALL
SELECT 'order_lines' AS table_name, 'category' AS column_name, CAST(count(*) FILTER (WHERE category IS NULL) AS BIGINT) AS null_count FROM order_lines
UNION ALL
SELECT 'order_lines' AS table_name, 'sub_category' AS column_name, CAST(count(*) FILTER (WHERE sub_category IS NULL) AS BIGINT) AS null_count FROM order_lines
UNION ALL
SELECT 'order_lines' AS table_name, 'product_name' AS column_name, CAST(count(*) FILTER (WHERE product_name IS NULL) AS BIGINT) AS null_count FROM order_lines
UNION ALL
SELECT 'order_lines' AS table_name, 'quantity' AS column_name, CAST(count(*) FILTER (WHERE quantity IS NULL) AS BIGINT) AS null_count FROM order_lines
UNION ALL
SELECT 'order_lines' AS table_name, 'unit_price' AS column_name, CAST(count(*) FILTER (WHERE unit_price IS NULL) AS BIGINT) AS null_count FROM order_lines
UNION ALL
SELECT 'order_lines' AS table_name, 'discount_perc' AS column_name, CAST(count(*) FILTER (WHERE discount_perc IS NULL) AS BIGINT) AS null_count FROM order_lines
UNION ALL
SELECT 'order_lines' AS table_name, 'unit_manufacturing_cost' AS column_name, CAST(count(*) FILTER (WHERE unit_manufacturing_cost IS NULL) AS BIGINT) AS null_count FROM order_lines
UNION ALL
SELECT 'order_lines' AS table_name, 'unit_shipping_cost' AS column_name, CAST(count(*) FILTER (WHERE unit_shipping_cost IS NULL) AS BIGINT) AS null_count FROM order_lines
UNION ALL
SELECT 'order_lines' AS table_name, 'order_priority' AS column_name, CAST(count(*) FILTER (WHERE order_priority IS NULL) AS BIGINT) AS null_count FROM order_lines
UNION ALL
SELECT 'returned_orders' AS table_name, 'returned' AS column_name, CAST(count(*) FILTER (WHERE returned IS NULL) AS BIGINT) AS null_count FROM returned_orders
UNION ALL
SELECT 'returned_orders' AS table_name, 'order_id' AS column_name, CAST(count(*) FILTER (WHERE order_id IS NULL) AS BIGINT) AS null_count FROM returned_orders
UNION ALL
SELECT 'upload_lines' AS table_name, 'line_id' AS column_name, CAST(count(*) FILTER (WHERE line_id IS NULL) AS BIGINT) AS null_count FROM upload_lines
UNION ALL
SELECT 'upload_lines' AS table_name, 'file_name' AS column_name, CAST(count(*) FILTER (WHERE file_name IS NULL) AS BIGINT) AS null_count FROM upload_lines
UNION ALL
SELECT 'upload_lines' AS table_name, 'line_no' AS column_name, CAST(count(*) FILTER (WHERE line_no IS NULL) AS BIGINT) AS null_count FROM upload_lines
UNION ALL
SELECT 'upload_lines' AS table_name, 'loaded_at' AS column_name, CAST(count(*) FILTER (WHERE loaded_at IS NULL) AS BIGINT) AS null_count FROM upload_lines
UNION ALL
SELECT 'upload_lines' AS table_name, 'line' AS column_name, CAST(count(*) FILTER (WHERE line IS NULL) AS BIGINT) AS null_count FROM upload_lines
UNION ALL
SELECT 'wh_location' AS table_name, 'location_id' AS column_name, CAST(count(*) FILTER (WHERE location_id IS NULL) AS BIGINT) AS null_count FROM wh_location
UNION ALL
SELECT 'wh_location' AS table_name, 'city' AS column_name, CAST(count(*) FILTER (WHERE city IS NULL) AS BIGINT) AS null_count FROM wh_location
UNION ALL
SELECT 'wh_location' AS table_name, 'state' AS column_name, CAST(count(*) FILTER (WHERE state IS NULL) AS BIGINT) AS null_count FROM wh_location
UNION ALL
SELECT 'wh_location' AS table_name, 'country' AS column_name, CAST(count(*) FILTER (WHERE country IS NULL) AS BIGINT) AS null_count FROM wh_location
UNION ALL
SELECT 'wh_location' AS table_name, 'continent' AS column_name, CAST(count(*) FILTER (WHERE continent IS NULL) AS BIGINT) AS null_count FROM wh_location
UNION ALL
SELECT 'wh_category' AS table_name, 'category_id' AS column_name, CAST(count(*) FILTER (WHERE category_id IS NULL) AS BIGINT) AS null_count FROM wh_category
UNION ALL
SELECT 'wh_category' AS table_name, 'category' AS column_name, CAST(count(*) FILTER (WHERE category IS NULL) AS BIGINT) AS null_count FROM wh_category
UNION ALL
SELECT 'wh_sub_category' AS table_name, 'sub_category_id' AS column_name, CAST(count(*) FILTER (WHERE sub_category_id IS NULL) AS BIGINT) AS null_count FROM wh_sub_category
UNION ALL
SELECT 'wh_sub_category' AS table_name, 'sub_category' AS column_name, CAST(count(*) FILTER (WHERE sub_category IS NULL) AS BIGINT) AS null_count FROM wh_sub_category
UNION ALL
SELECT 'wh_sub_category' AS table_name, 'category_id' AS column_name, CAST(count(*) FILTER (WHERE category_id IS NULL) AS BIGINT) AS null_count FROM wh_sub_category
UNION ALL
SELECT 'wh_product' AS table_name, 'product_id' AS column_name, CAST(count(*) FILTER (WHERE product_id IS NULL) AS BIGINT) AS null_count FROM wh_product
UNION ALL
SELECT 'wh_product' AS table_name, 'product_name' AS column_name, CAST(count(*) FILTER (WHERE product_name IS NULL) AS BIGINT) AS null_count FROM wh_product
UNION ALL
SELECT 'wh_product' AS table_name, 'sub_category_id' AS column_name, CAST(count(*) FILTER (WHERE sub_category_id IS NULL) AS BIGINT) AS null_count FROM wh_product
UNION ALL
SELECT 'wh_product' AS table_name, 'unit_price' AS column_name, CAST(count(*) FILTER (WHERE unit_price IS NULL) AS BIGINT) AS null_count FROM wh_product
UNION ALL
SELECT 'wh_product' AS table_name, 'unit_manufacturing_cost' AS column_name, CAST(count(*) FILTER (WHERE unit_manufacturing_cost IS NULL) AS BIGINT) AS null_count FROM wh_product
