-- staging_quality_report: the same result in DuckDB SQL over the stored tables.
SELECT 'null' AS rule, 'row_id' AS column_name, CAST(count(*) FILTER (WHERE row_id IS NULL) AS BIGINT) AS bad_rows FROM order_lines
UNION ALL
SELECT 'null' AS rule, 'order_id' AS column_name, CAST(count(*) FILTER (WHERE order_id IS NULL) AS BIGINT) AS bad_rows FROM order_lines
UNION ALL
SELECT 'null' AS rule, 'order_date' AS column_name, CAST(count(*) FILTER (WHERE order_date IS NULL) AS BIGINT) AS bad_rows FROM order_lines
UNION ALL
SELECT 'null' AS rule, 'ship_date' AS column_name, CAST(count(*) FILTER (WHERE ship_date IS NULL) AS BIGINT) AS bad_rows FROM order_lines
UNION ALL
SELECT 'null' AS rule, 'ship_mode' AS column_name, CAST(count(*) FILTER (WHERE ship_mode IS NULL) AS BIGINT) AS bad_rows FROM order_lines
UNION ALL
SELECT 'null' AS rule, 'customer_segment' AS column_name, CAST(count(*) FILTER (WHERE customer_segment IS NULL) AS BIGINT) AS bad_rows FROM order_lines
UNION ALL
SELECT 'null' AS rule, 'city' AS column_name, CAST(count(*) FILTER (WHERE city IS NULL) AS BIGINT) AS bad_rows FROM order_lines
UNION ALL
SELECT 'null' AS rule, 'state' AS column_name, CAST(count(*) FILTER (WHERE state IS NULL) AS BIGINT) AS bad_rows FROM order_lines
UNION ALL
SELECT 'null' AS rule, 'country' AS column_name, CAST(count(*) FILTER (WHERE country IS NULL) AS BIGINT) AS bad_rows FROM order_lines
UNION ALL
SELECT 'null' AS rule, 'continent' AS column_name, CAST(count(*) FILTER (WHERE continent IS NULL) AS BIGINT) AS bad_rows FROM order_lines
UNION ALL
SELECT 'null' AS rule, 'product_id' AS column_name, CAST(count(*) FILTER (WHERE product_id IS NULL) AS BIGINT) AS bad_rows FROM order_lines
UNION ALL
SELECT 'null' AS rule, 'category' AS column_name, CAST(count(*) FILTER (WHERE category IS NULL) AS BIGINT) AS bad_rows FROM order_lines
UNION ALL
SELECT 'null' AS rule, 'sub_category' AS column_name, CAST(count(*) FILTER (WHERE sub_category IS NULL) AS BIGINT) AS bad_rows FROM order_lines
UNION ALL
SELECT 'null' AS rule, 'product_name' AS column_name, CAST(count(*) FILTER (WHERE product_name IS NULL) AS BIGINT) AS bad_rows FROM order_lines
UNION ALL
SELECT 'null' AS rule, 'quantity' AS column_name, CAST(count(*) FILTER (WHERE quantity IS NULL) AS BIGINT) AS bad_rows FROM order_lines
UNION ALL
SELECT 'null' AS rule, 'unit_price' AS column_name, CAST(count(*) FILTER (WHERE unit_price IS NULL) AS BIGINT) AS bad_rows FROM order_lines
UNION ALL
SELECT 'null' AS rule, 'discount_perc' AS column_name, CAST(count(*) FILTER (WHERE discount_perc IS NULL) AS BIGINT) AS bad_rows FROM order_lines
UNION ALL
SELECT 'null' AS rule, 'unit_manufacturing_cost' AS column_name, CAST(count(*) FILTER (WHERE unit_manufacturing_cost IS NULL) AS BIGINT) AS bad_rows FROM order_lines
UNION ALL
SELECT 'null' AS rule, 'unit_shipping_cost' AS column_name, CAST(count(*) FILTER (WHERE unit_shipping_cost IS NULL) AS BIGINT) AS bad_rows FROM order_lines
UNION ALL
SELECT 'null' AS rule, 'order_priority' AS column_name, CAST(count(*) FILTER (WHERE order_priority IS NULL) AS BIGINT) AS bad_rows FROM order_lines
UNION ALL
SELECT 'too_long', 'order_id', CAST(count(*) FILTER (WHERE length(order_id) > 100) AS BIGINT) FROM order_lines
UNION ALL
SELECT 'too_long', 'ship_mode', CAST(count(*) FILTER (WHERE length(ship_mode) > 100) AS BIGINT) FROM order_lines
UNION ALL
SELECT 'too_long', 'customer_segment', CAST(count(*) FILTER (WHERE length(customer_segment) > 150) AS BIGINT) FROM order_lines
UNION ALL
SELECT 'too_long', 'city', CAST(count(*) FILTER (WHERE length(city) > 100) AS BIGINT) FROM order_lines
UNION ALL
SELECT 'too_long', 'state', CAST(count(*) FILTER (WHERE length(state) > 100) AS BIGINT) FROM order_lines
UNION ALL
SELECT 'too_long', 'country', CAST(count(*) FILTER (WHERE length(country) > 100) AS BIGINT) FROM order_lines
UNION ALL
SELECT 'too_long', 'continent', CAST(count(*) FILTER (WHERE length(continent) > 150) AS BIGINT) FROM order_lines
UNION ALL
SELECT 'too_long', 'product_id', CAST(count(*) FILTER (WHERE length(product_id) > 150) AS BIGINT) FROM order_lines
UNION ALL
SELECT 'too_long', 'category', CAST(count(*) FILTER (WHERE length(category) > 100) AS BIGINT) FROM order_lines
UNION ALL
SELECT 'too_long', 'sub_category', CAST(count(*) FILTER (WHERE length(sub_category) > 100) AS BIGINT) FROM order_lines
UNION ALL
SELECT 'too_long', 'product_name', CAST(count(*) FILTER (WHERE length(product_name) > 255) AS BIGINT) FROM order_lines
UNION ALL
SELECT 'too_long', 'order_priority', CAST(count(*) FILTER (WHERE length(order_priority) > 50) AS BIGINT) FROM order_lines
UNION ALL
SELECT 'negative', 'quantity', CAST(count(*) FILTER (WHERE quantity < 0) AS BIGINT) FROM order_lines
UNION ALL
SELECT 'negative', 'unit_price', CAST(count(*) FILTER (WHERE unit_price < 0) AS BIGINT) FROM order_lines
UNION ALL
SELECT 'negative', 'discount_perc', CAST(count(*) FILTER (WHERE discount_perc < 0) AS BIGINT) FROM order_lines
UNION ALL
SELECT 'negative', 'unit_manufacturing_cost', CAST(count(*) FILTER (WHERE unit_manufacturing_cost < 0) AS BIGINT) FROM order_lines
UNION ALL
SELECT 'negative', 'unit_shipping_cost', CAST(count(*) FILTER (WHERE unit_shipping_cost < 0) AS BIGINT) FROM order_lines
UNION ALL
SELECT 'over_100', 'discount_perc', CAST(count(*) FILTER (WHERE discount_perc > 100) AS BIGINT) FROM order_lines
UNION ALL
SELECT 'ship_before_order', 'ship_date', CAST(count(*) FILTER (WHERE ship_date < order_date) AS BIGINT) FROM order_lines
UNION ALL
SELECT 'repeated_key', 'row_id', CAST(coalesce(sum(n) FILTER (WHERE n > 1), 0) AS BIGINT) FROM (SELECT row_id, count(*) AS n FROM order_lines GROUP BY row_id)
