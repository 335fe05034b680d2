-- fact_keyed: the same result in DuckDB SQL over the stored tables.
WITH pn AS (SELECT product_name, CAST(row_number() OVER (ORDER BY product_name) AS BIGINT) AS product_fk
  FROM (SELECT DISTINCT product_name FROM order_lines WHERE product_name IS NOT NULL)),
ca AS (SELECT category, CAST(row_number() OVER (ORDER BY category) AS BIGINT) AS category_fk
  FROM (SELECT DISTINCT category FROM order_lines WHERE category IS NOT NULL)),
sc AS (SELECT sub_category, CAST(row_number() OVER (ORDER BY sub_category) AS BIGINT) AS sub_category_fk
  FROM (SELECT DISTINCT sub_category FROM order_lines WHERE sub_category IS NOT NULL)),
rg AS (SELECT city, state, country, CAST(row_number() OVER (ORDER BY city, state, country) AS BIGINT) AS location_fk
  FROM (SELECT DISTINCT city, state, country FROM order_lines WHERE city IS NOT NULL AND state IS NOT NULL AND country IS NOT NULL)),
lines AS (SELECT *, CAST(row_number() OVER (ORDER BY row_id NULLS FIRST, order_id NULLS FIRST, order_date NULLS FIRST, ship_date NULLS FIRST, ship_mode NULLS FIRST, customer_segment NULLS FIRST, city NULLS FIRST, state NULLS FIRST, country NULLS FIRST, continent NULLS FIRST, product_id NULLS FIRST, category NULLS FIRST, sub_category NULLS FIRST, product_name NULLS FIRST, quantity NULLS FIRST, unit_price NULLS FIRST, discount_perc NULLS FIRST, unit_manufacturing_cost NULLS FIRST, unit_shipping_cost NULLS FIRST, order_priority NULLS FIRST) AS BIGINT) AS transaction_id
  FROM order_lines WHERE product_name IS NOT NULL AND category IS NOT NULL AND sub_category IS NOT NULL
    AND city IS NOT NULL AND state IS NOT NULL AND country IS NOT NULL)
SELECT transaction_id, order_id, order_date, ship_date, ship_mode AS shipping_mode, customer_segment AS segment,
  product_fk, category_fk, sub_category_fk, location_fk, product_id AS product_id_original, order_priority,
  quantity, unit_price, CAST(round(discount_perc * 0.01, 2) AS DECIMAL(5,2)) AS discount_pct,
  unit_manufacturing_cost, unit_shipping_cost, CAST(round(quantity * (unit_price * (1 - round(discount_perc * 0.01, 2)) - unit_manufacturing_cost - unit_shipping_cost), 2) AS DECIMAL(12,2)) AS profit
FROM lines JOIN pn USING (product_name) JOIN ca USING (category) JOIN sc USING (sub_category)
  JOIN rg USING (city, state, country)
