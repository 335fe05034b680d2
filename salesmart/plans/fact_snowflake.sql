-- fact_snowflake: the same result in DuckDB SQL over the stored tables.
WITH loc AS (
  SELECT CAST(row_number() OVER (ORDER BY city, state, country, continent) AS BIGINT) AS location_id,
         city, state, country, continent
  FROM (SELECT DISTINCT city, state, country, continent FROM order_lines WHERE city IS NOT NULL AND state IS NOT NULL AND country IS NOT NULL AND continent IS NOT NULL)),
lines AS (
  SELECT *, CAST(row_number() OVER (ORDER BY row_id NULLS FIRST, order_id NULLS FIRST, order_date NULLS FIRST,
    ship_date NULLS FIRST, ship_mode NULLS FIRST, customer_segment NULLS FIRST, city NULLS FIRST, state NULLS FIRST,
    country NULLS FIRST, continent NULLS FIRST, product_id NULLS FIRST, category NULLS FIRST, sub_category NULLS FIRST,
    product_name NULLS FIRST, quantity NULLS FIRST, unit_price NULLS FIRST, discount_perc NULLS FIRST,
    unit_manufacturing_cost NULLS FIRST, unit_shipping_cost NULLS FIRST, order_priority NULLS FIRST) AS BIGINT) AS transaction_id
  FROM order_lines WHERE city IS NOT NULL AND state IS NOT NULL AND country IS NOT NULL AND continent IS NOT NULL)
SELECT transaction_id, order_id, order_date, ship_date, ship_mode, order_priority, customer_segment, loc.location_id,
  product_id, quantity, discount_perc, unit_shipping_cost
FROM lines JOIN loc USING (city, state, country, continent)
