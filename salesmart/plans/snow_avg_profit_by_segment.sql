-- snow_avg_profit_by_segment: the same result in DuckDB SQL over the stored tables.
WITH snow AS (SELECT * FROM order_lines WHERE city IS NOT NULL AND state IS NOT NULL AND country IS NOT NULL AND continent IS NOT NULL),
stored AS (
  SELECT p.product_id, p.product_name, p.unit_price, p.unit_manufacturing_cost, s.sub_category, c.category
  FROM wh_product p LEFT JOIN wh_sub_category s USING (sub_category_id) LEFT JOIN wh_category c USING (category_id)),
firsts AS (
  SELECT product_id, product_name, unit_price, unit_manufacturing_cost, sub_category, category,
         row_number() OVER (PARTITION BY product_id ORDER BY row_id, unit_price NULLS LAST,
                            unit_manufacturing_cost NULLS LAST, product_name NULLS LAST) AS rn
  FROM order_lines WHERE product_id IS NOT NULL AND category IS NOT NULL AND sub_category IS NOT NULL),
prod AS (
  SELECT * FROM stored
  UNION ALL
  SELECT product_id, product_name, unit_price, unit_manufacturing_cost, sub_category, category
  FROM firsts WHERE rn = 1 AND product_id NOT IN (SELECT product_id FROM wh_product)),
pl AS (
  SELECT l.order_id, l.order_date, l.ship_mode, l.customer_segment, l.quantity, l.discount_perc,
         l.unit_shipping_cost, p.product_name AS p_name, p.sub_category AS p_sub, p.category AS p_cat,
         p.unit_price AS p_price, p.unit_manufacturing_cost AS p_cost,
         l.quantity * p.unit_price AS gross,
         l.quantity * p.unit_price * (1 - l.discount_perc * 0.01) AS net,
         l.quantity * (p.unit_price * (1 - l.discount_perc * 0.01) - p.unit_manufacturing_cost
                       - l.unit_shipping_cost) AS profit
  FROM snow l JOIN prod p ON l.product_id = p.product_id)
SELECT customer_segment,
  CASE WHEN count(profit) > 0 THEN CAST(sum(profit) AS DOUBLE) / CAST(count(profit) AS DOUBLE) END AS avg_profit
FROM pl GROUP BY customer_segment
