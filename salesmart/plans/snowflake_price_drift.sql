-- snowflake_price_drift: the same result in DuckDB SQL over the stored tables.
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
per AS (SELECT product_id, count(*) AS lines, sum(unit_price) AS s FROM order_lines
  WHERE product_id IS NOT NULL AND unit_price IS NOT NULL GROUP BY product_id)
SELECT per.product_id, prod.product_name, prod.unit_price AS stored_price, CAST(per.lines AS BIGINT) AS lines,
  CAST(per.s AS DOUBLE) / CAST(per.lines AS DOUBLE) AS mean_line_price,
  CASE WHEN prod.unit_price <> 0 THEN 100.0::DOUBLE * (CAST(per.s AS DOUBLE) / CAST(per.lines AS DOUBLE) - CAST(prod.unit_price AS DOUBLE)) / CAST(prod.unit_price AS DOUBLE) END AS drift_pct
FROM per JOIN prod ON per.product_id = prod.product_id
