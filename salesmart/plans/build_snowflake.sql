-- build_snowflake: the same result in DuckDB SQL over the stored tables.
WITH cats AS (
  SELECT category_id, category FROM wh_category
  UNION ALL
  SELECT (SELECT max(category_id) FROM wh_category) + row_number() OVER (ORDER BY category), category
  FROM (SELECT DISTINCT category FROM order_lines
        WHERE category IS NOT NULL AND category NOT IN (SELECT category FROM wh_category))),
pairs AS (
  SELECT DISTINCT l.sub_category, l.category, c.category_id
  FROM order_lines l JOIN cats c ON l.category = c.category WHERE l.sub_category IS NOT NULL),
unseen AS (
  SELECT * FROM pairs p WHERE NOT EXISTS (
    SELECT 1 FROM wh_sub_category s WHERE s.sub_category = p.sub_category AND s.category_id = p.category_id)),
subs AS (
  SELECT s.sub_category_id, s.sub_category, c.category FROM wh_sub_category s JOIN cats c USING (category_id)
  UNION ALL
  SELECT (SELECT max(sub_category_id) FROM wh_sub_category) + row_number() OVER (ORDER BY sub_category, category),
         sub_category, category FROM unseen),
firsts AS (
  SELECT product_id, product_name, unit_price, unit_manufacturing_cost, sub_category, category,
         row_number() OVER (PARTITION BY product_id ORDER BY row_id, unit_price NULLS LAST,
                            unit_manufacturing_cost NULLS LAST, product_name NULLS LAST) AS rn
  FROM order_lines WHERE product_id IS NOT NULL AND category IS NOT NULL AND sub_category IS NOT NULL),
new_products AS (
  SELECT f.product_id, f.product_name, s.sub_category_id, f.unit_price, f.unit_manufacturing_cost
  FROM firsts f JOIN subs s USING (sub_category, category)
  WHERE f.rn = 1 AND f.product_id NOT IN (SELECT product_id FROM wh_product)),
new_places AS (
  SELECT DISTINCT city, state, country, continent FROM order_lines l WHERE city IS NOT NULL AND state IS NOT NULL AND country IS NOT NULL AND continent IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM wh_location w WHERE w.city = l.city AND w.state = l.state
                    AND w.country = l.country AND w.continent = l.continent))
SELECT 'dim_location' AS table_name, CAST((SELECT count(*) FROM wh_location) AS BIGINT) AS rows_before,
       CAST((SELECT count(*) FROM new_places) AS BIGINT) AS rows_added
UNION ALL SELECT 'dim_category', (SELECT count(*) FROM wh_category),
       (SELECT count(*) FROM cats) - (SELECT count(*) FROM wh_category)
UNION ALL SELECT 'dim_sub_category', (SELECT count(*) FROM wh_sub_category), (SELECT count(*) FROM unseen)
UNION ALL SELECT 'dim_product', (SELECT count(*) FROM wh_product), (SELECT count(*) FROM new_products)
UNION ALL SELECT 'fact_transaction', 0, (SELECT count(*) FROM order_lines WHERE city IS NOT NULL AND state IS NOT NULL AND country IS NOT NULL AND continent IS NOT NULL)
