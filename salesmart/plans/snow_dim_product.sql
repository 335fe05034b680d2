-- snow_dim_product: the same result in DuckDB SQL over the stored tables.
WITH cats AS (SELECT category, CAST(row_number() OVER (ORDER BY category) AS BIGINT) AS category_id
  FROM (SELECT DISTINCT category FROM order_lines WHERE category IS NOT NULL)),
subs AS (SELECT sub_category, category, CAST(row_number() OVER (ORDER BY sub_category, category) AS BIGINT) AS sub_category_id
  FROM (SELECT DISTINCT sub_category, category FROM order_lines WHERE sub_category IS NOT NULL AND category IS NOT NULL)),
firsts AS (
  SELECT product_id, product_name, unit_price, unit_manufacturing_cost, sub_category, category,
         row_number() OVER (PARTITION BY product_id ORDER BY row_id, unit_price NULLS LAST,
                            unit_manufacturing_cost NULLS LAST, product_name NULLS LAST) AS rn
  FROM order_lines WHERE product_id IS NOT NULL AND category IS NOT NULL AND sub_category IS NOT NULL)
SELECT f.product_id, f.product_name, s.sub_category_id, f.unit_price, f.unit_manufacturing_cost
FROM firsts f JOIN subs s USING (sub_category, category) WHERE f.rn = 1
