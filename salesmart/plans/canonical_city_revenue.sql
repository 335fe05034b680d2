-- canonical_city_revenue: the same result in DuckDB SQL over the stored tables.
WITH rows_once AS (SELECT DISTINCT * FROM order_lines),
single AS (SELECT row_id FROM rows_once GROUP BY row_id HAVING count(*) = 1),
star AS (
  SELECT r.* FROM rows_once r JOIN single USING (row_id)
  WHERE city IS NOT NULL AND product_id IS NOT NULL
    AND category IS NOT NULL AND sub_category IS NOT NULL),
m AS (
  SELECT *,
         quantity * unit_price AS gross,
         quantity * unit_price * (1 - discount_perc * 0.01) AS net,
         quantity * unit_shipping_cost AS shipping,
         quantity * unit_price * (1 - discount_perc * 0.01)
           - quantity * unit_manufacturing_cost - quantity * unit_shipping_cost AS profit
  FROM star),
stacked AS (
  SELECT 'city' AS column_name, city AS value, row_id FROM order_lines
  UNION ALL SELECT 'state', state, row_id FROM order_lines
  UNION ALL SELECT 'country', country, row_id FROM order_lines),
vals AS (SELECT column_name, value, min(row_id) AS first_row, lower(strip_accents(value)) AS k
  FROM stacked WHERE value IS NOT NULL GROUP BY column_name, value),
canon AS (
  SELECT v.column_name, v.value, c.canonical_value FROM vals v
  JOIN (SELECT column_name, k, arg_min(value, (first_row, value)) AS canonical_value FROM vals GROUP BY column_name, k) c
  USING (column_name, k)),
placed AS (
  SELECT coalesce(cc.canonical_value, m.city) AS city, coalesce(cs.canonical_value, m.state) AS state,
         coalesce(cn.canonical_value, m.country) AS country, m.gross, m.order_id
  FROM m
  LEFT JOIN canon cc ON cc.column_name = 'city' AND cc.value = m.city
  LEFT JOIN canon cs ON cs.column_name = 'state' AND cs.value = m.state
  LEFT JOIN canon cn ON cn.column_name = 'country' AND cn.value = m.country)
SELECT city, state, country, CAST(sum(gross) AS DECIMAL(38,2)) AS gross_revenue,
       CAST(count(DISTINCT order_id) AS BIGINT) AS orders
FROM placed GROUP BY city, state, country
