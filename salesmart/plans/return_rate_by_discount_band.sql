-- return_rate_by_discount_band: the same result in DuckDB SQL over the stored tables.
WITH o AS (
  SELECT order_id, max(discount_perc) AS d FROM order_lines
  WHERE order_id IS NOT NULL GROUP BY order_id HAVING max(discount_perc) IS NOT NULL),
ret AS (
  SELECT DISTINCT upper(regexp_replace(order_id, '^[ \r\n]+|[ \r\n]+$', '', 'g')) AS k FROM returned_orders
  WHERE order_id IS NOT NULL AND lower(regexp_replace(returned, '^[ \r\n]+|[ \r\n]+$', '', 'g')) = 'yes'),
b AS (
  SELECT CASE WHEN d <= 0 THEN '0' WHEN d <= 10 THEN '0-10' WHEN d <= 20 THEN '10-20'
              WHEN d <= 40 THEN '20-40' ELSE '40+' END AS discount_band,
         ret.k IS NOT NULL AS r
  FROM o LEFT JOIN ret ON upper(regexp_replace(o.order_id, '^[ \r\n]+|[ \r\n]+$', '', 'g')) = ret.k)
SELECT discount_band, CAST(count(*) AS BIGINT) AS orders, CAST(count(*) FILTER (WHERE r) AS BIGINT) AS returned_orders,
  100.0::DOUBLE * count(*) FILTER (WHERE r) / count(*) AS return_rate_pct
FROM b GROUP BY discount_band
