-- returned_revenue: the same result in DuckDB SQL over the stored tables.
WITH rows_once AS (SELECT DISTINCT * FROM order_lines),
single AS (SELECT row_id FROM rows_once GROUP BY row_id HAVING count(*) = 1),
star AS (
  SELECT r.*, quantity * unit_price AS gross,
         quantity * unit_price * (1 - discount_perc * 0.01) AS net,
         quantity * unit_price * (1 - discount_perc * 0.01)
           - quantity * unit_manufacturing_cost - quantity * unit_shipping_cost AS profit
  FROM rows_once r JOIN single USING (row_id)
  WHERE city IS NOT NULL AND product_id IS NOT NULL
    AND category IS NOT NULL AND sub_category IS NOT NULL),
back AS (
  SELECT DISTINCT upper(trim(order_id, ' ' || chr(9) || chr(10) || chr(13))) AS k FROM returned_orders
  WHERE lower(trim(returned, ' ' || chr(9) || chr(10) || chr(13))) = 'yes')
SELECT category, strftime(order_date, '%Y-%m') AS month, CAST(sum(net) AS DECIMAL(38,6)) AS net_revenue,
       CAST(coalesce(sum(net) FILTER (k IS NOT NULL), 0) AS DECIMAL(38,6)) AS returned_revenue
FROM star LEFT JOIN back ON k = upper(trim(order_id, ' ' || chr(9) || chr(10) || chr(13)))
GROUP BY ALL
