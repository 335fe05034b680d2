-- discount_correlation: the same result in DuckDB SQL over the stored tables.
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
seen AS (
  SELECT category, CAST(sum(discount_perc) AS DOUBLE) / count(*) AS x, CAST(sum(quantity) AS DOUBLE) AS y
  FROM star WHERE order_date IS NOT NULL AND discount_perc IS NOT NULL AND quantity IS NOT NULL
  GROUP BY category, product_id, date_trunc('month', order_date))
SELECT category, count(*) AS observations,
       CASE WHEN min(x) < max(x) AND min(y) < max(y)
            THEN covar_pop(x, y) / (stddev_pop(x) * stddev_pop(y)) END AS correlation
FROM seen GROUP BY category
