-- category_growth: the same result in DuckDB SQL over the stored tables.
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
yearly AS (
  SELECT category, CAST(year(order_date) AS INTEGER) AS year, CAST(sum(net) AS DECIMAL(38,6)) AS revenue
  FROM star WHERE order_date IS NOT NULL GROUP BY ALL)
SELECT y.category, y.year, y.revenue, b.revenue AS previous_revenue,
       CASE WHEN b.revenue > 0
            THEN 100.0 * CAST(y.revenue - b.revenue AS DOUBLE) / CAST(b.revenue AS DOUBLE) END AS growth_pct
FROM yearly y LEFT JOIN yearly b ON b.category = y.category AND b.year = y.year - 1
