-- sales_cube: the same result in DuckDB SQL over the stored tables.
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
places AS (SELECT city, max(continent) AS continent FROM order_lines GROUP BY city),
placed AS (
  SELECT s.* EXCLUDE (continent), p.continent, CAST(year(order_date) AS INTEGER) AS order_year
  FROM star s LEFT JOIN places p USING (city))
SELECT concat_ws(',', CASE WHEN grouping(order_year) = 0 THEN 'order_year' END,
                 CASE WHEN grouping(continent) = 0 THEN 'continent' END,
                 CASE WHEN grouping(category) = 0 THEN 'category' END,
                 CASE WHEN grouping(customer_segment) = 0 THEN 'customer_segment' END) AS grouped_by,
       order_year, continent, category, customer_segment, count(*) AS lines,
       count(DISTINCT order_id) AS orders, CAST(sum(quantity) AS BIGINT) AS units,
       CAST(sum(gross) AS DECIMAL(38,2)) AS gross_revenue, CAST(sum(net) AS DECIMAL(38,6)) AS net_revenue,
       CAST(sum(profit) AS DECIMAL(38,6)) AS profit
FROM placed GROUP BY CUBE (order_year, continent, category, customer_segment)
