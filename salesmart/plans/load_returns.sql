-- load_returns: the same result in DuckDB SQL over the stored tables.
WITH r AS (
  SELECT upper(regexp_replace(order_id, '^[ \r\n]+|[ \r\n]+$', '', 'g')) AS order_id,
         CASE lower(regexp_replace(returned, '^[ \r\n]+|[ \r\n]+$', '', 'g')) WHEN 'yes' THEN 2 WHEN 'no' THEN 1 END AS rank
  FROM returned_orders WHERE order_id IS NOT NULL)
SELECT order_id, CASE max(rank) WHEN 2 THEN 'Yes' WHEN 1 THEN 'No' END AS returned FROM r GROUP BY order_id
