-- orphan_returns: the same result in DuckDB SQL over the stored tables.
WITH known AS (SELECT DISTINCT upper(regexp_replace(order_id, '^[ \r\n]+|[ \r\n]+$', '', 'g')) AS k FROM order_lines WHERE order_id IS NOT NULL)
SELECT order_id, CAST(count(*) AS BIGINT) AS row_count FROM returned_orders
WHERE upper(regexp_replace(order_id, '^[ \r\n]+|[ \r\n]+$', '', 'g')) NOT IN (SELECT k FROM known)
GROUP BY order_id
