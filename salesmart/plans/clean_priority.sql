-- clean_priority: the same result in DuckDB SQL over the stored tables.
SELECT order_priority,
  lower(trim(replace(replace(order_priority, chr(13), ''), chr(10), ''), ' ')) AS priority_label,
  CAST(count(*) AS BIGINT) AS lines
FROM order_lines WHERE order_priority IS NOT NULL GROUP BY order_priority
