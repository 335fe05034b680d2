-- ship_delay_profile: the same result in DuckDB SQL over the stored tables.
SELECT ship_mode, strftime(order_date, '%Y-%m') AS month, CAST(count(*) AS BIGINT) AS lines,
  CAST(sum(date_diff('day', order_date, ship_date)) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS mean_days,
  CAST(max(date_diff('day', order_date, ship_date)) AS INTEGER) AS max_days,
  CAST(count(*) FILTER (WHERE ship_date < order_date) AS BIGINT) AS shipped_before_order
FROM order_lines WHERE order_date IS NOT NULL AND ship_date IS NOT NULL
GROUP BY ship_mode, month
