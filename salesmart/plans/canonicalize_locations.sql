-- canonicalize_locations: the same result in DuckDB SQL over the stored tables.
WITH stacked AS (
  SELECT 'city' AS column_name, city AS value, row_id FROM order_lines
  UNION ALL SELECT 'state', state, row_id FROM order_lines
  UNION ALL SELECT 'country', country, row_id FROM order_lines
  UNION ALL SELECT 'continent', continent, row_id FROM order_lines),
vals AS (SELECT column_name, value, min(row_id) AS first_row, lower(strip_accents(value)) AS k
  FROM stacked WHERE value IS NOT NULL GROUP BY column_name, value),
canon AS (SELECT column_name, k, arg_min(value, (first_row, value)) AS canonical_value FROM vals GROUP BY column_name, k)
SELECT v.column_name, v.value, c.canonical_value FROM vals v JOIN canon c USING (column_name, k)
