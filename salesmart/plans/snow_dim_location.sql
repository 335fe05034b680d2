-- snow_dim_location: the same result in DuckDB SQL over the stored tables.
WITH ranked AS (
  SELECT city, state, country, continent,
         row_number() OVER (PARTITION BY city ORDER BY row_id, state, country, continent) AS rn
  FROM order_lines WHERE city IS NOT NULL AND state IS NOT NULL AND country IS NOT NULL AND continent IS NOT NULL),
kept AS (SELECT city, state, country, continent FROM ranked WHERE rn = 1)
SELECT CAST(row_number() OVER (ORDER BY city) AS BIGINT) AS location_id, city, state, country, continent FROM kept
