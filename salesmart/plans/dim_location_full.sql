-- dim_location_full: the same result in DuckDB SQL over the stored tables.
SELECT CAST(row_number() OVER (ORDER BY city, state, country, continent) AS BIGINT) AS location_id,
  city, state, country, continent
FROM (SELECT DISTINCT city, state, country, continent FROM order_lines WHERE city IS NOT NULL AND state IS NOT NULL AND country IS NOT NULL AND continent IS NOT NULL)
