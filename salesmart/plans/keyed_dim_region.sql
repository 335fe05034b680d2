-- keyed_dim_region: the same result in DuckDB SQL over the stored tables.
SELECT CAST(row_number() OVER (ORDER BY city, state, country) AS BIGINT) AS location_id, city, state, country, continent
FROM (SELECT city, state, country, max(continent) AS continent FROM order_lines
      WHERE city IS NOT NULL AND state IS NOT NULL AND country IS NOT NULL GROUP BY city, state, country)
