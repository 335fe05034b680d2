-- snow_city_grain_losses: the same result in DuckDB SQL over the stored tables.
WITH ranked AS (
  SELECT city, state, country, continent,
         row_number() OVER (PARTITION BY city ORDER BY row_id, state, country, continent) AS rn
  FROM order_lines WHERE city IS NOT NULL AND state IS NOT NULL AND country IS NOT NULL AND continent IS NOT NULL),
kept AS (SELECT city, state, country, continent FROM ranked WHERE rn = 1)
SELECT l.row_id, l.order_id, l.city, l.state, l.country, l.continent
FROM order_lines l JOIN kept k ON l.city = k.city
WHERE l.state IS NOT NULL AND l.country IS NOT NULL AND l.continent IS NOT NULL
  AND NOT (l.state = k.state AND l.country = k.country AND l.continent = k.continent)
