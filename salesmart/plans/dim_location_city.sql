-- dim_location_city: the same result in DuckDB SQL over the stored tables.
SELECT city, max(state) AS state, max(country) AS country, max(continent) AS continent
FROM order_lines WHERE city IS NOT NULL GROUP BY city
