-- dim_sub_category: the same result in DuckDB SQL over the stored tables.
SELECT sub_category, category, CAST(count(*) OVER (PARTITION BY sub_category) AS BIGINT) AS parents
FROM (SELECT DISTINCT sub_category, category FROM order_lines WHERE sub_category IS NOT NULL)
