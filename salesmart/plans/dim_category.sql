-- dim_category: the same result in DuckDB SQL over the stored tables.
SELECT DISTINCT category FROM order_lines WHERE category IS NOT NULL
