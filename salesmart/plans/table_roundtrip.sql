-- table_roundtrip: the same result in DuckDB SQL over the stored tables.
SELECT * FROM order_lines
