-- line_profit: the same result in DuckDB SQL over the stored tables.
SELECT row_id, CAST(round(quantity * (unit_price * (1 - round(discount_perc * 0.01, 2)) - unit_manufacturing_cost - unit_shipping_cost), 2) AS DECIMAL(12,2)) AS profit FROM order_lines
