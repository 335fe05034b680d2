-- run_snowflake_reports: rows of each report. A name in braces stands for the statement of that report.
SELECT 'snow_gross_revenue' AS report_name, (SELECT count(*) FROM (
{snow_gross_revenue}
)) AS row_count
UNION ALL
SELECT 'snow_net_revenue' AS report_name, (SELECT count(*) FROM (
{snow_net_revenue}
)) AS row_count
UNION ALL
SELECT 'snow_total_profit' AS report_name, (SELECT count(*) FROM (
{snow_total_profit}
)) AS row_count
UNION ALL
SELECT 'snow_orders_by_segment' AS report_name, (SELECT count(*) FROM (
{snow_orders_by_segment}
)) AS row_count
UNION ALL
SELECT 'snow_top_products' AS report_name, (SELECT count(*) FROM (
{snow_top_products}
)) AS row_count
UNION ALL
SELECT 'snow_monthly_revenue' AS report_name, (SELECT count(*) FROM (
{snow_monthly_revenue}
)) AS row_count
UNION ALL
SELECT 'snow_best_margin' AS report_name, (SELECT count(*) FROM (
{snow_best_margin}
)) AS row_count
UNION ALL
SELECT 'snow_return_rate_by_continent' AS report_name, (SELECT count(*) FROM (
{snow_return_rate_by_continent}
)) AS row_count
UNION ALL
SELECT 'snow_loss_products' AS report_name, (SELECT count(*) FROM (
{snow_loss_products}
)) AS row_count
UNION ALL
SELECT 'snow_discount_volume' AS report_name, (SELECT count(*) FROM (
{snow_discount_volume}
)) AS row_count
UNION ALL
SELECT 'snow_return_rate_by_category' AS report_name, (SELECT count(*) FROM (
{snow_return_rate_by_category}
)) AS row_count
UNION ALL
SELECT 'snow_best_ship_mode' AS report_name, (SELECT count(*) FROM (
{snow_best_ship_mode}
)) AS row_count
UNION ALL
SELECT 'snow_high_priority_pct' AS report_name, (SELECT count(*) FROM (
{snow_high_priority_pct}
)) AS row_count
UNION ALL
SELECT 'snow_avg_profit_by_segment' AS report_name, (SELECT count(*) FROM (
{snow_avg_profit_by_segment}
)) AS row_count
UNION ALL
SELECT 'snow_yearly_revenue' AS report_name, (SELECT count(*) FROM (
{snow_yearly_revenue}
)) AS row_count
UNION ALL
SELECT 'snow_multi_product_pct' AS report_name, (SELECT count(*) FROM (
{snow_multi_product_pct}
)) AS row_count
UNION ALL
SELECT 'snow_shipping_outliers' AS report_name, (SELECT count(*) FROM (
{snow_shipping_outliers}
)) AS row_count
UNION ALL
SELECT 'snow_order_value_segments' AS report_name, (SELECT count(*) FROM (
{snow_order_value_segments}
)) AS row_count
