-- run_star_reports: rows of each report. A name in braces stands for the statement of that report.
SELECT 'gross_revenue' AS report_name, (SELECT count(*) FROM (
{gross_revenue}
)) AS row_count
UNION ALL
SELECT 'net_revenue' AS report_name, (SELECT count(*) FROM (
{net_revenue}
)) AS row_count
UNION ALL
SELECT 'total_profit' AS report_name, (SELECT count(*) FROM (
{total_profit}
)) AS row_count
UNION ALL
SELECT 'orders_by_segment' AS report_name, (SELECT count(*) FROM (
{orders_by_segment}
)) AS row_count
UNION ALL
SELECT 'top_products' AS report_name, (SELECT count(*) FROM (
{top_products}
)) AS row_count
UNION ALL
SELECT 'monthly_revenue' AS report_name, (SELECT count(*) FROM (
{monthly_revenue}
)) AS row_count
UNION ALL
SELECT 'best_margin' AS report_name, (SELECT count(*) FROM (
{best_margin}
)) AS row_count
UNION ALL
SELECT 'return_rate_by_continent' AS report_name, (SELECT count(*) FROM (
{return_rate_by_continent}
)) AS row_count
UNION ALL
SELECT 'loss_products' AS report_name, (SELECT count(*) FROM (
{loss_products}
)) AS row_count
UNION ALL
SELECT 'discount_volume' AS report_name, (SELECT count(*) FROM (
{discount_volume}
)) AS row_count
UNION ALL
SELECT 'return_rate_by_category' AS report_name, (SELECT count(*) FROM (
{return_rate_by_category}
)) AS row_count
UNION ALL
SELECT 'best_ship_mode' AS report_name, (SELECT count(*) FROM (
{best_ship_mode}
)) AS row_count
UNION ALL
SELECT 'high_priority_pct' AS report_name, (SELECT count(*) FROM (
{high_priority_pct}
)) AS row_count
UNION ALL
SELECT 'best_city' AS report_name, (SELECT count(*) FROM (
{best_city}
)) AS row_count
UNION ALL
SELECT 'avg_profit_by_segment' AS report_name, (SELECT count(*) FROM (
{avg_profit_by_segment}
)) AS row_count
UNION ALL
SELECT 'yearly_revenue' AS report_name, (SELECT count(*) FROM (
{yearly_revenue}
)) AS row_count
UNION ALL
SELECT 'product_pairs' AS report_name, (SELECT count(*) FROM (
{product_pairs}
)) AS row_count
UNION ALL
SELECT 'multi_product_pct' AS report_name, (SELECT count(*) FROM (
{multi_product_pct}
)) AS row_count
UNION ALL
SELECT 'shipping_outliers' AS report_name, (SELECT count(*) FROM (
{shipping_outliers}
)) AS row_count
UNION ALL
SELECT 'order_value_segments' AS report_name, (SELECT count(*) FROM (
{order_value_segments}
)) AS row_count
UNION ALL
SELECT 'value_segment_distribution' AS report_name, (SELECT count(*) FROM (
{value_segment_distribution}
)) AS row_count
UNION ALL
SELECT 'best_ship_mode_fmt' AS report_name, (SELECT count(*) FROM (
{best_ship_mode_fmt}
)) AS row_count
UNION ALL
SELECT 'high_priority_pct_fmt' AS report_name, (SELECT count(*) FROM (
{high_priority_pct_fmt}
)) AS row_count
UNION ALL
SELECT 'best_city_fmt' AS report_name, (SELECT count(*) FROM (
{best_city_fmt}
)) AS row_count
UNION ALL
SELECT 'yearly_revenue_fmt' AS report_name, (SELECT count(*) FROM (
{yearly_revenue_fmt}
)) AS row_count
UNION ALL
SELECT 'multi_product_pct_fmt' AS report_name, (SELECT count(*) FROM (
{multi_product_pct_fmt}
)) AS row_count
