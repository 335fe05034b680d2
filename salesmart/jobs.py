"""One entry point per job: ``job(spark, tables_dir) -> DataFrame``.

``tables_dir`` holds the stored tables as ``<name>.parquet``. Jobs that
write tables put them in a fresh folder below the session's shared folder
(``spark.checkpoint.dir``) and return a DataFrame read back from what they
wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesmart.plans import approx as A
from salesmart.plans import baskets as BK
from salesmart.plans import builds as B
from salesmart.plans import calendar_reports as CR
from salesmart.plans import communities as CM
from salesmart.plans import growth as G
from salesmart.plans import models as MD
from salesmart.plans import operations as OP
from salesmart.plans import ingest as I
from salesmart.plans import keyed as K
from salesmart.plans import misspellings as MS
from salesmart.plans import pricing as P
from salesmart.plans import quality as Q
from salesmart.plans import refresh as RF
from salesmart.plans import restatements as RS
from salesmart.plans import sales_analysis as SA
from salesmart.plans import snow_reports as SR
from salesmart.plans import snowflake as SF
from salesmart.plans import star as S
from salesmart.plans import star_reports as R
from salesmart.session import fresh_dir, shared_dir, table_path
from salesmart.streaming import corrections as C
from salesmart.streaming import landing_stream as ST
from salesmart.sources.returns import clean_returns
from salesmart.sources.csv_files import store_table
from salesmart.sources.tables import (order_lines, read_table, returned_orders, upload_lines,
                                     warehouse_tables)


def _star(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.star_lines(order_lines(spark, tables_dir))


# Star dimensions and fact

def dim_location_full(spark, tables_dir):
    """Location dimension at full grain: one surrogate-keyed row per distinct complete place."""
    return SF.dim_location_full(order_lines(spark, tables_dir))


def dim_location_city(spark, tables_dir):
    """Star location dimension keyed by city; each attribute is the largest value seen for the city."""
    return S.dim_location_city(order_lines(spark, tables_dir))


def dim_product(spark, tables_dir):
    """Star product dimension: distinct id and name pairs, with how many names each id carries."""
    return S.dim_product(order_lines(spark, tables_dir))


def dim_category(spark, tables_dir):
    """Star category dimension: the distinct categories sold."""
    return S.dim_category(order_lines(spark, tables_dir))


def dim_sub_category(spark, tables_dir):
    """Star sub-category dimension: distinct pairs with their parent, with how many parents each has."""
    return S.dim_sub_category(order_lines(spark, tables_dir))


def fact_star(spark, tables_dir):
    """Star fact: one row per distinct, single-version staging line with all four keys present.

    The rows left out are written to a quarantine table first.
    """
    return B.fact_star_quarantined(spark, order_lines(spark, tables_dir),
                                   fresh_dir(spark, "fact_star"))


def key_violations(spark, tables_dir):
    """Values that break the star keys: repeated row ids, ids with several names, sub-categories with several parents."""
    return S.key_violations(order_lines(spark, tables_dir))


# Star reports

def gross_revenue(spark, tables_dir):
    """Total gross revenue (quantity times unit price) over the star fact."""
    return R.gross_revenue(_star(spark, tables_dir))


def net_revenue(spark, tables_dir):
    """Total revenue after discount over the star fact."""
    return R.net_revenue(_star(spark, tables_dir))


def total_profit(spark, tables_dir):
    """Total profit after discount, manufacturing and shipping cost over the star fact."""
    return R.total_profit(_star(spark, tables_dir))


def orders_by_segment(spark, tables_dir):
    """Distinct orders per customer segment."""
    return R.orders_by_segment(_star(spark, tables_dir))


def top_products(spark, tables_dir):
    """The five products with the most units sold."""
    return R.top_products(_star(spark, tables_dir))


def monthly_revenue(spark, tables_dir):
    """Gross revenue per month of 2015."""
    return R.monthly_revenue(_star(spark, tables_dir), year=2015)


def best_margin(spark, tables_dir):
    """The sub-category with the best unweighted margin per unit after discount and both costs."""
    return R.best_margin(_star(spark, tables_dir))


def return_rate_by_continent(spark, tables_dir):
    """Share of orders named in the returns file per continent of the city-keyed location."""
    ol = order_lines(spark, tables_dir)
    return R.return_rate_by_continent(S.star_lines(ol), returned_orders(spark, tables_dir),
                                      S.dim_location_city(ol))


def loss_products(spark, tables_dir):
    """Products whose total profit is negative."""
    return R.loss_products(_star(spark, tables_dir))


def discount_volume(spark, tables_dir):
    """Mean unit price and units sold for the 25 lowest discount levels."""
    return R.discount_volume(_star(spark, tables_dir))


def return_rate_by_category(spark, tables_dir):
    """Share of orders named in the returns file per category an order touches."""
    return R.return_rate_by_category(_star(spark, tables_dir), returned_orders(spark, tables_dir))


def best_ship_mode(spark, tables_dir):
    """The ship mode with the highest total profit."""
    return R.best_ship_mode(_star(spark, tables_dir))


def high_priority_pct(spark, tables_dir):
    """Share of fact lines whose cleaned priority is 'high', to 2 places."""
    return R.high_priority_pct(_star(spark, tables_dir))


def best_city(spark, tables_dir):
    """The city with the highest gross revenue per distinct order."""
    return R.best_city(_star(spark, tables_dir))


def avg_profit_by_segment(spark, tables_dir):
    """Mean profit per line for each customer segment."""
    return R.avg_profit_by_segment(_star(spark, tables_dir))


def yearly_revenue(spark, tables_dir):
    """Net revenue per category and order year."""
    return R.yearly_revenue(_star(spark, tables_dir))


def product_pairs(spark, tables_dir):
    """Pairs of different products bought in the same order, with the number of such orders."""
    return R.product_pairs(_star(spark, tables_dir))


def multi_product_pct(spark, tables_dir):
    """Share of orders holding more than one distinct product, to 2 places."""
    return R.multi_product_pct(_star(spark, tables_dir))


def shipping_outliers(spark, tables_dir):
    """Orders whose shipping total exceeds the line mean plus two population deviations."""
    return R.shipping_outliers(_star(spark, tables_dir))


def order_value_segments(spark, tables_dir):
    """Each order banded Low, Medium or High by net value (edges 100 and 500)."""
    return R.order_value_segments(_star(spark, tables_dir))


def value_segment_distribution(spark, tables_dir):
    """Orders per value band and their share of all orders."""
    return R.value_segment_distribution(_star(spark, tables_dir))


def best_ship_mode_fmt(spark, tables_dir):
    """The most profitable ship mode with its profit as money text."""
    return R.best_ship_mode_fmt(_star(spark, tables_dir))


def high_priority_pct_fmt(spark, tables_dir):
    """The high-priority line share as percent text."""
    return R.high_priority_pct_fmt(_star(spark, tables_dir))


def best_city_fmt(spark, tables_dir):
    """The best city by revenue per order with the value as money text."""
    return R.best_city_fmt(_star(spark, tables_dir))


def yearly_revenue_fmt(spark, tables_dir):
    """Net revenue per category and year as money text."""
    return R.yearly_revenue_fmt(_star(spark, tables_dir))


def multi_product_pct_fmt(spark, tables_dir):
    """The multi-product order share as percent text."""
    return R.multi_product_pct_fmt(_star(spark, tables_dir))


# Snowflake dimensions and fact

def _wh(spark, tables_dir):
    return warehouse_tables(spark, tables_dir)


def snow_dim_location(spark, tables_dir):
    """Snowflake location keyed by city as declared: each city's first complete place."""
    return SF.snow_dim_location(order_lines(spark, tables_dir))


def snow_dim_category(spark, tables_dir):
    """Snowflake category dimension with surrogate ids."""
    return SF.snow_dim_category(order_lines(spark, tables_dir))


def snow_dim_sub_category(spark, tables_dir):
    """Snowflake sub-category dimension pointing to category ids."""
    return SF.snow_dim_sub_category(order_lines(spark, tables_dir))


def snow_dim_product(spark, tables_dir):
    """Snowflake product dimension: each id's first-seen name, sub-category, price and cost."""
    return SF.snow_dim_product(order_lines(spark, tables_dir))


def fact_snowflake(spark, tables_dir):
    """Snowflake fact at full location grain with transaction and location ids."""
    return SF.fact_snowflake(order_lines(spark, tables_dir))


def snow_city_grain_losses(spark, tables_dir):
    """Lines a city-keyed location would silently drop."""
    return SF.snow_city_grain_losses(order_lines(spark, tables_dir))


# Snowflake reports

def snow_gross_revenue(spark, tables_dir):
    """Total gross revenue at each product's stored price."""
    return SR.snow_gross_revenue(order_lines(spark, tables_dir), _wh(spark, tables_dir))


def snow_net_revenue(spark, tables_dir):
    """Total revenue after discount at each product's stored price."""
    return SR.snow_net_revenue(order_lines(spark, tables_dir), _wh(spark, tables_dir))


def snow_total_profit(spark, tables_dir):
    """Total profit with price and making cost from the product dimension."""
    return SR.snow_total_profit(order_lines(spark, tables_dir), _wh(spark, tables_dir))


def snow_orders_by_segment(spark, tables_dir):
    """Distinct orders per customer segment on the snowflake fact."""
    return SR.snow_orders_by_segment(order_lines(spark, tables_dir))


def snow_top_products(spark, tables_dir):
    """The five best-selling product names; ids sharing a name merge."""
    return SR.snow_top_products(order_lines(spark, tables_dir), _wh(spark, tables_dir))


def snow_monthly_revenue(spark, tables_dir):
    """Gross revenue per month of 2015 at stored product prices."""
    return SR.snow_monthly_revenue(order_lines(spark, tables_dir), _wh(spark, tables_dir), 2015)


def snow_best_margin(spark, tables_dir):
    """The sub-category with the best quantity-weighted margin of price over making cost."""
    return SR.snow_best_margin(order_lines(spark, tables_dir), _wh(spark, tables_dir))


def snow_return_rate_by_continent(spark, tables_dir):
    """Share of orders returned (flag Yes) per continent."""
    return SR.snow_return_rate_by_continent(order_lines(spark, tables_dir),
                                            returned_orders(spark, tables_dir))


def snow_loss_products(spark, tables_dir):
    """Product names with negative total profit, worst first."""
    return SR.snow_loss_products(order_lines(spark, tables_dir), _wh(spark, tables_dir))


def snow_discount_volume(spark, tables_dir):
    """Units sold per discount level, every level."""
    return SR.snow_discount_volume(order_lines(spark, tables_dir))


def snow_return_rate_by_category(spark, tables_dir):
    """Share of orders returned (flag Yes) per product category."""
    return SR.snow_return_rate_by_category(order_lines(spark, tables_dir), _wh(spark, tables_dir),
                                           returned_orders(spark, tables_dir))


def snow_best_ship_mode(spark, tables_dir):
    """The ship mode with the highest total profit at stored product values."""
    return SR.snow_best_ship_mode(order_lines(spark, tables_dir), _wh(spark, tables_dir))


def snow_high_priority_pct(spark, tables_dir):
    """Share of lines labelled high with the trim-first cleaning, as percent text."""
    return SR.snow_high_priority_pct(order_lines(spark, tables_dir))


def snow_avg_profit_by_segment(spark, tables_dir):
    """Mean line profit per segment at stored product values."""
    return SR.snow_avg_profit_by_segment(order_lines(spark, tables_dir), _wh(spark, tables_dir))


def snow_yearly_revenue(spark, tables_dir):
    """Net revenue per product category and order year at stored prices."""
    return SR.snow_yearly_revenue(order_lines(spark, tables_dir), _wh(spark, tables_dir))


def snow_multi_product_pct(spark, tables_dir):
    """Share of orders with several distinct products, unrounded."""
    return SR.snow_multi_product_pct(order_lines(spark, tables_dir))


def snow_shipping_outliers(spark, tables_dir):
    """Lines whose unit shipping cost exceeds three times the mean."""
    return SR.snow_shipping_outliers(order_lines(spark, tables_dir))


def snow_order_value_segments(spark, tables_dir):
    """Each order banded by gross value at stored prices; 100 to 500 inclusive is Medium."""
    return SR.snow_order_value_segments(order_lines(spark, tables_dir), _wh(spark, tables_dir))


# Cleaning and validation

def clean_priority(spark, tables_dir):
    """Each stored priority spelling with its comparable label and line count."""
    return Q.clean_priority(order_lines(spark, tables_dir))


def canonicalize_locations(spark, tables_dir):
    """One spelling per case-and-accent class of each place column."""
    return Q.canonicalize_locations(order_lines(spark, tables_dir))


def load_returns(spark, tables_dir):
    """Write the clean returns table and read it back."""
    out = fresh_dir(spark, "returns")
    clean_returns(returned_orders(spark, tables_dir)).write.parquet(out)
    return spark.read.parquet(out)


def orphan_returns(spark, tables_dir):
    """Returns whose order id matches no staging order."""
    return Q.orphan_returns(returned_orders(spark, tables_dir), order_lines(spark, tables_dir))


def staging_quality_report(spark, tables_dir):
    """Write the staging quality report and read it back."""
    out = fresh_dir(spark, "quality_report")
    Q.staging_quality_report(order_lines(spark, tables_dir)).write.parquet(out)
    return spark.read.parquet(out)


# Landed files

def type_violations(spark, tables_dir):
    """Landed lines (every delivery) that break the staging types, with the first reason."""
    return I.type_violations(upload_lines(spark, tables_dir))


def landing_file_audit(spark, tables_dir):
    """Per landed file: deliveries, first arrival and the outcome of its first delivery's lines."""
    return I.landing_file_audit(upload_lines(spark, tables_dir))


def lateness_profile(spark, tables_dir):
    """Valid landed lines counted by months between order month and arrival month."""
    return I.lateness_profile(upload_lines(spark, tables_dir))


def ingest_sales_files(spark, tables_dir):
    """Load every landed file into a fresh staging area and return its rows."""
    return I.ingest_sales_files(spark, upload_lines(spark, tables_dir),
                                fresh_dir(spark, "ingest"))


# Surrogate-key model

def keyed_dim_region(spark, tables_dir):
    """Region dimension of the keyed model, unique on city, state and country."""
    return K.keyed_dim_region(order_lines(spark, tables_dir))


def keyed_name_dims(spark, tables_dir):
    """The product-name, category and sub-category lookups of the keyed model."""
    return K.keyed_name_dims(order_lines(spark, tables_dir))


def fact_keyed(spark, tables_dir):
    """Keyed-model fact with four foreign keys, discount as a fraction and stored profit."""
    return K.fact_keyed(order_lines(spark, tables_dir))


def line_profit(spark, tables_dir):
    """Per staging row: the keyed model's stored profit, rounded to cents."""
    return K.line_profit(order_lines(spark, tables_dir))


# Build pipelines

def build_star(spark, tables_dir):
    """Build the star model in a fresh folder; written row count per table."""
    return B.build_star(spark, order_lines(spark, tables_dir), fresh_dir(spark, "star"))


def build_snowflake(spark, tables_dir):
    """Merge staging into the snowflake model seeded with the earlier load; rows before and added per table."""
    return B.build_snowflake(spark, order_lines(spark, tables_dir), _wh(spark, tables_dir),
                             fresh_dir(spark, "snowflake"))


def merge_new_products(spark, tables_dir):
    """Insert-ignore staged products into the stored product dimension, new rows flagged."""
    return B.merge_new_products(spark, order_lines(spark, tables_dir), _wh(spark, tables_dir),
                                fresh_dir(spark, "snowflake"))


def build_keyed(spark, tables_dir):
    """Build the all-surrogate-key model in a fresh folder; written row count per table."""
    return B.build_keyed(spark, order_lines(spark, tables_dir), fresh_dir(spark, "keyed"))


def run_star_reports(spark, tables_dir):
    """Build the star model and write every star report to its own folder; rows per report."""
    return B.run_star_reports(spark, order_lines(spark, tables_dir),
                              returned_orders(spark, tables_dir), fresh_dir(spark, "star_run"))


def run_snowflake_reports(spark, tables_dir):
    """Merge into the snowflake model and write every snowflake report; rows per report."""
    return B.run_snowflake_reports(spark, order_lines(spark, tables_dir),
                                   returned_orders(spark, tables_dir), _wh(spark, tables_dir),
                                   fresh_dir(spark, "snowflake_run"))


# Streaming

def _stream_landed(spark, tables_dir):
    out = fresh_dir(spark, "stream")
    # The table is one file or a folder of part files; the pattern reads both.
    ST.run_to_completion(spark, f"{table_path(tables_dir, 'upload_lines')}*", out)
    return out


def ingest_sales_stream(spark, tables_dir):
    """Stream every landed line into a fresh staging area and return the staged rows."""
    return ST.staged_rows(spark, _stream_landed(spark, tables_dir))


def streaming_daily_revenue(spark, tables_dir):
    """Stream every landed line and return the running revenue per order day."""
    return ST.daily_revenue(spark, _stream_landed(spark, tables_dir))


# Approximate figures, baskets and learned reports

def approx_distinct_orders_by_month(spark, tables_dir):
    """Estimated distinct orders per order month (HyperLogLog++)."""
    return A.approx_distinct_orders_by_month(order_lines(spark, tables_dir))


def approx_order_value_quantiles(spark, tables_dir):
    """Approximate median, 90th and 99th percentile of order net value."""
    return A.approx_order_value_quantiles(_star(spark, tables_dir))


def approx_top_products(spark, tables_dir):
    """Products on at least one percent of all lines, with their line counts."""
    return A.approx_top_products(order_lines(spark, tables_dir))


def frequent_itemsets(spark, tables_dir):
    """Product sets bought together in at least half a percent of orders."""
    return BK.frequent_itemsets(_star(spark, tables_dir))


def association_rules(spark, tables_dir):
    """Recommendation rules from frequent itemsets with confidence, lift and support."""
    itemsets, baskets = BK.itemsets_and_baskets(_star(spark, tables_dir))
    return BK.association_rules(itemsets, baskets)


def return_risk_model(spark, tables_dir):
    """Train the return-risk model on orders outside the held-out set, save it, score every order."""
    return MD.return_risk_model(order_lines(spark, tables_dir), returned_orders(spark, tables_dir),
                                fresh_dir(spark, "return_risk"))


def monthly_demand_forecast(spark, tables_dir):
    """Units per category for the twelve months after the data ends."""
    return MD.monthly_demand_forecast(order_lines(spark, tables_dir))


# Stored tables: round trip, counts and orphans

STORED_TABLES = ["order_lines", "returned_orders", "upload_lines", "wh_location", "wh_category",
                 "wh_sub_category", "wh_product"]


def table_roundtrip(spark, tables_dir):
    """Append staging to a new stored table and read it back unchanged."""
    return store_table(order_lines(spark, tables_dir), fresh_dir(spark, "roundtrip"))


def row_count(spark, tables_dir):
    """Rows of every stored table."""
    return Q.row_counts({t: read_table(spark, tables_dir, t) for t in STORED_TABLES})


def null_count(spark, tables_dir):
    """Nulls of every column of every stored table."""
    return Q.null_counts({t: read_table(spark, tables_dir, t) for t in STORED_TABLES})


def orphan_rows(spark, tables_dir):
    """Staging lines whose product id has no row in the stored product dimension."""
    wh = _wh(spark, tables_dir)
    return Q.orphan_rows(order_lines(spark, tables_dir), wh["wh_product"], ["product_id"])


def fact_snowflake_city(spark, tables_dir):
    """Snowflake fact with the location keyed by city alone; lines of other same-named places drop."""
    return SF.fact_snowflake_city(order_lines(spark, tables_dir))


# Operational reports

def ship_delay_profile(spark, tables_dir):
    """Days from order to shipment per ship mode and order month, with early-ship errors."""
    return OP.ship_delay_profile(order_lines(spark, tables_dir))


def return_rate_by_discount_band(spark, tables_dir):
    """Share of orders returned by the largest discount on their lines."""
    return OP.return_rate_by_discount_band(order_lines(spark, tables_dir),
                                           returned_orders(spark, tables_dir))


def canonical_city_revenue(spark, tables_dir):
    """Gross revenue and orders per place after merging case and accent spelling variants."""
    return OP.canonical_city_revenue(order_lines(spark, tables_dir))


def snowflake_price_drift(spark, tables_dir):
    """Per product: stored snowflake price against the mean price of its lines."""
    return OP.snowflake_price_drift(order_lines(spark, tables_dir), _wh(spark, tables_dir))


# Analyses of the star model

def category_growth(spark, tables_dir):
    """Year-over-year growth of net revenue per category."""
    return SA.category_growth(_star(spark, tables_dir))


def discount_correlation(spark, tables_dir):
    """Whether deeper discounts go with more units sold, per category."""
    return SA.discount_correlation(_star(spark, tables_dir))


def returned_revenue(spark, tables_dir):
    """Net revenue per category and month, and the part of it in returned orders."""
    return SA.returned_revenue(_star(spark, tables_dir), returned_orders(spark, tables_dir))


def sales_cube(spark, tables_dir):
    """Sales figures with all subtotals by year, continent, category and customer segment."""
    return SA.star_sales_cube(order_lines(spark, tables_dir))


def compare_models(spark, tables_dir):
    """Lines and money per order year in the star, snowflake and keyed models."""
    return SA.compare_models(order_lines(spark, tables_dir), _wh(spark, tables_dir))


def annual_star_reports(spark, tables_dir):
    """Every star report for 2015 from the stored star model, built first if it is missing."""
    model = B.stored_star(spark, order_lines(spark, tables_dir), shared_dir(spark))
    return B.annual_star_reports(model, returned_orders(spark, tables_dir))


def canonical_star_reports(spark, tables_dir):
    """Every star report after merging case and accent variants of place names."""
    return B.canonical_star_reports(spark, order_lines(spark, tables_dir),
                                    returned_orders(spark, tables_dir),
                                    fresh_dir(spark, "canonical_star"))


# Loads into the stored star model, prices, calendars and drivers

def refresh_star(spark, tables_dir):
    """Build the star model, load the landed files into it, and report what each order year gained."""
    return RF.refresh_star(spark, order_lines(spark, tables_dir), upload_lines(spark, tables_dir),
                           fresh_dir(spark, "refreshed_star"))


def report_restatements(spark, tables_dir):
    """Load the landed files into the star model, and list the published report rows that changed."""
    return RS.report_restatements(spark, order_lines(spark, tables_dir), upload_lines(spark, tables_dir),
                                  returned_orders(spark, tables_dir), fresh_dir(spark, "restatements"))


def price_history(spark, tables_dir):
    """Every price of a product with the dates it held and what it sold.

    The history and the star lines with the price valid on their date are stored.
    """
    out, lines = fresh_dir(spark, "price_history"), _star(spark, tables_dir)
    days = store_table(P.priced_days(lines), f"{out}/days")
    P.lines_at_valid_price(lines, days).write.parquet(f"{out}/lines")
    return store_table(P.price_history(days), f"{out}/history")


def discount_elasticity(spark, tables_dir):
    """Units that each product's lines sell more per point of discount."""
    return P.discount_elasticity(_star(spark, tables_dir))


def profit_bridge(spark, tables_dir):
    """Each category's yearly profit change split by cause."""
    return P.profit_bridge(_star(spark, tables_dir))


def orders_in_transit(spark, tables_dir):
    """Orders and their value that wait for shipment on each day."""
    return CR.orders_in_transit(_star(spark, tables_dir))


def revenue_anomalies(spark, tables_dir):
    """Months in which a country's revenue in a category breaks out of its trend and season."""
    return CR.revenue_anomalies(_star(spark, tables_dir))


def distinct_orders_any_range(spark, tables_dir):
    """Different orders per segment in every range of months, from stored daily summaries."""
    path = fresh_dir(spark, "daily_orders")
    CR.add_daily_orders(order_lines(spark, tables_dir), path)
    return CR.distinct_orders_any_range(spark, path)


def growth_drivers(spark, tables_dir):
    """Combinations of place, segment and product group that moved revenue in 2015 by one percent."""
    return G.growth_drivers(_star(spark, tables_dir))


def product_communities(spark, tables_dir):
    """Groups of products that are bought together."""
    return CM.product_communities(_star(spark, tables_dir))


def misspelt_places(spark, tables_dir):
    """Probable typing errors in place names, each with the right name."""
    return MS.misspelt_places(order_lines(spark, tables_dir))


def late_lines_stream(spark, tables_dir):
    """Stream every landed line; corrections to order days that were already closed."""
    return C.correct_closed_days(spark, f"{table_path(tables_dir, 'upload_lines')}*",
                                 fresh_dir(spark, "corrections"))
