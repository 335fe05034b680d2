"""Business reports on the star model.

Every report takes the star lines (or the stored star fact, which has the
same columns) and returns a lazy DataFrame. Money sums stay exact decimals;
ratios divide the exact sums as doubles; rounded shares use integer
arithmetic so ties round half away from zero.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions import measures as M
from salesmart.functions.text import money_text, money_text_of_ratio, percent_text, priority_label
from salesmart.operators.pairs import pairs_within_groups
from salesmart.sources.returns import order_key, returned_keys

BANDS = ["Low", "Medium", "High"]


def _top(df: DataFrame, value: str, key: str, k: int) -> DataFrame:
    """The first k groups by value descending (nulls last), ties by key ascending."""
    return df.orderBy(F.col(value).desc_nulls_last(), F.col(key).asc_nulls_first()).limit(k)


def gross_revenue(lines: DataFrame) -> DataFrame:
    """Total gross revenue (quantity times unit price) over the star fact."""
    return lines.agg(M.exact_sum(M.gross(), 2).alias("total_gross_revenue"))


def net_revenue(lines: DataFrame) -> DataFrame:
    """Total revenue after discount over the star fact."""
    return lines.agg(M.exact_sum(M.net(), 6).alias("total_net_revenue"))


def total_profit(lines: DataFrame) -> DataFrame:
    """Total profit after discount, manufacturing and shipping cost over the star fact."""
    return lines.agg(M.exact_sum(M.profit(), 6).alias("total_profit"))


def orders_by_segment(lines: DataFrame) -> DataFrame:
    """Distinct orders per customer segment (null is its own segment)."""
    pairs = lines.select("customer_segment", "order_id").distinct()
    return (pairs.groupBy("customer_segment")
            .agg(F.count("order_id").cast("long").alias("total_orders")))


def top_products(lines: DataFrame, k: int = 5) -> DataFrame:
    """The k products with the most units sold."""
    totals = (lines.groupBy("product_id")
              .agg(F.sum("quantity").cast("long").alias("total_quantity")))
    return _top(totals, "total_quantity", "product_id", k)


def year_range(year: int):
    """Half-open date range of a calendar year; unlike ``year(d) = y`` it reaches the scan."""
    return (F.col("order_date") >= F.lit(date(year, 1, 1))) & \
        (F.col("order_date") < F.lit(date(year + 1, 1, 1)))


def monthly_revenue(lines: DataFrame, year: int = 2015) -> DataFrame:
    """Gross revenue per 'YYYY-MM' month of one year; months without lines are absent."""
    return (lines.where(year_range(year))
            .groupBy(F.date_format("order_date", "yyyy-MM").alias("month"))
            .agg(M.exact_sum(M.gross(), 2).alias("gross_revenue"))
            .orderBy("month"))


def best_margin(lines: DataFrame) -> DataFrame:
    """Sub-category with the best unweighted margin per unit: sum(unit profit) / sum(net unit).

    Quantity plays no part.
    """
    unit_net = M.net_unit()
    unit_profit = unit_net - F.col("unit_manufacturing_cost") - F.col("unit_shipping_cost")
    margins = (lines.groupBy("sub_category")
               .agg(F.sum(unit_profit).alias("p"), F.sum(unit_net).alias("n"))
               .select("sub_category", M.ratio(F.col("p"), F.col("n")).alias("profit_margin")))
    return _top(margins, "profit_margin", "sub_category", 1)


def _return_rate(group_orders: DataFrame, returns: DataFrame, group: str, out: str,
                 yes_only: bool) -> DataFrame:
    """100 * returned distinct orders / distinct orders per group.

    ``group_orders`` holds distinct (group, order_id) pairs, so both counts
    are plain counts after one left join with the distinct returned keys.
    """
    keys = returned_keys(returns, yes_only).withColumn("is_returned", F.lit(True))
    flagged = group_orders.join(keys, order_key(F.col("order_id")) == keys["order_key"], "left")
    return (flagged.groupBy(group)
            .agg(F.count("order_id").alias("orders"),
                 F.count(F.when(F.col("is_returned"), F.col("order_id"))).alias("returned"))
            .select(group, M.percent_of(F.col("returned"), F.col("orders")).alias(out)))


def return_rate_by_continent(lines: DataFrame, returns: DataFrame,
                             locations: DataFrame) -> DataFrame:
    """Share of orders reported in the returns file, per continent of the city-keyed location.

    Any row of the returns file counts, whatever its flag. ``locations`` is
    the star's city-keyed location dimension, where a city's continent is
    the largest one seen for that city in all staging rows.
    """
    continents = locations.select("city", "continent")
    pairs = (lines.select("city", "order_id")
             .join(continents, "city").select("continent", "order_id").distinct())
    return _return_rate(pairs, returns, "continent", "return_rate_pct", yes_only=False)


def return_rate_by_category(lines: DataFrame, returns: DataFrame) -> DataFrame:
    """Share of orders returned per category; an order counts in every category it touches."""
    pairs = lines.select("category", "order_id").distinct()
    return _return_rate(pairs, returns, "category", "return_rate_pct", yes_only=False)


def loss_products(lines: DataFrame) -> DataFrame:
    """Products whose total profit is below zero."""
    return (lines.groupBy("product_id")
            .agg(M.exact_sum(M.profit(), 6).alias("total_profit"))
            .where(F.col("total_profit") < 0))


def exact_mean_2dp(amount_sum, n):
    """sum / n for a 2-place decimal sum, rounded half away from zero to 2 places exactly."""
    cents = (amount_sum * F.lit(100)).cast("decimal(38,0)")
    mag = M.floor_div(F.lit(2) * F.abs(cents) + n, F.lit(2) * n)
    signed = F.when(cents < 0, -mag).otherwise(mag)
    return F.when(n > 0, (signed * M.hundredth()))


def discount_volume(lines: DataFrame, limit: int = 25) -> DataFrame:
    """Mean unit price and units sold for the lowest discount levels (null level first)."""
    per_level = (lines.groupBy("discount_perc")
                 .agg(F.sum("unit_price").alias("s"), F.count("unit_price").alias("n"),
                      F.sum("quantity").cast("long").alias("order_volume")))
    return (per_level
            .select("discount_perc",
                    exact_mean_2dp(F.col("s"), F.col("n")).cast("decimal(14,2)").alias("avg_unit_price"),
                    "order_volume")
            .orderBy(F.col("discount_perc").asc_nulls_first())
            .limit(limit))


def _profit_by_ship_mode(lines: DataFrame) -> DataFrame:
    return lines.groupBy("ship_mode").agg(M.exact_sum(M.profit(), 6).alias("total_profit"))


def best_ship_mode(lines: DataFrame) -> DataFrame:
    """The ship mode with the highest total profit."""
    return _top(_profit_by_ship_mode(lines), "total_profit", "ship_mode", 1)


def _high_share(lines: DataFrame) -> DataFrame:
    is_high = priority_label(F.col("order_priority")) == "high"
    return lines.agg(M.rounded_percent(F.count_if(is_high), F.count(F.lit(1)))
                     .alias("high_priority_pct"))


def high_priority_pct(lines: DataFrame) -> DataFrame:
    """Share of lines (not orders) whose cleaned priority is 'high'; null priorities count."""
    return _high_share(lines)


def _city_values(lines: DataFrame) -> DataFrame:
    pairs = (lines.groupBy("city", "order_id")
             .agg(F.sum(M.gross()).alias("g")))
    return (pairs.groupBy("city")
            .agg(F.sum("g").cast("decimal(38,2)").alias("gross"),
                 F.count("order_id").alias("orders"))
            .withColumn("revenue_per_order",
                        F.when(F.col("gross") != 0, M.ratio(F.col("gross"), F.col("orders")))))


def best_city(lines: DataFrame) -> DataFrame:
    """City with the highest gross revenue per distinct order; same-named cities merge."""
    return _top(_city_values(lines), "revenue_per_order", "city", 1) \
        .select("city", "revenue_per_order")


def avg_profit_by_segment(lines: DataFrame) -> DataFrame:
    """Mean profit per line (not per order) for each segment."""
    p = M.profit()
    return (lines.groupBy("customer_segment")
            .agg(F.sum(p).alias("s"), F.count(p).alias("n"))
            .select("customer_segment", M.ratio(F.col("s"), F.col("n")).alias("avg_profit")))


def _yearly(lines: DataFrame) -> DataFrame:
    return (lines.groupBy("category", F.year("order_date").alias("year"))
            .agg(M.exact_sum(M.net(), 6).alias("revenue")))


def yearly_revenue(lines: DataFrame) -> DataFrame:
    """Net revenue per category and order year."""
    return _yearly(lines).orderBy(F.col("category").asc_nulls_first(),
                                  F.col("year").asc_nulls_first())


def order_products(lines: DataFrame) -> DataFrame:
    """Distinct (order_id, product_id) pairs of lines with a known order."""
    return (lines.where(F.col("order_id").isNotNull() & F.col("product_id").isNotNull())
            .select("order_id", "product_id").distinct())


def product_pairs(lines: DataFrame) -> DataFrame:
    """Pairs of different products bought in the same order, counted once per order.

    Baskets are deduplicated first and each order emits each unordered pair
    once (a < b). All pairs are kept: there is no minimum support. Orders
    with very many products are split into blocks (see
    ``operators.pairs``), so a huge order does not land in one task.
    """
    pairs = pairs_within_groups(order_products(lines), "order_id", "product_id")
    return (pairs.groupBy(F.col("item_a").alias("product_a"), F.col("item_b").alias("product_b"))
            .agg(F.count(F.lit(1)).alias("times_bought_together"))
            .orderBy(F.col("times_bought_together").desc(), "product_a", "product_b"))


def _order_groups(lines: DataFrame) -> DataFrame:
    """One row per order_id (all null ids form one group) with its distinct product count."""
    return lines.groupBy("order_id").agg(F.countDistinct("product_id").alias("products"))


def _multi_share(lines: DataFrame) -> DataFrame:
    groups = _order_groups(lines)
    return groups.agg(M.rounded_percent(F.count_if(F.col("products") > 1), F.count(F.lit(1)))
                      .alias("multi_product_order_pct"))


def multi_product_pct(lines: DataFrame) -> DataFrame:
    """Share of orders holding more than one distinct product, to 2 places."""
    return _multi_share(lines)


def shipping_outliers(lines: DataFrame, sigmas: float = 2.0) -> DataFrame:
    """Orders whose total shipping exceeds the line mean plus ``sigmas`` population deviations.

    The threshold is a line-level statistic compared with order totals by
    design. It is computed once as a scalar
    subquery, not collected to the driver.
    """
    ship = M.shipping()
    threshold = lines.select(
        (F.avg(ship.cast("double")) + F.lit(sigmas) * F.stddev_pop(ship.cast("double")))
        .alias("t")).scalar()
    totals = lines.groupBy("order_id").agg(M.exact_sum(ship, 2).alias("total_shipping_cost"))
    return totals.where(F.col("total_shipping_cost").cast("double") > threshold)


def _band(v, low: int = 100, high: int = 500):
    return (F.when(v < low, F.lit("Low")).when(v < high, F.lit("Medium"))
            .otherwise(F.lit("High")))


def _order_values(lines: DataFrame) -> DataFrame:
    return lines.groupBy("order_id").agg(F.sum(M.net()).alias("v"))


def order_value_segments(lines: DataFrame) -> DataFrame:
    """Band each order by net value: Low below 100, Medium below 500, else High (null too)."""
    return _order_values(lines).select("order_id", _band(F.col("v")).alias("value_segment"))


def value_segment_distribution(lines: DataFrame) -> DataFrame:
    """Orders per value band and their share of all distinct orders, Low to High.

    One global aggregation over the per-order values counts every band and
    the distinct non-null order ids together (the null-id group is banded
    but is no order id), so the lines are read and grouped once.
    """
    values = _order_values(lines).select("order_id", _band(F.col("v")).alias("band"))
    totals = values.agg(*[F.count_if(F.col("band") == b).alias(b) for b in BANDS],
                        F.count("order_id").alias("orders"))
    rows = F.explode(F.array(*[
        F.struct(F.lit(i).alias("rank"), F.lit(b).alias("value_segment"),
                 F.col(b).alias("order_count"))
        for i, b in enumerate(BANDS)]))
    banded = totals.select("orders", rows.alias("r")).select("orders", "r.*")
    return (banded.where(F.col("order_count") > 0)
            .select("value_segment", F.col("order_count").cast("long"),
                    M.rounded_percent(F.col("order_count"), F.col("orders"), precision=7)
                    .alias("percentage_of_orders"), "rank")
            .orderBy("rank").drop("rank"))


def best_ship_mode_fmt(lines: DataFrame) -> DataFrame:
    """The most profitable ship mode, ranked by the number, shown as money text."""
    return best_ship_mode(lines).select("ship_mode", money_text(F.col("total_profit"))
                                        .alias("total_profit"))


def high_priority_pct_fmt(lines: DataFrame) -> DataFrame:
    """The high-priority line share as percent text."""
    return _high_share(lines).select(percent_text(F.col("high_priority_pct"))
                                     .alias("high_priority_pct"))


def best_city_fmt(lines: DataFrame) -> DataFrame:
    """The best city by revenue per order with the value as money text."""
    best = _top(_city_values(lines), "revenue_per_order", "city", 1)
    return best.select("city", F.when(F.col("revenue_per_order").isNotNull(),
                                      money_text_of_ratio(F.col("gross"), F.col("orders")))
                       .alias("revenue_per_order"))


def yearly_revenue_fmt(lines: DataFrame) -> DataFrame:
    """Net revenue per category and year as money text."""
    return (_yearly(lines)
            .select("category", "year", money_text(F.col("revenue")).alias("revenue"))
            .orderBy(F.col("category").asc_nulls_first(), F.col("year").asc_nulls_first()))


def multi_product_pct_fmt(lines: DataFrame) -> DataFrame:
    """The multi-product order share as percent text."""
    return _multi_share(lines).select(percent_text(F.col("multi_product_order_pct"))
                                      .alias("multi_product_order_pct"))
