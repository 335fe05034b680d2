"""Business reports on the snowflake model.

Reports that price lines with product values aggregate the lines first, per
product, discount level and report group, and only then join the product
values. The join input is then bounded by products x discount levels x
groups instead of growing with the lines, and a product that sits on a third
of all lines is folded into a handful of rows by the map-side partial
aggregation before any shuffle. The arithmetic stays exact: every term is
a product of exact decimals, so summing per product first changes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions import measures as M
from salesmart.functions.text import priority_label_trim_first
from salesmart.operators.joins import spread_join
from salesmart.plans.snowflake import resolved_products, snowflake_lines
from salesmart.plans.star_reports import year_range
from salesmart.sources.returns import order_key, returned_keys


def product_partials(lines: DataFrame, group_cols: Sequence[str | Column]) -> DataFrame:
    """Per (group, product, discount): units, and units and shipping of lines that can make a profit.

    * ``q``  sum of quantity (gross and net of every line with a quantity)
    * ``qp`` sum of quantity over lines that also have a shipping cost
    * ``sp`` sum of quantity * unit shipping cost over those lines
    * ``np`` number of those lines
    """
    has_ship = F.col("quantity").isNotNull() & F.col("unit_shipping_cost").isNotNull()
    return (lines.groupBy(*group_cols, "product_id", "discount_perc")
            .agg(F.sum("quantity").alias("q"),
                 F.sum(F.when(has_ship, F.col("quantity"))).alias("qp"),
                 F.sum(F.when(has_ship, M.shipping())).alias("sp"),
                 F.count_if(has_ship).alias("np")))


def priced_partials(lines: DataFrame, products: DataFrame, group_cols: Sequence[str | Column],
                    spread_by: str | None = None) -> DataFrame:
    """Partials joined to product values, with the exact money terms of each row.

    ``gross`` = price * q, ``net`` = price * (1 - d/100) * q and
    ``profit`` = price * (1 - d/100) * qp - cost * qp - sp. A null operand
    makes a term null, exactly as it makes each of its lines null. With a
    group column as fine as the lines (``spread_by``), a product on many lines
    is joined in several parts.
    """
    partials = product_partials(lines, group_cols)
    p = products.select("product_id", F.col("product_name").alias("p_name"),
                        F.col("unit_price").alias("p_price"),
                        F.col("unit_manufacturing_cost").alias("p_cost"),
                        F.col("sub_category").alias("p_sub_category"),
                        F.col("category").alias("p_category"))
    joined = (partials.join(p, "product_id") if spread_by is None
              else spread_join(partials, p, "product_id", spread_by))
    net_unit = M.net_unit("p_price", "discount_perc")
    profit_ok = F.col("p_price").isNotNull() & F.col("p_cost").isNotNull() \
        & F.col("discount_perc").isNotNull()
    return (joined
            .withColumn("gross", F.col("p_price") * F.col("q"))
            .withColumn("net", net_unit * F.col("q"))
            .withColumn("profit", net_unit * F.col("qp") - F.col("p_cost") * F.col("qp")
                        - F.col("sp"))
            .withColumn("profit_lines", F.when(profit_ok, F.col("np")).otherwise(F.lit(0))))


def _priced(order_lines: DataFrame, wh: dict[str, DataFrame],
            group_cols: Sequence[str | Column], lines: DataFrame | None = None,
            spread_by: str | None = None) -> DataFrame:
    lines = snowflake_lines(order_lines) if lines is None else lines
    return priced_partials(lines, resolved_products(order_lines, wh), group_cols, spread_by)


def _top(df: DataFrame, value: str, key: str, k: int) -> DataFrame:
    return df.orderBy(F.col(value).desc_nulls_last(), F.col(key).asc_nulls_first()).limit(k)


def snow_gross_revenue(order_lines: DataFrame, wh: dict[str, DataFrame]) -> DataFrame:
    """Total gross revenue at each product's stored price."""
    return _priced(order_lines, wh, []).agg(
        M.exact_sum(F.col("gross"), 2).alias("total_gross_revenue"))


def snow_net_revenue(order_lines: DataFrame, wh: dict[str, DataFrame]) -> DataFrame:
    """Total revenue after discount at each product's stored price."""
    return _priced(order_lines, wh, []).agg(
        M.exact_sum(F.col("net"), 6).alias("total_net_revenue"))


def snow_total_profit(order_lines: DataFrame, wh: dict[str, DataFrame]) -> DataFrame:
    """Total profit with price and making cost from the product dimension."""
    return _priced(order_lines, wh, []).agg(
        M.exact_sum(F.col("profit"), 6).alias("total_profit"))


def snow_orders_by_segment(order_lines: DataFrame) -> DataFrame:
    """Distinct orders per customer segment on the snowflake fact."""
    pairs = snowflake_lines(order_lines).select("customer_segment", "order_id").distinct()
    return (pairs.groupBy("customer_segment")
            .agg(F.count("order_id").cast("long").alias("total_orders")))


def snow_top_products(order_lines: DataFrame, wh: dict[str, DataFrame], k: int = 5) -> DataFrame:
    """The k best-selling product names by units; ids sharing a name merge."""
    totals = (_priced(order_lines, wh, [])
              .groupBy(F.col("p_name").alias("product_name"))
              .agg(F.sum("q").cast("long").alias("total_sold")))
    return _top(totals, "total_sold", "product_name", k)


def snow_monthly_revenue(order_lines: DataFrame, wh: dict[str, DataFrame],
                         year: int = 2015) -> DataFrame:
    """Gross revenue per month of 2015 at stored product prices."""
    lines = snowflake_lines(order_lines).where(year_range(year))
    month = F.date_format("order_date", "yyyy-MM").alias("month")
    return (_priced(order_lines, wh, [month], lines)
            .groupBy("month").agg(M.exact_sum(F.col("gross"), 2).alias("gross_revenue"))
            .orderBy("month"))


def snow_best_margin(order_lines: DataFrame, wh: dict[str, DataFrame]) -> DataFrame:
    """Sub-category with the best quantity-weighted margin of price over making cost.

    Discount and shipping play no part. Same-named sub-categories of two
    categories merge.
    """
    priced = _priced(order_lines, wh, [])
    margin_term = (F.col("p_price") - F.col("p_cost")) * F.col("q")
    margins = (priced.groupBy(F.col("p_sub_category").alias("sub_category"))
               .agg(F.sum(margin_term).alias("m"), F.sum("gross").alias("g"))
               .select("sub_category", M.ratio(F.col("m"), F.col("g")).alias("profit_margin")))
    return _top(margins, "profit_margin", "sub_category", 1)


def _snow_return_rate(pairs: DataFrame, returns: DataFrame, group: str, out: str) -> DataFrame:
    keys = returned_keys(returns, yes_only=True).withColumn("is_returned", F.lit(True))
    flagged = pairs.join(keys, order_key(F.col("order_id")) == keys["order_key"], "left")
    return (flagged.groupBy(group)
            .agg(F.count("order_id").alias("orders"),
                 F.count(F.when(F.col("is_returned"), F.col("order_id"))).alias("returned"))
            .select(group, M.percent_of(F.col("returned"), F.col("orders")).alias(out)))


def snow_return_rate_by_continent(order_lines: DataFrame, returns: DataFrame) -> DataFrame:
    """Share of orders returned per continent, counting only returns flagged Yes."""
    pairs = snowflake_lines(order_lines).select("continent", "order_id").distinct()
    return _snow_return_rate(pairs, returns, "continent", "return_rate_percentage")


def snow_return_rate_by_category(order_lines: DataFrame, wh: dict[str, DataFrame],
                                 returns: DataFrame) -> DataFrame:
    """Share of orders returned per product category, counting only returns flagged Yes."""
    products = resolved_products(order_lines, wh).select("product_id", "category")
    sold = snowflake_lines(order_lines).select("order_id", "product_id")
    pairs = (spread_join(sold, products, "product_id", "order_id")
             .select("category", "order_id").distinct())
    return _snow_return_rate(pairs, returns, "category", "return_rate")


def snow_loss_products(order_lines: DataFrame, wh: dict[str, DataFrame]) -> DataFrame:
    """Product names with negative total profit, worst first."""
    return (_priced(order_lines, wh, [])
            .groupBy(F.col("p_name").alias("product_name"))
            .agg(M.exact_sum(F.col("profit"), 6).alias("total_profit"))
            .where(F.col("total_profit") < 0)
            .orderBy("total_profit", F.col("product_name").asc_nulls_first()))


def snow_discount_volume(order_lines: DataFrame) -> DataFrame:
    """Units per discount level (rounded to 2 places), every level, null level first."""
    return (snowflake_lines(order_lines)
            .groupBy(F.round("discount_perc", 2).cast("decimal(5,2)").alias("discount"))
            .agg(F.sum("quantity").cast("long").alias("total_order_volume"))
            .orderBy(F.col("discount").asc_nulls_first()))


def snow_best_ship_mode(order_lines: DataFrame, wh: dict[str, DataFrame]) -> DataFrame:
    """The ship mode with the highest total profit at stored product values."""
    by_mode = (_priced(order_lines, wh, ["ship_mode"])
               .groupBy("ship_mode").agg(M.exact_sum(F.col("profit"), 6).alias("profit")))
    return _top(by_mode, "profit", "ship_mode", 1)


def snow_high_priority_pct(order_lines: DataFrame) -> DataFrame:
    """Share of lines labelled 'high' with the trim-first cleaning, as percent text.

    Null when there are no lines or every priority is null.
    """
    label = priority_label_trim_first(F.col("order_priority"))
    agg = snowflake_lines(order_lines).agg(
        F.count_if(label == "high").alias("high"), F.count(F.lit(1)).alias("n"),
        F.count("order_priority").alias("labelled"))
    pct = M.rounded_percent(F.col("high"), F.col("n"))
    return agg.select(F.when(F.col("labelled") > 0, F.concat(pct.cast("string"), F.lit("%")))
                      .alias("high_priority_percent"))


def snow_avg_profit_by_segment(order_lines: DataFrame, wh: dict[str, DataFrame]) -> DataFrame:
    """Mean line profit per segment at stored product values."""
    return (_priced(order_lines, wh, ["customer_segment"])
            .groupBy("customer_segment")
            .agg(F.sum("profit").alias("s"), F.sum("profit_lines").alias("n"))
            .select("customer_segment", M.ratio(F.col("s"), F.col("n")).alias("avg_profit")))


def snow_yearly_revenue(order_lines: DataFrame, wh: dict[str, DataFrame]) -> DataFrame:
    """Net revenue per product category and order year at stored prices."""
    year = F.year("order_date").alias("year")
    return (_priced(order_lines, wh, [year])
            .groupBy(F.col("p_category").alias("category"), "year")
            .agg(M.exact_sum(F.col("net"), 6).alias("revenue"))
            .orderBy(F.col("category").asc_nulls_first(), F.col("year").asc_nulls_first()))


def snow_multi_product_pct(order_lines: DataFrame) -> DataFrame:
    """100 * order groups with several products / distinct non-null order ids, unrounded."""
    groups = (snowflake_lines(order_lines).groupBy("order_id")
              .agg(F.countDistinct("product_id").alias("products")))
    return groups.agg(M.percent_of(F.count_if(F.col("products") > 1), F.count("order_id"))
                      .alias("multi_product_percent"))


def snow_shipping_outliers(order_lines: DataFrame, factor: int = 3) -> DataFrame:
    """Lines whose unit shipping cost exceeds ``factor`` times the mean; repeats stay.

    ``cost > factor * sum / n`` is tested as ``cost * n > factor * sum``, exact
    in decimals; the sum and count come from one scalar subquery.
    """
    lines = snowflake_lines(order_lines)
    stats = lines.agg(F.sum("unit_shipping_cost").alias("s"),
                      F.count("unit_shipping_cost").alias("n"))
    total = stats.select("s").scalar()
    n = stats.select("n").scalar()
    return (lines.where(F.col("unit_shipping_cost") * n > F.lit(factor) * total)
            .select("order_id", "quantity", "unit_shipping_cost"))


def snow_order_value_segments(order_lines: DataFrame, wh: dict[str, DataFrame]) -> DataFrame:
    """Band orders by gross value at product prices; 100 to 500 inclusive is Medium."""
    values = (_priced(order_lines, wh, ["order_id"], spread_by="order_id")
              .groupBy("order_id").agg(M.exact_sum(F.col("gross"), 2).alias("order_value")))
    v = F.col("order_value")
    band = (F.when(v < 100, F.lit("Low")).when((v >= 100) & (v <= 500), F.lit("Medium"))
            .otherwise(F.lit("High")))
    return values.select("order_id", "order_value", band.alias("value_segment"))
