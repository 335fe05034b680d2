"""Operational reports on fulfilment and returns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions import measures as M
from salesmart.plans.quality import apply_canonical_spellings, canonical_spellings
from salesmart.plans.snowflake import resolved_products
from salesmart.plans.star import star_lines
from salesmart.sources.returns import order_key, returned_keys

# Upper edges (inclusive, percent) of the discount bands; above the last is its own band.
DISCOUNT_BAND_EDGES = [0, 10, 20, 40]


def ship_delay_profile(order_lines: DataFrame) -> DataFrame:
    """Days from order to shipment per ship mode and order month.

    Lines with both dates count; a ship date before the order date is a data
    error and is counted separately rather than hidden. Columns: ship_mode,
    month, lines, mean_days, max_days, shipped_before_order.
    """
    rows = order_lines.where(F.col("order_date").isNotNull() & F.col("ship_date").isNotNull())
    days = F.datediff("ship_date", "order_date")
    return (rows.groupBy("ship_mode", F.date_format("order_date", "yyyy-MM").alias("month"))
            .agg(F.count(F.lit(1)).alias("lines"),
                 (F.sum(days).cast("double") / F.count(F.lit(1)).cast("double")).alias("mean_days"),
                 F.max(days).alias("max_days"),
                 F.count_if(days < 0).alias("shipped_before_order")))


def discount_band(max_discount) -> F.Column:
    """'0', '0-10', '10-20', '20-40' or '40+' for an order's largest line discount."""
    band = F.when(max_discount <= 0, F.lit("0"))
    for low, high in zip(DISCOUNT_BAND_EDGES, DISCOUNT_BAND_EDGES[1:]):
        band = band.when(max_discount <= high, F.lit(f"{low}-{high}"))
    return band.otherwise(F.lit(f"{DISCOUNT_BAND_EDGES[-1]}+"))


def return_rate_by_discount_band(order_lines: DataFrame, returns: DataFrame) -> DataFrame:
    """Share of orders returned (flag Yes) by the largest discount on any of their lines.

    Orders whose lines carry no discount value form no band. Columns:
    discount_band, orders, returned_orders, return_rate_pct.
    """
    orders = (order_lines.where(F.col("order_id").isNotNull())
              .groupBy("order_id").agg(F.max("discount_perc").alias("d"))
              .where(F.col("d").isNotNull()))
    keys = returned_keys(returns, yes_only=True).withColumn("is_returned", F.lit(True))
    flagged = orders.join(keys, order_key(F.col("order_id")) == keys["order_key"], "left")
    return (flagged.groupBy(discount_band(F.col("d")).alias("discount_band"))
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.count_if(F.col("is_returned")).alias("returned_orders"))
            .withColumn("return_rate_pct",
                        M.percent_of(F.col("returned_orders"), F.col("orders"))))


def canonical_city_revenue(order_lines: DataFrame) -> DataFrame:
    """Gross revenue and distinct orders per place, after merging spelling variants.

    Star lines have their city, state and country replaced by the canonical
    spelling of their case-and-accent class (see ``canonical_spellings``), so
    'Lipéntá' and 'LIPENTA' count as one city. Columns: city, state,
    country, gross_revenue, orders.
    """
    places = ["city", "state", "country"]
    spellings = canonical_spellings(order_lines, places)
    lines = apply_canonical_spellings(star_lines(order_lines), spellings, places)
    return (lines.groupBy(*places)
            .agg(M.exact_sum(M.gross(), 2).alias("gross_revenue"),
                 F.countDistinct("order_id").alias("orders")))


def snowflake_price_drift(order_lines: DataFrame, wh: dict[str, DataFrame]) -> DataFrame:
    """How far each product's line prices moved from the single price the snowflake model keeps.

    The stored price is the product's price in the snowflake model (the
    stored product table, else its first categorized line). Lines with a
    price are summed per product before the join with the products, so the
    join input is one row per product. Columns: product_id, product_name,
    stored_price, lines, mean_line_price, drift_pct (100 * (mean - stored) /
    stored, null for a zero or missing stored price).
    """
    per_product = (order_lines.where(F.col("product_id").isNotNull()
                                     & F.col("unit_price").isNotNull())
                   .groupBy("product_id")
                   .agg(F.count(F.lit(1)).alias("lines"), F.sum("unit_price").alias("_s")))
    products = resolved_products(order_lines, wh).select(
        "product_id", "product_name", F.col("unit_price").alias("stored_price"))
    mean = M.ratio(F.col("_s"), F.col("lines"))
    stored = F.col("stored_price").cast("double")
    return (per_product.join(products, "product_id")
            .select("product_id", "product_name", "stored_price", "lines",
                    mean.alias("mean_line_price"),
                    F.when(F.col("stored_price") != 0,
                           F.lit(100.0) * (mean - stored) / stored).alias("drift_pct")))
