"""Approximate dashboard figures for very large staging tables.

Sketch-based aggregates keep a fixed-size state per group, so their cost
does not depend on how many distinct orders a month holds.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions import measures as M

QUANTILES = [0.5, 0.9, 0.99]


def approx_distinct_orders_by_month(order_lines: DataFrame, rsd: float = 0.004) -> DataFrame:
    """Estimated distinct order ids per 'YYYY-MM' order month (HyperLogLog++).

    With a relative standard deviation of 0.4 %, a 2 % error is five
    standard deviations away.
    """
    rows = order_lines.where(F.col("order_id").isNotNull() & F.col("order_date").isNotNull())
    return (rows.groupBy(F.date_format("order_date", "yyyy-MM").alias("month"))
            .agg(F.approx_count_distinct("order_id", rsd).cast("long").alias("distinct_orders")))


def approx_order_value_quantiles(star_lines: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of order net value.

    Orders are first summed exactly (one shuffle on order_id); the quantile
    sketch then keeps at most about ``accuracy`` entries, for a rank error
    of at most 1/accuracy of the order count, and returns values some order
    actually has.
    """
    orders = (star_lines.where(F.col("order_id").isNotNull())
              .groupBy("order_id").agg(F.sum(M.net()).alias("v"))
              .where(F.col("v").isNotNull()))
    q = orders.agg(F.percentile_approx(F.col("v").cast("double"), QUANTILES, accuracy).alias("q"))
    return q.select(F.posexplode("q").alias("i", "order_value")).select(
        F.element_at(F.array(*[F.lit(x) for x in QUANTILES]), F.col("i") + 1).alias("quantile"),
        "order_value")


def approx_top_products(order_lines: DataFrame, share: str = "0.01") -> DataFrame:
    """Heavy hitters: products on at least ``share`` of all lines, with their line counts.

    The counts are exact: a grouped count with map-side partial
    aggregation sends one row per product and map task through the
    shuffle, the same volume a per-task frequency sketch would send, and
    it makes the one-percent cut exact as well.
    """
    frac = Fraction(share)
    rows = order_lines.where(F.col("product_id").isNotNull())
    total = rows.select(F.count(F.lit(1))).scalar()
    counts = rows.groupBy("product_id").agg(F.count(F.lit(1)).alias("line_count"))
    # line_count >= share * total, compared in integers
    return counts.where(F.col("line_count") * F.lit(frac.denominator)
                        >= F.lit(frac.numerator) * total)
