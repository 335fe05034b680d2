"""Prices over time and what they do: price history, discount elasticity, profit bridge."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions import measures as M

CATEGORY_LINES = 20  # lines that a category's own slope counts for in each product


def priced_days(lines: DataFrame) -> DataFrame:
    """For each product and day with lines: the price version that holds, and the day's lines.

    A product's price on a day is that of its line with the smallest row_id;
    a version starts where it differs from the priced day before. Lines are
    summed per day first, so the steps after it read a calendar per product,
    however many lines the product is on.
    """
    price = F.min_by(F.when(F.col("unit_price").isNotNull(), F.col("unit_price")),
                     F.when(F.col("unit_price").isNotNull(), F.struct("row_id", "unit_price")))
    days = lines.where(F.col("order_date").isNotNull()).groupBy("product_id", "order_date").agg(
        price.alias("price"), F.count(F.lit(1)).alias("lines"),
        F.sum(F.col("quantity").cast("decimal(20,0)")).alias("quantity"))
    by_day = Window.partitionBy("product_id").orderBy("order_date")
    before = F.last("price", ignorenulls=True).over(by_day.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.when(F.col("price").isNotNull() & ~F.col("price").eqNullSafe(F.col("_before")),
                    F.struct(F.col("order_date").alias("valid_from"), "price"))
    return (days.withColumn("_before", before)
            .withColumn("_version", F.last(starts, ignorenulls=True).over(by_day))
            .select("product_id", "order_date", "_version.valid_from",
                    F.col("_version.price").alias("valid_price"), "lines", "quantity"))


def price_history(days: DataFrame) -> DataFrame:
    """One row per price version of a product: when it held and what it sold.

    ``days`` comes from ``priced_days``. ``valid_to`` is the version's last
    day, null for the latest one. Lines before a product's first price have no
    version.
    """
    versions = (days.where(F.col("valid_from").isNotNull()).groupBy("product_id", "valid_from")
                .agg(F.first("valid_price").alias("unit_price"), F.sum("lines").alias("lines"),
                     F.sum("quantity").alias("quantity")))
    following = F.lead("valid_from").over(Window.partitionBy("product_id").orderBy("valid_from"))
    return versions.select(
        "product_id", "valid_from", F.date_sub(following, 1).alias("valid_to"), "unit_price", "lines",
        (F.col("quantity") * F.col("unit_price")).cast("decimal(38,2)").alias("revenue"))


def lines_at_valid_price(lines: DataFrame, days: DataFrame) -> DataFrame:
    """``lines`` with ``valid_price`` and ``valid_from``, the price version of their order date.

    Lines meet the version on product and day, not on a date range, so a
    product on very many lines spreads over its days.
    """
    versions = days.select("product_id", "order_date", "valid_price", "valid_from")
    return lines.join(versions, ["product_id", "order_date"], "left")


def discount_elasticity(lines: DataFrame) -> DataFrame:
    """Units that a line sells more per point of discount, for each product of a category.

    The slope of a least-squares line through the product's lines, drawn
    towards the slope of its category as if that were ``CATEGORY_LINES`` more
    lines. All sums come from one pass and are exact, so a product that was
    always sold at one discount has no spread of its own at all. Null where no
    product of the category changed its discount.
    """
    known = lines.dropna(subset=["quantity", "discount_perc"])
    d, q = F.col("discount_perc"), F.col("quantity").cast("decimal(10,0)")
    sums = known.groupBy("category", "product_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum(d).cast("decimal(17,2)").alias("d"),
        F.sum(q).cast("decimal(18,0)").alias("q"), F.sum(d * d).cast("decimal(22,4)").alias("dd"),
        F.sum(d * q).cast("decimal(24,2)").alias("dq"))
    n = F.col("lines").cast("decimal(12,0)")
    spread = (n * F.col("dd") - F.col("d") * F.col("d")).cast("double") / F.col("lines")
    joint = (n * F.col("dq") - F.col("d") * F.col("q")).cast("double") / F.col("lines")
    products = sums.select("category", "product_id", "lines", spread.alias("x"), joint.alias("y"))
    whole = products.groupBy("category").agg(
        M.ratio(F.sum("y"), F.sum("x")).alias("category_slope"),
        (CATEGORY_LINES * F.sum("x") / F.sum("lines")).alias("weight"))
    slope = (F.col("y") + F.col("weight") * F.col("category_slope")) / F.nullif(
        F.col("x") + F.col("weight"), F.lit(0.0))
    return products.join(whole, "category").select("category", "product_id", "lines", slope.alias("slope"),
                                                   "category_slope")


def profit_bridge(lines: DataFrame) -> DataFrame:
    """Each category's yearly profit change by cause: volume, price, discount, costs, range.

    Products sold in both years are compared at the quantity of the year
    before, scaled by their growth; all others count as a change of range. The
    effects add up to the change.
    """
    year, q = F.year("order_date"), F.col("quantity")
    price = F.col("unit_price")
    sums = {"q": q, "g": q * price, "d": q * price * F.col("discount_perc") * M.hundredth(),
            "m": q * F.col("unit_manufacturing_cost"), "s": q * F.col("unit_shipping_cost")}
    known = lines.dropna(subset=["order_date", "quantity", "unit_price", "discount_perc",
                                 "unit_manufacturing_cost", "unit_shipping_cost"])
    sold = known.groupBy("category", "product_id", year.alias("year")).agg(
        *[F.sum(c).cast("double").alias(name) for name, c in sums.items()])
    own = sold.select("category", "product_id", "year", *[F.col(c).alias(f"{c}1") for c in sums])
    before = sold.select("category", "product_id", (F.col("year") + 1).alias("year"),
                         *[F.col(c).alias(f"{c}0") for c in sums])
    both = own.join(before, ["category", "product_id", "year"], "full")
    grown = F.when((F.col("q0") > 0) & (F.col("q1") > 0), F.col("q1") / F.col("q0"))
    value = lambda name: F.coalesce(name, F.lit(0.0))
    profit = lambda k: value(f"g{k}") - value(f"d{k}") - value(f"m{k}") - value(f"s{k}")
    both = both.withColumns({"k": grown, "p0": profit(0), "p1": profit(1)})
    k = F.col("k")
    effects = {
        "volume": (k - 1) * F.col("p0"), "price": F.col("g1") - k * F.col("g0"),
        "discount": k * F.col("d0") - F.col("d1"), "manufacturing": k * F.col("m0") - F.col("m1"),
        "shipping": k * F.col("s0") - F.col("s1"),
        "range": F.when(k.isNull(), F.col("p1") - F.col("p0")),
    }
    total = lambda c: F.coalesce(F.sum(c), F.lit(0.0))
    return (both.groupBy("category", "year")
            .agg(total("p0").alias("previous_profit"), total("p1").alias("profit"),
                 *[total(c).alias(f"{name}_effect") for name, c in effects.items()],
                 F.count("q0").alias("_before"), F.count("q1").alias("_now"))
            .where("_before > 0 AND _now > 0").drop("_before", "_now"))
