"""What moved a year's revenue: a pruned search over places, segments and product groups."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions import measures as M

PLACE = ["continent", "country", "state", "city"]
PRODUCT = ["category", "sub_category", "product_id"]
SEGMENT = ["customer_segment"]


def growth_drivers(lines: DataFrame, year: int = 2015, threshold: str = "0.01") -> DataFrame:
    """Every combination of place, segment and product group that moved revenue by ``threshold``.

    Places and product groups are fixed from the top down: a country within
    its continent, a state within both, and so on. The change is net revenue
    of ``year`` less that of the year before; it counts from ``threshold``
    times the total of the year before. No combination can move more than the
    revenue of the lines it holds, nor hold more than its place or its product
    group alone. So only places and groups with enough revenue of their own
    are combined, at most some hundred whatever the number of lines.
    """
    total = F.coalesce(F.sum(M.net()), F.lit(0)).cast("decimal(38,6)")
    order_year = F.year("order_date")
    known = lines.where(order_year.isin(year - 1, year))
    levels = [*PLACE, *SEGMENT, *PRODUCT]
    cells = known.groupBy(*levels).agg(
        *[F.coalesce(F.sum(F.when(order_year == y, M.net())), F.lit(0)).cast("decimal(38,6)").alias(name)
          for y, name in ((year - 1, "previous_revenue"), (year, "revenue"))],
        F.sum(F.abs(M.net())).alias("held"))
    cells = cells.checkpoint()
    before = known.where(order_year == year - 1).agg(total).first()[0]
    least = F.lit(before * Decimal(threshold)).cast("decimal(38,6)")

    choices = []
    for hierarchy in (PLACE, SEGMENT, PRODUCT):
        open_levels = []
        for depth in range(1, len(hierarchy) + 1):
            keys, flag = hierarchy[:depth], f"_{hierarchy[depth - 1]}"
            large = (cells.dropna(subset=keys).groupBy(*keys).agg(F.sum("held").alias("_held"))
                     .where(F.col("_held") >= least).select(*keys, F.lit(True).alias(flag)))
            cells = cells.join(large, keys, "left")
            open_levels.append(F.when(F.col(flag), F.struct(*[
                (F.col(c) if c in keys else F.lit(None).cast("string")).alias(f"{c}_") for c in hierarchy])))
        none = F.struct(*[F.lit(None).cast("string").alias(f"{c}_") for c in hierarchy])
        choices.append(F.array_compact(F.array(none, *open_levels)))
    for choice in choices:
        cells = cells.select("*", F.inline(choice))
    change = F.col("revenue") - F.col("previous_revenue")
    sums = cells.groupBy(*[F.col(f"{c}_").alias(c) for c in levels]).agg(
        *[F.sum(c).cast("decimal(38,6)").alias(c) for c in ("previous_revenue", "revenue")])
    return (sums.where(F.coalesce(*levels).isNotNull()).withColumn("change", change.cast("decimal(38,6)"))
            .where((F.abs("change") >= least) & (F.col("change") != 0)))
