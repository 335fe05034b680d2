"""Day and month series: orders waiting for shipment, unusual revenue, orders in any date range."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.functions import measures as M

EXACT = "decimal(38,6)"
SKETCH_LG_K = 15  # a standard error of 0.6 percent


def orders_in_transit(lines: DataFrame) -> DataFrame:
    """Different orders, and their value, that wait for shipment on each calendar day.

    A line waits from its order date to the day before its ship date. Sweep:
    the spans of an order's lines are merged, and each merged span adds one
    order where it starts and takes it away where it ends; running sums over
    the days give the counts. Days without a waiting order are absent.
    """
    known = lines.dropna(subset=["order_id", "order_date", "ship_date"]).where("ship_date > order_date")
    # Distinct spans: an order on very many lines has no more of them than the calendar allows.
    spans = known.select("order_id", "order_date", "ship_date").distinct()
    so_far = Window.partitionBy("order_id").orderBy("order_date", "ship_date")
    reached = F.max("ship_date").over(so_far.rowsBetween(Window.unboundedPreceding, -1))
    spans = spans.withColumn("_new", F.when(reached >= F.col("order_date"), 0).otherwise(1))
    merged = (spans.withColumn("_span", F.sum("_new").over(so_far)).groupBy("order_id", "_span")
              .agg(F.min("order_date").alias("order_date"), F.max("ship_date").alias("ship_date")))

    def edges(rows: DataFrame, count: Column, value: Column) -> DataFrame:
        """One row per day with what starts on it less what ends on it."""
        sides = [F.struct(F.col("order_date").alias("day"), F.lit(1).alias("sign")),
                 F.struct(F.col("ship_date").alias("day"), F.lit(-1).alias("sign"))]
        return (rows.groupBy("order_date", "ship_date").agg(count.alias("n"), value.alias("v"))
                .select("n", "v", F.inline(F.array(*sides))).groupBy("day")
                .agg(F.sum(F.col("n") * F.col("sign")).alias("n"), F.sum(F.col("v") * F.col("sign")).alias("v")))

    orders = edges(merged, F.count(F.lit(1)), F.lit(None).cast("decimal(38,2)"))
    priced = known.where(M.gross().isNotNull())
    values = edges(priced, F.count(F.lit(1)), F.sum(M.gross()).cast("decimal(36,2)"))
    changes = (orders.select("day", F.col("n").alias("orders"), F.lit(0).alias("priced"), F.col("v").alias("value"))
               .unionByName(values.select("day", F.lit(0).alias("orders"), F.col("n").alias("priced"),
                                          F.col("v").alias("value"))))
    # From here on there is one row per calendar day.
    days = changes.agg(F.explode(F.sequence(F.min("day"), F.max("day"))).alias("day"))
    # The sums run within each month; what earlier months left open is added on its first day.
    counted = ["orders", "priced", "value"]
    month = F.trunc("day", "month")
    last = changes.agg(F.trunc(F.max("day"), "month").alias("last")).scalar()
    later = F.sequence(F.add_months("month", 1), last, F.expr("INTERVAL 1 MONTH"))
    carried = (changes.groupBy(month.alias("month")).agg(*[F.sum(c).alias(c) for c in counted])
               .where(F.col("month") < last).select(F.explode(later).alias("day"), *counted))
    changes = changes.unionByName(carried)
    running = Window.partitionBy(month).orderBy("day")
    sums = {c: F.sum(c).over(running) for c in counted}
    per_day = days.join(changes.groupBy("day").agg(*[F.sum(c).alias(c) for c in sums]), "day", "left")
    return (per_day.withColumns(sums).where("orders > 0")
            .select("day", F.col("orders").alias("open_orders"),
                    F.when(F.col("priced") > 0, F.col("value")).cast("decimal(38,2)").alias("open_value")))


def exact_median(values: Column) -> Column:
    """Median of an array of exact numbers; the mean of the middle two for an even number."""
    ordered, n = F.array_sort(values), F.size(values)
    middle = [F.get(ordered, F.floor((n - k) / 2).cast("int")) for k in (1, 0)]
    return ((middle[0] + middle[1]) * F.lit(0.5).cast("decimal(2,1)")).cast(EXACT)


def revenue_anomalies(lines: DataFrame) -> DataFrame:
    """Monthly revenue of each country and category against its own trend and season.

    The trend is the median of the months around, the season the median of
    what the same calendar month deviates from it. A month is an anomaly where
    it deviates from that expectation by over five times the series' median
    deviation. Every month of the data counts, without sales as 0.
    """
    series = ["country", "category"]
    known = lines.where(F.col("order_date").isNotNull() & F.col("country").isNotNull())
    month = F.trunc("order_date", "month")
    sales = known.groupBy(*series, month.alias("month")).agg(F.sum(M.gross()).alias("revenue"))
    first, last = known.agg(F.min(month), F.max(month)).first()
    months = F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"), F.expr("INTERVAL 1 MONTH"))
    grid = sales.select(*series).distinct().withColumn("month", F.explode(months))
    money = lambda c: F.coalesce(c, F.lit(0)).cast("decimal(30,6)")
    grid = grid.join(sales, [*series, "month"], "left").withColumn("revenue", money(F.col("revenue")))

    over = lambda *keys: Window.partitionBy(*series, *keys)
    median = lambda c, window: exact_median(F.collect_list(c).over(window)).cast("decimal(30,6)")
    around = over().orderBy("month").rowsBetween(-6, 6)
    steps = grid.withColumn("trend", median("revenue", around))
    steps = steps.withColumn("season", median(F.col("revenue") - F.col("trend"), over(F.month("month"))))
    steps = steps.withColumn("expected", F.col("trend") + F.col("season"))
    steps = steps.withColumn("deviation", F.col("revenue") - F.col("expected"))
    steps = steps.withColumn("off", F.abs(F.col("deviation") - median("deviation", over())))
    steps = steps.withColumn("usual", median("off", over()))
    return steps.select(
        *series, F.date_format("month", "yyyy-MM").alias("month"), F.col("revenue").cast("decimal(38,2)").alias("revenue"),
        F.col("expected").cast("decimal(38,4)").alias("expected"),
        ((F.col("usual") > 0) & (F.col("off") > 5 * F.col("usual"))).alias("is_anomaly"))


def add_daily_orders(order_lines: DataFrame, path: str) -> None:
    """Append one summary (sketch) of the order_ids per order day and segment to the table at ``path``.

    Summaries only ever add up: new lines, also late ones of a stored day, are
    summarized by themselves, and loading the same lines again changes nothing.
    """
    known = order_lines.dropna(subset=["order_id", "order_date", "customer_segment"])
    (known.groupBy("customer_segment", "order_date")
     .agg(F.hll_sketch_agg("order_id", F.lit(SKETCH_LG_K)).alias("orders"))
     .write.mode("append").parquet(path))


def distinct_orders_between(daily: DataFrame, first: str, last: str) -> DataFrame:
    """Estimated different orders per segment from day ``first`` to day ``last``."""
    return (daily.where(F.col("order_date").between(first, last)).groupBy("customer_segment")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("orders")).alias("distinct_orders")))


def distinct_orders_any_range(spark: SparkSession, path: str) -> DataFrame:
    """Estimated different orders per segment in every range of whole months, from daily summaries.

    Days are merged to months once; a range adds the months from its first to
    its last, one at a time.
    """
    months = (spark.read.parquet(path).groupBy("customer_segment", F.date_format("order_date", "yyyy-MM").alias("month"))
              .agg(F.hll_union_agg("orders").alias("orders")))
    starts = months.select("customer_segment", F.col("month").alias("from_month"))
    # The number of months bounds the ranges.
    ranges = starts.join(months, "customer_segment").where("from_month <= month")
    so_far = Window.partitionBy("customer_segment", "from_month").orderBy("month")
    return ranges.select("customer_segment", "from_month", F.col("month").alias("to_month"),
                         F.hll_sketch_estimate(F.hll_union_agg("orders").over(so_far)).alias("distinct_orders"))
