"""Learned reports: held-out accuracy of the return model, and forecast shape."""

from __future__ import annotations

import pyspark.sql.functions as F
from pyspark.ml.evaluation import BinaryClassificationEvaluator

from salesmart.plans import models as MD
from salesmart.plans.approx import (approx_distinct_orders_by_month, approx_order_value_quantiles,
                                    approx_top_products)
from salesmart.plans.star import star_lines


def test_return_model_ranks_held_out_orders(spark, data_root, scratch):
    tables = str(data_root / "sf0.1")
    lines = spark.read.parquet(f"{tables}/order_lines.parquet")
    returns = spark.read.parquet(f"{tables}/returned_orders.parquet")
    scores = MD.return_risk_model(lines, returns, scratch)
    labelled = MD.labelled_orders(lines, returns).select("order_id", "label")
    held = (scores.join(labelled, "order_id").where(MD.is_held_out(F.col("order_id")))
            .withColumn("p", F.col("return_probability")))
    assert held.where(F.col("label") == 1).count() >= 200
    auc = BinaryClassificationEvaluator(rawPredictionCol="p", labelCol="label",
                                        metricName="areaUnderROC").evaluate(held)
    assert auc >= 0.60
    assert scores.count() == lines.where(F.col("order_id").isNotNull()).select("order_id").distinct().count()
    assert spark.read.parquet(f"{scratch}/scores").where(
        (F.col("return_probability") < 0) | (F.col("return_probability") > 1)).count() == 0


def test_forecast_covers_the_months_after_the_data(spark, sf_mid):
    lines = spark.read.parquet(f"{sf_mid}/order_lines.parquet")
    fc = MD.monthly_demand_forecast(lines, horizon=6)
    cats = lines.where(F.col("category").isNotNull()).select("category").distinct().count()
    assert fc.count() == 6 * cats
    assert fc.where(F.col("forecast_units") < 0).count() == 0
    last = lines.agg(F.max(F.date_format("order_date", "yyyy-MM"))).first()[0]
    assert fc.agg(F.min("month")).first()[0] > last


def test_approximate_figures_within_their_bounds(spark, sf_mid):
    lines = spark.read.parquet(f"{sf_mid}/order_lines.parquet")
    est = {r.month: r.distinct_orders for r in approx_distinct_orders_by_month(lines).collect()}
    exact = {r.month: r.n for r in lines.where(F.col("order_id").isNotNull() & F.col("order_date").isNotNull())
             .groupBy(F.date_format("order_date", "yyyy-MM").alias("month"))
             .agg(F.countDistinct("order_id").alias("n")).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[m] - exact[m]) <= 0.02 * exact[m] for m in exact)

    values = sorted(float(r.v) for r in star_lines(lines).where(F.col("order_id").isNotNull())
                    .groupBy("order_id").agg(F.sum(F.col("quantity") * F.col("unit_price")
                                                   * (1 - F.col("discount_perc") / 100)).alias("v"))
                    .where(F.col("v").isNotNull()).collect())
    n = len(values)
    import math
    for r in approx_order_value_quantiles(star_lines(lines)).collect():
        target = math.ceil(r.quantile * n)
        ranks = [i + 1 for i, v in enumerate(values) if abs(v - r.order_value) < 1e-6]
        assert ranks and min(abs(k - target) for k in ranks) <= 0.005 * n

    total = lines.where(F.col("product_id").isNotNull()).count()
    top = {r.product_id: r.line_count for r in approx_top_products(lines).collect()}
    counts = {r.product_id: r["count"] for r in lines.where(F.col("product_id").isNotNull())
              .groupBy("product_id").count().collect()}
    assert {p for p, c in counts.items() if c >= 0.01 * total} <= top.keys()
    assert all(counts[p] >= 0.005 * total and abs(top[p] - counts[p]) <= 0.001 * total for p in top)
