"""Learned reports: which orders are likely to be returned, and demand ahead.

Both are built from Spark aggregates; the return model is a Spark ML
pipeline trained across the cluster, the forecast a closed-form trend and
seasonal profile per category computed with grouped sums.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions import measures as M
from salesmart.sources.returns import order_key, returned_keys
from salesmart.session import ensure_checkpoint_dir

FEATURES = ["lines", "units", "products", "mean_discount", "max_discount", "discounted_share",
            "log_gross", "first_class", "same_day", "ship_days", "missing_values"]


def order_features(order_lines: DataFrame) -> DataFrame:
    """One row per non-null order id with numeric features of its lines."""
    disc = F.coalesce(F.col("discount_perc").cast("double"), F.lit(0.0))
    gross = F.coalesce(M.gross().cast("double"), F.lit(0.0))
    missing = sum((F.col(c).isNull().cast("int") for c in
                   ("quantity", "unit_price", "discount_perc", "ship_mode", "order_date")), F.lit(0))
    return (order_lines.where(F.col("order_id").isNotNull())
            .groupBy("order_id")
            .agg(F.count(F.lit(1)).cast("double").alias("lines"),
                 F.coalesce(F.sum("quantity"), F.lit(0)).cast("double").alias("units"),
                 F.countDistinct("product_id").cast("double").alias("products"),
                 F.avg(disc).alias("mean_discount"),
                 F.max(disc).alias("max_discount"),
                 F.avg((disc > 0).cast("double")).alias("discounted_share"),
                 F.log1p(F.greatest(F.sum(gross), F.lit(0.0))).alias("log_gross"),
                 F.avg((F.col("ship_mode") == "First Class").cast("double")).alias("first_class"),
                 F.avg((F.col("ship_mode") == "Same Day").cast("double")).alias("same_day"),
                 F.avg(F.datediff("ship_date", "order_date").cast("double")).alias("ship_days"),
                 F.sum(missing).cast("double").alias("missing_values"))
            .fillna(0.0, subset=FEATURES))


def labelled_orders(order_lines: DataFrame, returns: DataFrame) -> DataFrame:
    """Order features with label 1 when the order was reported returned with a Yes flag."""
    keys = returned_keys(returns, yes_only=True).withColumn("label", F.lit(1.0))
    feats = order_features(order_lines)
    return (feats.join(keys, order_key(F.col("order_id")) == keys["order_key"], "left")
            .drop("order_key").fillna(0.0, subset=["label"]))


def is_held_out(order_id) -> F.Column:
    """Orders whose id ends in the digit 0 are kept out of training for evaluation."""
    return order_id.endswith("0")


def return_risk_pipeline() -> Pipeline:
    """Feature vector, scaling and a logistic regression on the return label."""
    return Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.001),
    ])


def train_return_risk(order_lines: DataFrame, returns: DataFrame) -> tuple[PipelineModel, DataFrame]:
    """Fit on orders outside the held-out set; return the model and all labelled orders."""
    ensure_checkpoint_dir(order_lines.sparkSession)
    data = labelled_orders(order_lines, returns).checkpoint()
    model = return_risk_pipeline().fit(data.where(~is_held_out(F.col("order_id"))))
    return model, data


def score_orders(model: PipelineModel, data: DataFrame) -> DataFrame:
    """order_id and the predicted probability of a return."""
    scored = model.transform(data)
    return scored.select("order_id",
                         vector_to_array("probability")[1].alias("return_probability"))


def return_risk_model(order_lines: DataFrame, returns: DataFrame, out_dir: str) -> DataFrame:
    """Train, save the model to ``out_dir/model`` and the scores to ``out_dir/scores``."""
    model, data = train_return_risk(order_lines, returns)
    model.write().save(f"{out_dir}/model")
    score_orders(model, data).write.parquet(f"{out_dir}/scores")
    return order_lines.sparkSession.read.parquet(f"{out_dir}/scores")


def monthly_units(order_lines: DataFrame) -> DataFrame:
    """Units sold per category and order month (month index = 12 * year + month - 1)."""
    rows = order_lines.where(F.col("category").isNotNull() & F.col("order_date").isNotNull())
    return (rows.groupBy("category",
                         (F.year("order_date") * 12 + F.month("order_date") - 1).alias("t"))
            .agg(F.coalesce(F.sum("quantity"), F.lit(0)).cast("double").alias("units")))


def monthly_demand_forecast(order_lines: DataFrame, horizon: int = 12) -> DataFrame:
    """Units per category for each of the ``horizon`` months after the last month with data.

    Per category a least-squares linear trend over months is fitted with
    grouped sums, and a month-of-year factor (mean ratio of actual to
    trend) carries the season. Months a category has no lines count as
    zero units, so gaps pull the trend down as they should.
    """
    units = monthly_units(order_lines)
    first = units.select(F.min("t")).scalar()
    last = units.select(F.max("t")).scalar()
    cats = units.select("category").distinct()
    dense = cats.select("category", F.explode(F.sequence(first, last)).alias("t"))
    filled = (dense.join(units, ["category", "t"], "left")
              .fillna(0.0, subset=["units"]))
    fit = (filled.groupBy("category")
           .agg(F.count(F.lit(1)).alias("n"), F.sum("t").alias("st"), F.sum("units").alias("sy"),
                F.sum(F.col("t") * F.col("units")).alias("sty"),
                F.sum(F.col("t") * F.col("t")).alias("stt")))
    slope = ((F.col("n") * F.col("sty") - F.col("st") * F.col("sy"))
             / F.nullif(F.col("n") * F.col("stt") - F.col("st") * F.col("st"), F.lit(0)))
    fit = fit.select("category", F.coalesce(slope, F.lit(0.0)).alias("b"),
                     "n", "st", "sy")
    fit = fit.select("category", "b",
                     ((F.col("sy") - F.col("b") * F.col("st")) / F.col("n")).alias("a"))
    trend = F.col("a") + F.col("b") * F.col("t")
    season = (filled.join(fit, "category")
              .withColumn("moy", F.col("t") % 12)
              .groupBy("category", "moy")
              .agg(F.avg(F.when(trend > 0, F.col("units") / trend)).alias("factor")))
    ahead = cats.select("category", F.explode(F.sequence(last + 1, last + horizon)).alias("t"))
    future = (ahead.join(fit, "category").withColumn("moy", F.col("t") % 12)
              .join(season, ["category", "moy"], "left"))
    forecast = F.greatest(F.lit(0.0), trend * F.coalesce(F.col("factor"), F.lit(1.0)))
    month = F.format_string("%04d-%02d", (F.col("t") / 12).cast("int"), F.col("t") % 12 + 1)
    return future.select("category", month.alias("month"),
                         forecast.alias("forecast_units"))

