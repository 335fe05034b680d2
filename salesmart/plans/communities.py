"""Groups of products that are bought together, by label propagation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.plans.star_reports import order_products, product_pairs
from salesmart.session import ensure_checkpoint_dir

LEAST_ORDERS = 5
LEAST_LIFT = 2
MOST_ROUNDS = 50


def product_links(lines: DataFrame) -> DataFrame:
    """(product, other, weight) in both directions for products bought together unusually often.

    They share ``LEAST_ORDERS`` orders or more, ``LEAST_LIFT`` times as many as
    if they were bought independently. The weight is the number of such orders.
    """
    baskets = order_products(lines)
    orders = lines.select("order_id").where(F.col("order_id").isNotNull()).distinct().count()
    sold = baskets.groupBy("product_id").agg(F.count(F.lit(1)).cast("decimal(18,0)").alias("n"))
    weight = F.col("times_bought_together")
    pairs = product_pairs(lines).where(weight >= LEAST_ORDERS)
    for side in ("a", "b"):
        pairs = pairs.join(sold.select(F.col("product_id").alias(f"product_{side}"), F.col("n").alias(f"n_{side}")),
                           f"product_{side}")
    linked = pairs.where(weight * F.lit(orders).cast("decimal(18,0)") >= LEAST_LIFT * F.col("n_a") * F.col("n_b"))
    both = F.array(*[F.struct(F.col(f"product_{x}").alias("product_id"), F.col(f"product_{y}").alias("other"))
                     for x, y in ("ab", "ba")])
    return linked.select(F.inline(both), weight.alias("weight"))


def product_communities(lines: DataFrame) -> DataFrame:
    """Each product with the community it belongs to and that community's size.

    Every product starts as its own community. In each round all products
    choose at once: a community counts with the weights of the product's links
    into it, the product's own also with its heaviest link. The largest sum
    wins, the smallest name on ties. It ends when nothing changes, or after
    ``MOST_ROUNDS`` rounds. A round exchanges one label per link, not orders.
    """
    ensure_checkpoint_dir(lines.sparkSession)
    links = product_links(lines).checkpoint()
    heaviest = links.groupBy("product_id").agg(F.max("weight").alias("weight"))
    labels = heaviest.withColumn("community", F.col("product_id")).checkpoint()
    for _ in range(MOST_ROUNDS):
        of_others = labels.select(F.col("product_id").alias("other"), "community")
        votes = links.join(of_others, "other").select("product_id", "community", "weight").unionByName(labels)
        scores = votes.groupBy("product_id", "community").agg(F.sum("weight").alias("score"))
        # The smallest of (-score, name) is the largest score, then the smallest name.
        chosen = scores.groupBy("product_id").agg(F.min(F.struct(-F.col("score"), "community")).alias("best"))
        after = (labels.withColumnRenamed("community", "before").join(chosen, "product_id")
                 .select("product_id", "weight", "before", F.col("best.community").alias("community")).checkpoint())
        labels = after.drop("before")
        if after.where("before <> community").isEmpty():
            break
    products = order_products(lines).select("product_id").distinct()
    named = products.join(labels.select("product_id", "community"), "product_id", "left").select(
        "product_id", F.coalesce("community", "product_id").alias("community"))
    sizes = named.groupBy("community").agg(F.count(F.lit(1)).alias("community_size"))
    return named.join(sizes, "community").select("product_id", "community", "community_size")
