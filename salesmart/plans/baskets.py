"""Frequent product sets and recommendation rules over order baskets.

A basket is the set of distinct products of one order. Frequent itemsets
are found level by level (Apriori) with joins and grouped counts: the
baskets stay as (order_id, product_id) rows, so no basket is ever collected
into one array, and each level only extends itemsets that were frequent at
the level before, with frequent products only.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators.pairs import blocked_join, with_blocks
from salesmart.plans.star_reports import order_products
from salesmart.session import ensure_checkpoint_dir


def _at_least(count_col, baskets: int, min_support: float):
    """count >= min_support * baskets, compared exactly in integers."""
    frac = Fraction(str(min_support))
    return count_col * F.lit(frac.denominator) >= F.lit(frac.numerator * baskets)


def frequent_itemsets(lines: DataFrame, min_support: float = 0.005) -> DataFrame:
    """Every product set contained in at least ``min_support`` of all baskets.

    Columns: items (sorted by code point), size, support_count. Level k+1
    extends each frequent k-set an order holds with a frequent product of
    the same order that sorts after its last item. The candidates of a level
    are checkpointed once and feed both its counts and the next level. The
    extension join is blocked (``operators.pairs``), so an order with very
    many products spreads over many tasks.
    """
    return itemsets_and_baskets(lines, min_support)[0]


def itemsets_and_baskets(lines: DataFrame, min_support: float = 0.005) -> tuple[DataFrame, int]:
    """Frequent itemsets (see ``frequent_itemsets``) and the number of baskets B."""
    ensure_checkpoint_dir(lines.sparkSession)
    basket = order_products(lines).checkpoint()
    baskets = basket.select(F.countDistinct("order_id")).first()[0]
    singles = (basket.groupBy("product_id").agg(F.count(F.lit(1)).alias("support_count"))
               .where(_at_least(F.col("support_count"), baskets, min_support))
               .checkpoint())
    levels = [singles.select(F.array("product_id").alias("items"), F.lit(1).alias("size"),
                             "support_count")]
    items = with_blocks(basket.join(singles.select("product_id"), "product_id", "left_semi"),
                        "order_id").checkpoint()
    ext = items.select("order_id", F.col("product_id").alias("next"), "_s")
    # Each row: one order and one frequent itemset it contains, with its largest item.
    holding = items.select("order_id", F.array("product_id").alias("items"),
                           F.col("product_id").alias("last"), "_s")
    size = 1
    while True:
        size += 1
        cand = (blocked_join(holding, ext, "order_id", F.col("items"), F.col("next"))
                .where(F.col("next") > F.col("last"))
                .select("order_id", F.concat("items", F.array("next")).alias("items"),
                        F.col("next").alias("last"), "_s")
                .checkpoint())
        level = (cand.groupBy("items").agg(F.count(F.lit(1)).alias("support_count"))
                 .where(_at_least(F.col("support_count"), baskets, min_support))
                 .checkpoint())
        if level.isEmpty():
            break
        levels.append(level.select("items", F.lit(size).alias("size"), "support_count"))
        holding = cand.join(level.select("items"), "items", "left_semi")
    out = levels[0]
    for level in levels[1:]:
        out = out.unionByName(level)
    return (out.select("items", F.col("size").cast("int"), F.col("support_count").cast("long")),
            baskets)


def association_rules(itemsets: DataFrame, baskets: int, min_confidence: float = 0.1) -> DataFrame:
    """Rules X -> y from frequent itemsets S = X + {y}, with confidence, lift and support.

    confidence = count(S) / count(X), lift = confidence / (count({y}) / B),
    support = count(S) / B, kept when confidence >= ``min_confidence``. Every
    subset of a frequent itemset is frequent, so both lookups always match.
    """
    big = itemsets.where(F.col("size") >= 2).select("items", F.col("support_count").alias("s"))
    rules = big.select("items", "s", F.explode("items").alias("consequent")) \
        .withColumn("antecedent", F.array_remove("items", F.col("consequent")))
    ante = itemsets.select(F.col("items").alias("antecedent"), F.col("support_count").alias("x"))
    single = itemsets.where(F.col("size") == 1).select(
        F.col("items")[0].alias("consequent"), F.col("support_count").alias("y"))
    b = F.lit(float(baskets))
    conf = F.col("s").cast("double") / F.col("x").cast("double")
    return (rules.join(ante, "antecedent").join(single, "consequent")
            .withColumn("confidence", conf)
            .where(F.col("confidence") >= F.lit(min_confidence))
            .select("antecedent", "consequent", "confidence",
                    (F.col("confidence") / (F.col("y").cast("double") / b)).alias("lift"),
                    (F.col("s").cast("double") / b).alias("support")))
