"""Mixing sources to target weights.

Every source gets a target number of words from its weight; whole blocks of
equal length are then apportioned by the Sainte-Laguë method (highest
quotients votes / (2 * blocks + 1)), first to the sources and within a source
to its shards, so that every shard knows its integer quota and selects its
blocks without seeing the others.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.storage import stored
from salesmart.llm.text import word_count

WEIGHTS = (5, 2, 1)
BLOCK_WORDS = 32
SHARD_WORDS = 5_000_000


def sainte_lague(votes: Sequence[float], seats: int) -> np.ndarray:
    """Integer seats for each party by highest quotients; earlier parties win ties."""
    votes = np.asarray(votes, dtype=float)
    won = np.zeros(len(votes), dtype=np.int64)
    if seats <= 0 or votes.sum() <= 0:
        return won
    # All quotients above a divisor are seats: find the divisor by bisection,
    # then hand out the last few seats one by one.
    low, high = 0.0, 2.0 * votes.max() + 1.0
    taken = lambda d: np.floor(votes / d + 0.5).astype(np.int64)
    for _ in range(100):
        middle = (low + high) / 2
        if middle in (low, high):
            break
        if taken(middle).sum() > seats:
            low = middle
        else:
            high = middle
    won = taken(high)
    quotients = votes / (2 * won + 1)
    for _ in range(int(seats - won.sum())):
        best = int(np.argmax(quotients))
        won[best] += 1
        quotients[best] = votes[best] / (2 * won[best] + 1)
    return won


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, total_share: float = 1.5,
                   max_repeats: float = 2.0) -> DataFrame:
    """(source, source_size, target) from (source, size) rows.

    Sources in code-point order, null last, take the ``weights`` in turn and
    share ``total_share`` times all words by weight. No target exceeds
    ``max_repeats`` times its source; what is cut off goes to the other
    sources by weight.
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    order = Window.orderBy(F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    table = (per_source
             .withColumn("_turn", F.row_number().over(order) - 1)
             .withColumn("_w", F.get(F.array(*[F.lit(float(w)) for w in weights]),
                                     F.col("_turn") % len(weights)))
             .withColumn("_cap", max_repeats * F.col("source_size"))
             .withColumn("_share", total_share * F.sum("source_size").over(everything))
             .withColumn("_weights", F.sum("_w").over(everything)))
    # Sources that reach their cap are those with the least cap per weight.
    before = (Window.orderBy(F.col("_cap") / F.col("_w"), "_turn")
              .rowsBetween(Window.unboundedPreceding, -1))
    spent = F.coalesce(F.sum("_cap").over(before), F.lit(0.0))
    weighed = F.coalesce(F.sum("_w").over(before), F.lit(0.0))
    table = table.withColumn("_rate", (F.col("_share") - spent) / (F.col("_weights") - weighed))
    open_rate = F.max(F.when(F.col("_cap") >= F.col("_rate") * F.col("_w"), F.col("_rate")))
    return (table.withColumn("_level", open_rate.over(everything))
            .select("source", "source_size",
                    F.least("_cap", F.coalesce(F.col("_level") * F.col("_w"), F.col("_cap")))
                    .alias("target")))


def _apportioned(table: pd.DataFrame, votes: str, seats: float) -> pd.DataFrame:
    return table.assign(blocks=sainte_lague(table[votes], int(round(seats))))


def mix_sources(docs: DataFrame, weights: Sequence[float] = WEIGHTS, total_share: float = 1.5,
                max_repeats: int = 2, block_words: int = BLOCK_WORDS,
                shard_words: int = SHARD_WORDS, seed: int = 17) -> DataFrame:
    """How many words of each document the mix takes.

    Returns ``doc_id``, ``source``, ``size`` (words; null text: 0),
    ``source_size``, ``target`` and ``taken``. A shard's documents are put in
    an order drawn from ``seed`` and its quota of blocks is read off from the
    start, once round and then again, so no document is taken more than
    ``max_repeats`` times (at most 2) and reruns agree. Repeated rows count
    as documents of their own, a null source is a source, an empty table
    gives no rows.
    """
    sizes = stored(docs.select("doc_id", "source", word_count("text").alias("size")), "mix-sizes")
    sources = source_targets(sizes, weights, total_share, max_repeats)
    # One row per source, so this table does not grow with the documents.
    sources = sources.withColumn("_all", F.lit(0)).groupBy("_all").applyInPandas(
        lambda t: _apportioned(t.drop(columns="_all").sort_values("source", na_position="last"),
                               "target", t["target"].sum() / block_words),
        "source string, source_size long, target double, blocks long")
    sources = stored(sources, "mix-sources").withColumn(
        "shards", F.greatest(F.ceil(F.col("source_size") / shard_words), F.lit(1)))

    draw = F.xxhash64(F.lit(seed), F.col("doc_id"))
    placed = (sizes.join(sources.withColumnRenamed("source", "_source"),
                         F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
              .withColumn("_draw", draw)
              .withColumn("shard", F.pmod(F.shiftright("_draw", 20), F.col("shards"))))
    shards = placed.groupBy("source", "shard").agg(
        F.sum("size").alias("shard_size"), F.first("blocks").alias("source_blocks"))
    shards = shards.groupBy("source").applyInPandas(
        lambda t: _apportioned(t.sort_values("shard"), "shard_size", t["source_blocks"].max()),
        "source string, shard long, shard_size long, source_blocks long, blocks long")
    quotas = stored(shards, "mix-shards").select(
        F.col("source").alias("_source"), F.col("shard").alias("_shard"), "shard_size",
        (F.col("blocks") * block_words).alias("quota"))

    before = (Window.partitionBy("source", "shard").orderBy("_draw", "doc_id", "size")
              .rowsBetween(Window.unboundedPreceding, -1))
    placed = (placed.drop("blocks")
              .withColumn("_start", F.coalesce(F.sum("size").over(before), F.lit(0)))
              .join(quotas, F.col("source").eqNullSafe(F.col("_source"))
                    & (F.col("shard") == F.col("_shard"))))
    within = lambda left: F.least(F.greatest(left - F.col("_start"), F.lit(0)), F.col("size"))
    taken = within(F.col("quota"))
    if max_repeats > 1:
        taken = taken + within(F.col("quota") - F.col("shard_size"))
    return placed.select("doc_id", "source", "size", "source_size", "target",
                         taken.cast("long").alias("taken"))
