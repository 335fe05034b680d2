"""What each filter adds to the filters before it, for every order of five text filters.

Documents are read once and counted by the set of filters that they fail, a
bit mask. A recursive query then extends every sequence of filters by each
filter it has not used yet, and each level states for every mask what the
added filter does to such documents. Whole counts follow by joining the masks
with the numbers of documents, so trying all orders costs nothing per document.
"""

from __future__ import annotations

from math import factorial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.storage import stored
from salesmart.llm.text import whole, words

FILTERS = "ABCDE"

# Every sequence of filters without repeats, its last filter, and per mask of
# failed filters whether that filter removes such documents, or would have.
SEQUENCES = """
WITH RECURSIVE filters AS (
  SELECT * FROM VALUES ('A', 1), ('B', 2), ('C', 4), ('D', 8), ('E', 16) AS t(letter, bit)
), steps(sequence, step, letter, bit, applied, mask, gone) AS (
  SELECT '', 0, '', 0, 0, CAST(id AS INT), FALSE FROM range(32)
  UNION ALL
  SELECT concat(s.sequence, f.letter), s.step + 1, f.letter, f.bit, s.applied | f.bit, s.mask,
         s.mask & s.applied <> 0
  FROM steps s JOIN filters f ON s.applied & f.bit = 0
)
SELECT sequence, step, letter, mask, mask & applied = 0 AS kept, NOT gone AND mask & bit <> 0 AS removed,
       gone AND mask & bit <> 0 AS redundant, mask = bit AS only
FROM steps WHERE step > 0
"""


def failure_mask(text: Column, copied: Column) -> Column:
    """Bit 0 for filter A and so on, set where the non-null text fails the filter.

    A: under 200 words; B: less than half of the words are distinct; C: over
    3 percent of the characters are A-Z; D: holds one of ``#$%&*|``;
    E: ``copied``.
    """
    n = F.size("_words")
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    fails = [n < 200, 100 * F.size(F.array_distinct("_words")) < 50 * n,
             100 * capitals > 3 * F.length(text), text.rlike("[#$%&*|]"), copied]
    return sum((F.when(f, F.lit(1 << i)).otherwise(0) for i, f in enumerate(fails)), F.lit(0))


def mask_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents by language (null: empty) and mask of failed filters.

    ``docs``, ``good`` and ``toxic`` count all of them, those labelled quality
    1 and those labelled toxic 1. A text is a copy if a smaller doc_id has the
    same text anywhere in the table; a row without doc_id is no copy.
    """
    text = F.col("text")
    rows = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), whole("text").alias("text"))
    rows = stored(rows.withColumn("_words", words(text)).select(
        "doc_id", "part", F.sha2(text, 256).alias("code"),
        failure_mask(text, F.lit(False)).alias("mask")), "filter-masks")
    firsts = rows.groupBy("code").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    marks = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"),
                                         F.max(F.col("toxic") == 1).alias("toxic"))
    copied = F.col("first").isNull() & F.col("doc_id").isNotNull()
    judged = (rows.join(firsts, ["code", "doc_id"], "left").join(marks, "doc_id", "left")
              .withColumn("mask", F.col("mask") + F.when(copied, 1 << FILTERS.index("E")).otherwise(0)))
    return judged.groupBy("part", "mask").agg(
        F.count(F.lit(1)).alias("docs"), F.count_if("good").alias("good"),
        F.count_if("toxic").alias("toxic"))


def filter_interactions(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per language, order of the five filters and step, with document counts.

    At each step ``kept`` documents pass all filters so far and ``removed`` go;
    ``redundant`` ones fail this filter too but went earlier, and
    ``unique_fails`` fail no other filter. ``good_lost`` and ``toxic_lost`` are
    the removed ones with a label. ``shapley`` adds up what the filter removes
    over all orders. Null languages count as the empty one, null texts as
    empty; repeated rows count each, repeated labels once; an empty table gives
    no rows.
    """
    counts = stored(mask_counts(docs, labels), "filter-counts")
    steps = stored(docs.sparkSession.sql(SEQUENCES), "filter-steps")
    total = lambda n, held: F.sum(F.when(F.col(held), F.col(n)).otherwise(0)).cast("long")
    # The number of steps depends on the number of filters alone.
    per_sequence = counts.join(F.broadcast(steps), "mask").groupBy("part", "sequence", "step", "letter").agg(
        total("docs", "kept").alias("kept"), total("docs", "removed").alias("removed"),
        total("docs", "redundant").alias("redundant"), total("docs", "only").alias("unique_fails"),
        total("good", "removed").alias("good_lost"), total("toxic", "removed").alias("toxic_lost"))
    per_sequence = stored(per_sequence, "filter-sequences")
    # A sequence begins as many orders as there are ways to arrange the filters left.
    ways = F.get(F.array(*[F.lit(factorial(len(FILTERS) - k)) for k in range(len(FILTERS) + 1)]), F.col("step"))
    shapley = per_sequence.groupBy("part", "letter").agg(
        F.sum(F.col("removed") * ways).cast("long").alias("shapley"))
    orders = (steps.where(F.col("step") == len(FILTERS)).select(F.col("sequence").alias("filter_order")).distinct()
              .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))))
              .withColumn("sequence", F.left("filter_order", "step")))
    return (per_sequence.join(F.broadcast(orders), ["sequence", "step"]).join(shapley, ["part", "letter"])
            .select("part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails",
                    "good_lost", "toxic_lost", "shapley"))
