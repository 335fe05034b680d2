"""Place names that are probably typing errors of a far more common name nearby."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.text import fold_case_accents

LEVELS = {"country": ["continent"], "state": ["continent", "country"], "city": ["continent", "country", "state"]}
PARENTS = ["continent", "country", "state"]
TIMES_MORE = 20


def place_names(order_lines: DataFrame) -> DataFrame:
    """(level, continent, country, state, name, lines) of every place name below its parents."""
    parts = []
    for level, parents in LEVELS.items():
        named = order_lines.dropna(subset=[*parents, level])
        parts.append(named.groupBy(F.lit(level).alias("level"), *[
            (F.col(p) if p in parents else F.lit(None).cast("string")).alias(p) for p in PARENTS],
            F.col(level).alias("name")).agg(F.count(F.lit(1)).alias("lines")))
    return reduce(DataFrame.unionByName, parts)


def misspelt_places(order_lines: DataFrame) -> DataFrame:
    """Names that one character away have a name on ``TIMES_MORE`` times as many lines.

    Accents and case are ignored, blanks count. Two such names share a text
    once at most one character is left out of each, so they meet on those
    texts below the same parents, and only then are compared. The suggestion
    is a name that differs in surrounding blanks, case or accents alone, else
    the most common one.
    """
    names = place_names(order_lines).withColumn("folded", fold_case_accents(F.col("name")))
    names = names.withColumn("place", F.xxhash64("level", *PARENTS))
    text = F.col("folded")
    shorter = F.transform(F.sequence(F.lit(1), F.length(text)), lambda i: F.concat(
        F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text))))
    keys = F.array_distinct(F.concat(F.array(text), F.when(F.length(text) > 0, shorter).otherwise(F.array())))
    keyed = names.withColumn("key", F.explode(keys)).checkpoint()
    columns = ["level", *PARENTS, "name", "lines", "folded"]
    common = keyed.select("place", "key", *[F.col(c).alias(f"_{c}") for c in columns])
    same_parents = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in ["level", *PARENTS]])
    close = (keyed.join(common, ["place", "key"])
             .where(same_parents & (F.col("_lines") >= TIMES_MORE * F.col("lines"))
                    & (F.levenshtein("folded", "_folded") == 1)))
    bare = lambda c: fold_case_accents(F.trim(F.col(c)))
    best = F.min(F.struct((bare("name") != bare("_name")).alias("other_name"), (-F.col("_lines")).alias("fewer"),
                          F.col("_name").alias("suggestion")))
    return (close.groupBy("level", *PARENTS, "name", "lines").agg(best.alias("best"))
            .select("level", *PARENTS, "name", "lines", "best.suggestion",
                    (-F.col("best.fewer")).alias("suggestion_lines")))
