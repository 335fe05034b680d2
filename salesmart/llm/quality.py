"""Quality rules whose thresholds adapt to each language and source.

Fixed cutoffs reject whole sources (tables, legal text) and miss junk in
others. Here every measure of a document is compared with fences drawn from
the quartiles of its own language and source. The quartiles come from KLL
sketches: one per (language, source), merged into one per language for groups
too small to judge by themselves, so the corpus is aggregated once whatever
its size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.storage import stored
from salesmart.llm.text import WORD, whole, words

WINDOW = 5
SYMBOLS = "[#*$%&|<>]"

# Measures judged by the adaptive fences, with the least spread between the
# quartiles that a group is taken to have: without it a group of very uniform
# documents would reject every small deviation.
LEAST_SPREAD = {
    "mean_word_length": 2.0,
    "symbols_per_word": 0.1,
    "dup_line_share": 0.15,
    "upper_share": 0.1,
}


def with_text_measures(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the counts of each whole text (null counts as empty).

    ``n_words``; ``word_chars``, code points in words; ``n_symbols``;
    ``n_lines``, lines with a word; ``n_dup_lines``, such lines equal to an
    earlier one; ``n_repeat_words``, words inside five-word windows that occur
    twice or more in the text; ``n_upper``, letters A-Z.
    """
    text = whole(text_col)
    step = docs.withColumns({
        "_text": text,
        "_words": words(text),
        "_lines": F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD)),
    })
    step = step.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_symbols": F.regexp_count("_text", F.lit(SYMBOLS)).cast("long"),
        "n_upper": F.length(F.regexp_replace("_text", "[^A-Z]+", "")).cast("long"),
        "n_lines": F.size("_lines").cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "_codes": F.transform("_words", lambda w: F.xxhash64(w)),
    }).drop("_text", "_words", "_lines")
    return _with_repeated_words(step)


def _with_repeated_words(df: DataFrame) -> DataFrame:
    """``n_repeat_words`` from ``_codes``, the hash of each word in order."""
    windows = F.when(
        F.size("_codes") >= WINDOW,
        F.transform(F.sequence(F.lit(0), F.size("_codes") - WINDOW),
                    lambda i: F.xxhash64(*[F.get("_codes", i + k) for k in range(WINDOW)])),
    ).otherwise(F.array().cast("array<bigint>"))
    df = df.withColumn("_windows", windows)
    # Only texts with a repeated window pay for sorting their windows.
    df = df.withColumn("_sorted", F.when(
        F.size(F.array_distinct("_windows")) < F.size("_windows"),
        F.array_sort(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
    ))
    repeated = F.transform("_sorted", lambda e, k: F.when(
        (e["h"] == F.get("_sorted", k - 1)["h"]) | (e["h"] == F.get("_sorted", k + 1)["h"]), e["i"]))
    df = df.withColumn("_starts", F.array_sort(F.filter(repeated, lambda i: i.isNotNull())))
    # Overlapping windows share words: each start adds the words up to the next start.
    covered = F.aggregate(
        F.transform("_starts", lambda p, k: F.least(
            F.lit(WINDOW), F.coalesce(F.get("_starts", k + 1) - p, F.lit(WINDOW)))),
        F.lit(0).cast("long"), lambda total, n: total + n)
    return (df.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0).cast("long")))
            .drop("_codes", "_windows", "_sorted", "_starts"))


def _ratios() -> dict[str, Column]:
    n = F.greatest(F.col("n_words"), F.lit(1))
    return {
        "mean_word_length": F.col("word_chars") / n,
        "symbols_per_word": F.col("n_symbols") / n,
        "dup_line_share": F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1)),
        "upper_share": F.col("n_upper") / F.greatest(F.col("word_chars"), F.lit(1)),
    }


def group_fences(measured: DataFrame, fence_width: float = 3.0, min_group: int = 50,
                 sketch_k: int = 2000) -> DataFrame:
    """One row per (lang, source) with a low and a high fence for each measure.

    A fence lies ``fence_width`` interquartile ranges outside the quartiles.
    Groups of fewer than ``min_group`` documents take the fences of their
    language.
    """
    names = list(LEAST_SPREAD)
    by_source = measured.groupBy("lang", "source").agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.kll_sketch_agg_double(F.col(m), F.lit(sketch_k)).alias(m) for m in names])
    by_source = stored(by_source, "quality-sketches")
    by_lang = by_source.groupBy(F.col("lang").alias("_lang")).agg(
        *[F.kll_merge_agg_double(F.col(m), F.lit(sketch_k)).alias(f"_lang_{m}") for m in names])
    fences = by_source.join(by_lang, F.col("lang").eqNullSafe(F.col("_lang")))
    columns = []
    for m in names:
        sketch = F.when(F.col("_n") >= min_group, F.col(m)).otherwise(F.col(f"_lang_{m}"))
        low, high = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.25, 0.75))
        reach = fence_width * F.greatest(high - low, F.lit(LEAST_SPREAD[m]))
        columns += [(low - reach).alias(f"{m}_low"), (high + reach).alias(f"{m}_high")]
    return fences.select(F.col("lang").alias("_lang"), F.col("source").alias("_source"), *columns)


def quality_verdicts(docs: DataFrame, min_words: int = 10, max_repeat_pct: int = 20,
                     fence_width: float = 3.0, min_group: int = 50) -> DataFrame:
    """Counts and verdict for each document.

    ``base_failed``: fewer than ``min_words`` words, or more than
    ``max_repeat_pct`` percent of the words in repeated five-word windows.
    ``kept``: passes the base rules and lies within every fence of its
    language and source. Documents that fail the base rules do not shape the
    fences. Needs ``doc_id``, ``text``, ``lang`` and ``source``; null
    languages and sources form groups of their own, a null text is empty and
    fails, repeated rows are each judged, and an empty table gives no rows.
    """
    n = F.col("n_words")
    measured = (with_text_measures(docs.select("doc_id", "lang", "source", "text")).drop("text")
                .withColumn("base_failed", (n < min_words)
                            | (100 * F.col("n_repeat_words") > max_repeat_pct * n))
                .withColumns(_ratios()))
    measured = stored(measured, "quality-measures")
    fences = group_fences(measured.where(~F.col("base_failed")), fence_width, min_group)
    inside = F.lit(True)
    for m in LEAST_SPREAD:
        inside = inside & F.col(m).between(F.col(f"{m}_low"), F.col(f"{m}_high"))
    judged = measured.join(fences, F.col("lang").eqNullSafe(F.col("_lang"))
                           & F.col("source").eqNullSafe(F.col("_source")), "left")
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", (~F.col("base_failed") & F.coalesce(inside, F.lit(True))).alias("kept"),
        *LEAST_SPREAD)
