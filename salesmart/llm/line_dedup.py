"""Removal of lines that repeat an earlier line, exactly or within a few edits.

Segment-partition join: two lines within ``edits`` edits leave at least one of
``edits + 1`` segments untouched. Every line is indexed by its segments and
looks up the substrings at the places where a segment of a line of similar
length can lie. A parity of the characters, sent along, discards almost all
chance matches before any text is compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.chunks import NO_ID
from salesmart.llm.storage import stored
from salesmart.llm.text import BLANK, whole
from salesmart.operators.joins import bounded_broadcast

EDITS = 2
# Shorter segments are common words that bring unrelated lines together.
SEGMENT_CHARS = 10


# Texts are told apart by these columns: some share a doc_id or have none.
TEXT_KEY = ["_id", "_text_code"]


def _keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with ``TEXT_KEY``; a missing doc_id sorts last."""
    return docs.withColumns({"_id": F.coalesce("doc_id", F.lit(NO_ID)).cast("long"),
                             "_text_code": F.xxhash64("text")})


def text_lines(docs: DataFrame) -> DataFrame:
    """(*TEXT_KEY, line_no, line, code) for every line that is not blank, trimmed."""
    lines = _keyed(docs).select(*TEXT_KEY, F.posexplode(F.split(whole("text"), "\n")).alias("line_no", "line"))
    return (lines.withColumn("line", F.btrim("line", F.lit(BLANK))).where(F.col("line") != "")
            .withColumn("code", F.xxhash64("line")))


def _segments(length: Column, edits: int) -> list[tuple[Column, Column]]:
    """1-based start and length of each segment of a line of ``length`` characters."""
    short = F.floor(length / (edits + 1)).cast("int")
    starts = [F.lit(1) + short * i for i in range(edits + 1)]
    return [(s, short if i < edits else length - short * edits) for i, s in enumerate(starts)]


def _index_keys(edits: int) -> Column:
    length = F.length("line")
    return F.array(*[F.xxhash64(length, F.lit(i), F.col("line").substr(start, size))
                     for i, (start, size) in enumerate(_segments(length, edits))])


def _probe_keys(edits: int) -> Column:
    """Keys of the substrings that can equal a segment of an equally long or shorter line."""
    keys = []
    for shorter in range(edits + 1):
        length = F.length("line") - shorter
        for i, (start, size) in enumerate(_segments(length, edits)):
            # Edits before the segment shift it by at most i, those after it by the rest.
            for shift in range(max(-i, shorter - (edits - i)), min(i, shorter + edits - i) + 1):
                keys.append(F.xxhash64(length, F.lit(i), F.col("line").substr(start + shift, size)))
    return F.array_distinct(F.array(*keys))


def _parity() -> Column:
    """Bits of the character counts, of which one edit changes at most two.

    The counts of frequent letters modulo 4 are in Gray code, so one letter
    more or less flips one bit. They come from native replacement, each letter
    taken out of what the ones before it left; only characters beyond ASCII
    are looked at one by one, for odd or even counts.
    """
    rest = F.replace("line", F.lit(" "), F.lit(""))
    bits = F.lit(0).cast("long")
    for k, letter in enumerate("etaoinsrhldcumpg"):
        without = F.replace(rest, F.lit(letter), F.lit(""))
        count = (F.octet_length(rest) - F.octet_length(without)).bitwiseAND(3)
        gray = count.bitwiseXOR(F.shiftright(count, 1))
        bits = bits.bitwiseOR(F.shiftleft(gray.cast("long"), 2 * k))
        rest = without
    others = F.split(F.regexp_replace("line", r"[\x00-\x7F]+", ""), "")
    return bits.bitwiseXOR(F.aggregate(
        F.filter(others, lambda c: c != ""), F.lit(0).cast("long"), lambda odd, c: odd.bitwiseXOR(
            F.call_function("shiftleft", F.lit(1).cast("long"),
                            F.ascii(c).bitwiseAND(F.lit(31)) + F.lit(32)))))


def similar_lines(lines: DataFrame, edits: int = EDITS) -> DataFrame:
    """(code, other) for every two distinct lines within ``edits`` edits of each other.

    ``lines`` is a stored table of distinct (code, line), best with their
    ``parity`` already computed.
    """
    coded = lines if "parity" in lines.columns else lines.withColumn("parity", _parity())
    index = coded.select(F.explode(_index_keys(edits)).alias("key"), F.col("code").alias("other"),
                         F.col("parity").alias("other_parity"))
    probes = coded.select(F.explode(_probe_keys(edits)).alias("key"), "code", "parity")
    # One edit changes at most two bits.
    near = F.bit_count(F.col("parity").bitwiseXOR(F.col("other_parity"))) <= 2 * edits
    pairs = stored(index.join(probes, "key").where(near & (F.col("code") != F.col("other")))
                   .select(F.greatest("code", "other").alias("code"),
                           F.least("code", "other").alias("other")).distinct(), "line-pairs")
    needed = pairs.select("code").union(pairs.select("other")).distinct()
    texts = stored(lines.select("code", "line").join(bounded_broadcast(needed), "code"), "line-texts")
    compared = (pairs.join(texts, "code").join(
        texts.select(F.col("code").alias("other"), F.col("line").alias("other_line")), "other"))
    return compared.where(F.levenshtein("line", "other_line", edits) >= 0).select("code", "other")


def repeated_lines(docs: DataFrame, edits: int = EDITS) -> DataFrame:
    """(*TEXT_KEY, line_no, of_doc_id, of_line_no) for each line that repeats an earlier one.

    Earlier means a smaller doc_id (missing ones last), then a smaller 0-based
    line number; texts that share a doc_id come in a fixed order. The line
    repeated is the first copy of the same text or, for the first copy itself,
    the earliest similar line. Copies are found at every length, similar lines
    from ``SEGMENT_CHARS`` characters for each segment. Null texts and blank
    lines repeat nothing; rows with the same doc_id and text share their
    places, so they are no repeats of each other.
    """
    occurrences = text_lines(docs)
    place = F.struct(*TEXT_KEY, "line_no")
    distinct = stored(occurrences.groupBy("code").agg(
        F.min(place).alias("first"), F.min("line").alias("line")).withColumn("parity", _parity()), "lines")
    long = distinct.where(F.length("line") >= SEGMENT_CHARS * (edits + 1))
    links = stored(similar_lines(long.drop("first"), edits), "line-links")
    both = links.union(links.select("other", "code"))
    firsts = distinct.select("code", "first")
    earlier = (both.join(firsts, "code")
               .join(firsts.select(F.col("code").alias("other"), F.col("first").alias("of")), "other")
               .where(F.col("of") < F.col("first")).groupBy("code").agg(F.min("of").alias("similar")))
    known = firsts.join(earlier, "code", "left")
    repeats = occurrences.select(*TEXT_KEY, "line_no", "code").join(known, "code").withColumn(
        "of", F.when(place != F.col("first"), F.col("first")).otherwise(F.col("similar")))
    return repeats.where(F.col("of").isNotNull()).select(
        *TEXT_KEY, "line_no", F.nullif(F.col("of")[TEXT_KEY[0]], F.lit(NO_ID)).alias("of_doc_id"),
        F.col("of.line_no").alias("of_line_no"))


def line_report(docs: DataFrame, edits: int = EDITS) -> DataFrame:
    """One row per document with its lines that repeat an earlier line.

    ``n_repeated`` counts them, ``repeated`` lists each with the line it
    repeats, and ``n_lines`` counts all lines.
    """
    found = repeated_lines(docs, edits).groupBy(*TEXT_KEY).agg(F.array_sort(F.collect_set(
        F.struct("line_no", "of_doc_id", "of_line_no"))).alias("repeated"))
    n_lines = F.size(F.split(whole("text"), "\n")).cast("long")
    return (_keyed(docs).select("doc_id", *TEXT_KEY, n_lines.alias("n_lines")).join(found, TEXT_KEY, "left")
            .select("doc_id", "n_lines",
                    F.greatest(F.size("repeated"), F.lit(0)).cast("long").alias("n_repeated"),
                    F.coalesce("repeated", F.array()).alias("repeated")))


def without_repeated_lines(docs: DataFrame, edits: int = EDITS) -> DataFrame:
    """``docs`` with repeated lines taken out of ``text``.

    Documents whose every line was a repeat are copies and are dropped; all
    others stay, also those that had no text to begin with.
    """
    found = repeated_lines(docs, edits).groupBy(*TEXT_KEY).agg(
        F.collect_set("line_no").alias("_repeated"))
    lines = F.filter(F.split("text", "\n"), lambda _, i: ~F.array_contains("_repeated", i))
    cut = _keyed(docs).join(found, TEXT_KEY, "left").withColumn("text", F.when(
        F.col("_repeated").isNull(), F.col("text")).otherwise(F.array_join(lines, "\n")))
    return cut.where(F.col("_repeated").isNull() | (F.btrim("text", F.lit(BLANK)) != "")).select(docs.columns)
