"""Join helpers with explicit size checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Tables up to this many rows are broadcast when a job asks for a checked broadcast.
BROADCAST_ROW_LIMIT = 200_000

# Marks of a key set: at most this many pieces of 16 words of 64 bits, 8 MB in all.
MARK_PIECES = 1 << 16
PIECE_WORDS = 16


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast only after counting that it is small.

    Meant for the fixed-size dimension tables of an earlier load. Over the
    limit the table is returned unmarked and the join falls back to a
    shuffle join, which adaptive execution may still turn into a broadcast
    once it has measured the real size.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def spread_join(rows: DataFrame, lookup: DataFrame, key: str, spread_by: str, parts: int = 64
                ) -> DataFrame:
    """Inner join of ``rows`` with ``lookup``, which holds each key once, without a hot key in one task.

    A key on a thousandth of the rows or more, of which there are a thousand
    at most, is dealt over ``parts`` by the hash of ``spread_by``, and its
    lookup row is repeated for each part. All other keys join as they are.
    """
    counts = rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    total = counts.agg(F.sum("_rows").alias("n")).scalar()
    hot = F.broadcast(counts.where(F.col("_rows") * 1000 >= total).select(key, F.lit(parts).alias("_parts")))
    part = F.when(F.col("_parts").isNotNull(), F.pmod(F.xxhash64(spread_by), F.col("_parts"))).otherwise(0)
    dealt = rows.join(hot, key, "left").withColumn("_part", part.cast("int")).drop("_parts")
    repeated = lookup.join(hot, key, "left").withColumn(
        "_part", F.explode(F.sequence(F.lit(0), F.coalesce("_parts", F.lit(1)) - 1))).drop("_parts")
    return dealt.join(repeated, [key, "_part"]).drop("_part")


def _mark_place(key: str) -> tuple[Column, Column, Column]:
    """Piece, word and bit that stand for a key."""
    code = F.xxhash64(key)
    part = lambda shift, size: F.shiftright(code, shift).bitwiseAND(F.lit(size - 1)).cast("int")
    return part(0, MARK_PIECES), part(16, PIECE_WORDS), part(20, 64)


def split_by_keys(rows: DataFrame, key: str, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``rows`` whose ``key`` is surely not in ``keys``, and all others, without a shuffle of ``rows``.

    ``keys`` has one column of the same type; null counts as a key. Each key
    sets one bit of a table whose size is bounded however many keys there are,
    so it can always be broadcast. The second part holds every row with one of
    the keys, and a few others that share a bit with one.
    """
    name = keys.columns[0]
    piece, word, bit = _mark_place(name)
    mark = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("_bit"))
    words = [F.coalesce(F.bit_or(F.when(F.col("_word") == i, mark)), F.lit(0).cast("long"))
             for i in range(PIECE_WORDS)]
    marks = F.broadcast(keys.select(piece.alias("_piece"), word.alias("_word"), bit.alias("_bit"))
                        .groupBy("_piece").agg(F.array(*words).alias("_words")))
    piece, word, bit = _mark_place(key)
    marked = rows.join(marks, piece == F.col("_piece"), "left")
    is_set = F.coalesce(F.getbit(F.get("_words", word), bit) == 1, F.lit(False))
    return marked.where(~is_set).select(*rows.columns), marked.where(is_set).select(*rows.columns)
