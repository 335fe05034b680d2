"""Dense surrogate ids without a single-partition window.

A ``row_number()`` over a window with no partition moves every row to one
task. Instead the rows are range-partitioned on the ordering columns and
sorted within each range; a row's id is then the number of rows in all
earlier ranges plus its position inside its own range. The per-range counts
form a table with one row per range, so broadcasting it is bounded by the
partition count, not by the data.

The positioned rows are written to the shared folder before they are counted
and numbered. Both passes must see the same rows in the same ranges, and range
bounds come from sampling; reading one written copy makes that hold whatever
the optimizer does with the shuffle, and after an executor is lost. The copy is
Parquet and holds only the columns to keep; counting reads one of them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.session import fresh_dir

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the partition index above bit 33


def _order_columns(order_cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in order_cols]


def positioned(df: DataFrame, order_cols: Sequence[str | Column],
               partitions: int | None = None, keep: Sequence[str] | None = None) -> DataFrame:
    """Rows range-partitioned on ``order_cols`` with ``_range`` and ``_local`` positions.

    ``_range`` is the index of the row's range and ``_local`` its 0-based
    position inside it. The result is read from a written copy with the
    columns ``keep`` (all by default).
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Rows equal on every ordering column get their input position as a last
    # key, so even a row repeated on a third of all lines spreads over ranges.
    tied = df.withColumn("_tie", F.monotonically_increasing_id())
    order = _order_columns(order_cols) + [F.col("_tie").asc()]
    ranged = tied.repartitionByRange(n, *order).sortWithinPartitions(*order)
    pos = F.monotonically_increasing_id()
    placed = (ranged.withColumn("_pos", pos)
              .select(*(keep or df.columns), F.shiftright(F.col("_pos"), _LOCAL_BITS).alias("_range"),
                      F.col("_pos").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)).alias("_local")))
    path = fresh_dir(spark, "positions")
    placed.write.parquet(path)
    return spark.read.schema(placed.schema).parquet(path)


def dense_ids(df: DataFrame, order_cols: Sequence[str | Column], id_col: str,
              start: int = 1, partitions: int | None = None, keep: Sequence[str] | None = None
              ) -> DataFrame:
    """Add ``id_col`` numbering the rows start, start+1, ... in ``order_cols`` order.

    Strings order by code point, nulls first. Rows that tie on every
    ordering column get consecutive ids in an unspecified order, so callers
    order by enough columns to make remaining ties identical rows. Only the
    columns ``keep`` are returned beside the id, all by default.
    """
    placed = positioned(df, order_cols, partitions, keep)
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (placed.groupBy("_range").agg(F.count(F.lit(1)).alias("_rows"))
               .withColumn("_offset", F.coalesce(F.sum("_rows").over(before), F.lit(0)))
               .select("_range", "_offset"))
    numbered = placed.join(F.broadcast(offsets), "_range")
    return (numbered
            .withColumn(id_col, (F.col("_offset") + F.col("_local") + F.lit(start)).cast("long"))
            .drop("_range", "_local", "_offset"))
