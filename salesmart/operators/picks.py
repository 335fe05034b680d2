"""First-wins picks: one whole row per key, chosen by an explicit ordering."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def ordering_key(order: Sequence[tuple[str, bool]]) -> Column:
    """A struct that sorts like ``ORDER BY c1, c2, ...``.

    Each entry is ``(column, nulls_last)``. Struct comparison puts null
    fields first, so a nulls-last column is preceded by its null flag.
    """
    fields = []
    for i, (c, nulls_last) in enumerate(order):
        if nulls_last:
            fields.append(F.col(c).isNull().alias(f"_n{i}"))
        fields.append(F.col(c).alias(f"_v{i}"))
    return F.struct(*fields)


def first_per_key(df: DataFrame, key_cols: Sequence[str], order: Sequence[tuple[str, bool]],
                  value_cols: Sequence[str]) -> DataFrame:
    """For each key, the values of the row that comes first in ``order``.

    One aggregation with a map-side partial step: a hot key (one product on
    a third of all lines) is reduced inside each map task before the shuffle,
    so no task ever holds all of its rows. Taking the values as one struct
    keeps them from one row; ``first``/``dropDuplicates`` would not.
    """
    picked = (df.groupBy(*key_cols)
              .agg(F.min_by(F.struct(*[F.col(c) for c in value_cols]), ordering_key(order))
                   .alias("_first")))
    return picked.select(*key_cols, *[F.col("_first")[c].alias(c) for c in value_cols])
