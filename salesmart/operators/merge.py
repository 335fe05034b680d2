"""Insert-ignore merges: stored rows never change, unseen keys are added with new ids."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.operators.keys import dense_ids


def max_id(df: DataFrame | None, id_col: str) -> int:
    """Largest stored id, 0 for an empty or missing table (one scalar aggregate)."""
    if df is None:
        return 0
    value = df.agg(F.max(id_col)).first()[0]
    return int(value) if value is not None else 0


def insert_ignore(existing: DataFrame, incoming: DataFrame, key_cols: Sequence[str],
                  id_col: str | None = None, order_cols: Sequence[str | Column] | None = None
                  ) -> DataFrame:
    """Rows of ``incoming`` whose key is not stored yet, each key once.

    ``incoming`` must already hold one row per key (first-wins picks decide
    which). Rows with a null key part are never inserted, as a primary key
    rejects them. With ``id_col``, new rows are numbered from the largest
    stored id + 1 in ``order_cols`` order (the key by default). Running the
    merge again on its own result adds nothing.
    """
    keyed = incoming.dropna(how="any", subset=list(key_cols))
    new = keyed.join(existing.select(*key_cols), list(key_cols), "left_anti")
    if id_col is None:
        return new
    start = max_id(existing, id_col) + 1
    return dense_ids(new, list(order_cols or key_cols), id_col, start)
