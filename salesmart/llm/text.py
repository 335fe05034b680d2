"""Column expressions over whole texts (words, lines, counts), and texts in slices."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A word is a run of anything but the six ASCII white-space characters.
WORD = r"[^\x20\x09-\x0D]+"
SPACE_CHAR = r"[\x20\x09-\x0D]"
SPACE = SPACE_CHAR + "+"
BLANK = " \t\n\x0b\x0c\r"

BATCH_BYTES = "4m"


def whole(text: str | Column) -> Column:
    """The text, null as the empty text."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def words(text: Column) -> Column:
    """Array of the words of a non-null text."""
    return F.array_remove(F.split(text, SPACE), "")


def word_count(text: str | Column) -> Column:
    """Number of words; 0 for null."""
    return F.regexp_count(whole(text), F.lit(WORD)).cast("long")


def in_small_batches(docs: DataFrame) -> DataFrame:
    """``docs``, whose session hands rows to Python in batches of about ``BATCH_BYTES`` from now on.

    A task holds a batch several times over, as buffers on both sides and as
    Python strings, and an executor keeps much of what its tasks once took.
    """
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    return docs


def text_slices(rows: pd.DataFrame, column: str, chars: int = 1 << 20) -> Iterator[pd.DataFrame]:
    """``rows`` in slices whose texts have about ``chars`` characters, one text at least.

    Batches are cut by number of rows, whatever their length; work on a slice
    needs memory for its own texts only.
    """
    before = np.cumsum(rows[column].str.len().to_numpy()) // chars
    cuts = np.flatnonzero(np.diff(before)) + 1
    for a, b in zip([0, *cuts], [*cuts, len(rows)]):
        if b > a:
            yield rows.iloc[a:b]
