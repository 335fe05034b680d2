"""Documents in chunks that ask shared questions about keys.

Finding what documents have in common means bringing equal keys (hashes of
word windows) together. Here documents are dealt by id into chunks of bounded
size. A chunk sends each of its distinct keys once, however many of its
documents hold it, packed by key range; the task of a range answers every
chunk that asked. A passage found in a third of all documents so costs one
key for each chunk, and no task holds the documents themselves.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.text import whole

CHUNK_DOCS = 1000
RANGE_DOCS = 10_000
NO_ID = (1 << 63) - 1  # stands for a null document id and sorts last


def chunk_of(doc_id: str, chunks: int):
    """Chunk number of a document id."""
    return F.pmod(F.xxhash64(doc_id), F.lit(chunks)).cast("long")


def chunked(docs: DataFrame, n_docs: int) -> tuple[DataFrame, int]:
    """(chunk, doc_id, text) without nulls, and the number of chunks."""
    chunks = max(1, -(-n_docs // CHUNK_DOCS))
    rows = docs.select(F.coalesce("doc_id", F.lit(NO_ID)).cast("long").alias("doc_id"),
                       whole("text").alias("text"))
    return rows.withColumn("chunk", chunk_of("doc_id", chunks)), chunks


def key_ranges(n_docs: int, range_docs: int = RANGE_DOCS) -> int:
    """Number of key ranges; each is the work of one task."""
    return max(1, -(-n_docs // range_docs))


def packed_by_range(chunk: int, ranges: int, keys: np.ndarray, **values: np.ndarray
                    ) -> pd.DataFrame:
    """One row for each range that holds some of the sorted, distinct ``keys``."""
    part = ((keys >> np.uint64(32)) * np.uint64(ranges)) >> np.uint64(32)
    cuts = np.searchsorted(part, np.arange(ranges + 1, dtype=np.uint64))
    held = np.flatnonzero(np.diff(cuts))
    columns = {"keys": keys, **values}
    return pd.DataFrame({"range": held.astype(np.int64), "chunk": np.int64(chunk)} | {
        name: [v[cuts[r]:cuts[r + 1]].tobytes() for r in held] for name, v in columns.items()})


def unpacked(cells: Iterable[bytes], dtype: type) -> np.ndarray:
    """The arrays of all rows, one after another."""
    return np.frombuffer(b"".join(cells), dtype=dtype)


def answers(rows: pd.DataFrame, wanted: np.ndarray, **values: np.ndarray) -> pd.DataFrame:
    """For each asking row, its keys where ``wanted`` holds, with their values.

    ``wanted`` and ``values`` run over the keys of all rows one after another.
    """
    ends = np.cumsum(rows["keys"].str.len().to_numpy() // 8)
    keys = unpacked(rows["keys"], np.uint64)
    cuts = list(zip([0, *ends[:-1]], ends))
    columns = {"keys": keys, **values}
    out = pd.DataFrame({"chunk": rows["chunk"].to_numpy()} | {
        name: [v[a:b][wanted[a:b]].tobytes() for a, b in cuts] for name, v in columns.items()})
    return out[out["keys"].str.len() > 0]
