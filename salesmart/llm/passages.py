"""Removal of passages that occur earlier in the corpus.

Difference-cover anchors: hashing every window of every text and sorting them
all would move the corpus several times over. Instead short windows are hashed
only where the word position modulo a period lies in a difference cover. For
any two places that share a long enough passage, some offset puts both on the
cover, so they share an anchor there. Only windows around shared anchors are
then extended to the full length and compared.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.chunks import (
    NO_ID, answers, chunked, key_ranges, packed_by_range, unpacked)
from salesmart.llm.word_codes import window_codes, word_codes

WINDOW = 20
# Every difference modulo 13 is a difference of two of these.
PERIOD, COVER = 13, (0, 1, 3, 9)


def _windows(codes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all ``size``-word windows and whether each lies within one text."""
    found = window_codes(codes, size)
    room = np.zeros(len(codes) + 1, dtype=bool)
    for a, b in zip(first[:-1], first[1:]):
        room[a:max(a, b - size + 1)] = True
    return found, room[:len(found)]


def _anchors(codes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Index and code of the anchors: windows that start on the cover."""
    found, whole = _windows(codes, first, size)
    position = np.arange(len(codes)) - np.repeat(first[:-1], np.diff(first))
    at = np.flatnonzero(whole & np.isin(position[:len(found)] % PERIOD, COVER))
    return at, found[at]


def _ordered(docs: pd.DataFrame) -> pd.DataFrame:
    return docs.sort_values(["doc_id", "text"], ignore_index=True)


def remove_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Drop every word covered by a ``window``-word sequence that starts earlier.

    Earlier means a smaller doc_id, or the same document and an earlier start;
    sequences are judged on the input. Returns doc_id, n_words, n_removed and
    ``kept_text``, the remaining words joined by one space, and its SHA-256 as
    ``kept_sha256``. Null texts are empty, a null doc_id comes last, a
    repeated row counts as later than its first copy, an empty table gives no
    rows.
    """
    size = window - PERIOD + 1
    if size < 1:
        raise ValueError(f"window must be at least {PERIOD} words")
    n_docs = docs.count()
    texts, _ = chunked(docs, n_docs)
    ranges = key_ranges(n_docs)

    def ask_anchors(docs: pd.DataFrame) -> pd.DataFrame:
        _, keys = _anchors(*word_codes(docs["text"]), size)
        keys, counts = np.unique(keys, return_counts=True)
        return packed_by_range(docs["chunk"].iloc[0], ranges, keys,
                               repeated=(counts > 1).astype(np.uint8))

    def shared_anchors(rows: pd.DataFrame) -> pd.DataFrame:
        keys, inverse, counts = np.unique(
            unpacked(rows["keys"], np.uint64), return_inverse=True, return_counts=True)
        repeated = unpacked(rows["repeated"], np.uint8) > 0
        shared = counts > 1
        shared[inverse[repeated]] = True
        return answers(rows, shared[inverse])

    def ask_windows(docs: pd.DataFrame, shared: pd.DataFrame) -> pd.DataFrame:
        if docs.empty or shared.empty:
            return pd.DataFrame({"range": [], "chunk": [], "keys": [], "doc_ids": [],
                                 "starts": []})
        docs = _ordered(docs)
        codes, first = word_codes(docs["text"])
        at, keys = _anchors(codes, first, size)
        at = at[np.isin(keys, unpacked(shared["keys"], np.uint64))]
        # A window holds the anchor if it starts up to PERIOD - 1 words before it.
        near = np.zeros(len(codes) + 1, dtype=np.int64)
        np.add.at(near, np.maximum(at - PERIOD + 1, 0), 1)
        np.add.at(near, at + 1, -1)
        found, inside = _windows(codes, first, window)
        starts = np.flatnonzero(inside & (np.cumsum(near)[:len(found)] > 0))
        # Documents are in order, so the first place of a key is its earliest.
        keys, earliest = np.unique(found[starts], return_index=True)
        starts = starts[earliest]
        of = np.searchsorted(first, starts, side="right") - 1
        return packed_by_range(docs["chunk"].iloc[0], ranges, keys,
                               doc_ids=docs["doc_id"].to_numpy(np.int64)[of],
                               starts=(starts - first[of]).astype(np.int64))

    def later_windows(rows: pd.DataFrame) -> pd.DataFrame:
        keys = unpacked(rows["keys"], np.uint64)
        order = np.lexsort((unpacked(rows["starts"], np.int64),
                            unpacked(rows["doc_ids"], np.int64), keys))
        later = np.zeros(len(keys), dtype=bool)
        later[order[1:]] = keys[order[1:]] == keys[order[:-1]]
        return answers(rows, later)

    def cut(docs: pd.DataFrame, later: pd.DataFrame) -> pd.DataFrame:
        docs = _ordered(docs)
        codes, first = word_codes(docs["text"])
        found, inside = _windows(codes, first, window)
        starts = np.flatnonzero(inside)
        keys, earliest, inverse = np.unique(found[starts], return_index=True, return_inverse=True)
        repeats = np.ones(len(starts), dtype=bool)
        repeats[earliest] = np.isin(keys, unpacked(later["keys"], np.uint64))
        at = starts[repeats]
        cover = np.zeros(len(codes) + 1, dtype=np.int64)
        np.add.at(cover, at, 1)
        np.add.at(cover, at + window, -1)
        keep = np.cumsum(cover)[:-1] == 0
        kept = []
        for text, a, b in zip(docs["text"], first[:-1], first[1:]):
            words = text.encode("utf-8", "replace").split()
            if not keep[a:b].all():
                words = [words[i] for i in np.flatnonzero(keep[a:b])]
            kept.append(b" ".join(words))
        n_kept = np.add.reduceat(np.append(keep, False), first[:-1]) * (np.diff(first) > 0)
        return pd.DataFrame({
            "doc_id": docs["doc_id"], "n_words": np.diff(first),
            "n_removed": np.diff(first) - n_kept,
            "kept_sha256": [hashlib.sha256(text).hexdigest() for text in kept],
            "kept_text": [text.decode() for text in kept]})

    by_chunk, answer = texts.groupBy("chunk"), "chunk long, keys binary"
    anchors = by_chunk.applyInPandas(
        ask_anchors, "range long, chunk long, keys binary, repeated binary")
    shared = anchors.groupBy("range").applyInPandas(shared_anchors, answer)
    windows = by_chunk.cogroup(shared.groupBy("chunk")).applyInPandas(
        ask_windows, "range long, chunk long, keys binary, doc_ids binary, starts binary")
    later = windows.groupBy("range").applyInPandas(later_windows, answer)
    result = by_chunk.cogroup(later.groupBy("chunk")).applyInPandas(
        cut, "doc_id long, n_words long, n_removed long, kept_sha256 string, kept_text string")
    return result.withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID)))
