"""Packing tokenized documents into sequences of a fixed length.

Minimum bin slack: each sequence takes the largest piece left and the
combination of other pieces that fills it best, found by a subset-sum
programme over the lengths still available, held as the bits of one integer.
"""

from __future__ import annotations

import base64
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.storage import stored
from salesmart.llm.text import in_small_batches, whole

SEQUENCE_LENGTH = 2048
GROUP_PIECES = 20_000
SPECIAL = {"<|endoftext|>": 50256}

# Where byte-level BPE splits a text before merging: contractions, words,
# numbers, other characters, white space.
SPLIT = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+"
# In longer runs of white space, the last space belongs to the word after it.
SPLIT_RUNS = SPLIT.replace(r"|\s+", r"|\s+(?!\S)|\s+")
_RUN = re.compile(r"\s\s")


class Tokenizer:
    """Byte-level BPE from a file of ranks (base64 token, space, rank in each line)."""

    def __init__(self, ranks_file: str):
        import tiktoken

        with open(ranks_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._plain, self._runs = (
            tiktoken.Encoding(name, pat_str=pattern, mergeable_ranks=ranks, special_tokens=SPECIAL)
            for name, pattern in (("plain", SPLIT), ("runs", SPLIT_RUNS)))

    def encode(self, text: str) -> list[int]:
        """Token ids of the whole text; the string of a special token gives its id."""
        # The look-ahead costs half the time and only matters to runs of white space.
        return (self._runs if _RUN.search(text) else self._plain).encode(
            text, allowed_special="all")


def token_pieces(docs: DataFrame, ranks_file: str, length: int = SEQUENCE_LENGTH,
                 end_id: int = 0) -> DataFrame:
    """Pieces of at most ``length`` tokens: doc_id, piece, start, ids.

    ``ids`` holds unsigned 32-bit little-endian integers; ``end_id`` closes
    every document. Only longer documents are cut, into pieces of ``length``
    of which the first may be shorter. A null text is empty and gives one
    piece with ``end_id`` alone.
    """
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = Tokenizer(ranks_file)
        for batch in batches:
            for at in range(0, len(batch), 500):
                rows = []
                part = batch.iloc[at:at + 500]
                for doc_id, text in zip(part["doc_id"], part["text"]):
                    ids = array("I", tokenizer.encode(text))
                    ids.append(end_id)
                    n = len(ids)
                    first = (n - 1) % length + 1
                    cuts = [0, *range(first, n + 1, length)]
                    rows += [(doc_id, k, a, ids[a:b].tobytes())
                             for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
                yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "ids"])

    return in_small_batches(docs).select("doc_id", whole("text").alias("text")).mapInPandas(
        cut, "doc_id long, piece int, start long, ids binary")


def fullest_bins(counts: dict[int, int], capacity: int) -> Iterator[tuple[list[int], int]]:
    """Lengths that share a bin and how many bins are filled that way, until none is left."""
    counts = {n: c for n, c in sorted(counts.items(), reverse=True) if c}
    within = (1 << (capacity + 1)) - 1
    full = 1 << capacity
    while counts:
        largest = next(iter(counts))
        reach = 1 << largest
        added: list[tuple[int, int]] = []  # a length, and the sums reached before it came in
        for n, c in counts.items():
            for _ in range(min(c - (n == largest), (capacity - largest) // n)):
                more = (reach | reach << n) & within
                if more == reach:
                    break
                added.append((n, reach))
                reach = more
            if reach & full:
                break
        total, chosen = reach.bit_length() - 1, [largest]
        for n, before in reversed(added):
            if not before >> total & 1:
                chosen.append(n)
                total -= n
        times = min(counts[n] // chosen.count(n) for n in set(chosen))
        for n in chosen:
            counts[n] -= times
        for n in set(chosen):
            if not counts[n]:
                del counts[n]
        yield chosen, times


def pack_lengths(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each length."""
    order = np.argsort(lengths, kind="stable")
    values, starts, counts = np.unique(lengths[order], return_index=True, return_counts=True)
    waiting = dict(zip(values.tolist(), starts.tolist()))
    bins, offsets, used = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64), 0
    for chosen, times in fullest_bins(dict(zip(values.tolist(), counts.tolist())), capacity):
        offset = 0
        for n in chosen:
            rows = order[waiting[n]:waiting[n] + times]
            waiting[n] += times
            bins[rows], offsets[rows] = np.arange(used, used + times), offset
            offset += n
        used += times
    return bins, offsets


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_LENGTH,
                group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to (doc_id, piece, start, length, ids_crc32) rows.

    Pieces are spread over groups of about ``group_pieces`` that are packed
    side by side; each group leaves at most a few sequences that are not full.
    ``pieces`` must be a stored table.
    """
    groups = max(1, -(-pieces.count() // group_pieces))

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "piece", "ids_crc32"], ignore_index=True)
        bins, offsets = pack_lengths(rows["length"].to_numpy(), capacity)
        return (rows.assign(sequence_id=(rows["_group"].to_numpy() << 32) + bins, offset=offsets)
                .drop(columns="_group"))

    spread = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)).cast("long")
    return pieces.withColumn("_group", spread).groupBy("_group").applyInPandas(
        pack, "doc_id long, piece int, start long, length long, ids_crc32 long, "
              "sequence_id long, offset long")


def pack_documents(docs: DataFrame, ranks_file: str, length: int = SEQUENCE_LENGTH,
                   end_id: int = 0) -> DataFrame:
    """Where every piece of every document lies in the packed sequences.

    Returns doc_id, piece, start, length, ids_crc32, sequence_id and offset.
    The ids themselves come from ``token_pieces`` with the same arguments;
    ``ids_crc32`` lets a loader check them. Repeated rows are packed as often
    as they occur; an empty table gives no rows.
    """
    pieces = token_pieces(docs, ranks_file, length, end_id).select(
        "doc_id", "piece", "start", (F.octet_length("ids") / 4).cast("long").alias("length"),
        F.crc32("ids").alias("ids_crc32"))
    return pack_pieces(stored(pieces, "pack-pieces"), length)
