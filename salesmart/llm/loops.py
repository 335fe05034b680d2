"""Texts that go round in circles: the same words again and again in a row.

Such runs come from broken page templates and from looping text generators.
A run is a stretch of words that repeats with some period at least three
times. Words are looked at in blocks of 8, 16, 32, ... words. Each completed
block waits for its copy: while further words arrive, the window that ends at
the newest word is compared with the last completed block. A match at distance
``p`` is a square of period ``p``, and extending it as far as the words agree
gives the run. One comparison for each word and block size finds every run,
because a run of three periods always holds a whole block of the size that
belongs to its period.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.text import text_slices, whole
from salesmart.llm.word_codes import joined_windows, word_codes

LEAST_WORDS = 24
LEAST_TURNS = 3
BLOCK = 8  # LEAST_WORDS words with a period below 8 hold an aligned block and its copy


def squares(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(start, period) of blocks that are followed by their copy ``period`` words later.

    Of neighbouring blocks with the same period only the first is given.
    """
    starts, periods = [], []
    size, windows = BLOCK, codes
    for half in (1, 2, 4):
        windows = joined_windows(windows, half)
    while LEAST_TURNS * size <= len(codes):
        waiting = np.repeat(windows[::size], size)
        # Periods of size to 2 * size - 1 meet the block before the newest word's own;
        # the first size also takes the shorter periods, which meet their own block.
        for back in (0, size) if size == BLOCK else (size,):
            equal = windows[back:] == waiting[:len(windows) - back]
            if not back:
                equal[::size] = False
            first = equal.copy()
            first[size:] &= ~equal[:-size]
            at = np.flatnonzero(first)
            starts.append(at // size * size)
            periods.append(at % size + back)
        windows = joined_windows(windows, size)
        size *= 2
    return np.concatenate([codes[:0].astype(np.int64), *starts]), np.concatenate(
        [codes[:0].astype(np.int64), *periods])


def _extended(codes: np.ndarray, starts: np.ndarray, periods: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of the longest stretch around each square that keeps its period."""
    n = len(codes)
    power = np.cumprod(np.full(n + 1, 0x9E3779B97F4A7C15, dtype=np.uint64))
    total = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(codes * power[:n], out=total[1:])
    low, high = starts.copy(), starts.copy()  # [low, high) equals the words one period later
    step = 1 << n.bit_length()
    while step:
        fits = np.flatnonzero(high + step + periods <= n)
        a, p = high[fits], periods[fits]
        same = (total[a + step] - total[a]) * power[p] == (total[a + step + p] - total[a + p]) * power[0]
        high[fits[same]] += step
        fits = np.flatnonzero(low >= step)
        a, p = low[fits], periods[fits]
        same = (total[a] - total[a - step]) * power[p] == (total[a + p] - total[a + p - step]) * power[0]
        low[fits[same]] -= step
        step //= 2
    return low, high + periods


def word_runs(codes: np.ndarray) -> np.ndarray:
    """Rows (start, length, period) of all runs of equal ``codes``, by start and then period.

    A run is at least ``LEAST_WORDS`` long and ``LEAST_TURNS`` times its
    smallest period, and no neighbouring word extends it.
    """
    starts, periods = squares(codes)
    low, high = _extended(codes, starts, periods)
    long = high - low >= np.maximum(LEAST_WORDS, LEAST_TURNS * periods)
    # A stretch found with several periods has the smallest; the others are its multiples.
    order = np.lexsort((periods[long], high[long], low[long]))
    runs = np.stack([low[long], high[long] - low[long], periods[long]], axis=1)[order]
    first = np.ones(len(runs), dtype=bool)
    first[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    runs = runs[first]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _collapsed(words: list[bytes], runs: np.ndarray) -> list[bytes]:
    """The words without those that a run holds after its first period."""
    kept = np.ones(len(words), dtype=bool)
    for start, length, period in runs:
        kept[start + period:start + length] = False
    return [words[i] for i in np.flatnonzero(kept)]


def _find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for rows in text_slices(batch, "text"):
            codes, first = word_codes(rows["text"])
            # A word of its own behind each text keeps runs from crossing into the next.
            ends = np.random.default_rng(1).integers(0, 1 << 63, len(rows), dtype=np.uint64)
            codes = np.insert(codes, first[1:], ends)
            first = first + np.arange(len(first))
            runs = word_runs(codes)
            cuts = np.searchsorted(runs[:, 0], first)
            found, collapsed = [], []
            for text, at, a, b in zip(rows["text"], first, cuts[:-1], cuts[1:]):
                own = runs[a:b] - [at, 0, 0]
                words = text.encode("utf-8", "replace").split()
                collapsed.append(b" ".join(_collapsed(words, own) if len(own) else words).decode())
                found.append([dict(zip(("start", "length", "period"), map(int, r))) for r in own])
            yield pd.DataFrame({"doc_id": rows["doc_id"], "runs": found, "collapsed": collapsed})


def find_loops(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``runs`` and ``collapsed`` of every document.

    ``runs`` lists each run's start (word number from 0), length and period in
    words, by start and then period. ``collapsed`` is the text's words joined
    by single blanks, each run cut to its first period. Null texts are empty
    and have no runs, repeated rows and null ids keep a row each, an empty
    table gives no rows, and other columns are left out.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), whole("text").alias("text"))
    return rows.mapInPandas(
        _find, "doc_id long, runs array<struct<start long, length long, period long>>, collapsed string")


def loop_report(docs: DataFrame) -> DataFrame:
    """One row per document: its number of runs, the run with most turns, and digests.

    Most turns is the greatest length / period, compared exactly; of several
    such runs the first counts. ``exponent_milli`` is that quotient in whole
    thousandths. ``runs_sha256`` covers a line ``start,length,period`` for each
    run, ``collapsed_sha256`` the collapsed text. Without runs the four columns
    of the run are null.
    """
    found = find_loops(docs)
    most = F.aggregate("runs", F.get("runs", F.lit(0)), lambda best, run: F.when(
        run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best))
    lines = F.transform("runs", lambda r: F.concat(
        F.concat_ws(",", *[r[c].cast("string") for c in ("start", "length", "period")]), F.lit("\n")))
    return (found.withColumn("_most", most).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "_most.start", "_most.length",
        "_most.period", F.floor(1000 * F.col("_most.length") / F.col("_most.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256")))
